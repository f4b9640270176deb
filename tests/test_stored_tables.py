"""Tables stored as folders, rules that stop a publish, and refreshes of empty tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tierline.plans import jobs, layers
from tierline.plans.pipeline import LakehouseLayout, run_pipeline
from tierline.plans import publish
from tierline.sources.tables import read_source, read_source_stream
from tierline.streaming.changes import merge_changes, read_scd_table


def _small(spark, data_dir, scratch, customers=None):
    """A folder with the tables of the orders fact, each stored as several part files."""
    for name in ("order_changes", "customer_feed", "product_catalog"):
        df = read_source(spark, f"{data_dir}/sf0.001", name)
        if name == "customer_feed" and customers is not None:
            df = customers(df)
        df.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_stream_reads_a_folder_of_part_files(spark, data_dir, scratch):
    folder = _small(spark, data_dir, scratch)
    stream = read_source_stream(spark, folder, "order_changes")
    out = f"{scratch}/out"
    stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(out).count() == read_source(spark, folder, "order_changes").count() > 0


def test_null_customer_id_stops_the_fact(spark, data_dir, scratch):
    # One made-up violation: the first customer loses the id.
    first = F.col("customer_id") == F.lit("CUST_000000007")
    folder = _small(spark, data_dir, scratch, lambda df: df.withColumn("customer_id", F.when(~first, F.col("customer_id"))))
    for job in (jobs.gold_fct_orders, jobs.customer_order_totals, jobs.orphan_fact_rows):
        with pytest.raises(Exception, match="FAIL expectation violated"):
            job(spark, folder).collect()


def test_refresh_builds_an_empty_fact(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    changes, feed, catalog = (read_source(spark, src, n) for n in ("order_changes", "customer_feed", "product_catalog"))
    table = f"{scratch}/fct_orders"
    assert jobs.refresh_fct_orders(spark, table, changes, feed, catalog, f"{scratch}/s1") > 0
    assert spark.read.parquet(table).count() == layers.latest_orders(changes).count()
    assert jobs.refresh_fct_orders(spark, table, changes, feed, catalog, f"{scratch}/s2") == 0


@pytest.mark.parametrize("updated_at", [datetime(2000, 1, 1), None])
def test_violation_before_the_mark_stops_the_refresh(spark, data_dir, scratch, updated_at):
    changes, feed, catalog = (read_source(spark, f"{data_dir}/sf0.001", n) for n in ("order_changes", "customer_feed", "product_catalog"))
    table = f"{scratch}/fct_orders"
    jobs.refresh_fct_orders(spark, table, changes, feed, catalog, f"{scratch}/s1")
    # One made-up violation: a change without an order id.
    bad = changes.limit(1).withColumns({"order_id": F.lit(None).cast("string"), "updated_at": F.lit(updated_at).cast("timestamp")})
    with pytest.raises(Exception, match="FAIL expectation violated"):
        jobs.refresh_fct_orders(spark, table, changes.union(bad), feed, catalog, f"{scratch}/s2")


def test_later_batches_may_add_columns(spark, scratch):
    target, at = f"{scratch}/t", datetime(2025, 1, 1)
    merge_changes(spark, spark.createDataFrame([("a", 1, at), ("b", 1, at)], "k string, v int, t timestamp"), target, ["k"], "t", 1, 4, f"{scratch}/s1")
    later = spark.createDataFrame([("a", 2, datetime(2025, 1, 2), "new")], "k string, v int, t timestamp, extra string")
    merge_changes(spark, later, target, ["k"], "t", 1, 4, f"{scratch}/s2")
    assert sorted((r.k, r.v, r.extra) for r in read_scd_table(spark, target).collect()) == [("a", 2, "new"), ("b", 1, None)]


def test_nightly_run_continues_after_a_stop(spark, data_dir, scratch, monkeypatch):
    src = f"{data_dir}/sf0.001"
    args = [read_source(spark, src, n) for n in ("order_landing", "customer_landing", "product_catalog")]
    layout = LakehouseLayout(f"{scratch}/lake")
    with monkeypatch.context() as m:
        m.setattr(publish, "publish_silver_orders", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            run_pipeline(spark, *args, layout, "run-1")
    again = run_pipeline(spark, *args, layout, "run-2")
    assert again["rebuilt"] and spark.read.parquet(again["gold"]["fct_orders"]).count() > 0
    assert not run_pipeline(spark, *args, layout, "run-3")["rebuilt"]
