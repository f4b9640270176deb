"""Differences between tables, and the repair of a fact that refreshes have left behind."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierline.operators.differences import find_differences
from tierline.plans import jobs
from tierline.sources.storage import path_exists, upsert_bucketed, write_bucketed
from tierline.sources.tables import read_source


@pytest.mark.parametrize("group_rows", [1, 3, 1000])
def test_find_differences(spark, group_rows):
    # "swap" has its values in each other's place, "null" and "same" are equal, "gone" is only stored.
    stored = [("same", 1, "x", 1), ("null", None, None, 1), ("swap", 5, None, 1), ("other", 2, "y", 1), ("gone", 3, "z", 1)]
    expected = [("same", 1, "x", 2), ("null", None, None, 2), ("swap", None, "5", 2), ("other", 2, "Y", 2), ("new", 4, "w", 2)]
    frame = lambda rows: spark.createDataFrame(rows, "k string, a int, b string, run int")
    found = find_differences(frame(stored), frame(expected), ["k"], ignore=["run"], group_rows=group_rows).collect()
    assert {r.k: r._stored and (r._stored.a, r._stored.b) for r in found} == {"swap": (5, None), "other": (2, "y"), "new": None}
    assert find_differences(frame(expected), frame(expected), ["k"], group_rows=group_rows).count() == 0
    assert find_differences(frame([]), frame([]), ["k"]).count() == 0


def test_repair_makes_the_stored_fact_whole(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    sources = [read_source(spark, folder, n) for n in ("order_changes", "customer_feed", "product_catalog")]
    rows = lambda df: {r.order_id: {k: v for k, v in r.asDict().items() if k not in ("_dw_processed_ts", "_bucket")} for r in df.collect()}
    table = jobs._refreshed_fact(spark, folder, scratch)
    before, full = rows(spark.read.parquet(table)), rows(jobs.gold_fct_orders(spark, folder))

    def issue(order):
        old, new = before.get(order), full[order]
        if old is None:
            return "missing"
        wrong = {k for k in new if old[k] != new[k]}
        return "outdated_order" if wrong - {"customer_email", "baseline_price"} else "outdated_reference" if wrong else None

    expected = {k: issue(k) for k in full if issue(k)}
    found = jobs.repair_fct_orders(spark, table, *sources, f"{scratch}/first")
    assert {r.order_id: r.issue for r in found.collect()} == expected and {"outdated_order", "outdated_reference"} <= set(expected.values())
    assert {r.order_id: r.stored_order_date for r in found.collect()} == {k: before.get(k, {}).get("order_date") for k in expected}
    assert rows(spark.read.parquet(table)) == full
    assert path_exists(spark, f"{scratch}/first/faulty") and not path_exists(spark, f"{scratch}/first/upsert/updates")
    assert jobs.repair_fct_orders(spark, table, *sources, f"{scratch}/second").count() == 0


def test_repair_leaves_sound_buckets_alone(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    sources = [read_source(spark, folder, n) for n in ("order_changes", "customer_feed", "product_catalog")]
    table = f"{scratch}/fct_orders"
    jobs.refresh_fct_orders(spark, table, *sources, f"{scratch}/build")
    files = lambda: {(r.f, r.t) for r in spark.read.parquet(table).select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_modification_time").alias("t")).distinct().collect()}
    lost = spark.read.parquet(table).select("order_id", "_bucket").first()
    own = spark.read.parquet(table).filter((F.col("_bucket") == lost._bucket) & (F.col("order_id") != lost.order_id))
    kept = spark.createDataFrame(own.collect(), own.schema)  # a made-up loss of one order
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(table)
    before = files()
    repaired = jobs.repair_fct_orders(spark, table, *sources, f"{scratch}/repair")
    assert [(r.order_id, r.issue) for r in repaired.collect()] == [(lost.order_id, "missing")]
    assert {f.rsplit("/", 2)[1] for f, _ in before ^ files()} == {f"_bucket={lost._bucket}"}


@pytest.mark.parametrize("stored", [False, True])
def test_upsert_of_stored_and_computed_updates(spark, scratch, stored):
    # Made-up rows: a null key never matches, and an id that comes twice in the updates stays twice.
    frame = lambda rows: spark.createDataFrame(rows, "k string, v int")
    table = write_bucketed(frame([("a", 1), ("b", 2), ("c", None), (None, 4)]), f"{scratch}/table", ["k"], 4)
    frame([("b", 5), ("d", None), ("d", 6), (None, 7)]).write.parquet(f"{scratch}/updates")
    updates = spark.read.parquet(f"{scratch}/updates")
    assert upsert_bucketed(spark, table, updates, f"{scratch}/s1", stored) > 0
    found = Counter((r.k, r.v) for r in spark.read.parquet(table).collect())
    assert found == Counter([("a", 1), ("b", 5), ("c", None), ("d", None), ("d", 6), (None, 4), (None, 7)])
    assert upsert_bucketed(spark, table, updates.limit(0), f"{scratch}/s2", stored) == 0
