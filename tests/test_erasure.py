"""Erased customers leave no trace in the stored tables, and nobody else's rows change."""

from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from tierline.plans.erasure import erase_customers, store_customer_tables
from tierline.sources.storage import list_files
from tierline.sources.tables import read_source


def _rows(spark, path):
    return sorted(map(str, spark.read.parquet(path).drop("_dw_processed_ts").collect()))


@pytest.mark.parametrize("buckets", [3, 60])
def test_erasure(spark, data_dir, scratch, buckets):
    """With 60 buckets some lose all of their rows. Some emails lose their @ for the test."""
    orders, feed, catalog = (read_source(spark, f"{data_dir}/sf0.001", n) for n in ("order_changes", "customer_feed", "product_catalog"))
    gone = F.col("customer_id").endswith("7")
    feed = feed.withColumn("email", F.when(F.col("first_name") < "H", F.translate("email", "@", "")).otherwise(F.col("email")))
    tables = store_customer_tables(orders, feed, catalog, f"{scratch}/all", buckets)
    expected = store_customer_tables(orders, feed.filter(~gone), catalog, f"{scratch}/without", buckets)
    before = {name: spark.read.parquet(path).filter(gone).groupBy("customer_id").agg(F.count("*"), F.count("customer_email" if name == "fact" else "*")).collect() for name, path in asdict(tables).items()}
    counts = {name: {r[0]: r[2] for r in rows} for name, rows in before.items()}
    requests = feed.filter(gone).select("customer_id").union(spark.createDataFrame([("nobody",), (None,)], "customer_id string"))
    receipts = erase_customers(spark, tables, requests, f"{scratch}/first").collect()
    assert {r.customer_id for r in receipts} == {*counts["feed"], "nobody"}
    assert [tuple(r[1:]) for r in receipts] == [tuple(counts[t].get(r.customer_id, 0) for t in ("feed", "quarantine", "clean", "fact")) for r in receipts]
    assert sum(r.orders_cleared for r in receipts) > 0 and sum(r.quarantine_rows for r in receipts) > 0
    for name, path in asdict(tables).items():
        assert _rows(spark, path) == _rows(spark, asdict(expected)[name]), name
        # Files are read one by one: a file that the table no longer uses would show here.
        left = spark.read.parquet(*[file for file, _ in list_files(spark, path)])
        assert left.filter(gone & (F.col("customer_email").isNotNull() if name == "fact" else F.lit(True))).count() == 0
    again = erase_customers(spark, tables, requests, f"{scratch}/second").collect()
    assert {tuple(r) for r in again} == {(r.customer_id, 0, 0, 0, 0) for r in receipts}


def test_untouched_buckets_keep_their_files(spark, data_dir, scratch):
    orders, feed, catalog = (read_source(spark, f"{data_dir}/sf0.001", n) for n in ("order_changes", "customer_feed", "product_catalog"))
    tables = store_customer_tables(orders, feed, catalog, scratch, 16)
    before = {path: set(list_files(spark, path)) for path in asdict(tables).values()}
    erase_customers(spark, tables, feed.select("customer_id").filter("customer_id IS NOT NULL").limit(1), f"{scratch}/staging")
    for path in (tables.feed, tables.clean, tables.dimension):
        folders = lambda files: {file.rsplit("/", 2)[1] for file, _ in files}
        assert len(folders(before[path] - set(list_files(spark, path)))) <= 1
