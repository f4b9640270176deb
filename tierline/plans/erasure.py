"""Erasing customers from every stored table that holds their personal data.

Their rows leave the bronze feed, the quarantine, the clean customers and the dimension. Their
orders stay in the fact, without the email. The tables are stored in hash buckets, and only
buckets that hold something to erase are rewritten, so no old file keeps an erased row.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import marts
from tierline.operators.quality import violations
from tierline.plans import layers
from tierline.plans.specs import CUSTOMER_RULES
from tierline.session import new_run_folder
from tierline.sources.storage import bucket_of, rewrite_buckets, write_bucketed, write_table
from tierline.sources.tables import read_source

KEY = "customer_id"
BUCKETS = 64


@dataclass(frozen=True)
class CustomerTables:
    """Folders of the tables with personal data, each written by ``write_bucketed``."""

    feed: str
    quarantine: str
    clean: str
    dimension: str
    fact: str


def erase_customers(spark: SparkSession, tables: CustomerTables, requests: DataFrame, staging: str) -> DataFrame:
    """Erase the customers in ``requests.customer_id`` and return what was removed for each.

    ``feed_rows``, ``quarantine_rows`` and ``clean_rows`` count removed rows, ``orders_cleared`` the
    orders that had an email. Ids are compared as exact text; NULLs and repeats in ``requests`` don't
    matter, and neither do ids without rows. The receipts are stored in ``staging``, a new folder,
    before anything is removed. The same requests can be run again after a stop, to finish the work.
    """
    wanted = spark.read.parquet(write_table(requests.select(KEY).filter(F.col(KEY).isNotNull()).distinct(), f"{staging}/requests"))
    names = ("feed_rows", "quarantine_rows", "clean_rows", "orders_cleared")
    counted = dict(zip((tables.feed, tables.quarantine, tables.clean, tables.fact), names, strict=True))

    def affected(path: str) -> DataFrame:
        rows = spark.read.parquet(path)
        if path == tables.fact:
            rows = rows.filter(F.col("customer_email").isNotNull())
        return rows.join(wanted, KEY, "left_semi")

    def receipt(rows: DataFrame, name: str | None = None) -> DataFrame:
        return rows.select(KEY, *[F.lit(int(n == name)).cast("long").alias(n) for n in names])

    receipts = receipt(wanted)
    for path, name in counted.items():
        receipts = receipts.union(receipt(affected(path), name))
    stored = write_table(receipts.groupBy(KEY).agg(*[F.sum(n).alias(n) for n in names]), f"{staging}/receipts")

    def without(rows: DataFrame) -> DataFrame:
        return rows.join(wanted, KEY, "left_anti")

    def cleared(rows: DataFrame) -> DataFrame:
        ids = wanted.select(F.col(KEY).alias("_erased"))
        email = F.when(F.col("_erased").isNull(), F.col("customer_email"))
        return rows.join(ids, F.col(KEY) == F.col("_erased"), "left").withColumn("customer_email", email).drop("_erased")

    for number, path in enumerate(astuple(tables)):
        rewrite_buckets(spark, path, affected(path), cleared if path == tables.fact else without, f"{staging}/buckets-{number}")
    return spark.read.parquet(stored)


def store_customer_tables(order_changes: DataFrame, customer_feed: DataFrame, product_catalog: DataFrame, root: str, buckets: int = BUCKETS) -> CustomerTables:
    """Build and store the tables that ``erase_customers`` works on. ``root`` is a new folder."""
    tables = CustomerTables(f"{root}/bronze/raw_customers", f"{root}/quarantine/customers", f"{root}/silver/clean_customers", f"{root}/gold/dim_customers", f"{root}/gold/fct_orders")
    layers.require_rules(order_changes, customer_feed)
    spark = order_changes.sparkSession
    broken = violations(customer_feed, CUSTOMER_RULES, [KEY, "email", "updated_at", "_file_path"])

    def store(rows: DataFrame, path: str, key: str = KEY) -> None:
        # A bucket's rows meet first, so that each bucket is one file and not one for every task.
        write_bucketed(rows.repartition(buckets, bucket_of([key], buckets)), path, [key], buckets, {"pii": "true"})

    store(customer_feed, tables.feed)
    store(broken, tables.quarantine)
    store(layers.clean_customers(customer_feed), tables.clean)
    clean = spark.read.parquet(tables.clean)
    store(marts.dim_customers(clean), tables.dimension)
    fact = marts.fct_orders(layers.latest_orders(order_changes), marts.dim_customers(clean), marts.dim_products(product_catalog))
    store(fact, tables.fact, "order_id")
    return tables


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts for the customers who ask to be forgotten: here those whose id ends in 7."""
    root = new_run_folder(spark, "customer_erasure")
    feed = read_source(spark, folder, "customer_feed")
    tables = store_customer_tables(read_source(spark, folder, "order_changes"), feed, read_source(spark, folder, "product_catalog"), root)
    return erase_customers(spark, tables, feed.filter(F.col(KEY).endswith("7")), f"{root}/erasure")
