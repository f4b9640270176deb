"""Publishing the orders fact although some landed files break a FAIL rule.

A FAIL rule normally ends the run, so that one bad file keeps all others from being
published. Here a file with a violation is held back whole and reported, its rows are kept
apart, and the fact is built from the other files. As every table is built from full-row
changes, whatever their order, a later run that is given the mended rows too ends in the
same fact as if they had been sound from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import cdc, marts
from tierline.operators.quality import keep_valid, passes
from tierline.plans.layers import typed_order_changes
from tierline.plans.specs import CLEAN_CUSTOMERS, CLEAN_ORDERS, GOLD_CLUSTERING, SilverSpec
from tierline.session import new_run_folder
from tierline.sources.storage import write_table
from tierline.sources.tables import read_source

FILE = "_file_path"


@dataclass(frozen=True)
class SoundFilesRun:
    """Where a run has written its tables.

    ``held_files`` has ``flow, file_path, violations``, a row for each held file. ``held_orders``
    and ``held_customers`` have the rows of those files, with the columns of their feeds.
    """

    fct_orders: str
    held_files: str
    held_orders: str
    held_customers: str


def files_breaking_rules(feed: DataFrame, spec: SilverSpec) -> DataFrame:
    """``flow, file_path, violations`` for each file with rows that violate a FAIL rule.

    Only violating rows are read where the rules can be checked by the scan, and only they are grouped.
    """
    bad = feed.filter(~passes(spec.rules, "FAIL")).groupBy(F.col(FILE).alias("file_path"))
    return bad.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(spec.name).alias("flow"), "file_path", "violations")


def publish_sound_files(order_changes: DataFrame, customer_feed: DataFrame, product_catalog: DataFrame, root: str, now=None) -> SoundFilesRun:
    """Build the fact from the files that break no FAIL rule, and keep the rows of the others. ``root`` is a new folder.

    Rows without a file path count as one file.
    """
    spark = order_changes.sparkSession
    run = SoundFilesRun(f"{root}/gold/fct_orders", f"{root}/held/files", f"{root}/held/orders", f"{root}/held/customers")
    orders = typed_order_changes(order_changes)
    report = files_breaking_rules(orders, CLEAN_ORDERS).union(files_breaking_rules(customer_feed, CLEAN_CUSTOMERS))
    # Stored first: its size is then known to the joins with the feeds.
    held = spark.read.parquet(write_table(report, run.held_files))

    def split(feed: DataFrame, spec: SilverSpec, how: str) -> DataFrame:
        files = held.filter(F.col("flow") == spec.name).select("file_path")
        return feed.join(files, feed[FILE].eqNullSafe(files["file_path"]), how)

    write_table(split(order_changes, CLEAN_ORDERS, "left_semi"), run.held_orders)
    write_table(split(customer_feed, CLEAN_CUSTOMERS, "left_semi"), run.held_customers)

    def latest(feed: DataFrame, spec: SilverSpec) -> DataFrame:
        sound = split(feed, spec, "left_anti")
        return cdc.scd1(keep_valid(sound, spec.rules), list(spec.keys), spec.sequence_by, spec.except_columns)

    customers = marts.dim_customers(latest(customer_feed, CLEAN_CUSTOMERS))
    fact = marts.fct_orders(latest(orders, CLEAN_ORDERS), customers, marts.dim_products(product_catalog), now)
    write_table(fact, run.fct_orders, cluster_by=GOLD_CLUSTERING["fct_orders"], properties={"layer": "gold"})
    return run


def fct_orders_from_sound_files(spark: SparkSession, folder: str) -> DataFrame:
    """The orders fact of all files that break no FAIL rule."""
    feeds = [read_source(spark, folder, name) for name in ("order_changes", "customer_feed", "product_catalog")]
    run = publish_sound_files(*feeds, new_run_folder(spark, "fct_orders_from_sound_files"))
    return spark.read.parquet(run.fct_orders)
