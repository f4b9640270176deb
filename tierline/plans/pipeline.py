"""The nightly medallion run: landed files -> bronze -> silver -> gold, in plain calls.

Bronze loads only files not loaded before (progress is saved per table), so a restart
resumes where it stopped and a rerun with no new files writes nothing. A run notes that it
has begun before it loads anything and that it is complete after gold; while the last run is
not complete, the next one builds silver and gold even without new files. Silver is rebuilt
from bronze with the rules of both tables counted first: a FAIL violation stops the run before
any silver table is written, and each flow's rule counts go to the event log. Gold replaces
the dimensions and writes the fact from silver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.times import parse_utc_timestamp
from tierline.plans import jobs, layers, publish
from tierline.plans.specs import LINEAGE_COLUMNS, ORDER_COLUMNS
from tierline.sources.storage import set_table_properties, table_properties
from tierline.streaming.incremental import read_bronze


@dataclass(frozen=True)
class LakehouseLayout:
    """Where one lakehouse keeps its tables, progress and logs."""

    root: str

    @property
    def raw_orders(self) -> str:
        return f"{self.root}/bronze/raw_orders"

    @property
    def raw_orders_quarantine(self) -> str:
        return f"{self.root}/bronze/raw_orders_quarantine"

    @property
    def raw_customers(self) -> str:
        return f"{self.root}/bronze/raw_customers"

    @property
    def clean_orders(self) -> str:
        return f"{self.root}/silver/clean_orders"

    @property
    def clean_customers(self) -> str:
        return f"{self.root}/silver/clean_customers"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def event_log(self) -> str:
        return f"{self.root}/system/event_log"


def typed_raw_orders(raw: DataFrame) -> DataFrame:
    """Bronze order text as silver types: amount from a number or numeric text to
    ``decimal(12,2)`` (else NULL), ``updated_at`` in the accepted timestamp formats (else
    NULL), other payload columns as text."""
    cols = []
    for c in ORDER_COLUMNS:
        if c not in raw.columns:
            cols.append(F.lit(None).cast("string").alias(c))
        elif c == "amount":
            cols.append(F.col(c).try_cast("decimal(12,2)").alias(c))
        elif c == "updated_at":
            cols.append(parse_utc_timestamp(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols, "_file_path", "_ingestion_ts")


def run_pipeline(spark: SparkSession, order_lines: DataFrame, customer_lines: DataFrame,
                 product_catalog: DataFrame, layout: LakehouseLayout, run_id: str) -> dict:
    """One nightly run. Returns what it did: loaded batches and gold table paths."""
    state = f"{layout.root}/system/run_state"
    unfinished = table_properties(spark, state).get("complete") == "false"
    set_table_properties(spark, state, {"complete": "false"})
    orders = jobs.ingest_orders(order_lines, layout.raw_orders, layout.raw_orders_quarantine)
    customers = jobs.ingest_customers(customer_lines, layout.raw_customers)
    gold_paths = {name: f"{layout.gold}/{name}" for name in ("dim_customers", "dim_products", "fct_orders")}
    if orders.batch is None and customers.batch is None and not unfinished:
        set_table_properties(spark, state, {"complete": "true"})
        return {"orders_batch": None, "customers_batch": None, "gold": gold_paths, "rebuilt": False}
    raw_orders = typed_raw_orders(read_bronze(spark, layout.raw_orders, (*ORDER_COLUMNS, *LINEAGE_COLUMNS)))
    raw_customers = read_bronze(spark, layout.raw_customers)
    layers.require_rules(raw_orders, raw_customers)
    publish.publish_silver_orders(spark, raw_orders, layout.clean_orders, layout.event_log, run_id)
    publish.publish_silver_customers(spark, raw_customers, layout.clean_customers, layout.event_log, run_id)
    paths = publish.publish_gold(spark, spark.read.parquet(layout.clean_orders),
                                 spark.read.parquet(layout.clean_customers), product_catalog, layout.gold)
    set_table_properties(spark, state, {"complete": "true"})
    return {"orders_batch": orders.batch, "customers_batch": customers.batch, "gold": paths, "rebuilt": True}
