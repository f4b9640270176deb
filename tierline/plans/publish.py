"""Publishing silver and gold tables, with rule metrics written to an event log.

A publish counts every rule first (one aggregation), raises before writing anything when
a FAIL rule is violated, and only then writes the table. Each flow run appends one
``flow_progress`` event whose ``details`` carries the rule counts; the event id is derived
from the flow and run id, and the event is written into its own ``(flow, run)`` partition
with dynamic overwrite, so a retried run replaces its event instead of adding a second one.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import cdc, marts
from tierline.operators.quality import apply_expectations
from tierline.plans.specs import CLEAN_CUSTOMERS, CLEAN_ORDERS, GOLD_CLUSTERING, SilverSpec
from tierline.sources.storage import write_table

EVENT_SCHEMA = "id string, timestamp timestamp, message string, level string, event_type string, details string, _flow string, _run string"


def progress_event_details(flow: str, dataset: str, metrics_rows: Sequence, output_rows: int | None) -> str:
    """``details`` JSON of a flow_progress event carrying the flow's rule counts."""
    expectations = [
        {
            "name": r["name"],
            "dataset": dataset,
            "passed_records": int(r["passed_records"]),
            "failed_records": int(r["failed_records"]),
        }
        for r in metrics_rows
    ]
    metrics = {"expectations": expectations}
    if output_rows is not None:
        metrics["num_output_rows"] = int(output_rows)
    return json.dumps(
        {
            "flow_definition": {"flow_name": flow},
            "flow_progress": {"status": "COMPLETED", "metrics": metrics},
        }
    )


def append_progress_event(
    spark: SparkSession,
    event_log: str,
    flow: str,
    run_id: str,
    metrics_rows: Sequence,
    dataset: str | None = None,
    output_rows: int | None = None,
) -> None:
    """Append (idempotently per flow and run) one flow_progress event to ``event_log``."""
    event_id = hashlib.sha256(f"{flow}/{run_id}".encode()).hexdigest()[:32]
    details = progress_event_details(flow, dataset or flow, metrics_rows, output_rows)
    row = (event_id, datetime.now(timezone.utc), f"Flow '{flow}' has completed.", "INFO",
           "flow_progress", details, flow, run_id)
    (spark.createDataFrame([row], EVENT_SCHEMA).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_flow", "_run").parquet(event_log))


def read_event_log(spark: SparkSession, event_log: str) -> DataFrame:
    """The event log, one row per event id."""
    return spark.read.parquet(event_log).drop("_flow", "_run").dropDuplicates(["id"])


def publish_silver(
    spark: SparkSession,
    source: DataFrame,
    spec: SilverSpec,
    target: str,
    event_log: str | None,
    run_id: str,
    except_columns: Sequence[str] | None = None,
) -> str:
    """Check ``source`` against ``spec.rules``, capture changes and write the silver table."""
    kept, metrics_rows = apply_expectations(source, spec.rules, spec.name)
    excluded = spec.except_columns if except_columns is None else tuple(except_columns)
    if spec.scd_type == 2:
        table = cdc.scd2(kept, list(spec.keys), spec.sequence_by, excluded)
    else:
        table = cdc.scd1(kept, list(spec.keys), spec.sequence_by, excluded)
    write_table(table, target, "overwrite", cluster_by=spec.cluster_by, properties=spec.properties,
                comment=f"silver {spec.name}: rule-checked, SCD type {spec.scd_type}")
    if event_log:
        append_progress_event(spark, event_log, spec.name, run_id, metrics_rows)
    return target


def publish_silver_orders(spark, order_changes: DataFrame, target: str, event_log: str | None, run_id: str) -> str:
    typed = order_changes.withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    return publish_silver(spark, typed, CLEAN_ORDERS, target, event_log, run_id)


def publish_silver_customers(spark, customer_feed: DataFrame, target: str, event_log: str | None, run_id: str) -> str:
    return publish_silver(spark, customer_feed, CLEAN_CUSTOMERS, target, event_log, run_id)


def publish_gold(spark: SparkSession, clean_orders: DataFrame, clean_customers: DataFrame,
                 product_catalog: DataFrame, gold_root: str, now=None) -> dict[str, str]:
    """Replace the two dimensions and write the fact, each clustered on its keys."""
    paths = {name: f"{gold_root}/{name}" for name in ("dim_customers", "dim_products", "fct_orders")}
    write_table(marts.dim_customers(clean_customers), paths["dim_customers"], "overwrite",
                cluster_by=GOLD_CLUSTERING["dim_customers"], properties={"layer": "gold"})
    write_table(marts.dim_products(product_catalog), paths["dim_products"], "overwrite",
                cluster_by=GOLD_CLUSTERING["dim_products"], properties={"layer": "gold"})
    dim_c = spark.read.parquet(paths["dim_customers"])
    dim_p = spark.read.parquet(paths["dim_products"])
    fact = marts.fct_orders(cdc.current_rows(clean_orders), dim_c, dim_p, now)
    write_table(fact, paths["fct_orders"], "overwrite", cluster_by=GOLD_CLUSTERING["fct_orders"],
                properties={"layer": "gold"})
    return paths
