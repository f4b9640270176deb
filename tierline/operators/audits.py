"""Operational audit reports over platform logs: spend, rule results, slow queries, sharing.

Each report takes the log as a DataFrame and its parameters as arguments. Filters use
literals computed on the driver (``as_of`` minus the lookback), so they reach the scan.
Top-k reports sort with total tie-break keys and plan as ``TakeOrderedAndProject``: each
partition keeps its own k best rows and only those are merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.ratios import safe_percent
from tierline.functions.text import statement_shape
from tierline.functions.times import utc_date, utc_literal

SHARE_ACTIONS = ("getShare", "getTableInShare", "accessShare")

# Shape of the JSON ``details`` of a pipeline event, as far as the reports read it.
EXPECTATION_TYPE = "array<struct<name:string,dataset:string,passed_records:bigint,failed_records:bigint>>"


def _as_date(value: date | datetime | str) -> date:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value.date() if isinstance(value, datetime) else value


def _as_datetime(value: date | datetime | str) -> datetime:
    if isinstance(value, str):
        return datetime.fromisoformat(value.replace("Z", "+00:00")).replace(tzinfo=None)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime(value.year, value.month, value.day)


# Spend --------------------------------------------------------------------------------


def _cost(usage: DataFrame):
    return F.col("usage_quantity") * F.col("pricing.default_list_price")


def spend_report(usage: DataFrame, product: str, as_of, days: int = 30, k: int = 50) -> DataFrame:
    """The ``k`` costliest (day, SKU, cluster) groups of one billing product in the last
    ``days`` days (lower bound inclusive, no upper bound)."""
    since = _as_date(as_of) - timedelta(days=days)
    grouped = (
        usage.filter((F.col("billing_origin_product") == product) & (F.col("usage_date") >= F.lit(since)))
        .groupBy("usage_date", "sku_name", F.col("usage_metadata.cluster_id").alias("cluster_id"))
        .agg(
            F.sum("usage_quantity").alias("total_dbus"),
            F.sum(_cost(usage)).alias("total_cost_usd"),
        )
    )
    return grouped.orderBy(
        F.col("total_cost_usd").desc_nulls_last(),
        F.col("usage_date").asc_nulls_first(),
        F.col("sku_name").asc_nulls_first(),
        F.col("cluster_id").asc_nulls_first(),
    ).limit(k)


def spend_spikes(usage: DataFrame, product: str, as_of, days: int = 30) -> DataFrame:
    """Each day's cost per SKU and cluster in the last ``days`` days, beside that of the ``days`` days before it.

    ``spike_ratio`` compares the day with the average of the days before, those without
    records included; NULL where these cost nothing. Records without a price are left out.
    """
    since = _as_date(as_of) - timedelta(days=days)
    group = ["sku_name", "cluster_id"]
    # Sums of whole days first, so a window holds no more than one row for each day.
    daily = (
        usage.filter((F.col("billing_origin_product") == product) & (F.col("usage_date") >= F.lit(since - timedelta(days=days))))
        .filter(F.col("pricing.default_list_price").isNotNull())
        .groupBy("usage_date", "sku_name", F.col("usage_metadata.cluster_id").alias("cluster_id"))
        .agg(F.sum(_cost(usage)).cast("decimal(38,4)").alias("total_cost_usd"))
    )
    before = Window.partitionBy(*group).orderBy(F.unix_date("usage_date")).rangeBetween(-days, -1)
    prior = F.coalesce(F.sum("total_cost_usd").over(before), F.lit(0)).cast("decimal(38,4)")
    ratio = F.when(F.col("prior_cost_usd") > 0, F.col("total_cost_usd").cast("double") / (F.col("prior_cost_usd").cast("double") / days))
    return (
        daily.withColumn("prior_cost_usd", prior).filter(F.col("usage_date") >= F.lit(since))
        .select("usage_date", *group, "total_cost_usd", "prior_cost_usd", ratio.alias("spike_ratio"))
    )


def spend_daily_totals(usage: DataFrame) -> DataFrame:
    """Units, list cost and record count per day, billing product and SKU, all history."""
    return usage.groupBy("usage_date", "billing_origin_product", "sku_name").agg(
        F.sum("usage_quantity").alias("total_units"),
        F.sum(_cost(usage)).alias("total_cost"),
        F.count(F.lit(1)).alias("records"),
    )


# Pipeline events ----------------------------------------------------------------------


def parsed_events(events: DataFrame, event_type: str = "flow_progress") -> DataFrame:
    """Events of one type with ``details`` parsed once into a VARIANT column ``_doc``.

    Unparseable (e.g. truncated) or NULL details give a NULL document.
    """
    return events.filter(F.col("event_type") == event_type).withColumn(
        "_doc", F.try_parse_json(F.col("details"))
    )


def _doc_get(path: str, type_: str):
    return F.try_variant_get(F.col("_doc"), path, type_)


def rule_results(events: DataFrame) -> DataFrame:
    """One row per progress event and rule result in its expectations array.

    Columns: ``timestamp, flow_name, rule_name, passed_records, failed_records``. An empty
    or missing array gives no rows.
    """
    parsed = parsed_events(events).select(
        "timestamp",
        _doc_get("$.flow_definition.flow_name", "string").alias("flow_name"),
        _doc_get("$.flow_progress.metrics.expectations", EXPECTATION_TYPE).alias("_rules"),
    )
    return parsed.select(
        "timestamp", "flow_name", F.explode("_rules").alias("_r")
    ).select(
        "timestamp",
        "flow_name",
        F.col("_r.name").alias("rule_name"),
        F.col("_r.passed_records").alias("passed_records"),
        F.col("_r.failed_records").alias("failed_records"),
    )


def expectation_report(events: DataFrame) -> DataFrame:
    """Every rule result of the progress events with its failure percentage, newest first."""
    return rule_results(events).withColumn(
        "expectation_failure_percentage", safe_percent("failed_records", "passed_records")
    ).orderBy(F.col("timestamp").desc())


def expectation_daily_trend(events: DataFrame) -> DataFrame:
    """Per UTC day, flow and rule: summed passed and failed records and the failure %."""
    daily = (
        rule_results(events)
        .groupBy(utc_date("timestamp").alias("event_date"), "flow_name", "rule_name")
        .agg(
            F.sum("passed_records").alias("passed_records"),
            F.sum("failed_records").alias("failed_records"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    return daily.withColumn("failure_percentage", safe_percent("failed_records", "passed_records"))


def flow_failure_summary(events: DataFrame) -> DataFrame:
    """Progress events per UTC day, flow and status, with their summed output rows."""
    return (
        parsed_events(events)
        .select(
            utc_date("timestamp").alias("event_date"),
            _doc_get("$.flow_definition.flow_name", "string").alias("flow_name"),
            _doc_get("$.flow_progress.status", "string").alias("status"),
            _doc_get("$.flow_progress.metrics.num_output_rows", "bigint").alias("_rows"),
        )
        .groupBy("event_date", "flow_name", "status")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("_rows").alias("output_rows"))
    )


# Query history ------------------------------------------------------------------------


def slow_queries(history: DataFrame, as_of, days: int = 7, min_ms: int = 5000) -> DataFrame:
    """Queries started in the last ``days`` days that ran longer than ``min_ms``."""
    since = _as_datetime(as_of) - timedelta(days=days)
    return history.filter(
        (F.col("start_time") >= utc_literal(since)) & (F.col("total_duration_ms") > F.lit(min_ms))
    )


def slow_query_report(history: DataFrame, as_of, days: int = 7, min_ms: int = 5000, k: int = 100) -> DataFrame:
    """The ``k`` slowest recent queries with compute and cache figures."""
    selected = slow_queries(history, as_of, days, min_ms).select(
        "query_id",
        "user_name",
        "statement_text",
        "total_duration_ms",
        "compilation_duration_ms",
        "execution_duration_ms",
        F.col("metrics.cpuTimeMs").alias("cpu_time_ms"),
        F.col("metrics.readBytesFromCache").alias("read_bytes_from_cache"),
        F.col("metrics.readBytesFromCloud").alias("read_bytes_from_cloud"),
    ).withColumn("cache_hit_ratio", safe_percent("read_bytes_from_cache", "read_bytes_from_cloud"))
    return selected.orderBy(F.col("total_duration_ms").desc(), F.col("query_id").asc()).limit(k)


def slow_query_users(history: DataFrame, as_of, days: int = 7, min_ms: int = 5000) -> DataFrame:
    """Per user: count, total and longest duration and cache figures of slow queries."""
    per_user = slow_queries(history, as_of, days, min_ms).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("slow_queries"),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        F.max("total_duration_ms").alias("max_duration_ms"),
        F.coalesce(F.sum("metrics.readBytesFromCache"), F.lit(0)).cast("bigint").alias("cache_bytes"),
        F.coalesce(F.sum("metrics.readBytesFromCloud"), F.lit(0)).cast("bigint").alias("cloud_bytes"),
    )
    return per_user.withColumn("cache_hit_ratio", safe_percent("cache_bytes", "cloud_bytes"))


def statement_shapes(history: DataFrame) -> DataFrame:
    """Queries, users and time per statement shape, whatever literals the statements carry."""
    return history.groupBy(statement_shape("statement_text").alias("statement_shape")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.countDistinct("user_name").alias("users"),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        F.max("total_duration_ms").alias("max_duration_ms"),
        F.max("start_time").alias("last_start_time"),
    )


# Data sharing -------------------------------------------------------------------------


def share_events(audit: DataFrame, service: str, actions: Sequence[str] = SHARE_ACTIONS) -> DataFrame:
    """Access events of one service and the share actions (exact, case-sensitive)."""
    return audit.filter((F.col("service_name") == service) & F.col("action_name").isin(list(actions)))


def _param(key: str):
    return F.try_element_at(F.col("request_params"), F.lit(key))


def share_access_report(audit: DataFrame, service: str, actions: Sequence[str] = SHARE_ACTIONS) -> DataFrame:
    """Share access events with recipient, share, table and status, newest first."""
    return share_events(audit, service, actions).select(
        "event_time",
        "action_name",
        _param("recipient").alias("sharing_recipient"),
        _param("share").alias("share_name"),
        _param("table").alias("shared_table"),
        F.col("response.status").alias("request_status"),
    ).orderBy(F.col("event_time").desc())


def _not_ok():
    status = F.col("response.status")
    return status.isNull() | (status != "OK")


def share_access_by_recipient(audit: DataFrame, service: str, actions: Sequence[str] = SHARE_ACTIONS) -> DataFrame:
    """Requests, failed requests and first/last access per recipient, share and table."""
    return (
        share_events(audit, service, actions)
        .groupBy(
            _param("recipient").alias("sharing_recipient"),
            _param("share").alias("share_name"),
            _param("table").alias("shared_table"),
        )
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(_not_ok()).alias("failed_requests"),
            F.min("event_time").alias("first_access"),
            F.max("event_time").alias("last_access"),
        )
    )


def failed_share_requests(audit: DataFrame, service: str, actions: Sequence[str] = SHARE_ACTIONS) -> DataFrame:
    """Share requests whose status is not OK (NULL included), for compliance follow-up."""
    return share_events(audit, service, actions).filter(_not_ok()).select(
        "event_id",
        "event_time",
        "action_name",
        F.col("user_identity.email").alias("user_email"),
        _param("recipient").alias("sharing_recipient"),
        _param("share").alias("share_name"),
        F.col("response.status").alias("request_status"),
        F.col("response.status_code").alias("status_code"),
        F.col("response.error_message").alias("error_message"),
    )
