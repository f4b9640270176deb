"""Named jobs: each takes a SparkSession and a lakehouse folder of tables and returns a
DataFrame. Jobs that publish tables write them under a fresh run folder of the shared
checkpoint root and return the table read back, which also cuts the plan's lineage.

Parameters that a deployment would pass (report dates, salt, reader groups, cut-offs) are
module constants here so every job is reproducible over the same tables.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.masks import is_member, mask_email, mask_phone, register_mask_functions
from tierline.operators import asof, audits, cdc, corrections, history, marts, reports, upkeep
from tierline.operators.quality import (
    ExpectationFailed,
    apply_expectations,
    expectation_metrics,
    metrics_by,
    passes,
    run_model_tests,
    violations,
)
from tierline.plans import layers, publish
from tierline.plans.specs import (
    CUSTOMER_RULES,
    DEFAULT_MASK_SALT,
    GOLD_CLUSTERING,
    GOLD_MODEL_TESTS,
    ORDER_REFERENCE_RULES,
    ORDER_RULES,
)
from tierline.session import new_run_folder
from tierline.sources.storage import write_table
from tierline.sources.tables import read_source

# Report parameters.
AS_OF = datetime(2025, 4, 1)
SPEND_PRODUCT = "CORE_PLATFORM"
SHARE_SERVICE = "catalog"
HISTORY_AT = datetime(2025, 2, 15)
REFRESH_CUT = datetime(2025, 3, 1)
READERS = {"analyst": ("bi_analysts",), "admin": ("payroll_admins", "data_engineers")}
SQL_CALLER_GROUPS = ("bi_analysts",)
GOLD_TABLES = ("gold.fct_orders", "gold.dim_customers", "gold.dim_products")


def _src(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, name)


def _gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return layers.gold_models(
        _src(spark, folder, "order_changes"),
        _src(spark, folder, "customer_feed"),
        _src(spark, folder, "product_catalog"),
    )


# Gold reports --------------------------------------------------------------------------


def daily_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_revenue_by_country(_gold(spark, folder)["fct_orders"])


def customer_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return reports.customer_order_totals(g["fct_orders"], g["dim_customers"])


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return reports.top_products_by_category(g["fct_orders"], g["dim_products"])


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return reports.category_monthly_revenue(g["fct_orders"], g["dim_products"])


def campaign_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_revenue(layers.latest_orders(_src(spark, folder, "order_changes")))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts from bronze changes through silver history to the gold fact, one row.

    Each count is a one-row aggregate; they are stacked as (name, value) rows and folded
    into one row, so no join of single-row frames is needed.
    """
    changes = _src(spark, folder, "order_changes")
    typed = layers.typed_order_changes(changes)
    rules = {r.name: r for r in ORDER_RULES}
    bronze = typed.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(~rules["positive_amount"].holds()).alias("dropped_rows"),
        F.count_if(~rules["valid_country"].holds()).alias("warned_rows"),
    )
    hist = layers.order_history(changes).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(cdc.END).isNull()).alias("current_orders"),
    )
    g = _gold(spark, folder)
    # A matched row may hold a NULL email or price, so matches are counted by key.
    customers = g["dim_customers"].select(F.col("customer_id").alias("_customer"))
    products = g["dim_products"].select(F.col("product_id").alias("_product"))
    fact = (
        layers.latest_orders(changes)
        .join(customers, F.col("customer_id") == F.col("_customer"), "left")
        .join(products, F.col("product_id") == F.col("_product"), "left")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(F.col("_customer").isNull()).alias("unmatched_customers"),
            F.count_if(F.col("_product").isNull()).alias("unmatched_products"),
        )
    )
    names = ["bronze_rows", "dropped_rows", "warned_rows", "versions", "current_orders",
             "fact_rows", "unmatched_customers", "unmatched_products"]

    def stack(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in df.columns]), F.array(*[F.col(c) for c in df.columns])
        )).alias("name", "value"))

    stacked = stack(bronze).unionByName(stack(hist)).unionByName(stack(fact))
    return stacked.agg(*[
        F.coalesce(F.max(F.when(F.col("name") == n, F.col("value"))), F.lit(0)).cast("bigint").alias(n)
        for n in names
    ])


def ingestion_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ingestion_volume_by_day(_src(spark, folder, "order_changes"))


def orphan_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return reports.orphan_fact_rows(g["fct_orders"], g["dim_customers"], g["dim_products"])


def literal_fact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return history.repeated_versions(layers.order_history(_src(spark, folder, "order_changes")))


def gold_model_tests(spark: SparkSession, folder: str) -> DataFrame:
    return run_model_tests(_gold(spark, folder), GOLD_MODEL_TESTS)


# Order history -------------------------------------------------------------------------


def orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    hist = layers.order_history(_src(spark, folder, "order_changes"))
    cols = ["order_id", "customer_id", "product_id", "amount", "country_code", "order_status", "referrer_campaign"]
    return history.versions_as_of(hist, F.timestamp_micros(F.lit(_micros(HISTORY_AT))), cols)


def order_history_check(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_check(layers.order_history(_src(spark, folder, "order_changes")))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return history.status_transitions(layers.order_history(_src(spark, folder, "order_changes")))


def order_lifecycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, how long it took from pending to shipped and to completed."""
    versions = layers.order_history(_src(spark, folder, "order_changes"))
    return history.durations_after(versions, "PENDING", ("SHIPPED", "COMPLETED")).select(
        "order_id", "pending_at", "shipped_at", "completed_at", "seconds_to_shipped", "seconds_to_completed"
    )


def order_versions_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every order with its customer's details as they stood at that moment.

    Both histories are stored first: the rules of both are counted before anything is built
    on them, and the join reads the orders twice.
    """
    root = new_run_folder(spark, "order_versions_with_customer")
    changes, feed = _src(spark, folder, "order_changes"), _src(spark, folder, "customer_feed")
    layers.require_rules(changes, feed)
    orders = write_table(layers.order_history(changes), f"{root}/silver/order_history")
    customers = write_table(layers.customer_history(feed), f"{root}/silver/customer_history")
    contact = ["first_name", "last_name", "email", "phone"]
    versions = spark.read.parquet(customers).select("customer_id", *contact, cdc.START, cdc.END, F.col(cdc.START).alias("customer_start_at"))
    events = spark.read.parquet(orders).select("order_id", cdc.START, "customer_id", "order_status", "amount")
    return asof.as_of_join(events, versions, "customer_id", cdc.START, cdc.START, cdc.END, [*contact, "customer_start_at"])


def orders_latest_scd1(spark: SparkSession, folder: str) -> DataFrame:
    return layers.latest_orders(_src(spark, folder, "order_changes"))


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return layers.customer_history(_src(spark, folder, "customer_feed"))


ORDER_VALUES = ("customer_id", "product_id", "amount", "country_code", "order_status", "referrer_campaign")


def restated_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and tax per country as known at the month's close, beside what later arrivals make of them."""
    changes = layers.typed_order_changes(_src(spark, folder, "order_changes"))
    return corrections.restated_months(apply_expectations(changes, ORDER_RULES, "clean_orders")[0], ORDER_VALUES)


def dropped_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that the fact lacks or shows outdated because a rule has removed some of their changes."""
    changes = layers.typed_order_changes(_src(spark, folder, "order_changes"))
    apply_expectations(changes, ORDER_RULES, "clean_orders")
    return corrections.dropped_impact(changes, passes(ORDER_RULES, "DROP"), ORDER_VALUES)


def late_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    return history.late_changes(_src(spark, folder, "order_changes"))


def repeated_change_report(spark: SparkSession, folder: str) -> DataFrame:
    values = ["customer_id", "product_id", "amount", "country_code", "order_status", "referrer_campaign"]
    return history.repeated_keys(_src(spark, folder, "order_changes"), ["order_id", "updated_at"], values)


def redelivered_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    return history.exact_copies(
        _src(spark, folder, "customer_feed"), ["customer_id", "updated_at", "_file_path", "_ingestion_ts"]
    )


def _micros(value: datetime) -> int:
    from calendar import timegm

    return timegm(value.timetuple()) * 1_000_000 + value.microsecond


# Rule metrics and quarantine --------------------------------------------------------------


def order_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return expectation_metrics(layers.typed_order_changes(_src(spark, folder, "order_changes")), ORDER_RULES)


def customer_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return expectation_metrics(_src(spark, folder, "customer_feed"), CUSTOMER_RULES)


def rule_metrics_per_file(spark: SparkSession, folder: str) -> DataFrame:
    changes = layers.typed_order_changes(_src(spark, folder, "order_changes"))
    per_file = metrics_by(changes, ORDER_RULES, ["_file_path"])
    loaded = changes.groupBy("_file_path").agg(F.min("_ingestion_ts").alias("loaded_at"))
    # both sides are aggregated per file, so they meet with one row per file
    return per_file.join(loaded, "_file_path").select(
        "_file_path", "name", "action", "passed_records", "failed_records", "loaded_at"
    )


def _quarantine(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = new_run_folder(spark, job) + "/quarantine"
    write_table(df, path, "overwrite", properties={"layer": "bronze", "kind": "quarantine"})
    return spark.read.parquet(path)


def order_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    changes = _src(spark, folder, "order_changes")
    cols = ["order_id", "customer_id", "amount", "country_code", "updated_at", "_file_path"]
    return _quarantine(spark, violations(changes, ORDER_RULES, cols), "order_rule_violations")


def customer_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    feed = _src(spark, folder, "customer_feed")
    cols = ["customer_id", "email", "updated_at", "_file_path"]
    return _quarantine(spark, violations(feed, CUSTOMER_RULES, cols), "customer_rule_violations")


def order_reference_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Gate report for the reference rules; publishes the feed only when all pass.

    The report is returned in every case; when a rule fails nothing is written. Callers
    that must stop on failure use ``run_reference_gate``, which raises after reporting.
    """
    changes = _src(spark, folder, "order_changes")
    root = new_run_folder(spark, "order_reference_gate")
    report, _error = gate_and_publish(changes, ORDER_REFERENCE_RULES, f"{root}/published_order_changes",
                                      "order_reference_gate")
    return report


def run_reference_gate(df: DataFrame, target: str) -> DataFrame:
    """Gate and publish order changes; raise ``ExpectationFailed`` when a rule fails."""
    report, error = gate_and_publish(df, ORDER_REFERENCE_RULES, target, "order_reference_gate")
    if error is not None:
        raise error
    return report


def gate_and_publish(df: DataFrame, rules, target: str, flow: str) -> tuple[DataFrame, ExpectationFailed | None]:
    """Count FAIL rules; publish ``df`` to ``target`` only when none is violated.

    Returns the gate report (``rule_name, failed_records``) and the error when a rule
    failed (the target is then left as it was).
    """
    spark = df.sparkSession
    rows = expectation_metrics(df, rules).collect()
    report = spark.createDataFrame(
        [(r["name"], int(r["failed_records"])) for r in rows], "rule_name string, failed_records bigint"
    )
    failures = {r["name"]: int(r["failed_records"]) for r in rows if r["failed_records"]}
    if failures:
        return report, ExpectationFailed(flow, failures)
    write_table(df, target, "overwrite", properties={"layer": "bronze", "gated_by": flow})
    return report, None


# Silver and gold publishing ----------------------------------------------------------------


def silver_orders_scd2(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "silver_orders_scd2")
    path = publish.publish_silver_orders(spark, _src(spark, folder, "order_changes"),
                                         f"{root}/silver/clean_orders", f"{root}/system/event_log", "run-1")
    return spark.read.parquet(path)


def silver_customers_scd1(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "silver_customers_scd1")
    path = publish.publish_silver_customers(spark, _src(spark, folder, "customer_feed"),
                                            f"{root}/silver/clean_customers", f"{root}/system/event_log", "run-1")
    return spark.read.parquet(path)


def silver_run_metric_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run both silver flows, log their rule counts as events and read the audit back."""
    root = new_run_folder(spark, "silver_run_metric_events")
    log = f"{root}/system/event_log"
    publish.publish_silver_orders(spark, _src(spark, folder, "order_changes"), f"{root}/silver/clean_orders", log, "run-1")
    publish.publish_silver_customers(spark, _src(spark, folder, "customer_feed"),
                                     f"{root}/silver/clean_customers", log, "run-1")
    events = publish.read_event_log(spark, log)
    return audits.rule_results(events).select(
        "flow_name", "rule_name", "passed_records", "failed_records"
    ).withColumn("expectation_failure_percentage",
                 audits.safe_percent("failed_records", "passed_records"))


def _publish_all(spark: SparkSession, folder: str, job: str, now=None) -> dict[str, str]:
    root = new_run_folder(spark, job)
    log = f"{root}/system/event_log"
    orders = publish.publish_silver_orders(spark, _src(spark, folder, "order_changes"),
                                           f"{root}/silver/clean_orders", log, "run-1")
    customers = publish.publish_silver_customers(spark, _src(spark, folder, "customer_feed"),
                                                 f"{root}/silver/clean_customers", log, "run-1")
    return publish.publish_gold(spark, spark.read.parquet(orders), spark.read.parquet(customers),
                                _src(spark, folder, "product_catalog"), f"{root}/gold", now)


def gold_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "gold_dim_customers")
    clean = layers.clean_customers(_src(spark, folder, "customer_feed"))
    path = write_table(marts.dim_customers(clean), f"{root}/gold/dim_customers", "overwrite",
                       cluster_by=GOLD_CLUSTERING["dim_customers"], properties={"layer": "gold"})
    return spark.read.parquet(path)


def gold_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "gold_dim_products")
    path = write_table(marts.dim_products(_src(spark, folder, "product_catalog")), f"{root}/gold/dim_products",
                       "overwrite", cluster_by=GOLD_CLUSTERING["dim_products"], properties={"layer": "gold"})
    return spark.read.parquet(path)


def gold_fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "gold_fct_orders")
    g = _gold(spark, folder)
    path = write_table(g["fct_orders"], f"{root}/gold/fct_orders", "overwrite",
                       cluster_by=GOLD_CLUSTERING["fct_orders"], properties={"layer": "gold"})
    return spark.read.parquet(path)


def clustered_write_fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The fact written range-clustered on (order_date, customer_id), read back."""
    return gold_fct_orders(spark, folder)


def _refreshed_fact(spark: SparkSession, folder: str, root: str) -> str:
    """Where the fact is stored that was built from changes ingested before the cut and then refreshed."""
    from tierline.sources.storage import write_bucketed

    cut = F.timestamp_micros(F.lit(_micros(REFRESH_CUT)))
    changes = _src(spark, folder, "order_changes")
    feed = _src(spark, folder, "customer_feed")
    catalog = _src(spark, folder, "product_catalog")
    before = layers.gold_models(changes.filter(F.col("_ingestion_ts") < cut),
                                feed.filter(F.col("_ingestion_ts") < cut), catalog)
    table = f"{root}/gold/fct_orders"
    write_bucketed(before["fct_orders"], table, ["order_id"], buckets=64, properties={"layer": "gold"})
    refresh_fct_orders(spark, table, changes, feed, catalog, f"{root}/staging-1")
    return table


def gold_fct_orders_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact from changes ingested before the cut, then refresh it incrementally."""
    table = _refreshed_fact(spark, folder, new_run_folder(spark, "gold_fct_orders_refresh"))
    return spark.read.parquet(table).drop("_bucket")


def repair_fct_orders(spark: SparkSession, table: str, changes: DataFrame, feed: DataFrame, catalog: DataFrame, staging: str) -> DataFrame:
    """Mend the orders that refreshes have missed in the stored fact, and return them with what was wrong.

    A refresh takes only changes past the table's mark: later arrivals of older changes are
    missing, and emails and prices stay as they were. The fact as it should be is built into
    ``staging``, a new folder, and only buckets with faulty orders are rewritten.
    """
    from tierline.operators.differences import differs, find_differences
    from tierline.sources.storage import BUCKET, upsert_bucketed

    run_clock = "_dw_processed_ts"
    full = write_table(layers.gold_models(changes, feed, catalog)["fct_orders"], f"{staging}/expected")
    stored = spark.read.parquet(table).drop(BUCKET)
    found = find_differences(stored, spark.read.parquet(full), ["order_id"], ignore=[run_clock])
    faulty = spark.read.parquet(write_table(found, f"{staging}/faulty"))
    upsert_bucketed(spark, table, faulty.drop("_stored"), f"{staging}/upsert", stored=True)
    references = ["customer_email", "baseline_price"]
    own = [c for c in stored.columns if c not in (run_clock, *references)]
    issue = F.when(F.col("_stored").isNull(), "missing").when(differs(own), "outdated_order").otherwise("outdated_reference")
    columns = [c for c in marts.FACT_COLUMNS if c not in ("order_id", run_clock)]
    return faulty.select("order_id", issue.alias("issue"), F.col("_stored.order_date").alias("stored_order_date"), *columns)


def fct_orders_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The orders that an incremental refresh has left missing or outdated, after mending them."""
    root = new_run_folder(spark, "fct_orders_repair")
    sources = [_src(spark, folder, name) for name in ("order_changes", "customer_feed", "product_catalog")]
    return repair_fct_orders(spark, _refreshed_fact(spark, folder, root), *sources, f"{root}/repair")


def refresh_fct_orders(spark: SparkSession, table: str, changes: DataFrame, feed: DataFrame,
                       catalog: DataFrame, staging: str) -> int:
    """Incremental fact refresh: build orders past the table's high-water mark, upsert them.

    An empty table is built in full. An order whose latest change is past the mark has that
    change among those past the mark, so the fact is built from those alone. The rules are
    counted over all changes first: a violation stops the refresh whatever its time is.
    Returns the number of rewritten buckets (0 when nothing is newer than the mark).
    """
    from tierline.sources.storage import BUCKET, bucket_of, has_partitions, set_table_properties, table_properties, upsert_bucketed

    layers.require_rules(changes, feed)
    mark = marts.high_water_mark(spark.read.parquet(table), "order_date") if has_partitions(spark, table, BUCKET) else None
    updates = layers.plan_gold_models(marts.newer_than(changes, mark, "updated_at"), feed, catalog)["fct_orders"]
    if mark is None:
        buckets = int(table_properties(spark, table).get("buckets", 64))
        built = updates.withColumn(BUCKET, bucket_of(["order_id"], buckets)).repartition(BUCKET)
        built.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(table)
        set_table_properties(spark, table, {"bucket_keys": "order_id", "buckets": buckets})
        return buckets
    return upsert_bucketed(spark, table, updates, staging)


# Masking -------------------------------------------------------------------------------------


def _clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return layers.clean_customers(_src(spark, folder, "customer_feed"))


def mask_email_customers(spark: SparkSession, folder: str) -> DataFrame:
    c = _clean_customers(spark, folder)
    return c.select("customer_id", "first_name", "last_name",
                    mask_email("email", DEFAULT_MASK_SALT, False).alias("email"), "updated_at")


def mask_phone_customers(spark: SparkSession, folder: str) -> DataFrame:
    c = _clean_customers(spark, folder)
    return c.select("customer_id", mask_phone("phone", False).alias("phone_masked"))


def masked_view(df: DataFrame, masks: dict, groups) -> DataFrame:
    """Bind masks to columns: ``masks`` maps a column to ``f(column, privileged) -> Column``."""
    privileged = is_member(groups)
    return df.withColumns({name: fn(F.col(name), privileged) for name, fn in masks.items()})


def customer_masks(salt: str) -> dict:
    return {
        "email": lambda c, p: mask_email(c, salt, p),
        "phone": lambda c, p: mask_phone(c, p),
    }


def masked_customer_view(spark: SparkSession, folder: str) -> DataFrame:
    """The clean customer table as each reader sees it through the bound masks."""
    base = _clean_customers(spark, folder).select(
        "customer_id", "first_name", "last_name", "email", "phone", "updated_at"
    )
    masks = customer_masks(DEFAULT_MASK_SALT)
    views = [
        masked_view(base, masks, groups).select(F.lit(reader).alias("reader"), *base.columns)
        for reader, groups in READERS.items()
    ]
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v)
    return out


def masked_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    fact = _gold(spark, folder)["fct_orders"].drop("_dw_processed_ts")
    return masked_view(fact, {"customer_email": lambda c, p: mask_email(c, DEFAULT_MASK_SALT, p)}, ("bi_analysts",))


def sql_mask_functions(spark: SparkSession, folder: str) -> DataFrame:
    register_mask_functions(spark, DEFAULT_MASK_SALT, SQL_CALLER_GROUPS)
    view = f"clean_customers_{uuid.uuid4().hex[:12]}"
    _clean_customers(spark, folder).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT customer_id, mask_email(email) AS email_masked, mask_phone(phone) AS phone_masked FROM {view}"
    )


# Audits --------------------------------------------------------------------------------------


def audit_spend(spark: SparkSession, folder: str) -> DataFrame:
    return audits.spend_report(_src(spark, folder, "billing_usage"), SPEND_PRODUCT, AS_OF)


def audit_expectations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.expectation_report(_src(spark, folder, "pipeline_events"))


def audit_slow_queries(spark: SparkSession, folder: str) -> DataFrame:
    return audits.slow_query_report(_src(spark, folder, "query_log"), AS_OF)


def statement_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring statements with the time that all their runs took."""
    return audits.statement_shapes(_src(spark, folder, "query_log"))


def audit_share_access(spark: SparkSession, folder: str) -> DataFrame:
    return audits.share_access_report(_src(spark, folder, "access_audit"), SHARE_SERVICE)


def spend_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days of the last 30 on which a cluster cost more or less than in the 30 days before."""
    return audits.spend_spikes(_src(spark, folder, "billing_usage"), SPEND_PRODUCT, AS_OF)


def spend_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.spend_daily_totals(_src(spark, folder, "billing_usage"))


def expectation_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return audits.expectation_daily_trend(_src(spark, folder, "pipeline_events"))


def flow_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.flow_failure_summary(_src(spark, folder, "pipeline_events"))


def slow_query_users(spark: SparkSession, folder: str) -> DataFrame:
    return audits.slow_query_users(_src(spark, folder, "query_log"), AS_OF)


def share_access_by_recipient(spark: SparkSession, folder: str) -> DataFrame:
    return audits.share_access_by_recipient(_src(spark, folder, "access_audit"), SHARE_SERVICE)


def failed_share_requests(spark: SparkSession, folder: str) -> DataFrame:
    return audits.failed_share_requests(_src(spark, folder, "access_audit"), SHARE_SERVICE)


# Storage upkeep ------------------------------------------------------------------------------


def expired_files(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.expired_files(_src(spark, folder, "storage_files"), _src(spark, folder, "live_files"), AS_OF)


def table_storage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.table_storage_summary(_src(spark, folder, "storage_files"), _src(spark, folder, "live_files"), AS_OF)


def dangling_live_files(spark: SparkSession, folder: str) -> DataFrame:
    return upkeep.dangling_live_files(_src(spark, folder, "storage_files"), _src(spark, folder, "live_files"))


# Bronze ingestion ----------------------------------------------------------------------------

ORDERS_RUN1_BEFORE = datetime(2025, 3, 26)
CUSTOMERS_RUN1_BEFORE = datetime(2025, 3, 27)
CUSTOMER_TEXT_COLUMNS = ("customer_id", "first_name", "last_name", "email")
CUSTOMER_TIME_COLUMNS = ("updated_at",)
RAW_ORDERS_PROPERTIES = {"layer": "bronze", "pii": "false", "comment": "raw order changes"}
RAW_CUSTOMERS_PROPERTIES = {"layer": "bronze", "pii": "true", "comment": "raw customer changes"}


def ingest_orders(lines: DataFrame, table: str, quarantine: str, clock=None):
    """One triggered bronze run for JSON-lines order files, with a quarantine for lines that can't be loaded."""
    from tierline.streaming import incremental

    return incremental.load_new_files(lines, table, incremental.json_parser, RAW_ORDERS_PROPERTIES, clock, quarantine)


def ingest_customers(lines: DataFrame, table: str, clock=None, more_columns: tuple[str, ...] = ()):
    """One triggered bronze run for customer CSV files matched by header name.

    ``more_columns`` are text columns that the table has besides the usual ones."""
    from tierline.streaming import incremental

    parser = incremental.csv_parser(CUSTOMER_TEXT_COLUMNS + more_columns, CUSTOMER_TIME_COLUMNS)
    return incremental.load_new_files(lines, table, parser, RAW_CUSTOMERS_PROPERTIES, clock)


def bronze_orders_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from tierline.streaming.incremental import read_bronze

    root = new_run_folder(spark, "bronze_orders_ingest")
    table = f"{root}/bronze/raw_orders"
    ingest_orders(_src(spark, folder, "order_landing"), table, f"{root}/bronze/raw_orders_quarantine")
    return read_bronze(spark, table)


def bronze_customers_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from tierline.streaming.incremental import read_bronze

    root = new_run_folder(spark, "bronze_customers_ingest")
    table = f"{root}/bronze/raw_customers"
    ingest_customers(_src(spark, folder, "customer_landing"), table)
    return read_bronze(spark, table)


PROMOTED_CUSTOMER_FIELDS = ("phone", "loyalty_tier")
PROMOTION_AT = datetime(2025, 3, 27)


def promote_customer_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze customers after two rescued fields have become columns between two loads."""
    from tierline.sources.landing import landed_before
    from tierline.streaming.incremental import promote_fields, read_bronze

    root = new_run_folder(spark, "promote_customer_fields")
    table = f"{root}/bronze/raw_customers"
    lines = _src(spark, folder, "customer_landing")
    if ingest_customers(landed_before(lines, PROMOTION_AT), table).files:
        promote_fields(spark, table, PROMOTED_CUSTOMER_FIELDS, "updated_at", f"{root}/staging")
    ingest_customers(lines, table, more_columns=PROMOTED_CUSTOMER_FIELDS)
    return read_bronze(spark, table)


def orders_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Three triggered runs: files landed before the stop, then all files, then a rerun."""
    from tierline.streaming.incremental import read_bronze

    root = new_run_folder(spark, "orders_ingest_restart")
    table, quarantine = f"{root}/bronze/raw_orders", f"{root}/bronze/raw_orders_quarantine"
    lines = _src(spark, folder, "order_landing")
    stop = F.timestamp_micros(F.lit(_micros(ORDERS_RUN1_BEFORE)))
    ingest_orders(lines.filter(F.col("landed_at") < stop), table, quarantine)
    ingest_orders(lines, table, quarantine)
    ingest_orders(lines, table, quarantine)
    return read_bronze(spark, table)


def customers_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    from tierline.streaming.incremental import read_bronze

    root = new_run_folder(spark, "customers_ingest_restart")
    table = f"{root}/bronze/raw_customers"
    lines = _src(spark, folder, "customer_landing")
    stop = F.timestamp_micros(F.lit(_micros(CUSTOMERS_RUN1_BEFORE)))
    ingest_customers(lines.filter(F.col("landed_at") < stop), table)
    ingest_customers(lines, table)
    ingest_customers(lines, table)
    return read_bronze(spark, table)


def order_landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    from tierline.sources.landing import json_quarantine

    return json_quarantine(_src(spark, folder, "order_landing"))


def customer_header_variants(spark: SparkSession, folder: str) -> DataFrame:
    from tierline.sources.landing import header_variants

    return header_variants(_src(spark, folder, "customer_landing"))


def landing_schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    from tierline.sources.landing import field_drift_report

    return field_drift_report(_src(spark, folder, "order_landing"))


# Streaming -------------------------------------------------------------------------------------

ORDER_CHANGE_IDENTITY = ("order_id", "updated_at", "customer_id", "product_id", "amount", "country_code",
                         "order_status", "referrer_campaign")


def stream_order_history(stream: DataFrame, target: str, checkpoint: str, event_log: str | None = None):
    """Keep the silver order history current from a stream of bronze order changes."""
    from tierline.plans.specs import CLEAN_ORDERS
    from tierline.streaming.changes import apply_changes

    s = CLEAN_ORDERS
    query = apply_changes(stream, target, checkpoint, list(s.keys), s.sequence_by, 2, s.rules,
                          s.except_columns, s.name, event_log, properties=s.properties,
                          prepare=layers.typed_order_changes)
    query.awaitTermination()
    return query


def stream_latest_customers(stream: DataFrame, target: str, checkpoint: str, event_log: str | None = None):
    """Keep the latest-row customer table current from a stream of bronze customer changes."""
    from tierline.plans.specs import CLEAN_CUSTOMERS
    from tierline.streaming.changes import apply_changes

    s = CLEAN_CUSTOMERS
    query = apply_changes(stream, target, checkpoint, list(s.keys), s.sequence_by, 1, s.rules,
                          s.except_columns, s.name, event_log, properties=s.properties)
    query.awaitTermination()
    return query


def stream_orders_scd2(spark: SparkSession, folder: str) -> DataFrame:
    from tierline.sources.tables import read_source_stream
    from tierline.streaming.changes import read_scd_table

    root = new_run_folder(spark, "stream_orders_scd2")
    target = f"{root}/silver/clean_orders"
    stream_order_history(read_source_stream(spark, folder, "order_changes"), target,
                         f"{root}/checkpoints/clean_orders", f"{root}/system/event_log")
    return read_scd_table(spark, target)


def stream_customers_scd1(spark: SparkSession, folder: str) -> DataFrame:
    from tierline.sources.tables import read_source_stream
    from tierline.streaming.changes import read_scd_table

    root = new_run_folder(spark, "stream_customers_scd1")
    target = f"{root}/silver/clean_customers"
    stream_latest_customers(read_source_stream(spark, folder, "customer_feed"), target,
                            f"{root}/checkpoints/clean_customers", f"{root}/system/event_log")
    return read_scd_table(spark, target)


def silver_orders_checked_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append rule-checked bronze order rows to a silver table as a plain stream."""
    from tierline.sources.tables import read_source_stream
    from tierline.streaming.changes import append_checked

    root = new_run_folder(spark, "silver_orders_checked_stream")
    target = f"{root}/silver/checked_orders"
    query = append_checked(read_source_stream(spark, folder, "order_changes"), target,
                           f"{root}/checkpoints/checked_orders", ORDER_RULES, "checked_orders",
                           f"{root}/system/event_log", {"layer": "silver", "pii": "false"},
                           cluster_by=("customer_id", "updated_at"))
    query.awaitTermination()
    return spark.read.parquet(target).drop("batch")


def stream_order_dedup_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze order changes without redeliveries; late changes stay."""
    from tierline.sources.tables import read_source_stream
    from tierline.streaming.changes import append_new_changes

    root = new_run_folder(spark, "stream_order_dedup_watermark")
    target = f"{root}/bronze/raw_orders_deduplicated"
    query = append_new_changes(read_source_stream(spark, folder, "order_changes"), target,
                               f"{root}/checkpoints/dedup", ORDER_CHANGE_IDENTITY, "updated_at")
    query.awaitTermination()
    return spark.read.parquet(target).drop("batch")


# Whole-pipeline and upkeep jobs ----------------------------------------------------------------

COMPACTION_TARGET_BYTES = 128 * 1024 * 1024


def nightly_medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """Two nightly runs over the landed files; the second finds nothing new. Returns the
    orders fact."""
    from tierline.plans.pipeline import LakehouseLayout, run_pipeline

    layout = LakehouseLayout(new_run_folder(spark, "nightly_medallion_run"))
    order_lines = _src(spark, folder, "order_landing")
    customer_lines = _src(spark, folder, "customer_landing")
    catalog = _src(spark, folder, "product_catalog")
    first = run_pipeline(spark, order_lines, customer_lines, catalog, layout, "run-1")
    second = run_pipeline(spark, order_lines, customer_lines, catalog, layout, "run-2")
    if second["rebuilt"]:
        raise RuntimeError("a rerun with no new files must not rebuild the tables")
    return spark.read.parquet(first["gold"]["fct_orders"])


def compact_table(spark: SparkSession, table: str, keys, target_bytes: int = COMPACTION_TARGET_BYTES) -> str:
    """Compact a table written earlier in this run into ``<table>_compacted`` and remove
    the old files once the new table is complete. Returns the new location."""
    from tierline.sources.storage import compact, delete_own_path

    target = f"{table}_compacted"
    compact(spark, table, target, keys, target_bytes)
    delete_own_path(spark, table)
    return target


def nightly_table_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Build and compact the three gold tables by their clustering keys, then list the
    storage files past retention that no live version uses (the removal candidates)."""
    paths = _publish_all(spark, folder, "nightly_table_upkeep")
    for name, path in paths.items():
        compact_table(spark, path, GOLD_CLUSTERING[name])
    return upkeep.expired_files(
        _src(spark, folder, "storage_files"), _src(spark, folder, "live_files"), AS_OF, tables=GOLD_TABLES
    ).drop("age_hours")


def rescued_field_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rescued_field_report(_src(spark, folder, "customer_feed"))
