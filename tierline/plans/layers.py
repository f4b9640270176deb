"""Lazy silver and gold compositions over the bronze feeds.

Each function returns a DataFrame plan; but for ``gold_models``, which counts the rules
first, nothing runs until it is consumed. Rules are
enforced inside the plan (``checked_rows``): a FAIL violation raises when the plan runs,
so no result built on violating input can be produced.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators import cdc, marts
from tierline.operators.quality import checked_rows, expectation_metrics, raise_on_fail
from tierline.plans.specs import CLEAN_CUSTOMERS, CLEAN_ORDERS, LINEAGE_COLUMNS


def typed_order_changes(order_changes: DataFrame) -> DataFrame:
    """Order changes with ``amount`` as ``decimal(12,2)`` (the silver money type)."""
    return order_changes.withColumn("amount", F.col("amount").cast("decimal(12,2)"))


def checked_orders(order_changes: DataFrame) -> DataFrame:
    """Typed order changes that pass the order rules (FAIL raises, DROP removes)."""
    return checked_rows(typed_order_changes(order_changes), CLEAN_ORDERS.rules, CLEAN_ORDERS.name)


def order_history(order_changes: DataFrame) -> DataFrame:
    """Silver clean_orders: SCD2 history of every order, lineage columns excluded."""
    s = CLEAN_ORDERS
    return cdc.scd2(checked_orders(order_changes), list(s.keys), s.sequence_by, s.except_columns)


def latest_orders(order_changes: DataFrame) -> DataFrame:
    """Type 1 orders: the latest version of every order (equals the open SCD2 rows)."""
    s = CLEAN_ORDERS
    return cdc.scd1(checked_orders(order_changes), list(s.keys), s.sequence_by, s.except_columns)


def clean_customers(customer_feed: DataFrame) -> DataFrame:
    """Silver clean_customers: latest row per customer, lineage kept."""
    s = CLEAN_CUSTOMERS
    checked = checked_rows(customer_feed, s.rules, s.name)
    return cdc.scd1(checked, list(s.keys), s.sequence_by, s.except_columns)


def customer_history(customer_feed: DataFrame) -> DataFrame:
    """SCD2 history of every customer, rescue and lineage columns excluded."""
    s = CLEAN_CUSTOMERS
    checked = checked_rows(customer_feed, s.rules, s.name)
    return cdc.scd2(checked, list(s.keys), s.sequence_by, ("_rescued_data",) + LINEAGE_COLUMNS)


def require_rules(order_changes: DataFrame, customer_feed: DataFrame) -> None:
    """Count the order and customer rules over both feeds and raise on a FAIL violation.

    A join may push a filter on its key below the check of a lazy plan, which would hide
    violating rows. Counting first can't miss them.
    """
    for source, spec in ((typed_order_changes(order_changes), CLEAN_ORDERS), (customer_feed, CLEAN_CUSTOMERS)):
        raise_on_fail(expectation_metrics(source, spec.rules).collect(), spec.name)


def gold_models(
    order_changes: DataFrame,
    customer_feed: DataFrame,
    product_catalog: DataFrame,
    now: datetime | Column | None = None,
) -> dict[str, DataFrame]:
    """The three gold models: ``dim_customers``, ``dim_products`` and ``fct_orders``.

    The fact reads the current order versions (one per order) rather than every version,
    so ``order_id`` stays unique. Rules are counted before anything is planned.
    """
    require_rules(order_changes, customer_feed)
    return plan_gold_models(order_changes, customer_feed, product_catalog, now)


def plan_gold_models(
    order_changes: DataFrame,
    customer_feed: DataFrame,
    product_catalog: DataFrame,
    now: datetime | Column | None = None,
) -> dict[str, DataFrame]:
    """``gold_models`` for feeds, or parts of feeds, whose rules ``require_rules`` has counted."""
    dim_c = marts.dim_customers(clean_customers(customer_feed))
    dim_p = marts.dim_products(product_catalog)
    fact = marts.fct_orders(latest_orders(order_changes), dim_c, dim_p, now)
    return {"dim_customers": dim_c, "dim_products": dim_p, "fct_orders": fact}
