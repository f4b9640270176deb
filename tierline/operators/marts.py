"""Gold star-schema models: two dimensions, the orders fact and its incremental refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.money import money, rate_of
from tierline.functions.text import strip_spaces, upper_trimmed
from tierline.functions.times import utc_literal

TAX_RATE = "0.08"
NET_RATE = "0.92"
DEFAULT_CATEGORY = "GENERAL"

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "gross_amount",
    "estimated_tax",
    "net_revenue",
    "country_code",
    "order_status",
    "order_date",
    "customer_email",
    "baseline_price",
    "_dw_processed_ts",
)


def dim_customers(clean_customers: DataFrame) -> DataFrame:
    """Customer dimension from the latest clean row per customer.

    The plain names stay as stored; the upper-case names are space-trimmed and upper-cased.
    """
    return clean_customers.select(
        "customer_id",
        "first_name",
        "last_name",
        upper_trimmed("first_name").alias("upper_first_name"),
        upper_trimmed("last_name").alias("upper_last_name"),
        F.col("email").alias("email_address"),
        F.col("updated_at").alias("last_updated_at"),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Product dimension: trimmed name, GENERAL for a NULL category, price in cents.

    Every input row is kept; the catalog is keyed by product_id already.
    """
    return products.select(
        "product_id",
        strip_spaces("product_name").alias("product_name"),
        F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)).alias("category"),
        money("list_price").alias("list_price"),
        "supplier_id",
        F.col("updated_at").alias("sync_timestamp"),
    )


def _clock(now: datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return utc_literal(now)


def fct_orders(
    current_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    now: datetime | Column | None = None,
) -> DataFrame:
    """Orders fact: each current order enriched with the customer's email and list price.

    ``current_orders`` holds one row per order (the open SCD2 versions); ``customers`` and
    ``products`` are the gold dimensions. Both joins are left equi-joins on exact text, so
    unmatched or NULL references give NULL. Spark chooses the join method from measured
    sizes (AQE); no side is forced into a broadcast, and a hot customer key is split by
    AQE's skew handling. Tax and net revenue are exact decimal products rounded to cents.
    """
    cust = customers.select(
        F.col("customer_id").alias("_c_id"), F.col("email_address").alias("customer_email")
    )
    prod = products.select(
        F.col("product_id").alias("_p_id"), F.col("list_price").alias("baseline_price")
    )
    amount = F.col("amount").cast("decimal(12,2)")
    joined = current_orders.join(cust, current_orders["customer_id"] == cust["_c_id"], "left").join(
        prod, F.col("product_id") == prod["_p_id"], "left"
    )
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        amount.alias("gross_amount"),
        rate_of(amount, TAX_RATE).alias("estimated_tax"),
        rate_of(amount, NET_RATE).alias("net_revenue"),
        "country_code",
        "order_status",
        F.col("updated_at").alias("order_date"),
        "customer_email",
        "baseline_price",
        _clock(now).alias("_dw_processed_ts"),
    )


def high_water_mark(existing: DataFrame, column: str = "order_date") -> int | None:
    """``max(column)`` of an existing table in epoch microseconds; None when it is empty.

    One scalar reaches the driver. Microseconds keep it independent of any time zone.
    """
    return existing.agg(F.unix_micros(F.max(column)).alias("m")).first()["m"]


def newer_than(source: DataFrame, mark: int | None, column: str = "order_date") -> DataFrame:
    """Rows strictly newer than ``mark`` (epoch microseconds); all rows when it is None.

    The mark folds to a timestamp literal, so the filter can reach a Parquet scan.
    """
    if mark is None:
        return source
    return source.filter(F.col(column) > F.timestamp_micros(F.lit(mark)))


def upsert(existing: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``existing`` whose key is not in ``updates``, plus all of ``updates``."""
    keys = [key] if isinstance(key, str) else list(key)
    return existing.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
