"""Table specifications of the e-commerce lakehouse: rules, keys and column order.

These mirror the pipeline spec a data team maintains: each silver table names its rules
(as SQL), its change-capture key and sequence, and the columns it keeps out.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from tierline.operators.quality import ModelTest, Rule

# Order change rules: a NULL order id aborts the update, a non-positive amount drops the
# row, and a country code that is not exactly two capital letters is only counted.
ORDER_RULES = (
    Rule("pk_not_null", "order_id IS NOT NULL", "FAIL"),
    Rule("positive_amount", "amount > 0", "DROP"),
    Rule("valid_country", r"country_code RLIKE '\\A[A-Z]{2}\\z'", "WARN"),
)

# Customer change rules: a NULL customer id aborts, an email without '@' drops the row.
CUSTOMER_RULES = (
    Rule("pk_not_null", "customer_id IS NOT NULL", "FAIL"),
    Rule("valid_email", "email LIKE '%@%'", "DROP"),
)

# FAIL rules that gate publishing order changes on their references.
ORDER_REFERENCE_RULES = (
    Rule("has_customer", "customer_id IS NOT NULL", "FAIL"),
    Rule("has_product", "product_id IS NOT NULL", "FAIL"),
)

LINEAGE_COLUMNS = ("_file_path", "_ingestion_ts")

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "amount",
    "country_code",
    "order_status",
    "updated_at",
    "referrer_campaign",
)

CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "updated_at",
    "_rescued_data",
    "_file_path",
    "_ingestion_ts",
)


@dataclass(frozen=True)
class SilverSpec:
    """A rule-checked, change-captured silver table."""

    name: str
    rules: tuple[Rule, ...]
    keys: tuple[str, ...]
    sequence_by: str
    scd_type: int
    except_columns: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    properties: dict = field(default_factory=dict)


CLEAN_ORDERS = SilverSpec(
    name="clean_orders",
    rules=ORDER_RULES,
    keys=("order_id",),
    sequence_by="updated_at",
    scd_type=2,
    except_columns=LINEAGE_COLUMNS,
    cluster_by=("customer_id", "updated_at"),
    properties={"layer": "silver", "pii": "false"},
)

CLEAN_CUSTOMERS = SilverSpec(
    name="clean_customers",
    rules=CUSTOMER_RULES,
    keys=("customer_id",),
    sequence_by="updated_at",
    scd_type=1,
    cluster_by=("customer_id",),
    properties={"layer": "silver", "pii": "true"},
)

# The eight declared tests of the gold models.
GOLD_MODEL_TESTS = (
    ModelTest("unique", "dim_customers", "customer_id"),
    ModelTest("not_null", "dim_customers", "customer_id"),
    ModelTest("unique", "dim_products", "product_id"),
    ModelTest("not_null", "dim_products", "product_id"),
    ModelTest("unique", "fct_orders", "order_id"),
    ModelTest("not_null", "fct_orders", "order_id"),
    ModelTest("relationships", "fct_orders", "customer_id", "dim_customers", "customer_id"),
    ModelTest("relationships", "fct_orders", "product_id", "dim_products", "product_id"),
)

# Clustering keys of the gold tables.
GOLD_CLUSTERING = {
    "fct_orders": ("order_date", "customer_id"),
    "dim_customers": ("customer_id",),
    "dim_products": ("product_id",),
}

# Masking defaults: the salt a deployment passes in, and the privileged group.
DEFAULT_MASK_SALT = "salt-0425"
