"""Column masks for personal data.

A mask is a plain column expression, so it can be bound into a view (``masked_view``) or
registered as a SQL function (``register_mask_functions``). Whether the reader sees clear
text depends on the reader's groups, which the caller passes in: Spark has no notion of
group membership. A mask hides values from whoever reads through it; it is not access
control, because anyone who can read the underlying files bypasses it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The group whose members always see clear text.
PRIVILEGED_GROUP = "payroll_admins"


def is_member(groups: Iterable[str], group: str = PRIVILEGED_GROUP) -> bool:
    """Exact, case-sensitive group membership."""
    return group in set(groups)


def _privileged(privileged: bool | Column) -> Column:
    return privileged if isinstance(privileged, Column) else F.lit(bool(privileged))


def mask_email(col: Column | str, salt: str, privileged: bool | Column = False) -> Column:
    """Clear text for a privileged reader; otherwise the lower-case hex SHA-256 of the
    UTF-8 bytes of the value followed by ``salt``. NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    digest = F.sha2(F.concat(c, F.lit(salt)), 256)
    return F.when(_privileged(privileged), c).otherwise(digest)


def mask_phone(col: Column | str, privileged: bool | Column = False) -> Column:
    """Clear text for a privileged reader; otherwise ``XXX-XXX-`` and the last four
    characters (code points) of the value, or the whole value when shorter. NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    masked = F.concat(F.lit("XXX-XXX-"), F.right(c, F.lit(4)))
    return F.when(_privileged(privileged), c).otherwise(masked)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_mask_functions(
    spark: SparkSession,
    salt: str,
    groups: Iterable[str],
    email_function: str = "mask_email",
    phone_function: str = "mask_phone",
) -> None:
    """Register ``mask_email(email)`` and ``mask_phone(phone)`` as session SQL functions.

    The caller's groups are fixed into the function bodies, so SQL text can call the masks
    by name and the optimizer inlines them like any other expression.
    """
    clear = "TRUE" if is_member(groups) else "FALSE"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {email_function}(email STRING) RETURNS STRING "
        f"RETURN CASE WHEN {clear} THEN email "
        f"ELSE sha2(concat(email, {_sql_string(salt)}), 256) END"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {phone_function}(phone STRING) RETURNS STRING "
        f"RETURN CASE WHEN {clear} THEN phone ELSE concat('XXX-XXX-', right(phone, 4)) END"
    )
