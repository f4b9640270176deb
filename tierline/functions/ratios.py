"""Percentages that never divide by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_percent(part: Column | str, other: Column | str) -> Column:
    """``part / (part + other) * 100`` as a double.

    NULL when the sum is zero or either input is NULL, the way
    ``CAST(a AS DOUBLE) / NULLIF(a + b, 0) * 100`` behaves in SQL.
    """
    p = F.col(part) if isinstance(part, str) else part
    o = F.col(other) if isinstance(other, str) else other
    total = p + o
    return F.when(total != 0, p.cast("double") / total.cast("double") * F.lit(100.0))
