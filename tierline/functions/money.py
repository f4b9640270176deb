"""Money arithmetic on exact decimals.

Casting to ``decimal(p, 2)`` rounds half away from zero. A double is first turned into its
shortest decimal text, so ``1.005`` becomes ``1.01``. Multiplying two decimals is exact,
so rates are applied to the decimal amount and rounded once at the end. Under ANSI mode
an amount too large for the target precision raises instead of wrapping.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(col: Column | str, precision: int = 10) -> Column:
    """``col`` rounded half away from zero to cents, as ``decimal(precision, 2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},2)")


def rate_of(amount: Column | str, rate: str, precision: int = 10) -> Column:
    """``amount * rate`` computed exactly, then rounded to cents.

    ``rate`` is decimal text such as ``"0.08"`` so no binary fraction enters the product.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    exact = Decimal(rate)
    digits = len(exact.as_tuple().digits)
    scale = max(-exact.as_tuple().exponent, 0)
    lit = F.lit(rate).cast(f"decimal({max(digits, scale) + 1},{scale})")
    return money(c * lit, precision)
