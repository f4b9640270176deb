"""Finding the rows in which a stored table differs from what it should hold.

Comparing two large tables row by row shuffles both whole. Here each is first summed up in
small groups of keys, one digest for each, and only the rows of groups whose digests differ
are compared. Equal tables cost two scans and a join of digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = "_group"


def _digests(df: DataFrame, compared: Sequence[str], name: str) -> DataFrame:
    # NULLs don't change a hash, so their places are hashed too.
    row = F.xxhash64(*compared, *[F.col(c).isNull() for c in compared])
    return df.groupBy(GROUP).agg(F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")), F.bit_xor(row)).alias(name))


def find_differences(stored: DataFrame, expected: DataFrame, keys: Sequence[str], ignore: Sequence[str] = (), group_rows: int = 1000) -> DataFrame:
    """Rows of ``expected`` that ``stored`` lacks or has otherwise, with the stored row as the struct ``_stored``.

    Both have one row for each of the ``keys``. All other columns but those of ``ignore`` are
    compared; NULL equals NULL. ``_stored`` is NULL for missing rows. Rows that only
    ``stored`` has aren't reported. ``group_rows`` is about how many rows share a digest.

    Both tables are read up to three times, so they should be stored, not computed.
    """
    compared = [c for c in expected.columns if c not in ignore]
    groups = F.greatest(F.ceil(F.lit(expected.count() / group_rows)), F.lit(1))
    group = F.pmod(F.xxhash64(*keys, F.lit("group")), groups).alias(GROUP)
    kinds = dict(expected.dtypes)
    old = stored.select(group, *[F.col(c).cast(kinds[c]).alias(c) for c in expected.columns])
    new = expected.select(group, "*")
    changed = _digests(new, compared, "_new").join(_digests(old, compared, "_old"), GROUP, "left").filter(~F.col("_new").eqNullSafe(F.col("_old"))).select(GROUP)
    near = lambda df: df.join(changed, GROUP, "left_semi").drop(GROUP)
    return changed_rows(near(old), near(new), keys, ignore)


def changed_rows(stored: DataFrame, rows: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Those ``rows`` that ``stored`` lacks or has otherwise, with the stored row as ``_stored``; see ``find_differences``."""
    compared = [c for c in rows.columns if c not in ignore]
    before = stored.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.struct(*rows.columns).alias("_stored"))
    matched = rows.join(before, [F.col(k) == F.col(f"_key_{k}") for k in keys], "left")
    return matched.filter(F.col("_stored").isNull() | differs(compared)).select(*rows.columns, "_stored")


def differs(columns: Sequence[str]) -> Column:
    """Whether any of the columns differs from the stored row's."""
    return ~F.struct(*columns).eqNullSafe(F.struct(*[F.col(f"_stored.{c}") for c in columns]))
