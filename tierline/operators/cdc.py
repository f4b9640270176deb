"""Change data capture: turn a feed of full-row upserts into type 1 or type 2 tables.

The result depends only on the set of changes, never on their arrival order or batching:

* Rows equal in ``(keys, sequence)`` collapse to one: the greatest by the remaining columns
  in order (text by code point, NULL lowest). Exact redeliveries therefore count once.
* SCD1 keeps, per key, the row with the greatest sequence (ties resolved as above).
* SCD2 keeps every distinct sequence as a version with half-open validity
  ``[__start_at, __end_at)``; ``__end_at`` is the key's next sequence, NULL on the open row.

Rows with a NULL sequence are ignored. There are no deletes.

Both are aggregations, not sorts of whole groups: SCD1 is one ``max(struct(...))`` per key
(partial aggregation on the map side keeps a hot key cheap), and SCD2 is a ``max`` per
``(key, sequence)`` followed by ``lead`` over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START = "__start_at"
END = "__end_at"


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _value_columns(df: DataFrame, keys: list[str], sequence_by: str, except_columns: Sequence[str]) -> list[str]:
    skip = set(keys) | {sequence_by} | set(except_columns)
    return [c for c in df.columns if c not in skip]


def collapse_ties(
    changes: DataFrame,
    keys: str | Sequence[str],
    sequence_by: str,
    except_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per ``(keys, sequence_by)``: the greatest by the remaining columns in order.

    Columns in ``except_columns`` are dropped first; rows with a NULL sequence are ignored.
    """
    keys = _as_list(keys)
    values = _value_columns(changes, keys, sequence_by, except_columns)
    kept = changes.filter(F.col(sequence_by).isNotNull())
    out_cols = [c for c in changes.columns if c not in set(except_columns)]
    if not values:
        return kept.select(*out_cols).dropDuplicates(keys + [sequence_by])
    best = kept.groupBy(*keys, sequence_by).agg(F.max(F.struct(*values)).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) if c in values else F.col(c) for c in out_cols])


def scd1(
    changes: DataFrame,
    keys: str | Sequence[str],
    sequence_by: str,
    except_columns: Sequence[str] = (),
) -> DataFrame:
    """Type 1: the latest row per key by ``sequence_by``; ties resolved as in ``collapse_ties``.

    A single aggregation: ``max(struct(sequence, values...))`` per key. A late, older change
    can never win, whatever the order of the input.
    """
    keys = _as_list(keys)
    values = _value_columns(changes, keys, sequence_by, except_columns)
    out_cols = [c for c in changes.columns if c not in set(except_columns)]
    latest = (
        changes.filter(F.col(sequence_by).isNotNull())
        .groupBy(*keys)
        .agg(F.max(F.struct(sequence_by, *values)).alias("_latest"))
    )
    return latest.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in out_cols])


def scd2(
    changes: DataFrame,
    keys: str | Sequence[str],
    sequence_by: str,
    except_columns: Sequence[str] = (),
) -> DataFrame:
    """Type 2: every distinct sequence of a key is a version ``[__start_at, __end_at)``.

    The feed is hash-partitioned on the keys once; the tie collapse (an aggregation on
    ``keys + sequence``) and the ``lead`` window (over ``keys``) both reuse that partitioning,
    so the plan has a single shuffle.
    """
    keys = _as_list(keys)
    clustered = changes.repartition(*[F.col(k) for k in keys])
    versions = collapse_ties(clustered, keys, sequence_by, except_columns)
    w = Window.partitionBy(*keys).orderBy(F.col(sequence_by))
    return versions.withColumn(START, F.col(sequence_by)).withColumn(
        END, F.lead(F.col(sequence_by)).over(w)
    )


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions of an SCD2 table, without the validity columns."""
    return history.filter(F.col(END).isNull()).drop(START, END)


def as_of(history: DataFrame, at) -> DataFrame:
    """The version of each key valid at instant ``at`` (half-open intervals)."""
    at_col = at if not isinstance(at, str) else F.lit(at).cast("timestamp")
    return history.filter((F.col(START) <= at_col) & (F.col(END).isNull() | (F.col(END) > at_col)))
