"""As-of joins: each event with the version of its entity that was valid at that moment.

Events and versions are merged per key in time order and the latest version is carried
forward to the events after it, so the cost is one sort whatever the number of versions,
and no event meets more than one version.

A key with very many events doesn't end up in one task: its events are split into even time
ranges, and a version goes to each range that it is valid in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Events of a key beyond which they are split by time.
SLICE_ROWS = 1_000_000


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    columns: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """``events`` with ``columns`` of the version whose ``[start, end)`` holds the event's time ``at``.

    Versions of a key don't overlap; a NULL ``end`` is open. Every event stays, once. Its
    version columns are NULL where its key or time is NULL, or no version was valid. Version
    columns replace event columns of the same name.

    ``events`` is read twice, first for the number of events of each key.
    """
    kept = [c for c in events.columns if c not in columns]
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    micros = F.unix_micros(F.col(at))
    # At most one key in slice_rows events, so this stays small beside the events.
    busy = (
        events.filter(timed).groupBy(F.col(key).alias("_busy"))
        .agg(F.count(F.lit(1)).alias("_events"), F.min(micros).alias("_from"), F.max(micros).alias("_to"))
        .filter(F.col("_events") > slice_rows)
        .select("_busy", "_from", F.ceil((F.col("_to") - F.col("_from") + 1) / F.ceil(F.col("_events") / slice_rows)).alias("_width"), "_to")
    )

    def slice_at(time):
        """The time range that an instant of a busy key lies in; times outside the events' count to the first or last."""
        inside = F.least(F.greatest(F.unix_micros(time), F.col("_from")), F.col("_to"))
        return F.coalesce(F.floor((inside - F.col("_from")) / F.col("_width")), F.lit(0)).cast("long")

    value = F.struct(F.col(end).alias("_end"), *[F.col(c) for c in columns])
    known = versions.filter(F.col(key).isNotNull() & F.col(start).isNotNull()).join(busy, F.col(key) == F.col("_busy"), "left")
    last = F.when(F.col("_busy").isNull(), F.lit(0)).otherwise(slice_at(F.coalesce(F.col(end), F.timestamp_micros("_to"))))
    slices = F.explode(F.sequence(slice_at(F.col(start)), F.greatest(last, slice_at(F.col(start))))).alias("_slice")
    right = known.select(F.col(key).alias("_key"), F.col(start).alias("_at"), value.alias("_version"), slices)
    left = events.filter(timed).join(busy, F.col(key) == F.col("_busy"), "left").select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*kept).alias("_event"), slice_at(F.col(at)).alias("_slice")
    )
    merged = left.unionByName(right, allowMissingColumns=True)
    # A version counts from its own start on, so it comes before events of the same instant.
    order = Window.partitionBy("_key", "_slice").orderBy("_at", F.col("_event").isNotNull())
    carried = merged.withColumn("_version", F.last("_version", ignorenulls=True).over(order)).filter("_event IS NOT NULL")
    valid = F.col("_version._end").isNull() | (F.col("_version._end") > F.col("_at"))
    joined = carried.select("_event.*", *[F.when(valid, F.col(f"_version.{c}")).alias(c) for c in columns])
    kinds = dict(versions.dtypes)
    rest = events.filter(~timed).select(*kept, *[F.lit(None).cast(kinds[c]).alias(c) for c in columns])
    return joined.unionByName(rest)
