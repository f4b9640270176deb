"""Storage upkeep planning: unused files past retention, per-table storage, dangling refs.

The inventory (``file_path, table_name, size_bytes, modified_at``) and the live set
(``file_path, table_name, ...``) can both hold millions of paths; they are matched with
anti and semi joins on the exact path, which Spark runs as hash or sort-merge joins and
broadcasts only when AQE measures a side as small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.times import seconds_between, utc_literal

RETAIN_HOURS = 168
SMALL_FILE_BYTES = 32 * 1024 * 1024


def _as_datetime(value) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value.replace(tzinfo=None)


def _live_paths(live: DataFrame) -> DataFrame:
    return live.select("file_path").distinct()


def expired_files(inventory: DataFrame, live: DataFrame, as_of, retain_hours: int = RETAIN_HOURS,
                  tables: Sequence[str] | None = None) -> DataFrame:
    """Files no live version references and modified before ``as_of - retain_hours``.

    Files modified inside the retention window are kept even when unused.
    """
    as_of_dt = _as_datetime(as_of)
    cutoff = as_of_dt - timedelta(hours=retain_hours)
    candidates = inventory.filter(F.col("modified_at") < utc_literal(cutoff))
    if tables is not None:
        candidates = candidates.filter(F.col("table_name").isin(list(tables)))
    unused = candidates.join(_live_paths(live), "file_path", "left_anti")
    return unused.select(
        "file_path",
        "table_name",
        "size_bytes",
        "modified_at",
        (seconds_between(utc_literal(as_of_dt), "modified_at") / F.lit(3600)).cast("bigint").alias("age_hours"),
    )


def table_storage_summary(inventory: DataFrame, live: DataFrame, as_of, retain_hours: int = RETAIN_HOURS,
                          small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per table: all, live, small-live and reclaimable file counts and bytes."""
    cutoff = _as_datetime(as_of) - timedelta(hours=retain_hours)
    marked = inventory.join(
        _live_paths(live).withColumn("_live", F.lit(True)), "file_path", "left"
    ).withColumn("_live", F.coalesce(F.col("_live"), F.lit(False)))
    reclaim = ~F.col("_live") & (F.col("modified_at") < utc_literal(cutoff))
    small = F.col("_live") & (F.col("size_bytes") < F.lit(small_bytes))
    return marked.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.count_if(F.col("_live")).alias("live_files"),
        F.coalesce(F.sum(F.when(F.col("_live"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("live_bytes"),
        F.count_if(small).alias("small_files"),
        F.count_if(reclaim).alias("reclaimable_files"),
        F.coalesce(F.sum(F.when(reclaim, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("reclaimable_bytes"),
    )


def dangling_live_files(inventory: DataFrame, live: DataFrame) -> DataFrame:
    """Live references to files that storage no longer holds."""
    stored = inventory.select("file_path").distinct()
    return live.join(stored, "file_path", "left_anti").select(
        "file_path", "table_name", "table_version", "added_at"
    )
