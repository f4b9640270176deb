"""Incremental loading of landed files into a bronze table, each file exactly once.

The bronze table is a folder of batch partitions (``batch=<n>``), one per run that found
new files. Next to it the table keeps a progress log (``_progress``, Parquet: file path
and batch) and its properties (``_table.json``: layer, PII flag, column names in order). A
column whose name can't be told apart in Parquet (by case, or for its characters) is stored
under another one and read back under its own. A run:

1. lists the candidate files (distinct ``file_path`` of the landing lines) and removes
   those already in the progress log with an anti join;
2. stops when nothing is new, so a rerun adds no rows;
3. parses the new files' lines, widening the column list with any new field, and writes
   them as batch ``n + 1`` (overwriting a half-written batch of a run that crashed);
4. appends the batch's files to the progress log, which commits the batch.

Lines that can't be loaded go to the quarantine under the batch's number before it is
committed, so a repeated run replaces them instead of adding them again.

Readers see committed batches only, so a crash between steps 3 and 4 is invisible and
the next run redoes the batch. Batches may carry different columns: the table is read
with ``mergeSchema`` and columns absent from older batches read NULL. A file delivered
again under another name is a new file. Single writer per table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import new_run_folder, shared_listing
from tierline.sources import landing
from tierline.sources.storage import path_exists, set_table_properties, table_properties

PROGRESS = "_progress"
BATCH = "batch"


@dataclass
class LoadResult:
    batch: int | None
    files: int
    columns: list[str]


def _progress(spark: SparkSession, table: str) -> DataFrame | None:
    path = f"{table}/{PROGRESS}"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    progress = _progress(spark, table)
    if progress is None:
        return []
    return sorted(r[0] for r in progress.select(BATCH).distinct().collect())


def _names(properties: dict, kind: str) -> list[str]:
    return json.loads(properties.get(kind, "[]"))


def stored_names(names: Sequence[str]) -> list[str]:
    """What a bronze table's columns are called in its files; names only ever get added at the end."""
    taken = {BATCH, "file_path", "_file_path", "_ingestion_ts"}
    stored = []
    for position, name in enumerate(names):
        plain = re.fullmatch(r"\w+", name, re.ASCII) and name.lower() not in taken
        stored.append(name if plain else f"_field_{position}")
        taken.add(stored[-1].lower())
    return stored


def read_bronze(spark: SparkSession, table: str, only: Sequence[str] | None = None, after: int = 0) -> DataFrame:
    """The committed rows of a bronze table, of the batches ``after`` one, columns in the recorded order.

    With ``only``, just those of its columns, by exact name, that the table has. Names that
    differ only in case can't be told apart in a DataFrame's later steps.
    """
    props = table_properties(spark, table)
    batches = committed_batches(spark, table)
    if not batches:
        raise FileNotFoundError(f"bronze table {table} has no committed batch")
    df = spark.read.option("mergeSchema", "true").parquet(table).filter(F.col(BATCH).isin([b for b in batches if b > after]))
    names = _names(props, "data_columns")
    columns = [*zip(stored_names(names), names, strict=True), ("_file_path", "_file_path"), ("_ingestion_ts", "_ingestion_ts")]
    # A column that was NULL in every batch so far is in no file.
    found = lambda stored: F.col(stored) if stored in df.columns else F.lit(None).cast("string")
    return df.select(*[found(stored).alias(name) for stored, name in columns if only is None or name in only])


def load_new_files(
    lines: DataFrame,
    table: str,
    parse: Callable[[DataFrame, list[str]], tuple[DataFrame, list[str]]],
    properties: dict,
    clock: datetime | None = None,
    quarantine: str | None = None,
) -> LoadResult:
    """Load the files of ``lines`` not loaded before into ``table`` as one new batch.

    The file list never reaches the driver: it stays a DataFrame from the anti join to
    the progress commit.

    ``parse(new_lines, known_columns)`` returns the parsed rows (data columns, then
    ``file_path``) and the data columns' names after widening. Lines that aren't JSON objects
    go to ``quarantine``, if given.
    """
    spark = lines.sparkSession
    clock = clock or datetime.now(timezone.utc)
    progress = _progress(spark, table)
    candidates = lines.select("file_path").distinct()
    if progress is not None:
        candidates = candidates.join(progress.select("file_path"), "file_path", "left_anti")
    props = table_properties(spark, table)
    known = _names(props, "data_columns")
    if candidates.isEmpty():
        return LoadResult(None, 0, known)
    batches = committed_batches(spark, table)
    batch = (max(batches) + 1) if batches else 1
    new_lines = lines.join(candidates, "file_path", "left_semi")
    if quarantine:
        landing.json_quarantine(new_lines).write.mode("overwrite").parquet(f"{quarantine}/{BATCH}={batch}")
    rows, data_columns = parse(new_lines, known)
    out = rows.toDF(*stored_names(data_columns), "_file_path").withColumn("_ingestion_ts", F.lit(clock).cast("timestamp"))
    out.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch}")
    set_table_properties(spark, table, {**properties, "data_columns": json.dumps(data_columns)})
    # the commit: the progress listing was taken when this plan was made, so the anti join
    # still yields exactly this batch's files
    committed = candidates.withColumn(BATCH, F.lit(batch).cast("int"))
    committed.write.mode("append").parquet(f"{table}/{PROGRESS}")
    return LoadResult(batch, spark.read.parquet(f"{table}/{PROGRESS}").filter(F.col(BATCH) == batch).count(),
                      data_columns)


# Parsers for the two landing formats -------------------------------------------------------


def json_parser(lines: DataFrame, known: list[str]) -> tuple[DataFrame, list[str]]:
    """Parse JSON-lines files; new top-level keys are appended to the known columns."""
    objects = landing.json_objects(lines)
    keys = list(known) + [k for k in landing.discover_keys(objects) if k not in known]
    return landing.json_rows(objects, keys), keys


def csv_parser(text_columns: Sequence[str], timestamp_columns: Sequence[str]):
    """Parse CSV files by header name into a fixed set of columns plus ``_rescued_data``."""
    columns = list(text_columns) + list(timestamp_columns) + ["_rescued_data"]

    def parse(lines: DataFrame, known: list[str]) -> tuple[DataFrame, list[str]]:
        return landing.csv_rows(lines, text_columns, timestamp_columns), columns

    return parse


def promote_fields(spark: SparkSession, table: str, fields: Sequence[str], before: str, staging: str) -> None:
    """Turn rescued ``fields`` of a CSV bronze table into text columns in front of the column ``before``.

    Stored rows take their values from ``_rescued_data``, which keeps its other entries and is NULL
    without any. Later files fill the columns if the parser is given them. Only committed batches
    change, one after the other, and keep their numbers and load times; those done before a stop are
    left as they are by the next call. ``staging`` is a new folder. It keeps each batch's new rows, as
    replacing the old ones isn't atomic.
    """
    names = _names(table_properties(spark, table), "data_columns")
    wider = [c for c in names if c not in fields]
    wider[wider.index(before) : wider.index(before)] = fields
    if stored_names(wider) != wider:
        raise ValueError(f"{table}: columns that are stored under other names can't be moved")
    for batch in committed_batches(spark, table):
        rows = spark.read.parquet(f"{table}/{BATCH}={batch}")
        entries = F.from_json("_rescued_data", "map<string,string>")
        value = lambda name: F.coalesce(*[F.col(c) for c in rows.columns if c == name], F.try_element_at(entries, F.lit(name)))
        others = F.map_filter(entries, lambda name, _: ~name.isin(list(fields)))
        rest = F.when(entries.isNull(), F.col("_rescued_data")).when(F.size(others) > 0, F.to_json(others))
        changed = rows.withColumns({**{name: value(name) for name in fields}, "_rescued_data": rest})
        changed.select(*wider, "_file_path", "_ingestion_ts").write.parquet(f"{staging}/{BATCH}={batch}")
        spark.read.parquet(f"{staging}/{BATCH}={batch}").write.mode("overwrite").parquet(f"{table}/{BATCH}={batch}")
    set_table_properties(spark, table, {"data_columns": json.dumps(wider)})


def load_folder(spark: SparkSession, folder: str, checkpoint: str, load: Callable[[DataFrame], LoadResult]) -> None:
    """Pass the lines of the files that are new under ``folder`` to ``load``, and return when all are loaded.

    ``checkpoint`` remembers which files have been seen, so a run only lists the folder and
    reads new files. If a run breaks off, the next one passes the same files again; a ``load``
    that ends in ``load_new_files`` then loads what isn't committed yet.
    """

    def batch(lines: DataFrame, number: int) -> None:
        load(landing.number_lines(lines, f"{new_run_folder(lines.sparkSession, 'landed_lines')}/{number}"))

    with shared_listing(spark):
        files = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
        query = landing.file_lines(files).writeStream.foreachBatch(batch)
        query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def loaded_files(spark: SparkSession, table: str, quarantine: str | None = None) -> DataFrame:
    """What each loaded file has brought: ``file_path, batch, loaded_rows, quarantined_lines`` (blank lines don't count)."""
    files = spark.read.parquet(f"{table}/{PROGRESS}")
    rows = read_bronze(spark, table, ["_file_path"]).groupBy(F.col("_file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("loaded_rows"))
    found = files.join(rows, "file_path", "left")
    if quarantine:
        bad = spark.read.parquet(quarantine).filter("reason <> 'empty'").groupBy("file_path").agg(F.count(F.lit(1)).alias("quarantined_lines"))
        found = found.join(bad, "file_path", "left")
    else:
        found = found.withColumn("quarantined_lines", F.lit(0).cast("long"))
    return found.select("file_path", BATCH, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded_rows", "quarantined_lines")])
