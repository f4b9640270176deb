"""Parsers for landed raw files given as lines.

A landing source is a DataFrame of physical lines: ``file_path, line_number, landed_at,
line`` (``read_landed_lines`` builds one from a folder of raw files). Everything is parsed
with built-in expressions on the executors; the driver only learns the set of top-level
JSON keys and the widest CSV line, both bounded by the width of the schema.

JSON lines: every top-level key becomes a text column (strings decoded, numbers and
booleans as written, nested values as compact JSON, ``null`` as NULL). Lines that are
not one JSON object are quarantined with a reason.

CSV files: line 1 is the file's header. Fields split on commas, double quotes enclose
fields and a doubled quote is a quote; no trimming; empty fields are NULL. Columns are
matched to the header by name, never by position. Header columns outside the fixed set,
fields beyond the header or under a repeated name (named ``_c<position>``) and unparseable timestamps are kept in
a ``_rescued_data`` JSON object.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.json import is_json_object, json_text_map
from tierline.functions.times import parse_utc_timestamp, utc_literal
from tierline.session import new_run_folder

BLANK = r"\A\s*\z"


def file_lines(files: DataFrame) -> DataFrame:
    """Raw lines of a text source with their file, its arrival time and the block that they were read from."""
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame, staging: str) -> DataFrame:
    """``file_lines`` with ``line_number``, counted from 1 in each file. They are stored in the new folder ``staging``.

    A large file is read in blocks by several tasks. A line's number is its place in its block
    plus the lines of the blocks before, so no file has to pass through one task.
    """
    spark = lines.sparkSession
    # Ids rise by one from line to line within a block; stored, they stay the same for all readers.
    lines.withColumn("_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(staging)
    stored = spark.read.parquet(staging)
    blocks = stored.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    numbered = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    number = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return stored.join(numbered, ["file_path", "_block"]).select("file_path", number.cast("int").alias("line_number"), "landed_at", "line")


def read_landed_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Lines of the raw files under ``path`` with their file, arrival time and number.

    A newline ends a line; there is no line after the last one.
    """
    reader = spark.read.option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return number_lines(file_lines(reader.text(path)), new_run_folder(spark, "landed_lines"))


# JSON lines ------------------------------------------------------------------------------


def json_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot load as one JSON object: ``file_path, line_number, reason, line``.

    ``reason`` is ``empty`` for an empty or white-space line, else ``not_json``.
    """
    blank = F.col("line").rlike(BLANK)
    return lines.filter(blank | ~is_json_object("line")).select(
        "file_path",
        "line_number",
        F.when(blank, F.lit("empty")).otherwise(F.lit("not_json")).alias("reason"),
        "line",
    )


def json_objects(lines: DataFrame) -> DataFrame:
    """The loadable lines with their members parsed into ``_fields`` (map<string,string>)."""
    return lines.filter(~F.col("line").rlike(BLANK) & is_json_object("line")).withColumn(
        "_fields", json_text_map("line")
    )


def landed_before(lines: DataFrame, at: datetime) -> DataFrame:
    """The lines of the files that have arrived before ``at``."""
    files = lines.groupBy("file_path").agg(F.min("landed_at").alias("_arrival")).filter(F.col("_arrival") < utc_literal(at))
    return lines.join(files.select("file_path"), "file_path", "left_semi")


def key_occurrences(objects: DataFrame) -> DataFrame:
    """One row per line and top-level key: ``file_path, landed_at, line_number, pos, key,
    is_null``."""
    return objects.select(
        "file_path",
        "landed_at",
        "line_number",
        F.posexplode(F.map_keys("_fields")).alias("pos", "key"),
        "_fields",
    ).select(
        "file_path", "landed_at", "line_number", "pos", "key",
        F.element_at(F.col("_fields"), F.col("key")).isNull().alias("is_null"),
    )


def discover_keys(objects: DataFrame) -> list[str]:
    """Top-level keys in order of first appearance (arrival, file, line, position).

    One aggregation per key; only the key list (the schema width) reaches the driver.
    """
    first = key_occurrences(objects).groupBy("key").agg(
        F.min(F.struct("landed_at", "file_path", "line_number", "pos")).alias("first")
    )
    rows = first.collect()
    rows.sort(key=lambda r: (r["first"]["landed_at"], r["first"]["file_path"], r["first"]["line_number"],
                             r["first"]["pos"], r["key"]))
    return [r["key"] for r in rows]


def json_rows(objects: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One text column per key (NULL when absent or null), plus ``file_path``."""
    return objects.select(
        *[F.element_at(F.col("_fields"), F.lit(k)).alias(k) for k in keys],
        "file_path",
    )


def field_drift_report(lines: DataFrame) -> DataFrame:
    """When each top-level key first appeared and how often it is present (and null)."""
    occ = key_occurrences(json_objects(lines))
    return occ.groupBy(F.col("key").alias("field_name")).agg(
        F.min(F.struct("landed_at", "file_path")).alias("_first"),
        F.countDistinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_null")).alias("null_lines"),
    ).select(
        "field_name",
        F.col("_first.file_path").alias("first_file"),
        F.col("_first.landed_at").alias("first_landed_at"),
        "files",
        "lines",
        "null_lines",
    )


# CSV files -------------------------------------------------------------------------------


def _csv_fields(line: Column, width: int) -> Column:
    schema = ", ".join(f"_c{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, {"escape": '"', "mode": "PERMISSIVE"})
    return F.array(*[parsed[f"_c{i}"] for i in range(width)])


def csv_width(lines: DataFrame) -> int:
    """Upper bound of the fields on any line: commas + 1 (one scalar to the driver)."""
    m = lines.agg(F.max(F.size(F.split(F.col("line"), ",", -1)))).first()[0]
    return int(m or 1)


def csv_headers(lines: DataFrame) -> DataFrame:
    """Each file's header: ``file_path, header`` (line 1, exact text)."""
    return lines.filter(F.col("line_number") == 1).select("file_path", F.col("line").alias("header"))


def header_variants(lines: DataFrame) -> DataFrame:
    """Distinct header lines with their column count, files, data lines and first arrival."""
    per_file = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_number") == 1, F.col("line"))).alias("header"),
        F.count_if(F.col("line_number") > 1).alias("data_lines"),
        F.min("landed_at").alias("landed_at"),
    ).filter(F.col("header").isNotNull())
    return per_file.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("data_lines").alias("data_lines"),
        F.min("landed_at").alias("first_landed_at"),
    ).select(
        "header",
        F.size(F.split(F.col("header"), ",", -1)).cast("int").alias("column_count"),
        "files",
        "data_lines",
        "first_landed_at",
    )


def csv_rows(
    lines: DataFrame,
    text_columns: Sequence[str],
    timestamp_columns: Sequence[str] = (),
    width: int | None = None,
) -> DataFrame:
    """Data lines matched to their file's header by name: the fixed columns, then
    ``_rescued_data`` and ``file_path``.

    ``text_columns`` stay text; ``timestamp_columns`` are parsed as UTC and, when the text
    does not parse, kept in ``_rescued_data`` while the column is NULL.
    """
    width = width or csv_width(lines)
    headers = csv_headers(lines).select("file_path", _csv_fields(F.col("header"), width).alias("_names"))
    data = lines.filter(F.col("line_number") > 1).select(
        "file_path", _csv_fields(F.col("line"), width).alias("_values")
    )
    joined = data.join(headers, "file_path", "inner")
    fixed = list(text_columns) + list(timestamp_columns)

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.element_at(F.col("_values"), F.greatest(pos, F.lit(1))))

    raw_ts = {c: field(c) for c in timestamp_columns}
    parsed_ts = {c: parse_utc_timestamp(raw_ts[c]) for c in timestamp_columns}
    fixed_lit = F.array(*[F.lit(c) for c in fixed])
    # A column without a name of its own goes by its position.
    own = lambda i: F.when(F.array_position(F.col("_names"), F.get(F.col("_names"), i)) == i + 1, F.get(F.col("_names"), i))
    entries = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.struct(
            F.coalesce(own(i), F.concat(F.lit("_c"), i.cast("string"))).alias("k"),
            F.get(F.col("_values"), i).alias("v"),
        ),
    )
    extra = F.filter(entries, lambda e: e["v"].isNotNull() & ~F.array_contains(fixed_lit, e["k"]))
    bad_ts = [
        F.when(raw_ts[c].isNotNull() & parsed_ts[c].isNull(), F.struct(F.lit(c).alias("k"), raw_ts[c].alias("v")))
        for c in timestamp_columns
    ]
    if bad_ts:
        extra = F.concat(extra, F.filter(F.array(*bad_ts), lambda e: e.isNotNull()))
    rescued = F.when(F.size(extra) > 0, F.to_json(F.map_from_entries(extra)))
    return joined.select(
        *[field(c).alias(c) for c in text_columns],
        *[parsed_ts[c].alias(c) for c in timestamp_columns],
        rescued.alias("_rescued_data"),
        "file_path",
    )
