"""Reading the named source tables of a lakehouse folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``): the bronze feeds,
the landing lines, the operational catalog and the platform logs. Column pruning and
filters reach these scans, so a job reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.sources.storage import is_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the lakehouse folder ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_source_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The table ``name`` as a file stream: each new Parquet file of the table becomes
    (part of) a micro-batch, oldest first. The schema is taken from the table as it is.

    A table that is a folder of part files is followed itself; for one that is a single
    file, the folder around it is followed and only that file is read."""
    path = table_path(folder, name)
    stream = spark.readStream.schema(read_source(spark, folder, name).schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))
