"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import new_run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read again: later steps neither repeat its work nor
    lose it with an executor."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df``, a table of a few short columns, marked for broadcast if it has no more than ``max_rows``.

    A larger one is left to the join that Spark chooses.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def limit_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Have Spark send Python workers at most ``rows`` rows at a time, for whole texts can be long.

    This lowers the session's own setting and never raises it.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)
