"""Reading a table of an operational database through JDBC, in parallel ranges.

The product dimension's source lives in a relational database. ``read_jdbc`` reads it
with one query per range of a numeric, date or timestamp column, so each executor task
fetches its own slice; filters on the returned DataFrame are pushed into each query's
WHERE clause. Without a partition column the read is a single query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The rows of ``table`` at ``url``; split into ``num_partitions`` range queries on
    ``partition_column`` when given.

    The bounds only decide the stride of the ranges: rows outside them are still read
    (by the first and last range), so every row is returned exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """``(min, max)`` of ``column``, computed by the database in one small query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = read_jdbc(spark, url, query, properties=properties).first()
    return row["lo"], row["hi"]
