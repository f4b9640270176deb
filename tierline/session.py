"""Session settings and per-run working folders.

Jobs that write tables (silver, gold, bronze, quarantine, progress logs) put them under the
shared folder the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so two runs never write into each other's tables and no job deletes anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a production session should carry. AQE re-plans joins with measured sizes
# (so a small side is broadcast only after its size is known) and splits skewed join
# partitions; the session zone is UTC because every business time in the tables is UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


LISTING_TASKS = 200


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark lists folders with ``LISTING_TASKS`` tasks at most, several folders in each.

    Otherwise every folder gets a task of its own, up to 10,000 for each listing. What tasks
    report to the driver then outweighs the listing itself.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-changeable settings of ``RECOMMENDED_CONF`` on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    ``spark.checkpoint.dir`` when the session names it, else the context's checkpoint
    folder, else a ``_tierline`` folder inside the session's warehouse location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_tierline"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tierline/{job}/{uuid.uuid4().hex}"
