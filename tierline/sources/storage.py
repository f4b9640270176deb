"""Table storage on Parquet folders: writes with properties, clustered layout, keyed upserts.

A table is a folder of Parquet files. Its properties (layer, PII flag, clustering keys,
comment) live in ``_table.json`` inside the folder; Spark's file index skips names that
start with ``_``, so readers never see it. Small control files are written through the
Hadoop file system of the path, so they work on any store the cluster uses.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import shared_listing

PROPERTIES_FILE = "_table.json"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write (replace) a small UTF-8 control file."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small control file; None when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """TRUE when ``path`` is an existing folder."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """TRUE when ``path`` holds at least one ``column=<value>`` partition folder."""
    fs, hpath = _fs_path(spark, f"{path}/{column}=*")
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Data files (name does not start with ``_`` or ``.``) under a folder, with sizes."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), int(st.getLen())))
    return out


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under a folder, as the file system sums them up."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling job created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def set_table_properties(spark: SparkSession, path: str, properties: dict, comment: str | None = None) -> None:
    """Merge ``properties`` (and a comment) into the table's property file."""
    current = table_properties(spark, path)
    current.update({k: str(v) for k, v in properties.items()})
    if comment is not None:
        current["comment"] = comment
    write_text(spark, f"{path}/{PROPERTIES_FILE}", json.dumps(current, sort_keys=True))


def table_properties(spark: SparkSession, path: str) -> dict:
    text = read_text(spark, f"{path}/{PROPERTIES_FILE}")
    return json.loads(text) if text else {}


def clustered(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Lay rows out by ``keys``: range-partition on them, then sort inside each partition.

    Each output file then covers a narrow, mostly disjoint range of the leading key, and
    Parquet min/max statistics let filtered scans skip files and row groups.
    """
    cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    cluster_by: Sequence[str] = (),
    properties: dict | None = None,
    comment: str | None = None,
    partition_by: Sequence[str] = (),
    partitions: int | None = None,
) -> str:
    """Write ``df`` as a Parquet table, optionally clustered, and record its properties."""
    spark = df.sparkSession
    out = clustered(df, cluster_by, partitions) if cluster_by else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    props = dict(properties or {})
    if cluster_by:
        props["clustering_keys"] = ",".join(cluster_by)
    if props or comment:
        set_table_properties(spark, path, props, comment)
    return path


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def files_for_bytes(total_bytes: int, target_bytes: int) -> int:
    """Number of output files so that each is about ``target_bytes``."""
    return max(1, math.ceil(total_bytes / max(target_bytes, 1)))


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str],
    target_bytes: int = 128 * 1024 * 1024,
    without: Sequence[str] = (),
) -> str:
    """Rewrite the table at ``source`` into ``target`` as fewer, clustered files.

    The file count comes from the bytes on storage (their sum, no data read), so each new
    file lands near ``target_bytes``. The old files stay untouched until the new table is
    complete; the caller then switches readers to ``target``. ``without`` names columns that
    only told the old files' folders apart.
    """
    n = files_for_bytes(stored_bytes(spark, source), target_bytes)
    with shared_listing(spark):
        df = spark.read.parquet(source).drop(*without)
    props = table_properties(spark, source)
    write_table(df, target, "overwrite", cluster_by=keys, properties=props, partitions=n)
    return target


# Keyed upserts on hash buckets ----------------------------------------------------------

BUCKET = "_bucket"


def bucket_of(keys: Sequence[str], buckets: int):
    """The bucket column: ``pmod(xxhash64(keys), buckets)``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int, properties: dict | None = None) -> str:
    """Write a keyed table partitioned into hash buckets, ready for keyed upserts."""
    props = dict(properties or {})
    props.update({"bucket_keys": ",".join(keys), "buckets": str(buckets)})
    write_table(df.withColumn(BUCKET, bucket_of(keys, buckets)), path, "overwrite",
                properties=props, partition_by=(BUCKET,))
    return path


def upsert_bucketed(spark: SparkSession, path: str, updates: DataFrame, staging: str, stored: bool = False) -> int:
    """Replace rows with the same key and insert the rest, rewriting only touched buckets.

    Spark cannot overwrite files it is reading, so the touched buckets are recomputed into
    ``staging`` (a fresh folder of this run, outside the table folder) and then published
    with dynamic partition overwrite. The updates are staged there too, so they are computed once;
    ``stored`` ones, which are read from a table as they are, need no copy. Single writer; readers may see a half-published state while it runs.
    Returns the number of rewritten buckets.
    """
    props = table_properties(spark, path)
    keys = props["bucket_keys"].split(",")
    buckets = int(props["buckets"])
    tagged = updates.withColumn(BUCKET, bucket_of(keys, buckets))
    if not stored:
        tagged.write.mode("overwrite").parquet(f"{staging}/updates")
        tagged = spark.read.parquet(f"{staging}/updates")
    touched = [r[BUCKET] for r in tagged.select(BUCKET).distinct().collect()]
    if not touched:
        return 0
    existing = spark.read.parquet(path).filter(F.col(BUCKET).isin(touched))
    merged = existing.join(tagged.select(*keys), keys, "left_anti").unionByName(tagged)
    merged.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{staging}/buckets")
    staged = spark.read.parquet(f"{staging}/buckets")
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    return len(touched)


def rewrite_buckets(spark: SparkSession, path: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame], staging: str) -> int:
    """Put ``change(rows)`` in place of the rows of some buckets, whose old files are replaced.

    ``touched`` has their numbers in ``_bucket``, in any number of rows; ``change`` keeps the columns. ``staging`` is a fresh
    folder. Other buckets keep their files. Returns the number of rewritten buckets.
    """
    numbers = [r[0] for r in touched.select(BUCKET).distinct().collect()]
    if not numbers:
        return 0
    stored = spark.read.parquet(path)
    rows = change(stored.filter(F.col(BUCKET).isin(numbers))).select(*stored.columns)
    rows.repartition(BUCKET).write.partitionBy(BUCKET).parquet(staging)
    staged = spark.read.schema(stored.schema).parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    # A dynamic overwrite leaves buckets alone that have no rows any more.
    for number in set(numbers) - {r[0] for r in staged.select(BUCKET).distinct().collect()}:
        staged.limit(0).drop(BUCKET).write.mode("overwrite").parquet(f"{path}/{BUCKET}={number}")
    return len(numbers)
