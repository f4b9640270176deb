"""Streaming change capture: keep an SCD1 or SCD2 table current from a stream of changes.

``apply_changes`` runs a Structured Streaming query whose ``foreachBatch`` step, per
micro-batch:

1. counts every rule on the batch and raises on a FAIL violation (the query stops, the
   checkpoint does not advance, and a restart retries the same batch);
2. logs the batch's rule counts as a ``flow_progress`` event keyed by (flow, batch id);
3. drops DROP violators, excluded columns and rows without a sequence;
4. finds the hash buckets of the keys it touches, reads the stored rows of those
   buckets, recomputes the touched keys from their stored versions plus the batch (SCD2
   keeps each version's sequence, so a late change splits the interval it falls in;
   SCD1 keeps the greatest sequence, so an older late change never wins), and
5. publishes the touched buckets with dynamic partition overwrite.

State lives in the table itself, so no watermark is needed and the result depends only
on the set of changes: replaying a batch, or any split or order of the rows, gives the
same table. A batch touching every bucket rewrites the whole table; the bucket count
bounds the rewrite unit. Single writer per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tierline.operators import cdc
from tierline.operators.quality import Rule, expectation_metrics, keep_valid, raise_on_fail
from tierline.plans.publish import append_progress_event
from tierline.sources.storage import BUCKET, bucket_of, has_partitions, set_table_properties

# Staged buckets go to a sibling folder of the table, one sub-folder per batch id.
STAGING = ".staging"


def merge_changes(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    keys: Sequence[str],
    sequence_by: str,
    scd_type: int,
    buckets: int,
    staging: str,
) -> None:
    """Fold one batch of checked changes into the stored SCD table at ``target``."""
    keys = list(keys)
    tagged = batch.withColumn(BUCKET, bucket_of(keys, buckets))
    if not has_partitions(spark, target, BUCKET):
        table = _capture(tagged.drop(BUCKET), keys, sequence_by, scd_type).withColumn(BUCKET, bucket_of(keys, buckets))
        _publish(table, target)
        return
    touched = [r[0] for r in tagged.select(BUCKET).distinct().collect()]
    if not touched:
        return
    stored = spark.read.option("mergeSchema", "true").parquet(target).filter(F.col(BUCKET).isin(touched))
    touched_keys = tagged.select(*keys).distinct()
    untouched = stored.join(touched_keys, keys, "left_anti")
    previous = stored.join(touched_keys, keys, "left_semi")
    if scd_type == 2:
        previous = previous.drop(cdc.START, cdc.END)
    # a column that appears in a later batch is added; rows stored before it hold NULL
    changes = previous.drop(BUCKET).unionByName(tagged.drop(BUCKET), allowMissingColumns=True)
    recomputed = _capture(changes, keys, sequence_by, scd_type).withColumn(BUCKET, bucket_of(keys, buckets))
    merged = untouched.unionByName(recomputed, allowMissingColumns=True)
    # Spark cannot overwrite files it is reading, so the touched buckets are staged first
    merged.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
    _publish(spark.read.parquet(staging), target)


def _publish(df: DataFrame, target: str) -> None:
    """Replace the buckets present in ``df`` and leave the others (and ``_table.json``)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(target)


def _capture(changes: DataFrame, keys, sequence_by: str, scd_type: int) -> DataFrame:
    if scd_type == 2:
        return cdc.scd2(changes, keys, sequence_by)
    return cdc.scd1(changes, keys, sequence_by)


def apply_changes(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    keys: Sequence[str],
    sequence_by: str,
    scd_type: int,
    rules: Sequence[Rule] = (),
    except_columns: Sequence[str] = (),
    flow: str = "apply_changes",
    event_log: str | None = None,
    buckets: int = 64,
    properties: dict | None = None,
    prepare=None,
):
    """Start the change-capture stream; returns the ``StreamingQuery`` (``availableNow``).

    ``prepare`` optionally maps each micro-batch before the rules (e.g. casts).
    """
    spark = stream.sparkSession
    set_table_properties(spark, target, {**(properties or {}), "scd_type": str(scd_type),
                                         "bucket_keys": ",".join(keys), "buckets": str(buckets)})

    def step(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None:
            batch = prepare(batch)
        batch = batch.persist()
        try:
            if rules:
                rows = expectation_metrics(batch, rules).collect()
                raise_on_fail(rows, flow)
                if event_log:
                    append_progress_event(spark, event_log, flow, f"batch-{batch_id}", rows)
                kept = keep_valid(batch, rules)
            else:
                kept = batch
            kept = kept.drop(*except_columns).filter(F.col(sequence_by).isNotNull())
            merge_changes(spark, kept, target, keys, sequence_by, scd_type, buckets,
                          f"{target}{STAGING}/batch={batch_id}")
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_scd_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored SCD table without its bucket column."""
    return spark.read.option("mergeSchema", "true").parquet(target).drop(BUCKET)


def append_checked(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    rules: Sequence[Rule],
    flow: str,
    event_log: str | None = None,
    properties: dict | None = None,
    cluster_by: Sequence[str] = (),
):
    """Append rows that pass the rules to a checked table, counting WARN violations and
    stopping on FAIL; progress is saved in ``checkpoint`` so a restart resumes."""
    spark = stream.sparkSession
    props = dict(properties or {})
    if cluster_by:
        props["clustering_keys"] = ",".join(cluster_by)
    set_table_properties(spark, target, props)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = expectation_metrics(batch, rules).collect()
            raise_on_fail(rows, flow)
            if event_log:
                append_progress_event(spark, event_log, flow, f"batch-{batch_id}", rows)
            kept = keep_valid(batch, rules)
            if cluster_by:
                kept = kept.sortWithinPartitions(*cluster_by)
            # one folder per batch id: a retried batch replaces its own files only
            kept.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def append_new_changes(stream: DataFrame, target: str, checkpoint: str, identity: Sequence[str], event_time: str):
    """Append each change when it arrives for the first time; drop every redelivery of it.

    Changes are the same when all ``identity`` columns are, where NULL equals NULL. The
    table itself tells what has arrived, so a late change is kept however late it is, and
    the result doesn't depend on how the feed is split into batches. ``event_time`` is one of
    the ``identity`` columns: only stored changes in the batch's range of it are compared.
    A table belongs to one checkpoint, as its folders are named by batch id.
    """
    spark, identity = stream.sparkSession, list(identity)
    stored_schema = StructType([*stream.schema, StructField("batch", LongType())])

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(identity).persist()
        try:
            new = batch
            if has_partitions(spark, target, "batch"):
                time = F.unix_micros(event_time)
                first, last = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in batch.agg(F.min(time), F.max(time)).first())
                # a retried batch is not compared with what it wrote before
                stored = spark.read.schema(stored_schema).parquet(target).filter(F.col("batch") != batch_id)
                stored = stored.filter(F.col(event_time).between(first, last) | F.col(event_time).isNull())
                same = reduce(and_, [batch[c].eqNullSafe(stored[c]) for c in identity])
                new = batch.join(stored, same, "left_anti")
            new.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
