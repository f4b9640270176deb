"""Streaming change capture must equal the batch result for any split of the feed."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tierline.operators import cdc
from tierline.plans import jobs, layers
from tierline.sources.storage import BUCKET


def _split_into_files(df, path, parts):
    """Write the feed as ``parts`` files in arrival order, oldest first."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("_ingestion_ts", "_file_path")))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(path)


def _sorted(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_stream_scd2_equals_batch_for_late_changes(spark, data_dir, scratch):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/order_changes.parquet")
    src = f"{scratch}/feed"
    _split_into_files(feed, src, 4)
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(src)
    target = f"{scratch}/clean_orders"
    jobs.stream_order_history(stream, target, f"{scratch}/ckpt", f"{scratch}/events")
    got = spark.read.parquet(target).drop(BUCKET)
    expected = layers.order_history(feed)
    assert _sorted(got) == _sorted(expected.select(*got.columns))
    # four batches logged one event each
    assert spark.read.parquet(f"{scratch}/events").count() == 4


def test_stream_restart_and_replay_change_nothing(spark, data_dir, scratch):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/customer_feed.parquet")
    src = f"{scratch}/feed"
    _split_into_files(feed, src, 3)
    target, ckpt = f"{scratch}/clean_customers", f"{scratch}/ckpt"
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.stream_latest_customers(stream, target, ckpt)
    first = _sorted(spark.read.parquet(target).drop(BUCKET))
    # a restart with no new files resumes from the checkpoint and adds nothing
    jobs.stream_latest_customers(spark.readStream.schema(feed.schema).parquet(src), target, ckpt)
    assert _sorted(spark.read.parquet(target).drop(BUCKET)) == first
    # replaying every change through a fresh checkpoint leaves the table as it is
    jobs.stream_latest_customers(spark.readStream.schema(feed.schema).parquet(src), target, f"{scratch}/ckpt2")
    assert _sorted(spark.read.parquet(target).drop(BUCKET)) == first
    assert first == _sorted(layers.clean_customers(feed))


def test_checked_stream_keeps_warned_and_drops_non_positive(spark, data_dir, scratch):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/order_changes.parquet")
    src = f"{scratch}/feed"
    _split_into_files(feed, src, 2)
    from tierline.plans.specs import ORDER_RULES
    from tierline.streaming.changes import append_checked

    q = append_checked(spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(src),
                       f"{scratch}/checked", f"{scratch}/ckpt", ORDER_RULES, "checked_orders")
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/checked").drop("batch")
    assert got.count() == feed.filter(F.coalesce(F.col("amount") > 0, F.lit(False))).count()


def test_late_changes_stay_and_redeliveries_go(spark, data_dir, scratch):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/order_changes.parquet")
    # several micro-batches of 100 files, with changes of all ages and some redeliveries in each
    feed.union(feed.limit(200)).repartition(210).write.parquet(f"{scratch}/order_changes.parquet")
    got = jobs.stream_order_dedup_watermark(spark, scratch).select(*jobs.ORDER_CHANGE_IDENTITY)
    assert _sorted(got) == _sorted(feed.select(*jobs.ORDER_CHANGE_IDENTITY).distinct())


def test_current_rows_law(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/order_changes.parquet")
    hist = layers.order_history(feed)
    assert _sorted(cdc.current_rows(hist)) == _sorted(layers.latest_orders(feed))
