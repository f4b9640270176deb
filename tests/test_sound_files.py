"""Files that break a FAIL rule are held back whole, and their mended rows catch up later."""

from pyspark.sql import functions as F

from tierline.plans import jobs
from tierline.plans.sound_files import publish_sound_files
from tierline.sources.tables import read_source


def _fact(df):
    return sorted(map(str, df.drop("_dw_processed_ts").collect()))


def test_held_files(spark, data_dir, scratch):
    """The broken ids are made up for the test."""
    orders, customers, catalog = (read_source(spark, f"{data_dir}/sf0.001", n) for n in ("order_changes", "customer_feed", "product_catalog"))
    whole = _fact(jobs.gold_fct_orders(spark, f"{data_dir}/sf0.001"))
    sound = publish_sound_files(orders, customers, catalog, f"{scratch}/sound")
    assert _fact(spark.read.parquet(sound.fct_orders)) == whole
    assert spark.read.parquet(sound.held_files).count() == spark.read.parquet(sound.held_orders).count() == 0

    bad_orders = [r[0] for r in orders.groupBy("_file_path").count().filter("count > 2").orderBy(F.desc("_file_path")).limit(3).collect()]
    bad_customers = customers.agg(F.max("_file_path")).first()[0]
    # All rows of these files lose their ids; one of the files also gets a sound row.
    broken = orders.withColumn("order_id", F.when(~F.col("_file_path").isin(bad_orders), F.col("order_id")))
    broken_customers = customers.withColumn("customer_id", F.when(F.col("_file_path") != bad_customers, F.col("customer_id")))
    kept = orders.filter(F.col("_file_path").isin(bad_orders)).limit(1)
    run = publish_sound_files(broken.union(kept), broken_customers, catalog, f"{scratch}/broken")
    report = {(r.flow, r.file_path): r.violations for r in spark.read.parquet(run.held_files).collect()}
    assert set(report) == {*(("clean_orders", path) for path in bad_orders), ("clean_customers", bad_customers)}
    assert spark.read.parquet(run.held_orders).count() == orders.filter(F.col("_file_path").isin(bad_orders)).count() + 1
    assert sum(n for (flow, _), n in report.items() if flow == "clean_orders") == spark.read.parquet(run.held_orders).count() - 1
    rest = publish_sound_files(orders.filter(~F.col("_file_path").isin(bad_orders)), customers.filter(F.col("_file_path") != bad_customers), catalog, f"{scratch}/rest")
    published = _fact(spark.read.parquet(run.fct_orders))
    assert published == _fact(spark.read.parquet(rest.fct_orders)) != whole

    published_orders = broken.filter(~F.col("_file_path").isin(bad_orders))
    mended = published_orders.union(orders.filter(F.col("_file_path").isin(bad_orders)))
    assert _fact(spark.read.parquet(publish_sound_files(mended, customers, catalog, f"{scratch}/mended").fct_orders)) == whole

    nothing = orders.withColumn("order_id", F.lit(None).cast("string"))
    assert spark.read.parquet(publish_sound_files(nothing, customers, catalog, f"{scratch}/none").fct_orders).count() == 0
