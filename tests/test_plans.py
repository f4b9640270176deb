"""Plan shape: no Python evaluation, filters reach the scan, top-k stays bounded."""

from tierline.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for fn in (jobs.daily_revenue_by_country, jobs.orders_latest_scd1, jobs.audit_expectations,
               jobs.order_rule_metrics, jobs.expired_files):
        plan = _plan(fn(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_audit_filters_are_pushed_and_topk_is_bounded(spark, data_dir):
    plan = _plan(jobs.audit_slow_queries(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(start_time), IsNotNull(total_duration_ms), GreaterThanOrEqual(start_time" in plan
    assert "TakeOrderedAndProject" in plan
    spend = _plan(jobs.audit_spend(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(billing_origin_product), IsNotNull(usage_date), EqualTo(billing_origin_product" in spend
    assert "ReadSchema: struct<usage_date:date,sku_name:string,usage_metadata:struct<cluster_id:string>" in spend


def test_scd2_shuffles_once(spark, data_dir):
    plan = _plan(jobs.orders_latest_scd1(spark, f"{data_dir}/sf0.001"))
    # type 1 is one aggregation with a partial (map-side) step, not a window
    assert "partial_max" in plan and "Window" not in plan
    from tierline.plans import layers

    feed = spark.read.parquet(f"{data_dir}/sf0.001/order_changes.parquet")
    text = _plan(layers.order_history(feed))
    assert text.count("Exchange hashpartitioning") == 1
