"""Physical plans: no cartesian products or nested-loop joins, no row-at-a-time
Python, and Python batches only where a job needs them."""

import pytest

from mercato import jobs

# Jobs whose plans may hold Arrow-batched pandas steps, and why.
PANDAS_STEPS = {
    "customer_city_variants": "Unicode decomposition of distinct spellings",
    "product_revenue_pareto": "offsets of the distributed ranking scan",
}

PLANNED = [
    "dim_customer", "dim_product", "dim_seller", "dim_date", "fact_orders", "gold_quality_suite",
    "gold_foreign_key_violations", "gold_length_violations", "extract_key_violations", "milestone_order_anomalies",
    "daily_sales_summary", "monthly_revenue_by_category", "monthly_revenue_growth", "running_revenue_by_day",
    "basket_size_distribution", "repeat_customers", "customer_rfm_scores", "monthly_cohort_retention",
    "customer_order_gaps", "customer_city_variants", "approx_distinct_customers_by_month", "top_sellers_by_revenue",
    "revenue_by_seller_state", "seller_daily_revenue_rank", "seller_revenue_concentration", "seller_scorecard",
    "seller_activity_streaks", "cross_state_shipments", "delivery_performance_by_state",
    "top_products_per_category", "freight_ratio_by_category", "order_value_quantiles", "approx_top_products",
    "product_revenue_pareto", "product_measure_outliers", "product_pair_cooccurrence", "feed_partition_offsets",
    "feed_late_messages", "order_status_transitions", "order_status_as_of", "category_demand_forecast",
    "seller_dispatch_deadlines", "order_source_reconciliation",
    "customer_change_history", "orders_with_customer_version", "quality_metric_history",
]


@pytest.mark.parametrize("name", PLANNED)
def test_plan_shape(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PANDAS_STEPS:
        assert "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark, data_root):
    plan = jobs.fact_orders(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.dim_seller(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seller_id:string,seller_zip_code_prefix:string,seller_city:string,seller_state:string>" in text
    df = jobs.revenue_by_seller_state(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "shipping_limit_date" not in text


def test_feed_history_reads_only_records_up_to_the_moment(spark, data_root):
    plan = jobs.order_status_as_of(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(timestamp" in plan
