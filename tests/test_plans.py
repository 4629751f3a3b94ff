"""Physical-plan checks: no Python UDFs, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from omakase import jobs
from tests.conftest import tables_dir

BATCH_JOBS = [
    "revenue_by_channel", "weekend_vs_weekday", "holiday_impact", "delivery_fee_summary", "high_value_orders",
    "discount_share", "monthly_revenue_growth", "yoy_revenue_growth", "revenue_moving_average",
    "weekly_channel_growth", "daily_channel_moving_average", "monthly_category_growth",
    "customer_monthly_spend_growth", "revenue_rollup_calendar", "monthly_category_sales", "most_expensive_items",
    "channel_category_profit", "top_items_per_year", "order_profiles", "basket_size_summary",
    "menu_price_history", "top_items_per_month", "category_share_of_month", "segment_order_summary",
    "top_customers_by_spend", "best_customer_per_segment", "alcohol_preference_summary", "customer_segment_mix",
    "rating_gap_by_segment", "customer_rating_gap", "same_day_repeat_customers", "segment_mismatch_audit",
    "channel_mix_by_segment", "customer_360", "hourly_demand_profile", "customer_lifespan",
    "first_order_retention", "order_interval_stats", "days_to_first_order", "churn_by_segment",
    "customer_activity_summary", "cohort_retention_matrix", "customer_survival_curve", "staff_tenure_by_role",
    "staff_headcount_by_month", "order_quality_audit", "late_arrival_report", "review_coverage_by_month",
    "item_pair_affinity", "reconcile_daily_revenue", "conform_meal_orders",
    "conform_order_items", "conform_diners", "conform_reviews", "conform_daily_pnl", "conform_staff",
    "approx_distinct_customers_monthly", "approx_order_value_quantiles", "approx_heavy_hitter_items",
    "approx_quarter_quartile_bounds", "approx_customer_spend_percentiles",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.revenue_by_channel(spark, tables_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: struct<")[1]
    assert "customer_segment" not in read and "promo_code" not in read
    assert "channel" in read and "revenue" in read


def test_filters_reach_the_scan(spark):
    plan = _plan(jobs.segment_order_summary(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    plan = _plan(jobs.customer_lifespan(spark, tables_dir("sf0.001")))
    assert "IsNotNull(order_id)" in plan


def test_audit_counts_per_key_instead_of_joining_rows(spark):
    plan = _plan(jobs.order_quality_audit(spark, tables_dir("sf0.001")))
    assert "Join" not in plan
