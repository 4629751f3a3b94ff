"""Runnable jobs: each reads the tables it needs from a folder and returns a report.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
dataset per table (``meal_orders.parquet`` and so on), and returns a lazy
DataFrame. The reports themselves live in ``omakase.plans`` and take
DataFrames, so they also run on tables read from CSV or from a catalog.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from omakase.plans import approx, customers, demand, menu, models, operations, quality, retention, revenue, reviews, sales, staff, trends
from omakase.sources import conform
from omakase.session import checkpoint_dir
from omakase.sources.tables import read_table, table_path
from omakase.streaming import orders as streams
from omakase.streaming import upsert


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, total and mean revenue per sales channel."""
    return revenue.revenue_by_channel(_t(spark, tables_dir, "meal_orders"))


def weekend_vs_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday trading days from the daily sheet."""
    return revenue.weekend_vs_weekday(_t(spark, tables_dir, "daily_pnl"))


def holiday_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holidays against regular trading days from the daily sheet."""
    return revenue.holiday_impact(_t(spark, tables_dir, "daily_pnl"))


def delivery_fee_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that carry a delivery fee, per channel."""
    return revenue.delivery_fee_summary(_t(spark, tables_dir, "meal_orders"))


def high_value_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-rated orders above twice the mean order revenue."""
    return revenue.high_value_orders(_t(spark, tables_dir, "meal_orders"))


def quarterly_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's share of its quarter's revenue and its revenue quartile."""
    return revenue.quarterly_revenue_share(_t(spark, tables_dir, "meal_orders"))


def discount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of discounted orders, total and mean discount."""
    return revenue.discount_share(_t(spark, tables_dir, "meal_orders"))


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue from the daily sheet with growth over the previous month."""
    return trends.monthly_revenue_growth(_t(spark, tables_dir, "daily_pnl"))


def yoy_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue against the same month of the previous year."""
    return trends.yoy_revenue_growth(_t(spark, tables_dir, "daily_pnl"))


def revenue_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 30-row moving average of daily revenue and the deviation from it."""
    return trends.revenue_moving_average(_t(spark, tables_dir, "daily_pnl"))


def weekly_channel_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly revenue per channel with week-over-week growth."""
    return trends.weekly_channel_growth(_t(spark, tables_dir, "meal_orders"))


def daily_channel_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, daily revenue with a trailing seven-row moving average."""
    return trends.daily_channel_moving_average(_t(spark, tables_dir, "meal_orders"))


def monthly_category_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units and revenue per category with growth."""
    return trends.monthly_category_growth(_t(spark, tables_dir, "order_items"))


def customer_monthly_spend_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's monthly spend with change against their previous ordering month."""
    return trends.customer_monthly_spend_growth(_t(spark, tables_dir, "meal_orders"))


def revenue_rollup_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by year, quarter and month with subtotals and a grand total."""
    return trends.revenue_rollup_calendar(_t(spark, tables_dir, "meal_orders"))


def monthly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and gross profit per category per month."""
    return menu.monthly_category_sales(_t(spark, tables_dir, "order_items"))


def most_expensive_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten items with the highest mean selling price."""
    return menu.most_expensive_items(_t(spark, tables_dir, "order_items"))


def channel_category_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue, profit and margin per channel and category."""
    return menu.channel_category_profit(_t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "meal_orders"))


def top_items_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's top three items by units, ties kept."""
    return menu.top_items_per_year(_t(spark, tables_dir, "order_items"))


def order_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty latest orders with diner, item and review details."""
    return menu.order_profiles(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "diners"), _t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "reviews"))


def basket_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value, tip, rating and discount by basket size band."""
    return menu.basket_size_summary(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "order_items"))


def menu_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly price range and units for every item."""
    return menu.menu_price_history(_t(spark, tables_dir, "order_items"))


def top_items_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's top five items by units, ties kept."""
    return menu.top_items_per_month(_t(spark, tables_dir, "order_items"))


def category_share_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of units sold within its month."""
    return menu.category_share_of_month(_t(spark, tables_dir, "order_items"))


def segment_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated orders per order segment."""
    return customers.segment_order_summary(_t(spark, tables_dir, "meal_orders"))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen diners with the highest total spend."""
    return customers.top_customers_by_spend(_t(spark, tables_dir, "diners"), _t(spark, tables_dir, "meal_orders"))


def best_customer_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-spending customer in each order segment, ties kept."""
    return customers.best_customer_per_segment(_t(spark, tables_dir, "meal_orders"))


def alcohol_preference_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, orders, revenue, tips and ratings by alcohol flag."""
    return customers.alcohol_preference_summary(_t(spark, tables_dir, "diners"), _t(spark, tables_dir, "meal_orders"))


def customer_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diners per segment with local and alcohol shares."""
    return customers.customer_segment_mix(_t(spark, tables_dir, "diners"))


def rating_gap_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean order rating against mean review rating per diner segment."""
    return customers.rating_gap_by_segment(_t(spark, tables_dir, "diners"), _t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "reviews"))


def same_day_repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who most often order twice or more in a day."""
    return customers.same_day_repeat_customers(_t(spark, tables_dir, "meal_orders"))


def segment_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose recorded segment differs from the account's."""
    return customers.segment_mismatch_audit(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "diners"))


def channel_mix_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per segment split by channel."""
    return customers.channel_mix_by_segment(_t(spark, tables_dir, "meal_orders"))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per diner."""
    return customers.customer_360(_t(spark, tables_dir, "diners"), _t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "reviews"))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores."""
    return customers.rfm_scores(_t(spark, tables_dir, "meal_orders"))


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and party size by weekday and hour."""
    return customers.hourly_demand_profile(_t(spark, tables_dir, "meal_orders"))


def customer_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty repeat customers with the longest span of orders."""
    return retention.customer_lifespan(_t(spark, tables_dir, "meal_orders"))


def first_order_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers ordering again within 30 days of their first order."""
    return retention.first_order_retention(_t(spark, tables_dir, "meal_orders"))


def order_interval_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the shortest mean gap between orders."""
    return retention.order_interval_stats(_t(spark, tables_dir, "meal_orders"))


def days_to_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty diners who waited longest before their first order."""
    return retention.days_to_first_order(_t(spark, tables_dir, "diners"), _t(spark, tables_dir, "meal_orders"))


def churn_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churned and active customers per diner segment with mean lifetime revenue."""
    return retention.churn_by_segment(_t(spark, tables_dir, "diners"), _t(spark, tables_dir, "meal_orders"))


def customer_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last order, orders, active days and revenue per customer."""
    return retention.customer_activity_summary(_t(spark, tables_dir, "meal_orders"))


def customer_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the previous order for every order of a known customer."""
    return retention.customer_order_gaps(_t(spark, tables_dir, "meal_orders"))


def cohort_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts and the share ordering in each later month."""
    return retention.cohort_retention_matrix(_t(spark, tables_dir, "meal_orders"))


def customer_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers still ordering k 30-day periods after their first order."""
    return retention.customer_survival_curve(_t(spark, tables_dir, "meal_orders"))


def staff_tenure_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, staff still working and mean tenure per role."""
    return staff.staff_tenure_by_role(_t(spark, tables_dir, "staff"))


def staff_headcount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end headcount, hires and leavers per role."""
    return staff.staff_headcount_by_month(_t(spark, tables_dir, "staff"))


def customer_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean review rating minus mean order rating per diner segment, columns read by position."""
    diners, orders, reviews = customers.read_rating_gap_inputs(
        spark,
        table_path(tables_dir, "diners"),
        table_path(tables_dir, "meal_orders"),
        table_path(tables_dir, "reviews"),
    )
    return customers.customer_rating_gap(diners, orders, reviews)


def order_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each data-quality check across orders, sold units and reviews."""
    return quality.order_quality_audit(
        _t(spark, tables_dir, "meal_orders"),
        _t(spark, tables_dir, "order_items"),
        _t(spark, tables_dir, "reviews"),
        _t(spark, tables_dir, "diners"),
    )


def reconcile_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's order-log revenue against the daily profit-and-loss sheet."""
    return quality.reconcile_daily_revenue(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "daily_pnl"))


def _conformed(spark: SparkSession, table: str, outputs: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Write a conformed table and its quarantine, and return the written table."""
    return spark.read.parquet(conform.write_conformed(*outputs, _run_dir(spark, f"conform_{table}"), table))


def conform_meal_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed order log; invalid rows go to its quarantine."""
    return _conformed(spark, "meal_orders", conform.conform_meal_orders(_t(spark, tables_dir, "meal_orders")))


def conform_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold units with normalised text, item key and known-order flag."""
    return _conformed(spark, "order_items", conform.conform_order_items(_t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "meal_orders")))


def conform_diners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diner accounts with boolean flags and dates."""
    return _conformed(spark, "diners", conform.conform_diners(_t(spark, tables_dir, "diners")))


def conform_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews without exact repeats, with normalised text and known-order flag."""
    return _conformed(spark, "reviews", conform.conform_reviews(_t(spark, tables_dir, "reviews"), _t(spark, tables_dir, "meal_orders")))


def conform_daily_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sheet keyed by business_date with boolean flags."""
    return _conformed(spark, "daily_pnl", conform.conform_daily_pnl(_t(spark, tables_dir, "daily_pnl")))


def conform_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff list with parsed dates; impossible tenures quarantined."""
    return _conformed(spark, "staff", conform.conform_staff(_t(spark, tables_dir, "staff")))


def promo_code_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which order segments use each promo code."""
    return operations.promo_code_by_segment(_t(spark, tables_dir, "meal_orders"))


def review_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, ratings and blank texts per review source and month."""
    return operations.review_source_mix(_t(spark, tables_dir, "reviews"))


def staff_wage_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff employed and their mean wage per month and role, with the month's labour cost."""
    return staff.staff_wage_rate_by_month(_t(spark, tables_dir, "staff"), _t(spark, tables_dir, "daily_pnl"))


def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month."""
    return approx.approx_distinct_customers_monthly(_t(spark, tables_dir, "meal_orders"))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per channel."""
    return approx.approx_order_value_quantiles(_t(spark, tables_dir, "meal_orders"))


def approx_heavy_hitter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu items each making up at least one percent of units sold."""
    return approx.approx_heavy_hitter_items(_t(spark, tables_dir, "order_items"))


def approx_quarter_quartile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate revenue quartile cut points per calendar quarter."""
    return approx.approx_quarter_quartile_bounds(_t(spark, tables_dir, "meal_orders"))


def approx_customer_spend_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of customer spend per order segment."""
    return approx.approx_customer_spend_percentiles(_t(spark, tables_dir, "meal_orders"))


# --- upserts and streams ------------------------------------------------------
# These run to completion over the table given, writing into a fresh folder
# under the session's shared checkpoint folder, and return the final result.


def _run_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), "omakase-runs", f"{name}-{uuid.uuid4().hex}")


def _table_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return streams.read_table_stream(spark, streams.as_stream_path(table_path(tables_dir, table)), table)


def _streamed_orders(spark: SparkSession, tables_dir: str, late: bool) -> DataFrame:
    """Current orders after streaming the whole log."""
    run = _run_dir(spark, "order_versions")
    versions = os.path.join(run, "versions")
    streams.start_order_versions(_table_stream(spark, tables_dir, "meal_orders"), versions, os.path.join(run, "_checkpoint")).awaitTermination()
    return streams.current_orders(spark, versions, late)


def current_orders_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the order log into a table of current orders, one arrival year per batch."""
    table = os.path.join(_run_dir(spark, "current_orders_upsert"), "table")
    for name, arrived in upsert.arrival_batches(_t(spark, tables_dir, "meal_orders")).items():
        upsert.upsert_orders(table, arrived, name)
    return upsert.read_current_orders(spark, table)


def stream_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every order of the streamed log."""
    return _streamed_orders(spark, tables_dir, late=True)


def stream_ingest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order log into an append-only conformed orders table (invalid rows quarantined)."""
    run = _run_dir(spark, "stream_ingest_orders")
    query = streams.start_ingest_orders(_table_stream(spark, tables_dir, "meal_orders"), run, os.path.join(run, "_checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(os.path.join(run, "orders")).drop("batch")


def stream_late_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order log and divert records more than two days late into a quarantine table."""
    run = _run_dir(spark, "stream_late_row_quarantine")
    out = os.path.join(run, "late_rows")
    query = streams.start_late_row_quarantine(_table_stream(spark, tables_dir, "meal_orders"), out, os.path.join(run, "_checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order count, revenue and mean rating of the streamed log, following order corrections."""
    return streams.daily_kpis(_streamed_orders(spark, tables_dir, late=True))


def stream_channel_revenue_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly order count and revenue per channel of the streamed log, late records set aside."""
    return streams.channel_windows(_streamed_orders(spark, tables_dir, late=False), 60, 60)


def stream_sliding_channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour revenue per channel of the streamed log, in windows sliding every fifteen minutes."""
    return streams.channel_windows(_streamed_orders(spark, tables_dir, late=False), 60, 15)


def stream_visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer visits (orders separated by three idle hours or more) from the streamed log."""
    return streams.visit_sessions(_streamed_orders(spark, tables_dir, late=False))


def stream_review_ratings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily review counts and ratings per source of the streamed reviews, repeated deliveries dropped."""
    run = _run_dir(spark, "stream_review_ratings_daily")
    out = os.path.join(run, "reviews")
    streams.start_reviews(_table_stream(spark, tables_dir, "reviews"), out, os.path.join(run, "_checkpoint")).awaitTermination()
    return streams.review_ratings_daily(spark.read.parquet(out))


def stream_low_review_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poor reviews, each with the order it is about, from the streams of both."""
    run = _run_dir(spark, "stream_low_review_alerts")
    out = os.path.join(run, "alerts")
    reviews, orders = (_table_stream(spark, tables_dir, t) for t in ("reviews", "meal_orders"))
    streams.start_low_review_alerts(reviews, orders, out, os.path.join(run, "_checkpoint")).awaitTermination()
    return streams.low_review_alerts(spark.read.parquet(out))


def revenue_exponential_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-and-trend exponential smoothing of daily revenue with one-step forecasts."""
    return trends.revenue_exponential_smoothing(_t(spark, tables_dir, "daily_pnl"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late order records reach the log, by arrival month and lateness band."""
    return quality.late_arrival_report(_t(spark, tables_dir, "meal_orders"))


def review_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, reviewed orders, coverage and review against order ratings."""
    return quality.review_coverage_by_month(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "reviews"))


def item_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, confidence and lift of items sold together in an order."""
    return menu.item_pair_affinity(_t(spark, tables_dir, "order_items"))


def customer_kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five customer clusters on standardised recency, frequency and spend."""
    return models.customer_kmeans_clusters(_t(spark, tables_dir, "meal_orders"))


def churn_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each customer orders nothing in the 90 days after mid-2024."""
    scored = models.churn_propensity_model(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "diners"))
    return scored.select("customer_id", "probability")


def review_rating_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a review from 2023 on rates the order 4 or more, from its text."""
    return models.review_rating_classifier(_t(spark, tables_dir, "reviews")).select("order_id", "review_date", "probability")


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gross revenue forecast for November and December 2024, with the actuals."""
    return models.daily_revenue_forecast(_t(spark, tables_dir, "daily_pnl"))


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommended menu items per customer from purchase behaviour."""
    return models.item_recommendations(_t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "meal_orders"))


def customer_ltv_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted revenue of each customer over the twelve months after the log ends."""
    return models.customer_ltv_prediction(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "diners")).select(
        "customer_id", "predicted_revenue"
    )


def order_rating_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated guest rating of every current order that has none."""
    return models.order_rating_imputation(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "reviews")).select(
        "order_id", "imputed_rating"
    )


def promo_code_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per promo code, and for orders without one: orders, revenue, discount and rating."""
    return operations.promo_code_effectiveness(_t(spark, tables_dir, "meal_orders"))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and tip rate per month, payment method and channel."""
    return operations.payment_method_mix(_t(spark, tables_dir, "meal_orders"))


def wait_time_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean guest rating and share of low ratings per channel and waiting-time band."""
    return operations.wait_time_vs_rating(_t(spark, tables_dir, "meal_orders"))


def table_turnover_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seated orders per table and hour, with mean party size and wait."""
    return operations.table_turnover_by_hour(_t(spark, tables_dir, "meal_orders"))


def labor_cost_ratio_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labour, food and prime cost as shares of gross revenue per month of the daily sheet."""
    return operations.labor_cost_ratio_by_month(_t(spark, tables_dir, "daily_pnl"))


def item_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each menu item expected in each of the last eight weeks of 2024, beside those sold."""
    return demand.item_demand_forecast(_t(spark, tables_dir, "order_items"))


def order_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each later version of an order changed."""
    return quality.order_change_log(_t(spark, tables_dir, "meal_orders"))


def review_words_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the reviews with the mean rating of those that use them."""
    return reviews.review_words_by_rating(_t(spark, tables_dir, "reviews"))


def frequent_item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three or more menu items that guests often order together."""
    return menu.frequent_item_sets(_t(spark, tables_dir, "order_items"))


def menu_price_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each menu item brought per month against the menu price in force."""
    return menu.menu_price_shortfall(_t(spark, tables_dir, "order_items"))


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers over the week, month and year up to each day, from stored daily summaries."""
    stored = os.path.join(_run_dir(spark, "rolling_active_customers"), "daily_customers")
    approx.daily_customer_sketches(_t(spark, tables_dir, "meal_orders")).write.parquet(stored)
    return approx.active_customers(spark.read.parquet(stored))


def sales_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of sales: each order's revenue divided among the items sold in it."""
    facts = sales.sales_facts(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "diners"))
    stored = os.path.join(_run_dir(spark, "sales_fact_table"), "sales")
    facts.write.parquet(stored)
    return spark.read.parquet(stored)


def order_item_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's revenue and discount against the prices of the units sold in it."""
    return sales.order_item_reconciliation(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "order_items"))


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue changed after the month closed."""
    return sales.month_close_restatement(_t(spark, tables_dir, "meal_orders"))


def kitchen_load_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders waiting at the same time on each day, with the time of the peak."""
    return sales.kitchen_load_by_day(_t(spark, tables_dir, "meal_orders"))


def menu_engineering_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's menu items as stars, plowhorses, puzzles and dogs."""
    return menu.menu_engineering_matrix(_t(spark, tables_dir, "order_items"))


def first_order_items_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which items of a first order go with coming back within 30 days."""
    return retention.first_order_items_retention(_t(spark, tables_dir, "meal_orders"), _t(spark, tables_dir, "order_items"))


def signup_source_first_year_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-year spend of the diners won through each signup source."""
    return retention.signup_source_first_year_value(_t(spark, tables_dir, "diners"), _t(spark, tables_dir, "meal_orders"))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reviews talk about, and each topic's share over the months."""
    return reviews.review_topics(_t(spark, tables_dir, "reviews"))
