"""Approximate statistics: distinct counts, percentiles and heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), which aggregate
partially on every partition, so a hot group never gathers its rows in one
task. Each percentile is an actual input value whose rank error is bounded by
``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omakase.functions import canonical_channel, month_text
from omakase.operators.versions import current_orders

# Relative standard error of the distinct-count sketch; 1% keeps estimates
# well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Sketches of 2**14 registers have a standard error of 0.8% and take 16 KB a day.
SKETCH_BITS = 14
# percentile_approx accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _percentiles(col: str, targets: list[float], names: list[str], dtype: str) -> list:
    p = F.percentile_approx(col, targets, PERCENTILE_ACCURACY)
    return [p[i].cast(dtype).alias(n) for i, n in enumerate(names)]


def approx_distinct_customers_monthly(meal_orders: DataFrame) -> DataFrame:
    """Approximate distinct ordering customers per month, with the exact distinct order count."""
    rows = meal_orders.filter(F.col("date_").isNotNull() & F.col("customer_id").isNotNull()).select(
        month_text(F.col("date_")).alias("month"), "order_id", "customer_id"
    )
    # Exact distinct orders: dedup (month, order_id) map-side, then count per month.
    orders = rows.select("month", "order_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("orders"))
    customers = rows.groupBy("month").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("distinct_customers")
    )
    return customers.join(orders, "month").select("month", "distinct_customers", "orders")


def approx_order_value_quantiles(meal_orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per canonical channel."""
    cur = current_orders(meal_orders).filter(F.col("revenue").isNotNull())
    return cur.groupBy(canonical_channel(F.col("channel")).alias("channel")).agg(
        F.count(F.lit(1)).alias("order_count"),
        *_percentiles("revenue", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "decimal(18,2)"),
    )


def approx_quarter_quartile_bounds(meal_orders: DataFrame) -> DataFrame:
    """Approximate revenue quartile cut points of the orders in each calendar quarter."""
    cur = current_orders(meal_orders).filter(
        F.col("year").isNotNull() & F.col("quarter").isNotNull() & F.col("revenue").isNotNull()
    )
    return cur.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("order_count"),
        *_percentiles("revenue", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], "decimal(18,2)"),
    )


def approx_customer_spend_percentiles(meal_orders: DataFrame) -> DataFrame:
    """Approximate percentiles of total customer spend within each order segment."""
    cur = current_orders(meal_orders).filter(F.col("customer_id").isNotNull())
    spend = cur.groupBy("customer_segment", "customer_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("spend")
    )
    return spend.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        *_percentiles("spend", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "decimal(28,2)"),
    )


def approx_heavy_hitter_items(order_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Menu items that each make up at least ``min_share`` of all units sold.

    Per-item counts are combined map-side, so even an item with a large share
    of all rows reaches the shuffle as one partial count per partition; the
    counts are therefore exact, which is within any error bound. The total
    is one global aggregate used as a scalar subquery.
    """
    counts = order_items.groupBy("item").agg(F.count(F.lit(1)).alias("units"))
    total = order_items.agg(F.count(F.lit(1)).alias("_n")).scalar()
    joined = counts.withColumn("_n", total)
    return (
        joined.withColumn("share", F.col("units") / F.col("_n"))
        .filter(F.col("share") >= min_share)
        .select("item", "units", "share")
        .orderBy(F.col("units").desc())
    )


def daily_customer_sketches(meal_orders: DataFrame) -> DataFrame:
    """One mergeable summary of the ordering customers per day, to be stored; repeats change nothing."""
    known = meal_orders.where("date_ IS NOT NULL AND customer_id IS NOT NULL")
    return known.groupBy(F.col("date_").alias("order_date")).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def active_customers(sketches: DataFrame, days: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Approximate distinct customers over the last ``days`` days up to each day, from daily summaries alone.

    For spans of n days the calendar is cut into blocks of n days. A span is the end
    of one block and the start of the next, and both are running unions within a
    block, so every day costs two unions however long the span is.
    """
    bounds = sketches.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    calendar = bounds.select("first", F.explode(F.sequence("first", "last")).alias("order_date"))
    numbered = calendar.join(sketches, "order_date", "left").withColumn("day", F.datediff("order_date", "first"))
    found = sketches.select("order_date")
    # Days without orders give no summary, not an empty one, which would be of another size.
    union = lambda w: F.when(F.count("customers").over(w) > 0, F.hll_union_agg("customers").over(w))
    for n in days:
        block = Window.partitionBy(F.floor(F.col("day") / n))
        head = numbered.select("order_date", union(block.orderBy("day")).alias("head"))
        tail = numbered.select(F.date_add("order_date", n - 1).alias("order_date"), union(block.orderBy(F.desc("day"))).alias("tail"))
        joined = head.join(tail, "order_date", "left")
        both = F.hll_union(F.coalesce("head", "tail"), F.coalesce("tail", "head"))
        found = found.join(joined.select("order_date", F.hll_sketch_estimate(both).cast("double").alias(f"active_{n}d")), "order_date")
    return found
