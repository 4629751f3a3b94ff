"""Revenue and profit reports over the order log and the daily sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omakase.functions import exact_mean, round_ratio
from omakase.operators.ranking import exact_ntile
from omakase.operators.versions import current_orders
from omakase.plans import sqltext as q

# Money sums keep the scale of DECIMAL(18,2); ratings DECIMAL(3,1).
_M = 2


def _money(col: str):
    """Exact sum of a money column, as a double (already at two places)."""
    return F.sum(col).cast("double")


def revenue_by_channel(meal_orders: DataFrame) -> DataFrame:
    """Order count, total and mean revenue per channel value as stored."""
    cur = current_orders(meal_orders)
    return (
        cur.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            _money("revenue").alias("total_revenue"),
            exact_mean(F.col("revenue"), 2, _M).alias("avg_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


REVENUE_BY_CHANNEL_SQL = f"""
WITH cur AS ({q.current_orders()})
SELECT channel, count(*) AS order_count,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       {q.exact_mean('revenue', 2, 2)} AS avg_revenue
FROM cur GROUP BY channel ORDER BY total_revenue DESC NULLS LAST
"""


def weekend_vs_weekday(daily_pnl: DataFrame) -> DataFrame:
    """Days, revenue, covers and operating profit per is_weekend value (NULL its own row)."""
    return daily_pnl.groupBy("is_weekend").agg(
        F.when(F.col("is_weekend") == 1, "Weekend").otherwise("Weekday").alias("day_type"),
        F.count(F.lit(1)).alias("day_count"),
        _money("gross_revenue").alias("total_revenue"),
        exact_mean(F.col("covers"), 1, 0).alias("avg_covers"),
        _money("operating_profit").alias("total_op_profit"),
    )


WEEKEND_VS_WEEKDAY_SQL = f"""
SELECT is_weekend,
       CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS day_count,
       CAST(sum(gross_revenue) AS DOUBLE) AS total_revenue,
       {q.exact_mean('covers', 1, 0)} AS avg_covers,
       CAST(sum(operating_profit) AS DOUBLE) AS total_op_profit
FROM daily_pnl GROUP BY is_weekend
"""


def holiday_impact(daily_pnl: DataFrame) -> DataFrame:
    """Days, mean revenue, covers and gross margin per is_holiday value (NULL its own row)."""
    return daily_pnl.groupBy("is_holiday").agg(
        F.when(F.col("is_holiday") == 1, "Holiday").otherwise("Regular Day").alias("day_type"),
        F.count(F.lit(1)).alias("days_count"),
        exact_mean(F.col("gross_revenue"), 2, _M).alias("avg_revenue"),
        exact_mean(F.col("covers"), 1, 0).alias("avg_covers"),
        exact_mean(F.col("gp_margin_pct"), 2, 4).alias("avg_gp_margin"),
    )


HOLIDAY_IMPACT_SQL = f"""
SELECT is_holiday,
       CASE WHEN is_holiday = 1 THEN 'Holiday' ELSE 'Regular Day' END AS day_type,
       count(*) AS days_count,
       {q.exact_mean('gross_revenue', 2, 2)} AS avg_revenue,
       {q.exact_mean('covers', 1, 0)} AS avg_covers,
       {q.exact_mean('gp_margin_pct', 2, 4)} AS avg_gp_margin
FROM daily_pnl GROUP BY is_holiday
"""


def delivery_fee_summary(meal_orders: DataFrame) -> DataFrame:
    """Orders carrying a delivery fee, per channel: count and mean fee, revenue, tip, rating."""
    cur = current_orders(meal_orders).filter(F.col("delivery_fee") > 0)
    return (
        cur.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("delivery_orders"),
            exact_mean(F.col("delivery_fee"), 2, _M).alias("avg_delivery_fee"),
            exact_mean(F.col("revenue"), 2, _M).alias("avg_revenue"),
            exact_mean(F.col("tip"), 2, _M).alias("avg_tip"),
            exact_mean(F.col("rating"), 2, 1).alias("avg_rating"),
        )
        .orderBy(F.col("delivery_orders").desc())
    )


DELIVERY_FEE_SUMMARY_SQL = f"""
WITH cur AS ({q.current_orders()})
SELECT channel, count(*) AS delivery_orders,
       {q.exact_mean('delivery_fee', 2, 2)} AS avg_delivery_fee,
       {q.exact_mean('revenue', 2, 2)} AS avg_revenue,
       {q.exact_mean('tip', 2, 2)} AS avg_tip,
       {q.exact_mean('rating', 2, 1)} AS avg_rating
FROM cur WHERE delivery_fee > 0 GROUP BY channel ORDER BY delivery_orders DESC
"""


def high_value_orders(meal_orders: DataFrame, multiple: int = 2, min_rating: int = 4) -> DataFrame:
    """Well-rated orders whose revenue exceeds ``multiple`` times the mean order revenue.

    The mean is one global aggregate, attached to every order as a scalar
    subquery. The threshold test is done in exact arithmetic:
    ``revenue * count > multiple * sum``.
    """
    cur = current_orders(meal_orders)
    # Scalar subqueries: Spark runs the global aggregate once and inlines the value.
    stats = cur.agg(F.sum("revenue").alias("_sum"), F.count("revenue").alias("_n"))
    joined = cur.withColumn("_sum", stats.select("_sum").scalar()).withColumn("_n", stats.select("_n").scalar())
    keep = (
        F.col("revenue").cast("decimal(38,2)") * F.col("_n").cast("decimal(38,0)")
        > F.lit(multiple).cast("decimal(38,0)") * F.col("_sum").cast("decimal(38,2)")
    ) & (F.col("rating") >= min_rating)
    return (
        joined.filter(keep)
        .select(
            "order_id",
            F.col("date_").alias("order_date"),
            "channel",
            "customer_segment",
            F.col("revenue").cast("double").alias("revenue"),
            F.col("rating").cast("double").alias("rating"),
            "party_size",
            round_ratio(
                F.col("revenue").cast("decimal(38,2)") * F.col("_n").cast("decimal(38,0)"),
                F.col("_sum"),
                2,
                num_scale=2,
                den_scale=2,
            ).alias("times_above_avg"),
        )
        .orderBy(F.col("revenue").desc(), "order_id")
    )


HIGH_VALUE_ORDERS_SQL = f"""
WITH cur AS ({q.current_orders()}),
stats AS (SELECT sum(revenue) AS s, count(revenue) AS n FROM cur)
SELECT order_id, date_ AS order_date, channel, customer_segment,
       CAST(revenue AS DOUBLE) AS revenue, CAST(rating AS DOUBLE) AS rating, party_size,
       {q.exact_round('revenue * n', 's', 2, 2, 2)} AS times_above_avg
FROM cur, stats
WHERE CAST(revenue * 100 AS HUGEINT) * n > 2 * CAST(s * 100 AS HUGEINT) AND rating >= 4
ORDER BY revenue DESC, order_id
"""


def quarterly_revenue_share(meal_orders: DataFrame, buckets: int = 4) -> DataFrame:
    """Each order's share of its quarter's revenue and its revenue quartile in that quarter.

    The quartile comes from ``exact_ntile``, which numbers rows by
    range-partitioned sorting rather than gathering a quarter into one task and
    writes them to the checkpoint folder. Quarter totals are summed from
    there, so the log is read and de-duplicated once.
    """
    cur = (
        current_orders(meal_orders)
        .filter(F.col("year").isNotNull() & F.col("quarter").isNotNull() & F.col("revenue").isNotNull())
        .select("order_id", F.col("date_").alias("order_date"), "year", "quarter", "revenue")
    )
    tiled = exact_ntile(cur, ["year", "quarter"], ["revenue", "order_id"], buckets, "revenue_quartile")
    totals = tiled.groupBy("year", "quarter").agg(F.sum("revenue").alias("_total"))
    return (
        tiled.join(totals, ["year", "quarter"])
        .select(
            "order_id",
            "order_date",
            "year",
            "quarter",
            F.col("revenue").cast("double").alias("revenue"),
            F.col("_total").cast("double").alias("quarter_total"),
            round_ratio(F.col("revenue"), F.col("_total"), 3, 2, 2, times=100).alias("pct_of_quarter"),
            "revenue_quartile",
        )
    )


QUARTERLY_REVENUE_SHARE_SQL = f"""
WITH cur AS ({q.current_orders()}),
base AS (SELECT order_id, date_ AS order_date, year, quarter, revenue FROM cur
         WHERE year IS NOT NULL AND quarter IS NOT NULL AND revenue IS NOT NULL)
SELECT order_id, order_date, year, quarter, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY year, quarter) AS DOUBLE) AS quarter_total,
       {q.exact_round('revenue', 'sum(revenue) OVER (PARTITION BY year, quarter)', 3, 2, 2, 100)} AS pct_of_quarter,
       CAST(ntile(4) OVER (PARTITION BY year, quarter ORDER BY revenue, order_id) AS INTEGER) AS revenue_quartile
FROM base ORDER BY year, quarter, revenue DESC, order_id
"""


def discount_share(meal_orders: DataFrame) -> DataFrame:
    """One row: orders, discounted orders, discount rate, total and mean discount."""
    cur = current_orders(meal_orders)
    discounted = F.col("discount") > 0
    return (
        cur.agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count(F.when(discounted, 1)).alias("discounted_orders"),
            F.sum("discount").alias("_total_discount"),
            F.sum(F.when(discounted, F.col("discount"))).alias("_disc_sum"),
        )
        .select(
            "total_orders",
            "discounted_orders",
            round_ratio(F.col("discounted_orders"), F.col("total_orders"), 2, times=100).alias(
                "discount_rate_pct"
            ),
            F.col("_total_discount").cast("double").alias("total_discount_given"),
            round_ratio(F.col("_disc_sum"), F.col("discounted_orders"), 2, num_scale=2).alias("avg_discount"),
        )
    )


DISCOUNT_SHARE_SQL = f"""
WITH cur AS ({q.current_orders()}),
agg AS (SELECT count(*) AS total_orders,
               count(CASE WHEN discount > 0 THEN 1 END) AS discounted_orders,
               sum(discount) AS total_discount,
               sum(CASE WHEN discount > 0 THEN discount END) AS disc_sum
        FROM cur)
SELECT total_orders, discounted_orders,
       {q.exact_round('discounted_orders', 'total_orders', 2, times=100)} AS discount_rate_pct,
       CAST(total_discount AS DOUBLE) AS total_discount_given,
       {q.exact_round('disc_sum', 'discounted_orders', 2, 2)} AS avg_discount
FROM agg
"""
