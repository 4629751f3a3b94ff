"""Front-of-house reports: promotions, payments, waiting, tables and labour cost.

Every order report works on the current orders (latest record per order_id).
The order day is ``date_``, or the day of ``ordered_at`` where the calendar
columns are missing. Guest ratings outside 1-5 are recording errors, so the
rating measures here use only ratings in that range.

All groupings have few keys (codes, payment methods, bands, tables, hours,
months), so each is one partial aggregate per task followed by a small
shuffle; a code or table that holds most orders only grows one map-side
buffer entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omakase.functions import canonical_channel, double_mean, exact_mean, month_text, round_ratio, squeeze_spaces, trimmed_or_null
from omakase.operators.versions import current_orders
from omakase.plans import sqltext as q

_M = 2

# Waiting time is reported in bands of this many minutes; the last band is open.
WAIT_BAND_MINUTES = 15
WAIT_BAND_CAP = 60

# A guest rating at or below this value counts as a low rating.
LOW_RATING = 2


def _order_day():
    return F.coalesce(F.col("date_"), F.to_date(F.col("ordered_at")))


def _valid_rating():
    return F.when(F.col("rating").between(1, 5), F.col("rating"))


def _money(col):
    return F.sum(col).cast("double")


_SQL_ORDER_DAY = "coalesce(date_, CAST(ordered_at AS DATE))"
_SQL_VALID_RATING = "CASE WHEN rating BETWEEN 1 AND 5 THEN rating END"


def promo_code_effectiveness(meal_orders: DataFrame) -> DataFrame:
    """Per promo code (NULL: orders without a code): orders, revenue, discount and rating.

    ``discount_rate_pct`` is the discount as a share of the pre-discount value
    (revenue plus discount) over orders where both are known.
    ``share_of_orders_pct`` is the code's share of all current orders. The
    total is a window over the grouped rows (one per code), so the orders are
    read and de-duplicated once.
    """
    cur = current_orders(meal_orders).select(
        trimmed_or_null(F.col("promo_code")).alias("promo_code"),
        "revenue",
        "discount",
        _valid_rating().alias("rating"),
    )
    both = F.col("revenue").isNotNull() & F.col("discount").isNotNull()
    per_code = cur.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("_revenue"),
        F.sum("discount").alias("_discount"),
        F.count("revenue").alias("_revenue_n"),
        F.count("discount").alias("_discount_n"),
        F.sum(F.when(both, F.col("discount"))).alias("_disc_known"),
        F.sum(F.when(both, F.col("revenue") + F.col("discount"))).alias("_gross_known"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("rated_orders"),
    )
    per_code = per_code.withColumn("_total", F.sum("orders").over(Window.partitionBy()))
    return per_code.select(
        "promo_code",
        "orders",
        round_ratio(F.col("orders"), F.col("_total"), 2, times=100).alias("share_of_orders_pct"),
        F.col("_revenue").cast("double").alias("total_revenue"),
        round_ratio(F.col("_revenue"), F.col("_revenue_n"), 2, num_scale=_M).alias("avg_revenue"),
        F.col("_discount").cast("double").alias("total_discount"),
        round_ratio(F.col("_discount"), F.col("_discount_n"), 2, num_scale=_M).alias("avg_discount"),
        round_ratio(F.col("_disc_known"), F.col("_gross_known"), 2, _M, _M, times=100).alias("discount_rate_pct"),
        "rated_orders",
        round_ratio(F.col("_rating_sum"), F.col("rated_orders"), 2, num_scale=1).alias("avg_rating"),
    ).orderBy(F.col("orders").desc(), F.col("promo_code").asc_nulls_last())


PROMO_CODE_EFFECTIVENESS_SQL = f"""
WITH cur AS ({q.current_orders()}),
o AS (
  SELECT CASE WHEN trim(promo_code) <> '' THEN trim(promo_code) END AS promo_code,
         revenue, discount, {_SQL_VALID_RATING} AS rating
  FROM cur
),
g AS (
  SELECT promo_code, count(*) AS orders,
         sum(revenue) AS rev, sum(discount) AS disc,
         {q.exact_mean('revenue', 2, 2)} AS avg_revenue,
         {q.exact_mean('discount', 2, 2)} AS avg_discount,
         {q.exact_round(
             'sum(CASE WHEN revenue IS NOT NULL AND discount IS NOT NULL THEN discount END)',
             'sum(CASE WHEN revenue IS NOT NULL AND discount IS NOT NULL THEN revenue + discount END)',
             2, 2, 2, times=100)} AS discount_rate_pct,
         count(rating) AS rated_orders,
         {q.exact_mean('rating', 2, 1)} AS avg_rating
  FROM o GROUP BY promo_code
)
SELECT promo_code, orders,
       {q.exact_round('orders', '(SELECT sum(orders) FROM g)', 2, times=100)} AS share_of_orders_pct,
       CAST(rev AS DOUBLE) AS total_revenue, avg_revenue,
       CAST(disc AS DOUBLE) AS total_discount, avg_discount, discount_rate_pct,
       rated_orders, avg_rating
FROM g ORDER BY orders DESC, promo_code NULLS LAST
"""


def payment_method_mix(meal_orders: DataFrame) -> DataFrame:
    """Per month, payment method and channel: orders, revenue, tips and tip rate.

    ``tip_rate_pct`` is tips as a share of revenue over orders where both are
    known; ``share_of_month_pct`` is the group's share of the month's orders,
    a window over the grouped rows partitioned by month.
    """
    cur = current_orders(meal_orders).select(
        month_text(_order_day()).alias("month"),
        F.lower(trimmed_or_null(F.col("payment_method"))).alias("payment_method"),
        canonical_channel(F.col("channel")).alias("channel"),
        "revenue",
        "tip",
    )
    both = F.col("revenue").isNotNull() & F.col("tip").isNotNull()
    grouped = cur.groupBy("month", "payment_method", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("_revenue"),
        F.sum("tip").alias("_tip"),
        F.sum(F.when(both, F.col("tip"))).alias("_tip_known"),
        F.sum(F.when(both, F.col("revenue"))).alias("_revenue_known"),
    )
    grouped = grouped.withColumn("_month_orders", F.sum("orders").over(Window.partitionBy("month")))
    return grouped.select(
        "month",
        "payment_method",
        "channel",
        "orders",
        round_ratio(F.col("orders"), F.col("_month_orders"), 2, times=100).alias("share_of_month_pct"),
        F.col("_revenue").cast("double").alias("total_revenue"),
        F.col("_tip").cast("double").alias("total_tip"),
        round_ratio(F.col("_tip_known"), F.col("_revenue_known"), 2, _M, _M, times=100).alias("tip_rate_pct"),
    ).orderBy(
        F.col("month").asc_nulls_last(),
        F.col("payment_method").asc_nulls_last(),
        F.col("channel").asc_nulls_last(),
    )


PAYMENT_METHOD_MIX_SQL = f"""
WITH cur AS ({q.current_orders()}),
o AS (
  SELECT strftime({_SQL_ORDER_DAY}, '%Y-%m') AS month,
         lower(CASE WHEN trim(payment_method) <> '' THEN trim(payment_method) END) AS payment_method,
         {q.canonical_channel('channel')} AS channel, revenue, tip
  FROM cur
),
g AS (
  SELECT month, payment_method, channel, count(*) AS orders,
         sum(revenue) AS rev, sum(tip) AS tips,
         {q.exact_round(
             'sum(CASE WHEN revenue IS NOT NULL AND tip IS NOT NULL THEN tip END)',
             'sum(CASE WHEN revenue IS NOT NULL AND tip IS NOT NULL THEN revenue END)',
             2, 2, 2, times=100)} AS tip_rate_pct
  FROM o GROUP BY month, payment_method, channel
)
SELECT month, payment_method, channel, orders,
       {q.exact_round('orders', 'sum(orders) OVER (PARTITION BY month)', 2, times=100)} AS share_of_month_pct,
       CAST(rev AS DOUBLE) AS total_revenue, CAST(tips AS DOUBLE) AS total_tip, tip_rate_pct
FROM g ORDER BY month NULLS LAST, payment_method NULLS LAST, channel NULLS LAST
"""


def wait_time_vs_rating(meal_orders: DataFrame) -> DataFrame:
    """Per channel and waiting-time band: orders, mean rating and share of low ratings.

    Bands are ``WAIT_BAND_MINUTES`` wide from 0, with one open band from
    ``WAIT_BAND_CAP``; a missing or negative wait is its own NULL band.
    ``low_rating_pct`` is the share of rated orders rated ``LOW_RATING`` or less.
    """
    wait = F.col("wait_minutes")
    start = F.when(
        wait >= 0, F.least((F.floor(wait / WAIT_BAND_MINUTES) * WAIT_BAND_MINUTES).cast("int"), F.lit(WAIT_BAND_CAP))
    )
    cur = current_orders(meal_orders).select(
        canonical_channel(F.col("channel")).alias("channel"),
        start.alias("band_start"),
        F.when(wait >= 0, wait).alias("wait_minutes"),
        _valid_rating().alias("rating"),
    )
    label = F.when(F.col("band_start") == WAIT_BAND_CAP, F.concat(F.col("band_start").cast("string"), F.lit("+"))).otherwise(
        F.concat(F.col("band_start").cast("string"), F.lit("-"), (F.col("band_start") + WAIT_BAND_MINUTES - 1).cast("string"))
    )
    grouped = cur.groupBy("channel", "band_start").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_mean(F.col("wait_minutes"), 1, 0).alias("avg_wait_minutes"),
        F.count("rating").alias("rated_orders"),
        exact_mean(F.col("rating"), 2, 1).alias("avg_rating"),
        F.count(F.when(F.col("rating") <= LOW_RATING, 1)).alias("_low"),
    )
    return grouped.select(
        "channel",
        label.alias("wait_band"),
        "band_start",
        "orders",
        "avg_wait_minutes",
        "rated_orders",
        "avg_rating",
        round_ratio(F.col("_low"), F.col("rated_orders"), 2, times=100).alias("low_rating_pct"),
    ).orderBy(F.col("channel").asc_nulls_last(), F.col("band_start").asc_nulls_last())


WAIT_TIME_VS_RATING_SQL = f"""
WITH cur AS ({q.current_orders()}),
o AS (
  SELECT {q.canonical_channel('channel')} AS channel,
         CASE WHEN wait_minutes >= 0
              THEN least(CAST(floor(wait_minutes / {WAIT_BAND_MINUTES}) * {WAIT_BAND_MINUTES} AS INTEGER), {WAIT_BAND_CAP})
         END AS band_start,
         CASE WHEN wait_minutes >= 0 THEN wait_minutes END AS wait_minutes,
         {_SQL_VALID_RATING} AS rating
  FROM cur
)
SELECT channel,
       CASE WHEN band_start = {WAIT_BAND_CAP} THEN CAST(band_start AS VARCHAR) || '+'
            ELSE CAST(band_start AS VARCHAR) || '-' || CAST(band_start + {WAIT_BAND_MINUTES - 1} AS VARCHAR) END AS wait_band,
       band_start, count(*) AS orders,
       {q.exact_mean('wait_minutes', 1, 0)} AS avg_wait_minutes,
       count(rating) AS rated_orders,
       {q.exact_mean('rating', 2, 1)} AS avg_rating,
       {q.exact_round(f'count(CASE WHEN rating <= {LOW_RATING} THEN 1 END)', 'count(rating)', 2, times=100)} AS low_rating_pct
FROM o GROUP BY channel, band_start ORDER BY channel NULLS LAST, band_start NULLS LAST
"""


def table_turnover_by_hour(meal_orders: DataFrame) -> DataFrame:
    """Per table number and order hour: seated orders, mean party size and wait.

    Seated orders are the current orders that carry a table number (only
    dine-in orders do, including dine-in rows whose channel text is missing).
    ``orders_per_service_day`` divides by the number of days with any seated
    order. Party sizes of 0 are not real parties and are left out of the mean.

    One pass: orders are first summed per (table, hour, day); a window per day
    flags one row of each day, and the flags summed over the final rows (one
    per table and hour, a number bounded by the floor plan) give the day count.
    """
    seated = (
        current_orders(meal_orders)
        .filter(F.col("table_no").isNotNull())
        .select(
            "table_no",
            "order_hour",
            _order_day().alias("day"),
            F.when(F.col("party_size") > 0, F.col("party_size")).alias("party_size"),
            F.when(F.col("wait_minutes") >= 0, F.col("wait_minutes")).alias("wait_minutes"),
            "revenue",
        )
    )
    parts = []
    for c in ("party_size", "wait_minutes", "revenue"):
        parts += [F.sum(c).alias(f"_{c}_sum"), F.count(c).alias(f"_{c}_n")]
    per_day = seated.groupBy("table_no", "order_hour", "day").agg(F.count(F.lit(1)).alias("_orders"), *parts)
    first_of_day = F.row_number().over(Window.partitionBy("day").orderBy("table_no", "order_hour")) == 1
    per_day = per_day.withColumn("_first", F.when(first_of_day & F.col("day").isNotNull(), 1).otherwise(0))
    grouped = per_day.groupBy("table_no", "order_hour").agg(
        F.sum("_orders").alias("orders"),
        F.sum("_first").alias("_first"),
        round_ratio(F.sum("_party_size_sum"), F.sum("_party_size_n"), 2).alias("avg_party_size"),
        round_ratio(F.sum("_wait_minutes_sum"), F.sum("_wait_minutes_n"), 1).alias("avg_wait_minutes"),
        round_ratio(F.sum("_revenue_sum"), F.sum("_revenue_n"), 2, num_scale=_M).alias("avg_revenue"),
    )
    grouped = grouped.withColumn("_days", F.sum("_first").over(Window.partitionBy()))
    return grouped.select(
        "table_no",
        "order_hour",
        "orders",
        round_ratio(F.col("orders"), F.col("_days"), 4).alias("orders_per_service_day"),
        "avg_party_size",
        "avg_wait_minutes",
        "avg_revenue",
    ).orderBy("table_no", F.col("order_hour").asc_nulls_last())


TABLE_TURNOVER_BY_HOUR_SQL = f"""
WITH cur AS ({q.current_orders()}),
s AS (
  SELECT table_no, order_hour, {_SQL_ORDER_DAY} AS day,
         CASE WHEN party_size > 0 THEN party_size END AS party_size,
         CASE WHEN wait_minutes >= 0 THEN wait_minutes END AS wait_minutes, revenue
  FROM cur WHERE table_no IS NOT NULL
)
SELECT table_no, order_hour, count(*) AS orders,
       {q.exact_round('count(*)', '(SELECT count(DISTINCT day) FROM s)', 4)} AS orders_per_service_day,
       {q.exact_mean('party_size', 2, 0)} AS avg_party_size,
       {q.exact_mean('wait_minutes', 1, 0)} AS avg_wait_minutes,
       {q.exact_mean('revenue', 2, 2)} AS avg_revenue
FROM s GROUP BY table_no, order_hour ORDER BY table_no, order_hour NULLS LAST
"""


def labor_cost_ratio_by_month(daily_pnl: DataFrame) -> DataFrame:
    """Per month of the daily sheet: labour, food and prime cost as shares of gross revenue.

    Prime cost is food plus labour. ``revenue_per_cover`` uses the days whose
    covers are recorded. Percentages use the days where the parts involved
    are all known, so a missing figure does not skew a share.
    """
    rev, food, labor, covers = (F.col(c) for c in ("gross_revenue", "food_cost", "labor_cost", "covers"))
    rl = rev.isNotNull() & labor.isNotNull()
    rf = rev.isNotNull() & food.isNotNull()
    rp = rl & food.isNotNull()
    rc = rev.isNotNull() & covers.isNotNull()
    grouped = daily_pnl.groupBy(month_text(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.sum(covers).alias("covers"),
        _money(rev).alias("gross_revenue"),
        _money(food).alias("food_cost"),
        _money(labor).alias("labor_cost"),
        round_ratio(F.sum(F.when(rl, labor)), F.sum(F.when(rl, rev)), 2, _M, _M, times=100).alias("labor_pct"),
        round_ratio(F.sum(F.when(rf, food)), F.sum(F.when(rf, rev)), 2, _M, _M, times=100).alias("food_pct"),
        round_ratio(F.sum(F.when(rp, food + labor)), F.sum(F.when(rp, rev)), 2, _M, _M, times=100).alias(
            "prime_cost_pct"
        ),
        round_ratio(F.sum(F.when(rc, rev)), F.sum(F.when(rc, covers)), 2, _M, 0).alias("revenue_per_cover"),
    )
    return grouped.orderBy(F.col("month").asc_nulls_last())


def _sql_share(part: str, known: str, den: str = "gross_revenue", den_scale: int = 2, places: int = 2, times: int = 100):
    return q.exact_round(
        f"sum(CASE WHEN {known} THEN {part} END)", f"sum(CASE WHEN {known} THEN {den} END)", places, 2, den_scale, times
    )


LABOR_COST_RATIO_BY_MONTH_SQL = f"""
SELECT ym AS month, count(*) AS trading_days, sum(covers) AS covers,
       CAST(sum(gross_revenue) AS DOUBLE) AS gross_revenue,
       CAST(sum(food_cost) AS DOUBLE) AS food_cost,
       CAST(sum(labor_cost) AS DOUBLE) AS labor_cost,
       {_sql_share('labor_cost', 'gross_revenue IS NOT NULL AND labor_cost IS NOT NULL')} AS labor_pct,
       {_sql_share('food_cost', 'gross_revenue IS NOT NULL AND food_cost IS NOT NULL')} AS food_pct,
       {_sql_share('food_cost + labor_cost',
                   'gross_revenue IS NOT NULL AND labor_cost IS NOT NULL AND food_cost IS NOT NULL')} AS prime_cost_pct,
       {_sql_share('gross_revenue', 'gross_revenue IS NOT NULL AND covers IS NOT NULL', 'covers', 0, 2, 1)}
           AS revenue_per_cover
FROM (SELECT *, strftime(date, '%Y-%m') AS ym FROM daily_pnl) GROUP BY ym ORDER BY ym NULLS LAST
"""


def promo_code_by_segment(meal_orders: DataFrame) -> DataFrame:
    """Orders, customers and discount per promo code and order segment, with the segment's share of the code's orders."""
    used = current_orders(meal_orders).filter(F.trim("promo_code") != "")
    # Collapse to customers first, so that counting them needs no second copy of the orders.
    by_customer = used.groupBy("promo_code", "customer_segment", "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("discount").alias("_discount")
    )
    grouped = by_customer.groupBy("promo_code", "customer_segment").agg(
        F.sum("_orders").alias("order_count"),
        F.count("customer_id").alias("customer_count"),
        F.sum("_discount").cast("decimal(28,2)").alias("total_discount"),
    )
    of_code = F.sum("order_count").over(Window.partitionBy("promo_code"))
    return grouped.withColumn("code_share_pct", round_ratio(F.col("order_count"), of_code, 2, times=100))


PROMO_CODE_BY_SEGMENT_SQL = f"""
WITH cur AS ({q.current_orders()}),
g AS (
  SELECT promo_code, customer_segment, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
         CAST(sum(discount) AS DECIMAL(28,2)) AS total_discount
  FROM cur WHERE trim(promo_code) <> '' GROUP BY ALL
)
SELECT *, {q.exact_round('order_count', 'sum(order_count) OVER (PARTITION BY promo_code)', 2, times=100)} AS code_share_pct
FROM g
"""


def review_source_mix(reviews: DataFrame) -> DataFrame:
    """Reviews, mean rating and share of blank texts per source and month; exact repeats count once."""
    blank = squeeze_spaces(F.col("review_text")).isNull()
    return (
        reviews.distinct()
        .groupBy("source", month_text(F.col("review_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            double_mean(F.col("rating")).alias("avg_rating"),
            round_ratio(F.count(F.when(blank, 1)), F.count(F.lit(1)), 2, times=100).alias("blank_text_pct"),
        )
    )


REVIEW_SOURCE_MIX_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT source, strftime(review_date, '%Y-%m') AS month, count(*) AS review_count, {q.double_mean('rating')} AS avg_rating,
       {q.exact_round(f"count(*) FILTER (WHERE coalesce(regexp_replace(review_text, '{q.UNICODE_SPACE}', '', 'g'), '') = '')", 'count(*)', 2, times=100)} AS blank_text_pct
FROM r GROUP BY ALL
"""
