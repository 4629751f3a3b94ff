"""Retention, churn and customer-activity reports.

Per-customer work is keyed by customer_id, and one account can hold a large
share of all orders. Reports therefore reduce orders to customer-day or
customer-month rows first (a partial aggregate that spreads a hot customer
across the shuffle), so any later per-customer window sees at most one row
per calendar day or month. Per-order sequences use the distributed
``row_number_within`` instead of a per-customer window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omakase.functions import double_ratio, exact_mean, item_name, month_text, months_between_whole, parse_iso_date, round_ratio, squeeze_spaces
from omakase.operators.activity import activity_summary, event_gaps
from omakase.operators.versions import current_orders
from omakase.plans import sqltext as q


def _dated(meal_orders: DataFrame) -> DataFrame:
    return current_orders(meal_orders).filter(F.col("customer_id").isNotNull() & F.col("date_").isNotNull())


def customer_lifespan(meal_orders: DataFrame, min_orders: int = 5, limit: int = 20) -> DataFrame:
    """Repeat customers with the longest span between first and last order."""
    per = (
        _dated(meal_orders)
        .groupBy("customer_id")
        .agg(
            F.min("date_").alias("first_order"),
            F.max("date_").alias("last_order"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("revenue").cast("double").alias("total_spent"),
            exact_mean(F.col("rating"), 2, 1).alias("avg_rating"),
        )
        .filter(F.col("total_orders") >= min_orders)
    )
    return (
        per.select(
            "customer_id",
            "first_order",
            "last_order",
            F.datediff("last_order", "first_order").cast("int").alias("days_as_customer"),
            "total_orders",
            "total_spent",
            "avg_rating",
        )
        .orderBy(F.col("days_as_customer").desc(), "customer_id")
        .limit(limit)
    )


CUSTOMER_LIFESPAN_SQL = f"""
WITH cur AS ({q.current_orders()})
SELECT customer_id, min(date_) AS first_order, max(date_) AS last_order,
       CAST(max(date_) - min(date_) AS INTEGER) AS days_as_customer, count(*) AS total_orders,
       CAST(sum(revenue) AS DOUBLE) AS total_spent, {q.exact_mean('rating', 2, 1)} AS avg_rating
FROM cur WHERE customer_id IS NOT NULL AND date_ IS NOT NULL GROUP BY customer_id HAVING count(*) >= 5
ORDER BY days_as_customer DESC, customer_id LIMIT 20
"""


def _customer_days(meal_orders: DataFrame) -> DataFrame:
    """One row per (customer, order day) with the day's order count."""
    return _dated(meal_orders).groupBy("customer_id", "date_").agg(F.count(F.lit(1)).alias("_k"))


def first_order_retention(meal_orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Share of customers who ordered again 1 to ``within_days`` days after their first order day."""
    days = _customer_days(meal_orders)
    first = F.min("date_").over(Window.partitionBy("customer_id"))
    gap = F.datediff(F.col("date_"), F.col("_first"))
    per = (
        days.withColumn("_first", first)
        .groupBy("customer_id")
        .agg(F.max(((gap >= 1) & (gap <= within_days)).cast("int")).alias("_back"))
    )
    return per.agg(
        F.count(F.lit(1)).alias("total_customers"), F.sum("_back").cast("long").alias("returned_in_30days")
    ).select(
        "total_customers",
        "returned_in_30days",
        round_ratio(F.col("returned_in_30days"), F.col("total_customers"), 2, times=100).alias("retention_rate_pct"),
    )


FIRST_ORDER_RETENTION_SQL = f"""
WITH cur AS ({q.current_orders()}),
o AS (SELECT customer_id, date_ FROM cur WHERE customer_id IS NOT NULL AND date_ IS NOT NULL),
f AS (SELECT customer_id, min(date_) AS first_date FROM o GROUP BY customer_id),
r AS (SELECT DISTINCT o.customer_id FROM o JOIN f ON o.customer_id = f.customer_id
      WHERE o.date_ - f.first_date BETWEEN 1 AND 30),
t AS (SELECT count(*) AS total_customers, count(r.customer_id) AS returned_in_30days
      FROM f LEFT JOIN r ON f.customer_id = r.customer_id)
SELECT total_customers, returned_in_30days,
       {q.exact_round('returned_in_30days', 'total_customers', 2, times=100)} AS retention_rate_pct
FROM t
"""


def order_interval_stats(meal_orders: DataFrame, min_gaps: int = 3, limit: int = 20) -> DataFrame:
    """Customers with the shortest mean gap between consecutive orders.

    With n orders sorted by day the n - 1 gaps telescope, so the mean gap is
    (last - first) / (n - 1). The smallest gap is 0 when two orders share a
    day, else the smallest step between consecutive order days; the largest is
    the largest step. Only customer-day rows are windowed.
    """
    days = _customer_days(meal_orders)
    step = F.datediff(F.col("date_"), F.lag("date_").over(Window.partitionBy("customer_id").orderBy("date_")))
    per = (
        days.withColumn("_step", step)
        .groupBy("customer_id")
        .agg(
            (F.sum("_k") - 1).alias("total_orders"),
            F.datediff(F.max("date_"), F.min("date_")).alias("_span"),
            F.max("_k").alias("_maxk"),
            F.min("_step").alias("_minstep"),
            F.max("_step").alias("_maxstep"),
        )
        .filter(F.col("total_orders") >= min_gaps)
    )
    return (
        per.select(
            "customer_id",
            "total_orders",
            round_ratio(F.col("_span"), F.col("total_orders"), 1).alias("avg_days_between_orders"),
            F.when(F.col("_maxk") >= 2, 0).otherwise(F.col("_minstep")).cast("int").alias("min_gap_days"),
            F.coalesce(F.col("_maxstep"), F.lit(0)).cast("int").alias("max_gap_days"),
        )
        .orderBy(F.col("avg_days_between_orders").asc_nulls_first(), "customer_id")
        .limit(limit)
    )


ORDER_INTERVAL_STATS_SQL = f"""
WITH cur AS ({q.current_orders()}),
g AS (SELECT customer_id, date_ - lag(date_) OVER (PARTITION BY customer_id ORDER BY date_) AS gap
      FROM cur WHERE customer_id IS NOT NULL AND date_ IS NOT NULL),
s AS (SELECT customer_id, count(*) AS total_orders, sum(gap) AS total_gap,
             CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
      FROM g WHERE gap IS NOT NULL GROUP BY customer_id HAVING count(*) >= 3)
SELECT customer_id, total_orders, {q.exact_round('total_gap', 'total_orders', 1)} AS avg_days_between_orders,
       min_gap_days, max_gap_days
FROM s ORDER BY avg_days_between_orders ASC NULLS FIRST, customer_id LIMIT 20
"""


def days_to_first_order(diners: DataFrame, meal_orders: DataFrame, limit: int = 20) -> DataFrame:
    """Diners who waited longest between joining and their first order."""
    first = (
        current_orders(meal_orders)
        .filter(F.col("date_").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("date_").alias("first_order_date"))
    )
    people = diners.select("customer_id", "segment", parse_iso_date(F.col("joined_date")).alias("joined_date"))
    joined = people.join(first, "customer_id").withColumn(
        "days_to_first_order", F.datediff("first_order_date", "joined_date").cast("int")
    )
    return (
        joined.filter(F.col("days_to_first_order") >= 0)
        .select("customer_id", "segment", "joined_date", "first_order_date", "days_to_first_order")
        .orderBy(F.col("days_to_first_order").desc(), "customer_id")
        .limit(limit)
    )


DAYS_TO_FIRST_ORDER_SQL = f"""
WITH cur AS ({q.current_orders()}),
f AS (SELECT customer_id, min(date_) AS first_order_date FROM cur WHERE date_ IS NOT NULL GROUP BY customer_id),
d AS (SELECT customer_id, segment, {q.parse_iso_date('joined_date')} AS joined_date FROM diners)
SELECT d.customer_id, d.segment, d.joined_date, f.first_order_date,
       CAST(f.first_order_date - d.joined_date AS INTEGER) AS days_to_first_order
FROM d JOIN f ON d.customer_id = f.customer_id
WHERE f.first_order_date - d.joined_date >= 0
ORDER BY days_to_first_order DESC, d.customer_id LIMIT 20
"""


def churn_by_segment(
    diners: DataFrame, meal_orders: DataFrame, as_of: str = "2024-12-31", idle_days: int = 90
) -> DataFrame:
    """Per diner segment, churned and active customers and their mean lifetime revenue.

    A customer with a dated order is churned when ``as_of`` minus their last
    order date exceeds ``idle_days``; lifetime revenue is the exact sum over
    all their current orders.
    """
    per = (
        current_orders(meal_orders)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("date_").alias("_last"), F.sum("revenue").alias("_ltv"))
        .filter(F.col("_last").isNotNull())
    )
    churned = F.datediff(F.lit(as_of).cast("date"), F.col("_last")) > idle_days
    grouped = diners.select("customer_id", "segment").join(per, "customer_id").groupBy("segment").agg(
        F.count(F.when(churned, 1)).alias("churned"),
        F.count(F.when(~churned, 1)).alias("active"),
        exact_mean(F.when(churned, F.col("_ltv")), 2, 2).alias("churned_avg_ltv"),
        exact_mean(F.when(~churned, F.col("_ltv")), 2, 2).alias("active_avg_ltv"),
    )
    return grouped.orderBy(F.col("churned").desc())


_CHURNED = "(DATE '2024-12-31' - l.last_date) > 90"
CHURN_BY_SEGMENT_SQL = f"""
WITH cur AS ({q.current_orders()}),
l AS (SELECT customer_id, max(date_) AS last_date, sum(revenue) AS ltv FROM cur
      WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(date_) IS NOT NULL)
SELECT d.segment, count(CASE WHEN {_CHURNED} THEN 1 END) AS churned,
       count(CASE WHEN NOT {_CHURNED} THEN 1 END) AS active,
       {q.exact_mean(f'CASE WHEN {_CHURNED} THEN l.ltv END', 2, 2)} AS churned_avg_ltv,
       {q.exact_mean(f'CASE WHEN NOT {_CHURNED} THEN l.ltv END', 2, 2)} AS active_avg_ltv
FROM l JOIN diners d ON l.customer_id = d.customer_id GROUP BY d.segment ORDER BY churned DESC
"""


def customer_activity_summary(meal_orders: DataFrame) -> DataFrame:
    """First and last order, order count, active days and revenue for every ordering customer."""
    cur = current_orders(meal_orders).filter(F.col("customer_id").isNotNull())
    party = double_ratio(F.sum("party_size"), F.count("party_size")).alias("avg_party_size")
    return activity_summary(cur, "customer_id", "date_", "revenue", party, prefix="_").select(
        "customer_id",
        F.col("_first_date").alias("first_order_date"),
        F.col("_last_date").alias("last_order_date"),
        F.col("_count").alias("order_count"),
        F.col("_active_days").alias("active_days"),
        F.col("_total").cast("decimal(28,2)").alias("total_revenue"),
        "avg_party_size",
    )


CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""
WITH cur AS ({q.current_orders()})
SELECT customer_id, min(date_) AS first_order_date, max(date_) AS last_order_date, count(*) AS order_count,
       count(DISTINCT date_) AS active_days, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
       {q.double_mean('party_size')} AS avg_party_size
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_order_gaps(meal_orders: DataFrame) -> DataFrame:
    """For every order of a known customer, its position and the days since the previous order.

    Orders are numbered per customer in (date_, ordered_at, order_id) order by
    ``row_number_within``; the previous order is then a join on (customer,
    position - 1), whose keys spread even the busiest customer evenly.
    """
    cur = _dated(meal_orders).select("customer_id", "order_id", "date_", "ordered_at")
    gaps = event_gaps(
        cur, "customer_id", ["date_", "ordered_at", "order_id"], "date_", "order_id",
        seq_col="order_seq", prev_col="previous_order_id", gap_col="days_since_previous",
    )
    return gaps.select(
        "customer_id",
        "order_id",
        F.col("date_").alias("order_date"),
        "order_seq",
        "previous_order_id",
        "days_since_previous",
    )


CUSTOMER_ORDER_GAPS_SQL = f"""
WITH cur AS ({q.current_orders()}),
s AS (SELECT customer_id, order_id, date_,
             row_number() OVER (PARTITION BY customer_id ORDER BY date_, ordered_at, order_id) AS seq,
             lag(order_id) OVER (PARTITION BY customer_id ORDER BY date_, ordered_at, order_id) AS previous_order_id,
             lag(date_) OVER (PARTITION BY customer_id ORDER BY date_, ordered_at, order_id) AS pd
      FROM cur WHERE customer_id IS NOT NULL AND date_ IS NOT NULL)
SELECT customer_id, order_id, date_ AS order_date, CAST(seq AS INTEGER) AS order_seq, previous_order_id,
       CAST(date_ - pd AS INTEGER) AS days_since_previous
FROM s
"""


def cohort_retention_matrix(meal_orders: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and the share of each cohort ordering in each later month."""
    months = _dated(meal_orders).groupBy("customer_id", F.trunc("date_", "month").alias("_m")).agg(
        F.count(F.lit(1)).alias("_k")
    )
    with_cohort = months.withColumn("_c", F.min("_m").over(Window.partitionBy("customer_id")))
    active = with_cohort.groupBy("_c", months_between_whole(F.col("_m"), F.col("_c")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_c"))
    return (
        active.withColumn("cohort_size", size)
        .select(
            month_text(F.col("_c")).alias("cohort"),
            "months_since",
            "cohort_size",
            "active_customers",
            round_ratio(F.col("active_customers"), F.col("cohort_size"), 2, times=100).alias("retention_pct"),
        )
        .orderBy("cohort", "months_since")
    )


COHORT_RETENTION_MATRIX_SQL = f"""
WITH cur AS ({q.current_orders()}),
m AS (SELECT DISTINCT customer_id, date_trunc('month', date_) AS mo FROM cur
      WHERE customer_id IS NOT NULL AND date_ IS NOT NULL),
c AS (SELECT customer_id, min(mo) AS cohort_month FROM m GROUP BY customer_id),
a AS (SELECT c.cohort_month,
             CAST((year(m.mo) - year(c.cohort_month)) * 12 + month(m.mo) - month(c.cohort_month) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM m JOIN c ON m.customer_id = c.customer_id GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT strftime(a.cohort_month, '%Y-%m') AS cohort, a.months_since, s.cohort_size, a.active_customers,
       {q.exact_round('a.active_customers', 's.cohort_size', 2, times=100)} AS retention_pct
FROM a JOIN s ON a.cohort_month = s.cohort_month ORDER BY cohort, months_since
"""


def customer_survival_curve(
    meal_orders: DataFrame, as_of: str = "2024-12-31", period_days: int = 30, periods: int = 120
) -> DataFrame:
    """Share of customers still ordering k periods of ``period_days`` after their first order.

    A customer is eligible for every k up to floor((as_of - first) / period)
    and survives for every k up to floor((last - first) / period) as well.
    Counting customers by those two limits gives two histograms of at most
    ``periods + 1`` rows; suffix sums over them give the curve.
    """
    per = _dated(meal_orders).groupBy("customer_id").agg(F.min("date_").alias("_f"), F.max("date_").alias("_l"))
    k_elig = F.floor(F.datediff(F.lit(as_of).cast("date"), F.col("_f")) / period_days)
    k_surv = F.least(k_elig, F.floor(F.datediff(F.col("_l"), F.col("_f")) / period_days))
    limits = per.select(
        F.least(k_elig, F.lit(periods)).cast("int").alias("_ke"), F.least(k_surv, F.lit(periods)).cast("int").alias("_ks")
    ).filter(F.col("_ke") >= 0)
    elig = limits.groupBy(F.col("_ke").alias("period")).agg(F.count(F.lit(1)).alias("_e"))
    surv = limits.groupBy(F.col("_ks").alias("period")).agg(F.count(F.lit(1)).alias("_s"))
    spark: SparkSession = meal_orders.sparkSession
    grid = spark.range(0, periods + 1).select(F.col("id").cast("int").alias("period"))
    hist = grid.join(elig, "period", "left").join(surv, "period", "left").fillna(0, ["_e", "_s"])
    suffix = Window.orderBy(F.col("period").desc()).rowsBetween(Window.unboundedPreceding, 0)
    curve = hist.select(
        "period",
        F.sum("_e").over(suffix).alias("eligible"),
        F.sum("_s").over(suffix).alias("surviving"),
    )
    return (
        curve.filter(F.col("eligible") > 0)
        .select(
            "period",
            "eligible",
            "surviving",
            round_ratio(F.col("surviving"), F.col("eligible"), 2, times=100).alias("survival_pct"),
        )
        .orderBy("period")
    )


CUSTOMER_SURVIVAL_CURVE_SQL = f"""
WITH cur AS ({q.current_orders()}),
p AS (SELECT customer_id, min(date_) AS f, max(date_) AS l FROM cur
      WHERE customer_id IS NOT NULL AND date_ IS NOT NULL GROUP BY customer_id),
k AS (SELECT CAST(range AS INTEGER) AS period FROM range(0, 121)),
c AS (SELECT k.period, count(*) AS eligible,
             count(CASE WHEN p.l - p.f >= 30 * k.period THEN 1 END) AS surviving
      FROM k JOIN p ON DATE '2024-12-31' - p.f >= 30 * k.period GROUP BY k.period)
SELECT period, eligible, surviving, {q.exact_round('surviving', 'eligible', 2, times=100)} AS survival_pct
FROM c ORDER BY period
"""


FIRST_ORDER_ITEMS_RETENTION_SQL = f"""
WITH o AS (SELECT order_id, customer_id, date_ FROM ({q.current_orders()}) WHERE customer_id IS NOT NULL AND date_ IS NOT NULL),
f AS (SELECT customer_id, min(date_) AS first_day FROM o GROUP BY 1),
c AS (SELECT customer_id, first_day, bool_or(date_ - first_day BETWEEN 1 AND 30) AS back FROM o JOIN f USING (customer_id) GROUP BY ALL),
t AS (SELECT count(*) AS all_customers, count(*) FILTER (back) AS all_back FROM c),
i AS (SELECT DISTINCT customer_id, back, {q.item_name("item")} AS item
      FROM c JOIN o USING (customer_id) JOIN order_items USING (order_id) WHERE date_ = first_day),
g AS (SELECT item, count(*) AS customers, count(*) FILTER (back) AS returned FROM i GROUP BY 1)
SELECT item, customers, returned, {q.exact_round("returned", "customers", 2, times=100)} AS retention_pct,
       {q.exact_round("returned * all_customers - all_back * customers", "customers * all_customers", 2, times=100)} AS gap_pct
FROM g, t
"""


def first_order_items_retention(meal_orders: DataFrame, order_items: DataFrame, within_days: int = 30) -> DataFrame:
    """Which items of a customer's first order day go with coming back within ``within_days`` days.

    ``gap_pct`` sets an item's share of returning customers against that of all
    customers. First orders are found by customer and day together, which spreads a busy
    customer's orders over the tasks.
    """
    days = _customer_days(meal_orders).withColumn("first_day", F.min("date_").over(Window.partitionBy("customer_id")))
    gap = F.datediff("date_", "first_day")
    customers = days.groupBy("customer_id", F.col("first_day").alias("date_")).agg(F.max(gap.between(1, within_days).cast("long")).alias("back"))
    overall = customers.agg(F.count(F.lit(1)).alias("all_customers"), F.sum("back").alias("all_back"))
    first_orders = _dated(meal_orders).select("order_id", "customer_id", "date_").join(customers, ["customer_id", "date_"])
    ordered = order_items.select("order_id", item_name("item").alias("item")).join(first_orders, "order_id")
    items = ordered.groupBy("customer_id", "item").agg(F.first("back").alias("back")).groupBy("item").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("back").alias("returned")
    )
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    ahead = wide("returned") * wide("all_customers") - wide("all_back") * wide("customers")
    return items.join(F.broadcast(overall)).select(
        "item",
        "customers",
        "returned",
        round_ratio(F.col("returned"), F.col("customers"), 2, times=100).alias("retention_pct"),
        round_ratio(ahead, wide("customers") * wide("all_customers"), 2, times=100).alias("gap_pct"),
    )


SIGNUP_SOURCE_FIRST_YEAR_VALUE_SQL = f"""
WITH d AS (SELECT customer_id, signup_source, {q.parse_iso_date("joined_date")} AS joined FROM diners),
k AS (SELECT * FROM d WHERE joined + 364 <= DATE '2024-12-31'),
o AS (SELECT customer_id, count(*) AS orders, sum(revenue) AS revenue FROM ({q.current_orders()}) JOIN k USING (customer_id)
      WHERE date_ BETWEEN joined AND joined + 364 GROUP BY 1)
SELECT signup_source, CAST(year(joined) AS INTEGER) AS join_year, count(*) AS diners, count(orders) AS ordering_diners,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue,
       {q.exact_round("coalesce(sum(revenue), 0)", "count(*)", 2, num_scale=2)} AS revenue_per_diner
FROM k LEFT JOIN o USING (customer_id) GROUP BY ALL
"""


def signup_source_first_year_value(diners: DataFrame, meal_orders: DataFrame, last_day: str = "2024-12-31") -> DataFrame:
    """What diners won through each signup source spend in their first 365 days, per joining year.

    Diners whose first year is not over by ``last_day`` are left out, since their spend
    would look too small. Orders are summed per customer and day before they meet the
    diner, so a busy account brings at most one row a day.
    """
    joined = parse_iso_date(squeeze_spaces(F.col("joined_date")))
    known = diners.select("customer_id", "signup_source", joined.alias("joined")).where(F.date_add("joined", 364) <= F.lit(last_day).cast("date"))
    days = _dated(meal_orders).groupBy("customer_id", "date_").agg(F.sum("revenue").alias("revenue"))
    in_year = (known["customer_id"] == days["customer_id"]) & days["date_"].between(F.col("joined"), F.date_add("joined", 364))
    per_diner = known.join(days, in_year, "left").groupBy(known["customer_id"], "signup_source", "joined").agg(
        F.count("date_").alias("days"), F.sum("revenue").alias("revenue")
    )
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)")
    return per_diner.groupBy("signup_source", F.year("joined").alias("join_year")).agg(
        F.count(F.lit(1)).alias("diners"),
        F.count_if(F.col("days") > 0).alias("ordering_diners"),
        revenue.alias("revenue"),
        round_ratio(revenue, F.count(F.lit(1)), 2, num_scale=2).alias("revenue_per_diner"),
    )
