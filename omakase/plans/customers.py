"""Customer behaviour reports over orders, diner accounts and reviews.

One catering account can hold a large share of all orders, so joins to the
diner table are made after aggregating orders per customer: each side then
has one row per key and no join partition is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omakase.functions import (
    canonical_channel,
    day_name,
    double_ratio,
    exact_mean,
    flag_is_true,
    parse_flag,
    parse_iso_date,
    round_ratio,
)
from omakase.operators.ranking import exact_ntile
from omakase.operators.versions import current_orders
from omakase.plans import sqltext as q
from omakase.sources.tables import read_positional

_WIDE = "decimal(38,0)"


def segment_order_summary(meal_orders: DataFrame) -> DataFrame:
    """Rated orders per order segment: count, revenue, mean rating and mean party size."""
    rated = current_orders(meal_orders).filter(F.col("rating").isNotNull())
    return (
        rated.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("revenue").cast("double").alias("total_revenue"),
            exact_mean(F.col("rating"), 2, 1).alias("avg_rating"),
            exact_mean(F.col("party_size"), 1, 0).alias("avg_party_size"),
        )
        .orderBy(F.col("order_count").desc())
    )


SEGMENT_ORDER_SUMMARY_SQL = f"""
WITH cur AS ({q.current_orders()})
SELECT customer_segment, count(*) AS order_count, CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       {q.exact_mean('rating', 2, 1)} AS avg_rating, {q.exact_mean('party_size', 1, 0)} AS avg_party_size
FROM cur WHERE rating IS NOT NULL GROUP BY customer_segment ORDER BY order_count DESC
"""


def _per_customer(orders: DataFrame) -> DataFrame:
    """Exact per-customer order totals, the unit every diner join works on."""
    return orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("revenue").alias("_rev_sum"),
        F.count("revenue").alias("_rev_n"),
        F.sum("tip").alias("_tip_sum"),
        F.count("tip").alias("_tip_n"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rating_n"),
    )


def top_customers_by_spend(diners: DataFrame, meal_orders: DataFrame, limit: int = 15) -> DataFrame:
    """The diners with the highest total spend, with order count and mean rating."""
    per = _per_customer(current_orders(meal_orders))
    people = diners.select("customer_id", "segment", parse_flag(F.col("is_local")).alias("is_local"))
    return (
        people.join(per, "customer_id")
        .select(
            "customer_id",
            "segment",
            "is_local",
            F.col("_orders").alias("order_count"),
            F.col("_rev_sum").cast("double").alias("total_spent"),
            round_ratio(F.col("_rating_sum"), F.col("_rating_n"), 2, 1).alias("avg_rating"),
        )
        .orderBy(F.col("total_spent").desc_nulls_last(), "customer_id")
        .limit(limit)
    )


TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH cur AS ({q.current_orders()})
SELECT d.customer_id, d.segment, {q.parse_flag('d.is_local')} AS is_local, count(*) AS order_count,
       CAST(sum(o.revenue) AS DOUBLE) AS total_spent, {q.exact_mean('o.rating', 2, 1)} AS avg_rating
FROM diners d JOIN cur o ON d.customer_id = o.customer_id
GROUP BY d.customer_id, d.segment, d.is_local
ORDER BY total_spent DESC NULLS LAST, d.customer_id LIMIT 15
"""


def best_customer_per_segment(meal_orders: DataFrame) -> DataFrame:
    """The highest-spending customer in each order segment, ties kept.

    Spend is the exact revenue sum per (segment, customer); customers whose
    revenues are all NULL never qualify.
    """
    cur = current_orders(meal_orders).filter(F.col("customer_id").isNotNull() & F.col("customer_segment").isNotNull())
    spend = cur.groupBy("customer_segment", "customer_id").agg(F.sum("revenue").alias("_spent")).filter(
        F.col("_spent").isNotNull()
    )
    w = Window.partitionBy("customer_segment").orderBy(F.col("_spent").desc())
    return (
        spend.withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .select("customer_segment", "customer_id", F.col("_spent").cast("double").alias("total_spent"))
        .orderBy(F.col("total_spent").desc(), "customer_segment", "customer_id")
    )


BEST_CUSTOMER_PER_SEGMENT_SQL = f"""
WITH cur AS ({q.current_orders()}),
s AS (SELECT customer_segment, customer_id, sum(revenue) AS spent FROM cur
      WHERE customer_id IS NOT NULL AND customer_segment IS NOT NULL GROUP BY ALL)
SELECT customer_segment, customer_id, CAST(spent AS DOUBLE) AS total_spent FROM s
WHERE spent IS NOT NULL AND spent = (SELECT max(spent) FROM s s2 WHERE s2.customer_segment = s.customer_segment)
ORDER BY total_spent DESC
"""


def alcohol_preference_summary(diners: DataFrame, meal_orders: DataFrame) -> DataFrame:
    """Customers, orders and mean revenue, tip and rating by the diner's alcohol flag."""
    per = _per_customer(current_orders(meal_orders))
    people = diners.select("customer_id", parse_flag(F.col("drinks_alcohol")).alias("drinks_alcohol"))
    return people.join(per, "customer_id").groupBy("drinks_alcohol").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("_orders").alias("order_count"),
        round_ratio(F.sum("_rev_sum"), F.sum("_rev_n"), 2, 2).alias("avg_revenue"),
        round_ratio(F.sum("_tip_sum"), F.sum("_tip_n"), 2, 2).alias("avg_tip"),
        round_ratio(F.sum("_rating_sum"), F.sum("_rating_n"), 2, 1).alias("avg_rating"),
    )


ALCOHOL_PREFERENCE_SUMMARY_SQL = f"""
WITH cur AS ({q.current_orders()})
SELECT {q.parse_flag('d.drinks_alcohol')} AS drinks_alcohol, count(DISTINCT d.customer_id) AS customer_count,
       count(*) AS order_count, {q.exact_mean('o.revenue', 2, 2)} AS avg_revenue,
       {q.exact_mean('o.tip', 2, 2)} AS avg_tip, {q.exact_mean('o.rating', 2, 1)} AS avg_rating
FROM diners d JOIN cur o ON d.customer_id = o.customer_id GROUP BY 1
"""


def customer_segment_mix(diners: DataFrame) -> DataFrame:
    """Diners per segment, the truncated local and alcohol percentages, and each segment's share."""
    grouped = diners.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count(F.when(flag_is_true(F.col("is_local")), 1)).alias("_local"),
        F.count(F.when(flag_is_true(F.col("drinks_alcohol")), 1)).alias("_alcohol"),
    )
    total = F.sum("customer_count").over(Window.partitionBy())
    return (
        grouped.withColumn("_all", total)
        .select(
            "segment",
            "customer_count",
            F.call_function("div", F.col("_local") * 100, F.col("customer_count")).cast("double").alias("local_pct"),
            F.call_function("div", F.col("_alcohol") * 100, F.col("customer_count")).cast("double").alias("alcohol_pct"),
            round_ratio(F.col("customer_count"), F.col("_all"), 2, times=100).alias("share_pct"),
        )
        .orderBy(F.col("customer_count").desc())
    )


_TRUE = "lower(trim({c})) IN ('true', '1')"
CUSTOMER_SEGMENT_MIX_SQL = f"""
WITH g AS (SELECT segment, count(*) AS n,
                  count(CASE WHEN {_TRUE.format(c='is_local')} THEN 1 END) AS loc,
                  count(CASE WHEN {_TRUE.format(c='drinks_alcohol')} THEN 1 END) AS alc
           FROM diners GROUP BY segment),
t AS (SELECT *, sum(n) OVER () AS total FROM g)
SELECT segment, n AS customer_count, CAST(loc * 100 // n AS DOUBLE) AS local_pct,
       CAST(alc * 100 // n AS DOUBLE) AS alcohol_pct, {q.exact_round('n', 'total', 2, times=100)} AS share_pct
FROM t ORDER BY customer_count DESC
"""


def rating_gap_by_segment(diners: DataFrame, meal_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per diner segment, mean order rating against mean review rating over reviewed orders.

    Order-review pairs are formed on order_id (every review row counts),
    reduced to exact per-customer sums, and only then joined to diners.
    """
    orders = current_orders(meal_orders).filter(F.col("rating").isNotNull() & F.col("customer_id").isNotNull())
    revs = reviews.filter(F.col("rating").isNotNull()).select("order_id", F.col("rating").alias("_rr"))
    per_order = revs.groupBy("order_id").agg(F.count(F.lit(1)).alias("_m"), F.sum("_rr").alias("_rr_sum"))
    pairs = orders.select("order_id", "customer_id", "rating").join(per_order, "order_id")
    per_customer = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("_m").alias("_pairs"),
        F.sum(F.col("rating") * F.col("_m")).alias("_or_sum"),
        F.sum("_rr_sum").alias("_rr_sum"),
    )
    grouped = diners.select("customer_id", "segment").join(per_customer, "customer_id").groupBy("segment").agg(
        F.sum("_orders").alias("order_count"),
        F.sum("_pairs").alias("_n"),
        F.sum("_or_sum").alias("_o"),
        F.sum("_rr_sum").alias("_r"),
    )
    return grouped.select(
        "segment",
        "order_count",
        round_ratio(F.col("_o"), F.col("_n"), 5, 1).alias("avg_order_rating"),
        round_ratio(F.col("_r"), F.col("_n"), 5, 1).alias("avg_review_rating"),
        round_ratio(F.col("_o") - F.col("_r"), F.col("_n"), 2, 1).alias("rating_diff"),
    ).orderBy(F.col("avg_review_rating").desc())


RATING_GAP_BY_SEGMENT_SQL = f"""
WITH cur AS ({q.current_orders()}),
p AS (SELECT d.segment, o.order_id, o.rating AS orr, r.rating AS rr
      FROM diners d JOIN cur o ON d.customer_id = o.customer_id JOIN reviews r ON o.order_id = r.order_id
      WHERE o.rating IS NOT NULL AND r.rating IS NOT NULL)
SELECT segment, count(DISTINCT order_id) AS order_count,
       {q.exact_round('sum(orr)', 'count(*)', 5, 1)} AS avg_order_rating,
       {q.exact_round('sum(rr)', 'count(*)', 5, 1)} AS avg_review_rating,
       {q.exact_round('sum(orr) - sum(rr)', 'count(*)', 2, 1)} AS rating_diff
FROM p GROUP BY segment ORDER BY avg_review_rating DESC
"""


def customer_rating_gap(diners: DataFrame, meal_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per diner segment, mean review rating minus mean order rating, pairing orders with reviews.

    Each diner's n current orders and m reviews pair up as max(n,1) x max(m,1)
    rows. Those rows are never built: order sums and counts are weighted by
    max(m,1) and review sums and counts by max(n,1), which gives the same means.
    Inputs are the positional columns (id, segment, customer, rating, ...).
    """
    orders = current_orders(meal_orders).filter(F.col("customer_id").isNotNull())
    o = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_os"), F.count("rating").alias("_oc")
    )
    r = reviews.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_m"), F.sum("rating").alias("_rs"), F.count("rating").alias("_rc")
    )
    people = diners.select("customer_id", "segment")
    joined = people.join(o, "customer_id", "left").join(r, "customer_id", "left")
    wm = F.greatest(F.coalesce(F.col("_m"), F.lit(0)), F.lit(1))
    wn = F.greatest(F.coalesce(F.col("_n"), F.lit(0)), F.lit(1))
    grouped = joined.groupBy("segment").agg(
        F.sum(F.col("_os") * wm).alias("_os"),
        F.sum(F.col("_oc") * wm).alias("_oc"),
        F.sum(F.col("_rs") * wn).alias("_rs"),
        F.sum(F.col("_rc") * wn).alias("_rc"),
    )
    avg_o = double_ratio(F.col("_os"), F.col("_oc"))
    avg_r = double_ratio(F.col("_rs"), F.col("_rc"))
    return grouped.select(
        "segment",
        avg_o.alias("avg_order_rating"),
        avg_r.alias("avg_review_rating"),
        (avg_r - avg_o).alias("rating_gap"),
    )


def read_rating_gap_inputs(spark, diners_path: str, orders_path: str, reviews_path: str):
    """Read the three tables by column position, as exported without reliable names.

    Diners: 1 id, 2 segment. Orders: 1 order id, 9 customer id, 21 rating,
    23 ingested_at. Reviews: 1 customer id, 3 rating.
    """
    diners = read_positional(spark, diners_path, {1: "customer_id", 2: "segment"})
    orders = read_positional(
        spark, orders_path, {1: "order_id", 9: "customer_id", 21: "rating", 23: "ingested_at"}
    )
    reviews = read_positional(spark, reviews_path, {1: "customer_id", 3: "rating"})
    return diners, orders, reviews


CUSTOMER_RATING_GAP_SQL = f"""
WITH cur AS ({q.current_orders()}),
base AS (SELECT d.segment, o.rating AS orr, r.rating AS rr FROM diners d
         LEFT JOIN cur o ON d.customer_id = o.customer_id
         LEFT JOIN reviews r ON d.customer_id = r.customer_id),
g AS (SELECT segment, {q.double_mean('orr')} AS a_o, {q.double_mean('rr')} AS a_r FROM base GROUP BY segment)
SELECT segment, a_o AS avg_order_rating, a_r AS avg_review_rating, a_r - a_o AS rating_gap FROM g
"""


def same_day_repeat_customers(meal_orders: DataFrame, min_orders: int = 2, limit: int = 15) -> DataFrame:
    """Customers with the most days on which they placed ``min_orders`` or more orders."""
    cur = current_orders(meal_orders).filter(F.col("customer_id").isNotNull() & F.col("date_").isNotNull())
    days = (
        cur.groupBy("customer_id", "date_")
        .agg(F.count(F.lit(1)).alias("_k"), F.sum("revenue").alias("_spend"))
        .filter(F.col("_k") >= min_orders)
    )
    return (
        days.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("days_with_multiple_orders"),
            F.sum("_k").alias("total_multi_orders"),
            exact_mean(F.col("_spend"), 2, 2).alias("avg_daily_spend_on_those_days"),
        )
        .orderBy(F.col("days_with_multiple_orders").desc(), "customer_id")
        .limit(limit)
    )


SAME_DAY_REPEAT_CUSTOMERS_SQL = f"""
WITH cur AS ({q.current_orders()}),
m AS (SELECT customer_id, date_, count(*) AS k, sum(revenue) AS spend FROM cur
      WHERE customer_id IS NOT NULL AND date_ IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT customer_id, count(*) AS days_with_multiple_orders, sum(k)::BIGINT AS total_multi_orders,
       {q.exact_mean('spend', 2, 2)} AS avg_daily_spend_on_those_days
FROM m GROUP BY customer_id ORDER BY days_with_multiple_orders DESC, customer_id LIMIT 15
"""


def segment_mismatch_audit(meal_orders: DataFrame, diners: DataFrame) -> DataFrame:
    """Orders per (account segment, order segment) pair, flagging pairs that differ."""
    per = current_orders(meal_orders).groupBy("customer_id", "customer_segment").agg(F.count(F.lit(1)).alias("_k"))
    joined = diners.select("customer_id", F.col("segment").alias("account_segment")).join(per, "customer_id")
    return joined.groupBy("account_segment", F.col("customer_segment").alias("order_segment")).agg(
        F.sum("_k").alias("orders")
    ).withColumn("matches", F.col("account_segment").eqNullSafe(F.col("order_segment")))


SEGMENT_MISMATCH_AUDIT_SQL = f"""
WITH cur AS ({q.current_orders()})
SELECT d.segment AS account_segment, o.customer_segment AS order_segment, count(*) AS orders,
       d.segment IS NOT DISTINCT FROM o.customer_segment AS matches
FROM cur o JOIN diners d ON o.customer_id = d.customer_id GROUP BY 1, 2
"""


def channel_mix_by_segment(meal_orders: DataFrame) -> DataFrame:
    """Orders per order segment split by canonical channel, one column per channel."""
    ch = canonical_channel(F.col("channel"))
    cur = current_orders(meal_orders).withColumn("_ch", ch)
    known = F.col("_ch").isin("dine-in", "takeaway", "delivery")
    grouped = cur.groupBy("customer_segment").agg(
        F.count(F.when(F.col("_ch") == "dine-in", 1)).alias("dine_in_orders"),
        F.count(F.when(F.col("_ch") == "takeaway", 1)).alias("takeaway_orders"),
        F.count(F.when(F.col("_ch") == "delivery", 1)).alias("delivery_orders"),
        F.count(F.when(~known | F.col("_ch").isNull(), 1)).alias("other_orders"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return grouped.withColumn(
        "delivery_share_pct", round_ratio(F.col("delivery_orders"), F.col("total_orders"), 2, times=100)
    )


CHANNEL_MIX_BY_SEGMENT_SQL = f"""
WITH cur AS (SELECT *, {q.canonical_channel('channel')} AS ch FROM ({q.current_orders()}))
SELECT customer_segment,
       count(CASE WHEN ch = 'dine-in' THEN 1 END) AS dine_in_orders,
       count(CASE WHEN ch = 'takeaway' THEN 1 END) AS takeaway_orders,
       count(CASE WHEN ch = 'delivery' THEN 1 END) AS delivery_orders,
       count(CASE WHEN ch IS NULL OR ch NOT IN ('dine-in', 'takeaway', 'delivery') THEN 1 END) AS other_orders,
       count(*) AS total_orders,
       {q.exact_round("count(CASE WHEN ch = 'delivery' THEN 1 END)", 'count(*)', 2, times=100)} AS delivery_share_pct
FROM cur GROUP BY customer_segment
"""


def customer_360(
    diners: DataFrame, meal_orders: DataFrame, reviews: DataFrame, as_of: str = "2024-12-31", idle_days: int = 90
) -> DataFrame:
    """One profile row per diner: account attributes, order history, reviews and churn status."""
    cur = current_orders(meal_orders).filter(F.col("customer_id").isNotNull())
    orders = cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_spent"),
        F.min("date_").alias("first_order_date"),
        F.max("date_").alias("last_order_date"),
        F.sum("rating").alias("_rs"),
        F.count("rating").alias("_rc"),
    )
    revs = reviews.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("review_count")
    )
    people = diners.select(
        "customer_id",
        "segment",
        parse_flag(F.col("is_local")).alias("is_local"),
        parse_flag(F.col("drinks_alcohol")).alias("drinks_alcohol"),
        parse_iso_date(F.col("joined_date")).alias("joined_date"),
    )
    joined = people.join(orders, "customer_id", "left").join(revs, "customer_id", "left")
    return joined.select(
        "customer_id",
        "segment",
        "is_local",
        "drinks_alcohol",
        "joined_date",
        F.coalesce(F.col("order_count"), F.lit(0)).alias("order_count"),
        "total_spent",
        "first_order_date",
        "last_order_date",
        double_ratio(F.col("_rs"), F.col("_rc")).alias("avg_rating"),
        F.coalesce(F.col("review_count"), F.lit(0)).alias("review_count"),
        (F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")) > idle_days).alias("churned"),
    )


CUSTOMER_360_SQL = f"""
WITH cur AS ({q.current_orders()}),
o AS (SELECT customer_id, count(*) AS order_count, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_spent,
             min(date_) AS first_order_date, max(date_) AS last_order_date, {q.double_mean('rating')} AS avg_rating
      FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT customer_id, count(*) AS review_count FROM reviews WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT d.customer_id, d.segment, {q.parse_flag('d.is_local')} AS is_local,
       {q.parse_flag('d.drinks_alcohol')} AS drinks_alcohol, {q.parse_iso_date('d.joined_date')} AS joined_date,
       coalesce(o.order_count, 0) AS order_count, o.total_spent, o.first_order_date, o.last_order_date,
       o.avg_rating, coalesce(r.review_count, 0) AS review_count,
       (DATE '2024-12-31' - o.last_order_date) > 90 AS churned
FROM diners d LEFT JOIN o ON d.customer_id = o.customer_id LEFT JOIN r ON d.customer_id = r.customer_id
"""


def rfm_scores(meal_orders: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Recency, frequency and monetary quintile scores for every ordering customer.

    Each score is an exact NTILE(5) from worst to best, ties by customer_id,
    computed with the distributed ``exact_ntile`` so the customer list never
    sorts in one task.
    """
    cur = current_orders(meal_orders).filter(F.col("customer_id").isNotNull() & F.col("date_").isNotNull())
    per = cur.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("date_")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
    )
    scored = exact_ntile(per, [], [F.col("recency_days").desc(), F.col("customer_id")], 5, "r_score")
    scored = exact_ntile(scored, [], ["frequency", "customer_id"], 5, "f_score")
    scored = exact_ntile(scored, [], ["monetary", "customer_id"], 5, "m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias(
            "rfm_code"
        ),
    )


RFM_SCORES_SQL = f"""
WITH cur AS ({q.current_orders()}),
p AS (SELECT customer_id, CAST(DATE '2024-12-31' - max(date_) AS INTEGER) AS recency_days, count(*) AS frequency,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS monetary
      FROM cur WHERE customer_id IS NOT NULL AND date_ IS NOT NULL GROUP BY customer_id),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score FROM p)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM s
"""


def hourly_demand_profile(meal_orders: DataFrame) -> DataFrame:
    """Orders, revenue and party size by weekday and hour of ordering, with orders per day.

    The days of each slot (as many as the calendar has) are kept beside its sums, so
    that the days of a weekday follow from 168 rows and not from the log.
    """
    cur = current_orders(meal_orders).select(
        day_name(F.col("ordered_at")).alias("weekday"),
        F.hour("ordered_at").alias("hour"),
        F.to_date("ordered_at").alias("_day"),
        "revenue",
        "party_size",
    )
    slots = cur.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").cast("double").alias("revenue"),
        exact_mean(F.col("party_size"), 2, 0).alias("avg_party_size"),
        F.collect_set("_day").alias("_days"),
    )
    days = F.array_distinct(F.flatten(F.collect_list("_days").over(Window.partitionBy("weekday"))))
    return slots.withColumn("weeks_observed", F.when(F.col("weekday").isNotNull(), F.size(days).cast("long"))).select(
        "weekday",
        "hour",
        "order_count",
        "revenue",
        "avg_party_size",
        "weeks_observed",
        round_ratio(F.col("order_count"), F.col("weeks_observed"), 2).alias("orders_per_day"),
    )


HOURLY_DEMAND_PROFILE_SQL = f"""
WITH cur AS (SELECT strftime(ordered_at, '%A') AS weekday, CAST(hour(ordered_at) AS INTEGER) AS hour,
                    CAST(ordered_at AS DATE) AS day, revenue, party_size FROM ({q.current_orders()})),
s AS (SELECT weekday, hour, count(*) AS order_count, CAST(sum(revenue) AS DOUBLE) AS revenue,
             {q.exact_mean('party_size', 2, 0)} AS avg_party_size FROM cur GROUP BY ALL),
w AS (SELECT weekday, count(DISTINCT day) AS weeks_observed FROM cur WHERE day IS NOT NULL GROUP BY weekday)
SELECT s.weekday, s.hour, s.order_count, s.revenue, s.avg_party_size, w.weeks_observed,
       {q.exact_round('s.order_count', 'w.weeks_observed', 2)} AS orders_per_day
FROM s LEFT JOIN w ON s.weekday = w.weekday
"""
