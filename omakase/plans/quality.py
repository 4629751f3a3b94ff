"""Data-quality audit and reconciliation of the order log against the daily sheet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omakase.functions import double_ratio, round_ratio
from omakase.operators.versions import current_orders
from omakase.plans import sqltext as q
from omakase.sources.tables import column_names


def _checks(counts: DataFrame, checks: dict[str, tuple[str, str, str]]) -> DataFrame:
    """One row per named check from a one-row aggregate; each names its table and the columns with failing and all rows."""
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    rows = [
        F.struct(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), count(bad).alias("failing_rows"), count(n).alias("checked_rows"))
        for name, (table, bad, n) in checks.items()
    ]
    return counts.select(F.inline(F.array(*rows)))


def _log_versions(meal_orders: DataFrame) -> DataFrame:
    """Exact repeats in the order log, and distinct rows with a later version.

    Rows are sorted by order and arrival and compared with their neighbours. A hash
    stands for the other columns, so that a task sorts three numbers per row.
    """
    others = [c for c in meal_orders.columns if c not in ("order_id", "ingested_at")]
    # Hashing skips NULLs, so it is also told where they are.
    content = F.xxhash64(*others, *(F.isnull(c) for c in others)).alias("content")
    w = Window.partitionBy("order_id").orderBy(F.desc_nulls_last("ingested_at"), "content")
    row = F.struct("ingested_at", "content")
    seen = meal_orders.select("order_id", "ingested_at", content).select(
        F.coalesce(row.eqNullSafe(F.lag(row).over(w)), F.lit(False)).alias("repeat"),
        (F.col("ingested_at") < F.first("ingested_at").over(w)).alias("late"),
    )
    return seen.agg(F.count(F.lit(1)).alias("orders"), F.count_if("repeat").alias("repeats"), F.count_if(~F.col("repeat") & F.col("late")).alias("superseded"))


def order_quality_audit(
    meal_orders: DataFrame, order_items: DataFrame, reviews: DataFrame, diners: DataFrame
) -> DataFrame:
    """One row per data-quality check: failing rows and rows checked.

    Rows are counted per key before they are shuffled, and the table that the key
    should be in marks it in the same grouping. So a task holds a few counts per order
    or customer, not their rows. Checks that find nothing still report 0.
    """
    one = lambda condition: F.when(condition, 1)
    failing = {
        "null_revenue": F.col("revenue").isNull(),
        "bad_rating": F.col("rating").isNotNull() & ~F.col("rating").between(1, 5),
        "bad_party": F.col("party_size") < 1,
        "null_date": F.col("date_").isNull(),
    }
    total = lambda *names: [F.sum(c).alias(c) for c in names]
    unknown = lambda key, rows: F.sum(F.when(F.col(key).isNotNull() & (F.col("known") == 0), F.col(rows)))

    orders = meal_orders.select("customer_id", F.lit(1).alias("orders"), *(one(c).alias(name) for name, c in failing.items()))
    by_customer = orders.unionByName(diners.select("customer_id", F.lit(1).alias("known")), allowMissingColumns=True).groupBy("customer_id").agg(
        *(F.count(c).alias(c) for c in ("orders", *failing, "known"))
    )
    o = by_customer.agg(*total("orders", *failing), unknown("customer_id", "orders").alias("unknown_customer"))

    marks = order_items.select("order_id", F.lit(1).alias("units"), one(F.col("unit_price").isNull()).alias("null_price"))
    for rows, name in ((reviews, "reviews"), (meal_orders, "known")):
        marks = marks.unionByName(rows.select("order_id", F.lit(1).alias(name)), allowMissingColumns=True)
    by_order = marks.groupBy("order_id").agg(*(F.count(c).alias(c) for c in ("units", "null_price", "reviews", "known")))
    k = by_order.agg(
        *total("units", "null_price", "reviews"), unknown("order_id", "units").alias("units_of_unknown"), unknown("order_id", "reviews").alias("reviews_of_unknown")
    )

    copies = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("copies"))
    r = copies.agg(F.sum("copies").alias("reviews"), F.sum(F.col("copies") - 1).alias("repeats"))

    parts = [
        _checks(o, {
            "orders_null_revenue": ("meal_orders", "null_revenue", "orders"),
            "orders_rating_out_of_range": ("meal_orders", "bad_rating", "orders"),
            "orders_bad_party_size": ("meal_orders", "bad_party", "orders"),
            "orders_null_date": ("meal_orders", "null_date", "orders"),
            "orders_unknown_customer": ("meal_orders", "unknown_customer", "orders"),
        }),
        _checks(_log_versions(meal_orders), {
            "orders_exact_repeats": ("meal_orders", "repeats", "orders"),
            "orders_superseded": ("meal_orders", "superseded", "orders"),
        }),
        _checks(k, {
            "items_unknown_order": ("order_items", "units_of_unknown", "units"),
            "items_null_price": ("order_items", "null_price", "units"),
            "reviews_unknown_order": ("reviews", "reviews_of_unknown", "reviews"),
        }),
        _checks(r, {"reviews_exact_repeats": ("reviews", "repeats", "reviews")}),
    ]
    return reduce(DataFrame.unionByName, parts)


ORDER_QUALITY_AUDIT_SQL = """
WITH o AS (SELECT count(*) AS n FROM meal_orders),
i AS (SELECT count(*) AS n FROM order_items),
r AS (SELECT count(*) AS n FROM reviews),
d AS (SELECT DISTINCT * FROM meal_orders),
c AS (
  SELECT 'orders_null_revenue' AS check_name, 'meal_orders' AS table_name,
         (SELECT count(*) FROM meal_orders WHERE revenue IS NULL) AS failing_rows, (SELECT n FROM o) AS checked_rows
  UNION ALL SELECT 'orders_rating_out_of_range', 'meal_orders',
         (SELECT count(*) FROM meal_orders WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)), (SELECT n FROM o)
  UNION ALL SELECT 'orders_bad_party_size', 'meal_orders',
         (SELECT count(*) FROM meal_orders WHERE party_size < 1), (SELECT n FROM o)
  UNION ALL SELECT 'orders_null_date', 'meal_orders',
         (SELECT count(*) FROM meal_orders WHERE date_ IS NULL), (SELECT n FROM o)
  UNION ALL SELECT 'orders_exact_repeats', 'meal_orders',
         (SELECT n FROM o) - (SELECT count(*) FROM d), (SELECT n FROM o)
  UNION ALL SELECT 'orders_superseded', 'meal_orders',
         (SELECT count(*) FROM d WHERE ingested_at < (SELECT max(m.ingested_at) FROM meal_orders m WHERE m.order_id = d.order_id)),
         (SELECT n FROM o)
  UNION ALL SELECT 'orders_unknown_customer', 'meal_orders',
         (SELECT count(*) FROM meal_orders WHERE customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM diners WHERE customer_id IS NOT NULL)), (SELECT n FROM o)
  UNION ALL SELECT 'items_unknown_order', 'order_items',
         (SELECT count(*) FROM order_items WHERE order_id IS NOT NULL
            AND order_id NOT IN (SELECT order_id FROM meal_orders WHERE order_id IS NOT NULL)), (SELECT n FROM i)
  UNION ALL SELECT 'items_null_price', 'order_items',
         (SELECT count(*) FROM order_items WHERE unit_price IS NULL), (SELECT n FROM i)
  UNION ALL SELECT 'reviews_unknown_order', 'reviews',
         (SELECT count(*) FROM reviews WHERE order_id IS NOT NULL
            AND order_id NOT IN (SELECT order_id FROM meal_orders WHERE order_id IS NOT NULL)), (SELECT n FROM r)
  UNION ALL SELECT 'reviews_exact_repeats', 'reviews',
         (SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)), (SELECT n FROM r)
)
SELECT check_name, table_name, CAST(failing_rows AS BIGINT) AS failing_rows, CAST(checked_rows AS BIGINT) AS checked_rows
FROM c
"""


def reconcile_daily_revenue(meal_orders: DataFrame, daily_pnl: DataFrame) -> DataFrame:
    """Each day's current-order revenue against the daily sheet's gross revenue."""
    days = (
        current_orders(meal_orders)
        .filter(F.col("date_").isNotNull())
        .groupBy(F.col("date_").alias("business_date"))
        .agg(F.count(F.lit(1)).alias("_k"), F.sum("revenue").alias("_rev"))
    )
    pnl = daily_pnl.select(F.col("date").alias("business_date"), F.col("gross_revenue").alias("pnl_revenue"))
    joined = days.join(pnl, "business_date", "full")
    orders_revenue = F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(28,2)")
    return joined.select(
        "business_date",
        F.coalesce(F.col("_k"), F.lit(0)).cast("long").alias("order_count"),
        orders_revenue.alias("orders_revenue"),
        "pnl_revenue",
        (F.col("pnl_revenue") - orders_revenue).cast("decimal(29,2)").alias("difference"),
    ).orderBy("business_date")


RECONCILE_DAILY_REVENUE_SQL = f"""
WITH cur AS ({q.current_orders()}),
d AS (SELECT date_ AS business_date, count(*) AS k, sum(revenue) AS rev FROM cur WHERE date_ IS NOT NULL GROUP BY 1)
SELECT coalesce(d.business_date, p.date) AS business_date, CAST(coalesce(d.k, 0) AS BIGINT) AS order_count,
       CAST(coalesce(d.rev, 0) AS DECIMAL(28,2)) AS orders_revenue, p.gross_revenue AS pnl_revenue,
       CAST(p.gross_revenue - CAST(coalesce(d.rev, 0) AS DECIMAL(28,2)) AS DECIMAL(29,2)) AS difference
FROM d FULL JOIN daily_pnl p ON d.business_date = p.date ORDER BY business_date
"""


# Lateness bands of an order record: (name, lower bound in hours). Each band
# holds its lower bound and excludes the next band's; negative lateness falls
# in the first band.
LATENESS_BANDS: list[tuple[str, int]] = [
    ("under 1h", 0),
    ("1h to 1d", 1),
    ("1d to 10d", 24),
    ("10d to 30d", 240),
    ("30d and over", 720),
]

_MICROS_PER_HOUR = 3_600_000_000


def _lateness_band(micros: Column) -> Column:
    band = F.lit(LATENESS_BANDS[0][0])
    for name, hours in LATENESS_BANDS[1:]:
        band = F.when(micros >= F.lit(hours * _MICROS_PER_HOUR), F.lit(name)).otherwise(band)
    return band


def late_arrival_report(meal_orders: DataFrame) -> DataFrame:
    """How late order records reach the log, per arrival month and lateness band.

    Reads every row of the log, repeats and later versions included, since the
    question is about the feed rather than the orders. Lateness is measured in
    whole microseconds between the two wall-clock timestamps, so no time zone
    enters. One aggregate with map-side partial counts; the distinct order
    count is exact.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("ingested_at"))
    rows = meal_orders.select(
        F.date_format("ingested_at", "yyyy-MM").alias("arrival_month"),
        _lateness_band(micros).alias("band"),
        "order_id",
        micros.alias("_micros"),
    )
    return rows.groupBy("arrival_month", "band").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        (F.max("_micros").cast("double") / F.lit(float(_MICROS_PER_HOUR))).alias("max_lateness_hours"),
    )


def _band_sql(micros: str) -> str:
    cases = " ".join(
        f"WHEN {micros} >= {hours * _MICROS_PER_HOUR} THEN '{name}'" for name, hours in reversed(LATENESS_BANDS[1:])
    )
    return f"(CASE {cases} ELSE '{LATENESS_BANDS[0][0]}' END)"


LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT strftime(ingested_at, '%Y-%m') AS arrival_month, order_id,
         epoch_us(ingested_at) - epoch_us(ordered_at) AS micros
  FROM meal_orders
)
SELECT arrival_month, {_band_sql("micros")} AS band, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       CAST(max(micros) AS DOUBLE) / {float(_MICROS_PER_HOUR)} AS max_lateness_hours
FROM r GROUP BY 1, 2
"""


def review_coverage_by_month(meal_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per month of the current orders: orders, reviewed orders, coverage and both mean ratings.

    Reviews are first collapsed to one row per order (rows, rating sum and
    count), so an order reviewed many times costs one row in the join and
    every review row still counts in the review mean.
    """
    cur = current_orders(meal_orders).filter(F.col("date_").isNotNull())
    per_order = reviews.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("rating").alias("_rev_sum"),
        F.count("rating").alias("_rev_n"),
    ).withColumn("_reviewed", F.lit(True))
    joined = cur.select("order_id", F.date_format("date_", "yyyy-MM").alias("month"), "rating").join(
        per_order, "order_id", "left"
    )
    reviewed = F.col("_reviewed").isNotNull()
    agg = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(reviewed, 1)).alias("reviewed_orders"),
        F.sum("_rev_sum").alias("_rs"),
        F.sum("_rev_n").alias("_rn"),
        F.sum(F.when(reviewed, F.col("rating"))).alias("_os"),
        F.count(F.when(reviewed, F.col("rating"))).alias("_on"),
    )
    return agg.select(
        "month",
        "orders",
        "reviewed_orders",
        round_ratio(F.col("reviewed_orders"), F.col("orders"), 2, times=100).alias("coverage_pct"),
        double_ratio(F.col("_rs"), F.col("_rn")).alias("avg_review_rating"),
        double_ratio(F.col("_os"), F.col("_on")).alias("avg_order_rating"),
    )


REVIEW_COVERAGE_BY_MONTH_SQL = f"""
WITH cur AS ({q.current_orders()}),
o AS (SELECT order_id, strftime(date_, '%Y-%m') AS month, rating FROM cur WHERE date_ IS NOT NULL),
rv AS (SELECT order_id, sum(rating) AS rs, count(rating) AS rn FROM reviews WHERE order_id IS NOT NULL GROUP BY 1),
j AS (SELECT o.*, rv.order_id IS NOT NULL AS reviewed, rv.rs, rv.rn FROM o LEFT JOIN rv USING (order_id))
SELECT month, CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE reviewed) AS BIGINT) AS reviewed_orders,
       {q.exact_round("count(*) FILTER (WHERE reviewed)", "count(*)", 2, times=100)} AS coverage_pct,
       CASE WHEN sum(rn) = 0 OR sum(rn) IS NULL THEN NULL ELSE CAST(sum(rs) AS DOUBLE) / CAST(sum(rn) AS DOUBLE) END
         AS avg_review_rating,
       CASE WHEN count(rating) FILTER (WHERE reviewed) = 0 THEN NULL
            ELSE CAST(sum(rating) FILTER (WHERE reviewed) AS DOUBLE)
                 / CAST(count(rating) FILTER (WHERE reviewed) AS DOUBLE) END AS avg_order_rating
FROM j GROUP BY month
"""


_COMPARED = [c for c in column_names("meal_orders") if c != "ingested_at"]

ORDER_CHANGE_LOG_SQL = f"""
WITH v AS (SELECT DISTINCT ON (order_id, ingested_at) * FROM meal_orders),
n AS (SELECT order_id, row_number() OVER w AS version, ingested_at AS changed_at, rating AS new_rating, lag(rating) OVER w AS old_rating,
             [{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _COMPARED)}] AS changed,
             revenue - lag(revenue) OVER w AS revenue_change, discount - lag(discount) OVER w AS discount_change, tip - lag(tip) OVER w AS tip_change
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at))
SELECT order_id, CAST(version AS INTEGER) AS version, changed_at, list_filter(changed, lambda c: c IS NOT NULL) AS changed_columns,
       revenue_change, discount_change, tip_change, old_rating, new_rating
FROM n WHERE version > 1
"""


def order_change_log(meal_orders: DataFrame) -> DataFrame:
    """What each later version of an order changed against the one before.

    Rows of one order with the same arrival are copies. A copy follows its like, so
    comparing neighbours finds the versions in one pass over the sorted log, without
    removing copies first.
    """
    w = Window.partitionBy("order_id").orderBy("ingested_at")
    versions = meal_orders.select(
        "*", F.dense_rank().over(w).alias("version"), F.lag(F.struct(*_COMPARED, "ingested_at")).over(w).alias("before")
    ).where("ingested_at > before.ingested_at")
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in _COMPARED)))
    change = lambda c: (F.col(c) - F.col(f"before.{c}")).cast("decimal(19,2)").alias(f"{c}_change")
    return versions.select(
        "order_id", "version", F.col("ingested_at").alias("changed_at"), changed.alias("changed_columns"),
        change("revenue"), change("discount"), change("tip"), F.col("before.rating").alias("old_rating"), F.col("rating").alias("new_rating"),
    )
