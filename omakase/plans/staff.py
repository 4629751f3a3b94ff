"""Staff reports: tenure per role and month-end headcount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omakase.functions import blank_to_null, month_text, round_ratio
from omakase.plans import sqltext as q


def _dates(staff: DataFrame) -> DataFrame:
    """Staff with ISO text dates parsed; an empty termination date means still employed."""
    return staff.select(
        "staff_id",
        "role",
        F.try_to_date(F.trim("hire_date"), "yyyy-MM-dd").alias("_hire"),
        blank_to_null(F.col("termination_date")).alias("_term_text"),
        F.try_to_date(F.trim("termination_date"), "yyyy-MM-dd").alias("_term"),
    )


def staff_tenure_by_role(staff: DataFrame, as_of: str = "2024-12-31") -> DataFrame:
    """Headcount, staff still working and mean tenure per role.

    Tenure runs from hire to termination, or to ``as_of`` while still
    employed; reversed dates give negative tenures and count as they are.
    """
    s = _dates(staff)
    tenure = F.datediff(F.coalesce(F.col("_term"), F.lit(as_of).cast("date")), F.col("_hire"))
    still = F.col("_term_text").isNull()
    return (
        s.withColumn("_days", tenure)
        .groupBy("role")
        .agg(
            F.count(F.lit(1)).alias("total_staff"),
            F.count(F.when(still, 1)).alias("still_working"),
            F.sum("_days").alias("_sum"),
            F.count("_days").alias("_n"),
        )
        .select(
            "role",
            "total_staff",
            "still_working",
            round_ratio(F.col("_sum"), F.col("_n"), 0).alias("avg_tenure_days"),
            round_ratio(F.col("_sum"), F.col("_n") * 365, 1).alias("avg_tenure_years"),
        )
        .orderBy(F.col("avg_tenure_days").desc_nulls_last())
    )


_TERM = "CASE WHEN trim(termination_date) = '' THEN NULL ELSE try_strptime(trim(termination_date), '%Y-%m-%d')::DATE END"
STAFF_TENURE_BY_ROLE_SQL = f"""
WITH s AS (SELECT role, termination_date,
                  coalesce({_TERM}, DATE '2024-12-31') - try_strptime(trim(hire_date), '%Y-%m-%d')::DATE AS days
           FROM staff)
SELECT role, count(*) AS total_staff,
       count(CASE WHEN termination_date IS NULL OR trim(termination_date) = '' THEN 1 END) AS still_working,
       {q.exact_round('sum(days)', 'count(days)', 0)} AS avg_tenure_days,
       {q.exact_round('sum(days)', 'count(days) * 365', 1)} AS avg_tenure_years
FROM s GROUP BY role ORDER BY avg_tenure_days DESC NULLS LAST
"""


def staff_headcount_by_month(staff: DataFrame, first_month: str = "2015-01-01", last_month: str = "2024-12-01") -> DataFrame:
    """Month-end headcount, hires and leavers per role for every month in the range, zeros included.

    Someone counts at a month's end when hired on or before its last day and
    not terminated by then: that is every month from the hire month up to,
    but not including, the termination month. Each person adds +1 at the hire
    month and -1 at the later of hire and termination month (so that someone who
    leaves in the hire month never counts). These events and a row of zeros per
    role and month are summed together, and a running sum per role gives the
    headcount; each role has one row per month, so no window grows with the staff list.
    """
    start, end = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    hired, left = F.trunc("_hire", "month"), F.trunc("_term", "month")
    # Those hired or gone before the range count from its first month on.
    event = lambda month, step, hire, leave: F.struct(month.alias("_m"), F.lit(step).alias("_d"), F.lit(hire).alias("hires"), F.lit(leave).alias("leavers"))
    events = F.array(
        event(F.greatest(hired, start), 1, 0, 0),
        event(F.when(hired.isNotNull() & left.isNotNull(), F.greatest(hired, left, start)), -1, 0, 0),
        event(hired, 0, 1, 0),
        event(left, 0, 0, 1),
    )
    s = _dates(staff).withColumn("_hired", hired)
    # greatest() skips NULL: someone without a hire date never counts as staff.
    changes = s.select("role", "_hired", F.posexplode(events).alias("_pos", "_e")).where("_pos > 0 OR _hired IS NOT NULL").select("role", "_e.*")
    months = F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("_m")
    zeros = s.select("role").distinct().select("role", months, F.lit(0).alias("_d"), F.lit(0).alias("hires"), F.lit(0).alias("leavers"))
    sums = changes.where(F.col("_m").between(start, end)).unionByName(zeros).groupBy("role", "_m").agg(
        *(F.sum(c).alias(c) for c in ("_d", "hires", "leavers"))
    )
    running = Window.partitionBy("role").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select(
        month_text(F.col("_m")).alias("month"), "role", F.sum("_d").over(running).alias("headcount"), "hires", "leavers"
    ).orderBy("month", "role")


STAFF_HEADCOUNT_BY_MONTH_SQL = f"""
WITH s AS (SELECT role, try_strptime(trim(hire_date), '%Y-%m-%d')::DATE AS h, {_TERM} AS t FROM staff),
m AS (SELECT CAST(range AS DATE) AS mo, CAST(range + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS me
      FROM range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)),
r AS (SELECT DISTINCT role FROM staff)
SELECT strftime(m.mo, '%Y-%m') AS month, r.role,
       (SELECT count(*) FROM s WHERE s.role IS NOT DISTINCT FROM r.role AND s.h <= m.me AND (s.t IS NULL OR s.t > m.me)) AS headcount,
       (SELECT count(*) FROM s WHERE s.role IS NOT DISTINCT FROM r.role AND date_trunc('month', s.h) = m.mo) AS hires,
       (SELECT count(*) FROM s WHERE s.role IS NOT DISTINCT FROM r.role AND date_trunc('month', s.t) = m.mo) AS leavers
FROM m, r ORDER BY month, role
"""


def staff_wage_rate_by_month(
    staff: DataFrame, daily_pnl: DataFrame, first_month: str = "2015-01-01", last_month: str = "2024-12-01"
) -> DataFrame:
    """Per month and role, staff employed at the month's end, their mean wage and the month's labour cost.

    Staff with a date that is no calendar date are left out. Wages are summed
    as running totals of what each hire adds and each leaver takes away, so no
    person is repeated for every month of employment.
    """
    s = staff.select(
        "role",
        "hourly_wage",
        F.try_to_date(F.trim("hire_date"), "yyyy-MM-dd").alias("_hire"),
        F.try_to_date(F.trim("termination_date"), "yyyy-MM-dd").alias("_term"),
        blank_to_null(F.trim("termination_date")).isNull().alias("_employed"),
    ).filter(F.col("_hire").isNotNull() & (F.col("_term").isNotNull() | F.col("_employed")))
    hire_m, term_m = F.trunc("_hire", "month"), F.trunc("_term", "month")
    start, end = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")

    def change(rows: DataFrame, month: Column, sign: int) -> DataFrame:
        return rows.select(
            "role",
            F.greatest(month, start).alias("_m"),
            F.lit(sign).alias("_n"),
            F.when(F.col("hourly_wage").isNotNull(), sign).otherwise(0).alias("_paid"),
            (F.coalesce("hourly_wage", F.lit(0)) * sign).alias("_wage"),
        )

    left = s.filter(F.col("_term").isNotNull())
    changes = change(s, hire_m, 1).unionByName(change(left, F.greatest(hire_m, term_m), -1))
    steps = changes.groupBy("role", "_m").agg(*[F.sum(c).alias(c) for c in ("_n", "_paid", "_wage")])
    months = F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("_m")
    grid = s.select("role").distinct().select("role", months)
    running = Window.partitionBy("role").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    counted = grid.join(steps, (grid["role"].eqNullSafe(steps["role"])) & (grid["_m"] == steps["_m"]), "left").select(
        grid["role"], grid["_m"], "_n", "_paid", "_wage"
    )
    totals = counted.select("role", "_m", *[F.sum(F.coalesce(c, F.lit(0))).over(running).alias(c) for c in ("_n", "_paid", "_wage")])
    costs = daily_pnl.groupBy(F.trunc("date", "month").alias("_m")).agg(F.sum("labor_cost").cast("decimal(28,2)").alias("labor_cost"))
    return totals.join(costs, "_m", "left").select(
        month_text(F.col("_m")).alias("month"),
        "role",
        F.col("_n").cast("long").alias("staff_count"),
        round_ratio(F.col("_wage"), F.col("_paid"), 2, num_scale=2).alias("avg_hourly_wage"),
        "labor_cost",
    )


STAFF_WAGE_RATE_BY_MONTH_SQL = f"""
WITH s AS (
  SELECT role, hourly_wage, try_strptime(trim(hire_date), '%Y-%m-%d')::DATE AS hired,
         nullif(trim(termination_date), '') AS term_text, try_strptime(trim(termination_date), '%Y-%m-%d')::DATE AS term
  FROM staff
),
valid AS (SELECT * FROM s WHERE hired IS NOT NULL AND (term_text IS NULL OR term IS NOT NULL)),
grid AS (
  SELECT role, m::DATE AS m FROM (SELECT DISTINCT role FROM valid), generate_series(DATE '2015-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
)
SELECT strftime(g.m, '%Y-%m') AS month, g.role, count(v.hired) AS staff_count,
       {q.exact_mean('v.hourly_wage', 2, 2)} AS avg_hourly_wage,
       (SELECT CAST(sum(labor_cost) AS DECIMAL(28,2)) FROM daily_pnl WHERE date_trunc('month', date) = g.m) AS labor_cost
FROM grid g LEFT JOIN valid v
  ON v.role IS NOT DISTINCT FROM g.role AND v.hired <= last_day(g.m) AND (v.term IS NULL OR v.term > last_day(g.m))
GROUP BY g.m, g.role
"""
