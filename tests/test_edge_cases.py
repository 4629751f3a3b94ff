"""Hand-built edge cases with expected values worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from omakase import jobs
from omakase.functions import monday_week, parse_flag, parse_iso_date, round_ratio, squeeze_spaces
from omakase.operators.ranking import exact_ntile, row_number_within
from omakase.plans import customers, retention, revenue, staff
from omakase.sources.tables import schema_of

D = Decimal
T0 = dt.datetime(2024, 1, 1, 12, 0)


def orders(spark, rows: list[dict]):
    """meal_orders rows with every unspecified column NULL (ingested_at defaults to ordered_at)."""
    schema = schema_of("meal_orders")
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in schema.fields}
        base.update(order_id=i + 1, ordered_at=T0, channel="dine-in")
        base.update(r)
        if base.get("ingested_at") is None:
            base["ingested_at"] = base["ordered_at"]
        full.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def table(spark, name: str, rows: list[dict]):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("1.00"),), (D("1.01"),)], "v decimal(18,2)")
    neg = spark.createDataFrame([(D("-1.00"),), (D("-1.01"),)], "v decimal(18,2)")
    def mean(d):
        return d.agg(round_ratio(F.sum("v"), F.count("v"), 2, 2).alias("m")).first().m

    assert mean(df) == 1.01
    assert mean(neg) == -1.01
    zero = spark.range(1).select(round_ratio(F.lit(5), F.lit(0), 2).alias("m")).first().m
    assert zero is None


def test_versions_keep_latest_and_copies_once(spark):
    df = orders(
        spark,
        [
            dict(order_id=7, revenue=D("10.00"), ingested_at=T0),
            dict(order_id=7, revenue=D("8.00"), ingested_at=T0 + dt.timedelta(days=1)),
            dict(order_id=7, revenue=D("8.00"), ingested_at=T0 + dt.timedelta(days=1)),
            dict(order_id=8, revenue=D("5.00")),
        ],
    )
    got = {r.channel: (r.order_count, r.total_revenue) for r in revenue.revenue_by_channel(df).collect()}
    assert got == {"dine-in": (2, 13.0)}


def test_weekend_flag_null_is_its_own_weekday_row(spark):
    pnl = table(
        spark,
        "daily_pnl",
        [dict(date=dt.date(2024, 1, d), is_weekend=w, gross_revenue=D("1.00"), operating_profit=D("1.00"), covers=1)
         for d, w in ((6, 1), (8, 0), (9, None))],
    )
    rows = revenue.weekend_vs_weekday(pnl).collect()
    assert len(rows) == 3
    assert sorted(r.day_type for r in rows) == ["Weekday", "Weekday", "Weekend"]


def test_segment_summary_counts_rated_orders_only(spark):
    df = orders(spark, [dict(customer_segment="A", revenue=D("10"), rating=D("5")), dict(customer_segment="A", revenue=D("20"))])
    (r,) = customers.segment_order_summary(df).collect()
    assert (r.order_count, r.total_revenue) == (1, 10.0)


def test_best_customer_uses_exact_sums(spark):
    df = orders(
        spark,
        [dict(customer_id=1, customer_segment="S", revenue=D("0.10")),
         dict(customer_id=1, customer_segment="S", revenue=D("0.20")),
         dict(customer_id=2, customer_segment="S", revenue=D("0.30"))],
    )
    assert sorted(r.customer_id for r in customers.best_customer_per_segment(df).collect()) == [1, 2]


def test_high_value_threshold_is_strict(spark):
    df = orders(spark, [dict(revenue=D(v), rating=D("5")) for v in ("10", "10", "40")])
    assert revenue.high_value_orders(df).count() == 0


def test_equal_orders_fill_tiles_larger_first(spark):
    df = orders(spark, [dict(order_id=i, year=2024, quarter=1, revenue=D("5")) for i in range(1, 7)])
    got = [r.revenue_quartile for r in revenue.quarterly_revenue_share(df).orderBy("order_id").collect()]
    assert got == [1, 1, 2, 2, 3, 4]


def test_discount_share(spark):
    df = orders(spark, [dict(discount=D(v)) for v in ("0", "0", "2", "4")])
    (r,) = revenue.discount_share(df).collect()
    assert (r.discount_rate_pct, r.total_discount_given, r.avg_discount) == (50.0, 6.0, 3.0)


def test_segment_mix_truncates(spark):
    diners = table(spark, "diners", [dict(customer_id=i, segment="S", is_local=v) for i, v in ((1, "True"), (2, " true"), (3, "0"))])
    (r,) = customers.customer_segment_mix(diners).collect()
    assert r.local_pct == 66.0


def test_rating_gap_pairs_orders_with_reviews(spark):
    diners = table(spark, "diners", [dict(customer_id=1, segment="S"), dict(customer_id=2, segment="S")])
    df = orders(spark, [dict(order_id=10, customer_id=1, rating=D("5")), dict(order_id=11, customer_id=2, rating=D("2"))])
    reviews = table(spark, "reviews", [dict(customer_id=1, order_id=10, rating=D("4")), dict(customer_id=1, order_id=10, rating=D("2"))])
    (r,) = customers.customer_rating_gap(diners, df, reviews).collect()
    assert (r.avg_order_rating, r.avg_review_rating, r.rating_gap) == (4.0, 3.0, -1.0)


def test_first_order_retention_window(spark):
    day = dt.date(2024, 1, 1)
    rows = []
    for cust, gap in ((1, 0), (2, 30), (3, 31)):
        rows += [dict(customer_id=cust, date_=day), dict(customer_id=cust, date_=day + dt.timedelta(days=gap))]
    (r,) = retention.first_order_retention(orders(spark, rows)).collect()
    assert (r.total_customers, r.returned_in_30days, r.retention_rate_pct) == (3, 1, 33.33)


def test_order_gaps_with_same_day_orders(spark):
    day = dt.date(2024, 1, 1)
    rows = [dict(customer_id=1, date_=day + dt.timedelta(days=d)) for d in (0, 0, 3, 9)]
    (r,) = retention.order_interval_stats(orders(spark, rows)).collect()
    assert (r.total_orders, r.avg_days_between_orders, r.min_gap_days, r.max_gap_days) == (3, 3.0, 0, 6)


def test_open_tenure_runs_to_as_of(spark):
    st = table(spark, "staff", [dict(staff_id=1, role="chef", hire_date="2024-01-01", termination_date="")])
    (r,) = staff.staff_tenure_by_role(st).collect()
    assert (r.still_working, r.avg_tenure_days, r.avg_tenure_years) == (1, 365.0, 1.0)


def test_monday_week_around_new_year(spark):
    days = [dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 4)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(monday_week(F.col("d")).alias("w")).collect()]
    assert got == ["52", "00", "01"]
    # Compare with Python's %W on every day of several years.
    many = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(0, 3700, 7)]
    df = spark.createDataFrame([(d,) for d in many], "d date").select("d", monday_week(F.col("d")).alias("w"))
    assert all(r.w == r.d.strftime("%W") for r in df.collect())


def test_days_to_first_order_drops_early_orders(spark):
    diners = table(spark, "diners", [dict(customer_id=1, joined_date="2024-01-02"), dict(customer_id=2, joined_date="2024/01/02")])
    df = orders(spark, [dict(customer_id=1, date_=dt.date(2024, 1, 1)), dict(customer_id=2, date_=dt.date(2024, 1, 2))])
    got = [(r.customer_id, r.days_to_first_order) for r in retention.days_to_first_order(diners, df).collect()]
    assert got == [(2, 0)]


def test_churn_boundary(spark):
    as_of = dt.date(2024, 12, 31)
    diners = table(spark, "diners", [dict(customer_id=i, segment="S") for i in (1, 2, 3)])
    df = orders(spark, [dict(customer_id=1, date_=as_of - dt.timedelta(days=90), revenue=D("1")),
                        dict(customer_id=2, date_=as_of - dt.timedelta(days=91), revenue=D("1"))])
    (r,) = retention.churn_by_segment(diners, df).collect()
    assert (r.churned, r.active) == (1, 1)


@pytest.mark.parametrize("text,flag", [("True", True), (" true", True), ("1", True), ("FALSE", False), ("0", False), ("", None), (None, None), ("yes", None)])
def test_flags(spark, text, flag):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_flag(F.col("t")).alias("f")).first().f is flag


@pytest.mark.parametrize(
    "text,date",
    [("2024-03-05", dt.date(2024, 3, 5)), (" 2024/03/05 ", dt.date(2024, 3, 5)), ("2024-3-5", None), ("", None), ("2024/03-05", None)],
)
def test_join_dates(spark, text, date):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_iso_date(F.col("t")).alias("d")).first().d == date


def test_unicode_spaces_fold(spark):
    df = spark.createDataFrame([("  Salmon  Nigiri \n",), ("   ",)], "t string")
    assert [r.s for r in df.select(squeeze_spaces(F.col("t")).alias("s")).collect()] == ["Salmon Nigiri", None]


def test_distributed_ntile_matches_window(spark):
    # One hot group spread over many partitions plus small groups.
    rows = [Row(g=0 if i % 3 else i % 7, k=i, v=(i * 7919) % 101) for i in range(2000)]
    df = spark.createDataFrame(rows)
    got = exact_ntile(df, ["g"], ["v", "k"], 4, "t", partitions=13).select("k", "t")
    want = df.select("k", F.ntile(4).over(Window.partitionBy("g").orderBy("v", "k")).alias("t"))
    assert sorted(got.collect()) == sorted(want.collect())
    numbered = row_number_within(df, ["g"], ["v", "k"], "rn", None, partitions=13).select("k", "rn")
    expected = df.select("k", (F.row_number().over(Window.partitionBy("g").orderBy("v", "k")) - 1).alias("rn"))
    assert sorted(numbered.collect()) == sorted(expected.collect())


def test_headcount_of_short_and_reversed_tenures(spark):
    """Someone who leaves in the hire month, or has reversed dates, never counts at a month's end."""
    rows = [(1, "chef", "2020-03-05", "2020-03-20"), (2, "chef", "2020-05-05", "2020-02-01"), (3, "chef", "2020-03-31", "2020-05-31"), (4, "chef", "2020-04-01", "")]
    table = spark.createDataFrame(rows, "staff_id long, role string, hire_date string, termination_date string")
    counts = {r["month"]: r["headcount"] for r in staff.staff_headcount_by_month(table).collect()}
    assert [counts[f"2020-{m:02}"] for m in range(2, 7)] == [0, 1, 2, 1, 1]


def test_conform_jobs_write_table_and_quarantine(spark, tmp_path):
    rows = [(1, " chef ", "2020-03-05", "", D(10), "full"), (2, "chef", "2020-05-05", "2020-02-01", D(10), "full")]
    spark.createDataFrame(rows, "staff_id long, role string, hire_date string, termination_date string, hourly_wage decimal(18,2), employment_type string").write.parquet(f"{tmp_path}/staff.parquet")
    out = jobs.conform_staff(spark, str(tmp_path))
    path = out.inputFiles()[0].rsplit("/", 1)[0]
    assert [r["staff_id"] for r in out.collect()] == [1]
    assert [r["staff_id"] for r in spark.read.parquet(f"{path}_quarantine").collect()] == [2]



def test_staff_without_a_role_are_counted(spark):
    rows = [(1, None, "2014-03-01", None), (2, None, "2015-02-10", "2015-02-20"), (3, "chef", "2015-01-05", "2015-03-01"), (4, "chef", None, "2015-02-01")]
    found = staff.staff_headcount_by_month(spark.createDataFrame(rows, "staff_id long, role string, hire_date string, termination_date string"), last_month="2015-03-01")
    assert [tuple(r) for r in found.collect()] == [
        ("2015-01", None, 1, 0, 0), ("2015-01", "chef", 1, 1, 0),
        ("2015-02", None, 1, 1, 1), ("2015-02", "chef", 1, 0, 1),
        ("2015-03", None, 1, 0, 0), ("2015-03", "chef", 0, 0, 1),
    ]
