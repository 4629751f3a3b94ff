"""Approximate reports checked against brute-force exact answers computed in DuckDB."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from omakase import jobs
from omakase.plans import sqltext as q
from tests.conftest import duck, tables_dir

CUR = f"WITH cur AS ({q.current_orders()}) "
CANON = q.canonical_channel("channel")


def _sorted_groups(con, sql):
    groups = defaultdict(list)
    for key, v in con.execute(sql).fetchall():
        groups[key].append(v)
    return {k: sorted(v) for k, v in groups.items()}


def _rank_ok(values, got, target):
    """``got`` is an actual value whose rank range meets target * n within 0.01 * n."""
    n = len(values)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    if lo == hi:
        return False
    want = target * n
    return lo - 0.01 * n <= want <= hi + 0.01 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_order_value_quantiles(spark, tables):
    folder = tables_dir(tables)
    rows = jobs.approx_order_value_quantiles(spark, folder).collect()
    groups = _sorted_groups(duck(folder), CUR + f"SELECT {CANON}, revenue FROM cur WHERE revenue IS NOT NULL")
    assert {r.channel for r in rows} == set(groups)
    for r in rows:
        values = groups[r.channel]
        assert r.order_count == len(values)
        for t, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, t), (r.channel, t, v)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quarter_quartile_bounds(spark, tables):
    folder = tables_dir(tables)
    rows = jobs.approx_quarter_quartile_bounds(spark, folder).collect()
    sql = CUR + (
        "SELECT year * 10 + quarter, revenue FROM cur "
        "WHERE year IS NOT NULL AND quarter IS NOT NULL AND revenue IS NOT NULL"
    )
    groups = _sorted_groups(duck(folder), sql)
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[r.year * 10 + r.quarter]
        assert r.order_count == len(values)
        assert r.q1 <= r.q2 <= r.q3
        for t, v in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert _rank_ok(values, v, t)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_customer_spend_percentiles(spark, tables):
    folder = tables_dir(tables)
    rows = jobs.approx_customer_spend_percentiles(spark, folder).collect()
    sql = CUR + (
        "SELECT customer_segment, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) FROM cur "
        "WHERE customer_id IS NOT NULL GROUP BY customer_segment, customer_id"
    )
    groups = _sorted_groups(duck(folder), sql)
    assert {r.customer_segment for r in rows} == set(groups)
    for r in rows:
        values = groups[r.customer_segment]
        assert r.customers == len(values)
        for t, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, t)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_customers_monthly(spark, tables):
    folder = tables_dir(tables)
    rows = {r.month: r for r in jobs.approx_distinct_customers_monthly(spark, folder).collect()}
    exact = duck(folder).execute(
        "SELECT strftime(date_, '%Y-%m'), count(DISTINCT customer_id), count(DISTINCT order_id) FROM meal_orders "
        "WHERE date_ IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(rows) == {m for m, _, _ in exact}
    for m, customers, orders in exact:
        assert abs(rows[m].distinct_customers - customers) <= 0.05 * customers
        assert rows[m].orders == orders


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitter_items(spark, tables):
    folder = tables_dir(tables)
    got = {r.item: r for r in jobs.approx_heavy_hitter_items(spark, folder).collect()}
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM order_items").fetchall()[0][0]
    exact = dict(con.execute("SELECT item, count(*) FROM order_items GROUP BY item").fetchall())
    for item, units in exact.items():
        share = units / n
        if share >= 0.011:
            assert item in got
        if share < 0.009:
            assert item not in got
    for item, r in got.items():
        assert abs(r.units - exact[item]) <= 0.001 * n
        assert r.share == pytest.approx(r.units / n)
