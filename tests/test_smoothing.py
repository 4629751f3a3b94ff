"""Holt smoothing computed as a distributed scan equals the plain sequential recurrence."""

from __future__ import annotations

import datetime as dt

import pytest

from omakase import jobs
from omakase.operators.smoothing import holt_smoothing
from tests.conftest import duck, tables_dir


def _sequential(values, alpha=0.3, beta=0.05):
    out, level, trend = [], None, None
    for y in values:
        if level is None:
            level, trend, forecast = y, 0.0, None
        else:
            forecast = level + trend
            new_level = alpha * y + (1 - alpha) * (level + trend)
            trend = beta * (new_level - level) + (1 - beta) * trend
            level = new_level
        out.append((level, trend, forecast, level + trend))
    return out


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(b)))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_daily_smoothing_matches_recurrence(spark, tables):
    got = jobs.revenue_exponential_smoothing(spark, tables_dir(tables)).orderBy("business_date").collect()
    rows = duck(tables_dir(tables)).execute("SELECT CAST(gross_revenue AS DOUBLE) FROM daily_pnl ORDER BY date").fetchall()
    want = _sequential([r[0] for r in rows])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip((g.level, g.trend, g.forecast, g.next_forecast), w))


def test_many_partitions_and_a_single_row(spark):
    # Made-up series: more partitions than some partitions have rows.
    values = [float((i * 37) % 101) for i in range(50)]
    df = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)], "d date, y double")
    got = holt_smoothing(df, "d", "y", partitions=17).orderBy("d").collect()
    for g, w in zip(got, _sequential(values)):
        assert all(_close(x, y) for x, y in zip((g.level, g.trend, g.forecast, g.next_forecast), w))
    one = holt_smoothing(df.limit(1), "d", "y").collect()
    assert [(r.level, r.trend, r.forecast) for r in one] == [(values[0], 0.0, None)]
