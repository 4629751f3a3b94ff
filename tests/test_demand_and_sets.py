"""Reports without a statement in SQL, against brute force and held-out sales."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from omakase import jobs
from omakase.plans import approx, demand
from omakase.sources.tables import read_table
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_demand_forecast_beats_last_year(spark, tables):
    items = read_table(spark, tables_dir(tables), "order_items")
    found = jobs.item_demand_forecast(spark, tables_dir(tables)).cache()
    names = items.where("date < '2024-11-04'").selectExpr("count(DISTINCT lower(trim(replace(item, ' ', ' ')))) AS n").first()["n"]
    assert found.count() == 8 * names
    assert found.where("forecast IS NULL OR forecast < 0").count() == 0
    error = demand.demand_forecast_error(found, items).first()
    assert error["squared_error"] <= 0.9 * error["year_ago_squared_error"]
    # Later sales play no part in the forecast.
    past = demand.item_demand_forecast(items.where("date < '2024-11-04'"))
    assert past.select("item", "week_start", "forecast").exceptAll(found.select("item", "week_start", "forecast")).count() == 0
    assert past.agg({"actual": "sum"}).first()[0] == 0


def test_forecast_without_a_past_year_is_the_mean(spark):
    rows = [(i, dt.date(2024, 10, 7), " Maki  Roll" if i % 2 else "maki roll") for i in range(104)]
    found = demand.item_demand_forecast(spark.createDataFrame(rows, "order_id long, date date, item string"), weeks=2).collect()
    assert [tuple(r) for r in sorted(found)] == [("maki roll", dt.date(2024, 11, 4 + 7 * k), 2.0, 0) for k in range(2)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_summaries_answer_any_span(spark, tables, tmp_path):
    orders = read_table(spark, tables_dir(tables), "meal_orders")
    approx.daily_customer_sketches(orders).write.parquet(f"{tmp_path}/daily")
    spans = (1, 7, 30, 91, 365, 10_000)
    got = {r["order_date"]: tuple(r)[1:] for r in approx.active_customers(spark.read.parquet(f"{tmp_path}/daily"), spans).collect()}
    con = duck(tables_dir(tables))
    con.execute("CREATE TABLE o AS SELECT DISTINCT date_ AS d, customer_id AS c FROM meal_orders WHERE date_ IS NOT NULL AND customer_id IS NOT NULL")
    assert set(got) == {d for d, in con.execute("SELECT DISTINCT d FROM o").fetchall()}
    exact = ", ".join(f"(SELECT count(DISTINCT c) FROM o WHERE o.d > days.d - {n} AND o.d <= days.d)" for n in spans)
    for day, *want in con.execute(f"SELECT d, {exact} FROM (SELECT DISTINCT d FROM o USING SAMPLE 200 ROWS (reservoir, 1)) days").fetchall():
        assert got[day] == pytest.approx(want, rel=0.05)
