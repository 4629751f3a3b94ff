"""Orders divided among their items, and the kitchen's load, on small orders made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from omakase.plans import sales
from omakase.sources.tables import schema_of

NOON = dt.datetime(2024, 3, 1, 12)


def orders(spark, *rows):
    """An order log of rows given by a few of their columns."""
    schema = schema_of("meal_orders")
    usual = {"ordered_at": NOON, "ingested_at": NOON, "discount": Decimal(0)}
    return spark.createDataFrame([tuple({**usual, **r}.get(c) for c in schema.names) for r in rows], schema)


def units(spark, *rows):
    """Units (order, item, price)."""
    priced = [(o, NOON.date(), item, None, None if p is None else Decimal(p), None) for o, item, p in rows]
    return spark.createDataFrame(priced, schema_of("order_items"))


def shares(spark, revenue, *rows):
    log = orders(spark, {"order_id": 1, "revenue": None if revenue is None else Decimal(revenue)})
    found = sales.sales_facts(log, units(spark, *((1, *r) for r in rows)), spark.createDataFrame([], schema_of("diners")))
    return {r["item"]: None if r["net_revenue"] is None else str(r["net_revenue"]) for r in found.collect()}


def test_cents_left_over_go_to_the_largest_remainders(spark):
    assert shares(spark, "10.00", ("c", 1), ("a", 1), ("b", 1)) == {"a": "3.34", "b": "3.33", "c": "3.33"}
    assert shares(spark, "0.10", ("a", 1), ("b", 5)) == {"a": "0.02", "b": "0.08"}


def test_a_refund_beyond_the_revenue_is_shared_as_well(spark):
    assert shares(spark, "-0.01", ("a", 1), ("b", 1)) == {"a": "0.00", "b": "-0.01"}


def test_orders_without_prices_are_shared_by_units(spark):
    assert shares(spark, "9.00", ("a", 0), ("A ", None), ("b", 0)) == {"a": "6.00", "b": "3.00"}


def test_orders_without_units_or_revenue(spark):
    assert shares(spark, "7.50") == {None: "7.50"}
    assert shares(spark, None, ("a", 1)) == {"a": None}


def test_prices_that_total_less_than_nothing(spark):
    assert shares(spark, "3.00", ("a", -2), ("b", -1)) == {"a": "2.00", "b": "1.00"}


def test_equal_remainders_go_in_text_order_with_unnamed_items_first(spark):
    assert shares(spark, "0.02", ("b", 1), (None, 1), ("a", 1)) == {None: "0.01", "a": "0.01", "b": "0.00"}
    assert shares(spark, "-0.02", ("b", 1), (None, 1), ("a", 1)) == {None: "0.00", "a": "-0.01", "b": "-0.01"}
    assert shares(spark, None, ("b", 1), (None, 1)) == {None: None, "b": None}


def test_sales_are_not_sorted_again_after_units_met_their_order(spark):
    log = orders(spark, {"order_id": 1, "revenue": Decimal(1)})
    found = sales.sales_facts(log, units(spark, (1, "a", 1)), spark.createDataFrame([], schema_of("diners")))
    after_join, join, _ = found._jdf.queryExecution().executedPlan().toString().partition("Join [order_id")
    assert join and "Window" in after_join and "Sort [" not in after_join


def test_load_counts_orders_of_the_day_before_and_not_those_just_ready(spark):
    at = lambda day, hour, minute: dt.datetime(2024, 3, day, hour, minute)
    placed = [(at(1, 23, 50), 20), (at(2, 0, 5), 5), (at(2, 0, 10), 10), (at(2, 0, 10), 1), (at(2, 9, 0), 0), (at(2, 9, 0), None)]
    log = orders(spark, *({"order_id": i, "ordered_at": t, "wait_minutes": w} for i, (t, w) in enumerate(placed)))
    found = {r["day"].day: tuple(r)[1:] for r in sales.kitchen_load_by_day(log).collect()}
    assert found == {1: (1, 1, at(1, 23, 50), 1.0), 2: (3, 2, at(2, 0, 5), 2.0)}


def test_close_keeps_the_last_version_of_the_month(spark):
    version = lambda order, day, revenue: {"order_id": order, "ingested_at": dt.datetime(2024, 3, 1) + dt.timedelta(days=day), "revenue": revenue and Decimal(revenue)}
    log = orders(spark, version(1, 0, 10), version(1, 30, 8), version(1, 31, 5), version(2, 31, 7), version(3, 1, None), version(3, 1, None))
    (month,) = sales.month_close_restatement(log).collect()
    assert tuple(month) == ("2024-03", 2, 1, Decimal(8), Decimal(7), Decimal(-3), Decimal(12))
