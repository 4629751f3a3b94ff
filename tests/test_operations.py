"""Front-of-house reports on hand-built rows, with expected values worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from omakase.plans import operations
from tests.test_edge_cases import T0, orders, table

D = Decimal
DAY = dt.timedelta(days=1)


def test_promo_codes_use_current_versions_and_valid_ratings(spark):
    df = orders(
        spark,
        [
            # order 1: a later version refunds part of the order; only that version counts.
            dict(order_id=1, promo_code="GOLD20", revenue=D("20.00"), discount=D("5.00"), rating=D("4.0")),
            dict(order_id=1, promo_code="GOLD20", revenue=D("15.00"), discount=D("10.00"), rating=D("2.0"),
                 ingested_at=T0 + DAY),
            dict(order_id=2, promo_code=" GOLD20 ", revenue=D("30.00"), discount=D("0.00"), rating=D("10.0")),
            dict(order_id=3, promo_code="", revenue=D("12.00"), discount=None, rating=D("5.0")),
            dict(order_id=4, promo_code=None, revenue=None, discount=D("1.00")),
        ],
    )
    rows = {r.promo_code: r for r in operations.promo_code_effectiveness(df).collect()}
    gold = rows["GOLD20"]
    assert gold.orders == 2
    assert gold.share_of_orders_pct == 50.0
    assert gold.total_revenue == 45.0 and gold.avg_revenue == 22.5
    assert gold.total_discount == 10.0 and gold.avg_discount == 5.0
    # 10 discount over 55 before discount.
    assert gold.discount_rate_pct == 18.18
    # The 10.0 rating is out of range, so only the 2.0 counts.
    assert gold.rated_orders == 1 and gold.avg_rating == 2.0
    none = rows[None]
    assert none.orders == 2 and none.total_revenue == 12.0
    # Neither order without a code has both revenue and discount.
    assert none.discount_rate_pct is None
    assert none.avg_rating == 5.0


def test_wait_bands_and_low_ratings(spark):
    df = orders(
        spark,
        [
            dict(wait_minutes=0, rating=D("1.0")),
            dict(wait_minutes=14, rating=D("3.0")),
            dict(wait_minutes=15, rating=D("2.0")),
            dict(wait_minutes=75, rating=D("4.5")),
            dict(wait_minutes=60, rating=D("0.0")),
            dict(wait_minutes=-3, rating=D("5.0")),
            dict(wait_minutes=None, rating=None, channel=" Take Away"),
        ],
    )
    got = {(r.channel, r.wait_band): r for r in operations.wait_time_vs_rating(df).collect()}
    first = got[("dine-in", "0-14")]
    assert (first.orders, first.rated_orders, first.avg_rating, first.low_rating_pct) == (2, 2, 2.0, 50.0)
    assert first.avg_wait_minutes == 7.0
    assert got[("dine-in", "15-29")].low_rating_pct == 100.0
    last = got[("dine-in", "60+")]
    assert (last.band_start, last.orders, last.rated_orders, last.avg_rating) == (60, 2, 1, 4.5)
    # A negative wait is no wait at all: its own NULL band.
    assert got[("dine-in", None)].avg_wait_minutes is None
    assert got[("takeaway", None)].rated_orders == 0


def test_table_turnover_counts_service_days_once(spark):
    day2 = T0 + DAY
    df = orders(
        spark,
        [
            dict(table_no=1, order_hour=12, date_=T0.date(), party_size=2, wait_minutes=10),
            dict(table_no=1, order_hour=12, date_=day2.date(), party_size=0, wait_minutes=20),
            dict(table_no=2, order_hour=12, date_=T0.date(), party_size=4),
            # date_ missing: the day comes from ordered_at.
            dict(table_no=2, order_hour=19, date_=None, ordered_at=day2, party_size=3),
            dict(table_no=None, order_hour=12, date_=T0.date(), channel="delivery"),
        ],
    )
    got = {(r.table_no, r.order_hour): r for r in operations.table_turnover_by_hour(df).collect()}
    assert set(got) == {(1, 12), (2, 12), (2, 19)}
    t1 = got[(1, 12)]
    # Two service days in all, whatever the table.
    assert (t1.orders, t1.orders_per_service_day) == (2, 1.0)
    assert t1.avg_party_size == 2.0 and t1.avg_wait_minutes == 15.0
    assert got[(2, 19)].orders_per_service_day == 0.5


def test_payment_mix_shares_within_month(spark):
    df = orders(
        spark,
        [
            dict(payment_method="card", date_=T0.date(), revenue=D("100.00"), tip=D("10.00")),
            dict(payment_method=" Card", date_=T0.date(), revenue=D("50.00"), tip=None),
            dict(payment_method="cash", date_=T0.date(), revenue=D("20.00"), tip=D("1.00")),
            dict(payment_method="cash", date_=None, ordered_at=T0 + 40 * DAY, revenue=D("5.00"), tip=D("0.50")),
        ],
    )
    got = {(r.month, r.payment_method): r for r in operations.payment_method_mix(df).collect()}
    card = got[("2024-01", "card")]
    assert card.orders == 2 and card.total_revenue == 150.0
    assert card.share_of_month_pct == 66.67
    # The order without a tip is left out of the rate: 10 over 100.
    assert card.tip_rate_pct == 10.0
    assert got[("2024-02", "cash")].share_of_month_pct == 100.0


def test_labor_cost_ratio_skips_unknown_parts(spark):
    rows = [
        dict(date=dt.date(2024, 3, 1), covers=100, gross_revenue=D("1000.00"), food_cost=D("300.00"),
             labor_cost=D("250.00")),
        dict(date=dt.date(2024, 3, 2), covers=None, gross_revenue=D("500.00"), food_cost=None,
             labor_cost=D("150.00")),
    ]
    got = operations.labor_cost_ratio_by_month(table(spark, "daily_pnl", rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert r.month == "2024-03" and r.trading_days == 2 and r.covers == 100
    assert r.labor_pct == round(100 * 400 / 1500, 2)
    assert r.food_pct == 30.0 and r.prime_cost_pct == 55.0
    assert r.revenue_per_cover == 10.0
