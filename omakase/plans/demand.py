"""Weekly demand per menu item: a forecast for purchasing and its error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omakase.functions import item_name

YEAR_WEEKS = 52
SEASON_YEARS = 3


def _weekly_units(order_items: DataFrame) -> DataFrame:
    """Units per item and week (from Monday); a few rows per menu item and week whatever the number of orders."""
    monday = F.date_sub("date", F.weekday("date"))
    return order_items.groupBy(item_name("item").alias("item"), monday.alias("week_start")).agg(F.count(F.lit(1)).alias("units"))


def _seasons(weeks_ago: Column, weeks: int) -> list[Column]:
    """For each week ahead, how busy it was in earlier years against the year before it, averaged over those years."""
    units_in = lambda test: F.sum(F.when(test, F.col("units"))).cast("double")
    usual = {y: units_in(weeks_ago.between(YEAR_WEEKS * y + 1, YEAR_WEEKS * (y + 1))) / YEAR_WEEKS for y in range(1, SEASON_YEARS + 1)}
    out = []
    for ahead in range(weeks):
        ratios = F.array_compact(F.array(*(F.coalesce(units_in(weeks_ago == YEAR_WEEKS * y - ahead), F.lit(0.0)) / u for y, u in usual.items())))
        total = F.aggregate(ratios, F.lit(0.0), lambda a, x: a + x)
        out.append(F.when(F.size(ratios) > 0, total / F.size(ratios)).otherwise(1.0))
    return out


def item_demand_forecast(order_items: DataFrame, start: dt.date = dt.date(2024, 11, 4), weeks: int = 8) -> DataFrame:
    """Units of each item expected in each of the ``weeks`` weeks from ``start`` (a Monday), beside those sold.

    Only units sold before ``start`` are learned from. An item's forecast is its mean
    weekly sale over the last year times the season of the week: weekly sales of a
    single item are mostly chance, so the season comes from the whole menu.
    """
    weekly = _weekly_units(order_items)
    weeks_ago = (F.datediff(F.lit(start), F.col("week_start")) / 7).cast("int")
    past = weekly.where(F.col("week_start") < F.lit(start))
    level = F.coalesce(F.sum(F.when(weeks_ago <= YEAR_WEEKS, F.col("units"))), F.lit(0)) / F.lit(float(YEAR_WEEKS))
    levels = past.groupBy("item").agg(level.alias("level"))
    season = past.groupBy().agg(F.array(*_seasons(weeks_ago, weeks)).alias("season"))
    expected = levels.join(F.broadcast(season)).select("item", "level", F.posexplode("season").alias("ahead", "season"))
    forecast = expected.select("item", F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"), (F.col("level") * F.col("season")).alias("forecast"))
    sold = weekly.where(F.col("week_start") >= F.lit(start))
    return forecast.join(sold, ["item", "week_start"], "left").select("item", "week_start", "forecast", F.coalesce("units", F.lit(0)).alias("actual"))


def demand_forecast_error(forecast: DataFrame, order_items: DataFrame) -> DataFrame:
    """Sum of squared errors of a forecast, beside that of expecting each item's units of 52 weeks before."""
    earlier = _weekly_units(order_items).select("item", F.date_add("week_start", 7 * YEAR_WEEKS).alias("week_start"), "units")
    square = lambda x: F.sum(F.pow(x - F.col("actual"), F.lit(2)))
    return forecast.join(earlier, ["item", "week_start"], "left").agg(
        square(F.col("forecast")).alias("squared_error"), square(F.coalesce("units", F.lit(0))).alias("year_ago_squared_error")
    )
