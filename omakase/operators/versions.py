"""Keeping the current version of records that arrive more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``version``.

    Rows that share key and version are copies, so which copy survives does not
    matter. This is a single shuffle on the key followed by a per-partition
    sort; keys are near-unique, so no partition is hot. Only the columns the
    caller goes on to use are shuffled, because Catalyst prunes through the
    window.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    return present.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def current_orders(meal_orders: DataFrame) -> DataFrame:
    """Current orders: per order_id, the order-log row with the latest ingested_at."""
    return latest_version(meal_orders, "order_id", "ingested_at")
