"""Per-entity activity operators: first/last event, counts, totals and gaps between events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omakase.functions import round_ratio
from omakase.operators.ranking import row_number_within


def activity_summary(df: DataFrame, key: str, date: str, value: str, *more: Column, prefix: str = "") -> DataFrame:
    """First date, last date, row count, distinct active dates and exact total of ``value`` per ``key``.

    ``more`` aggregates are taken in the same pass.

    A plain grouped aggregate: partial aggregation on every partition keeps a
    very active entity from reaching the shuffle as more than one row per
    partition.
    """
    return df.groupBy(key).agg(
        F.min(date).alias(f"{prefix}first_date"),
        F.max(date).alias(f"{prefix}last_date"),
        F.count(F.lit(1)).alias(f"{prefix}count"),
        F.count_distinct(date).alias(f"{prefix}active_days"),
        F.sum(value).alias(f"{prefix}total"),
        *more,
    )


def event_gaps(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    date: str,
    id_col: str,
    seq_col: str = "seq",
    prev_col: str = "previous_id",
    gap_col: str = "days_since_previous",
) -> DataFrame:
    """Add each row's 1-based position per ``key`` in ``order``, the previous row's id and the days since it.

    ``order`` must make rows unique per key (end it with ``id_col``). Rows are
    numbered by ``row_number_within`` (range-partitioned, so one busy key is
    spread over many tasks) and the previous row is found by joining on
    (key, position - 1), whose hash spreads every key evenly.
    """
    numbered = row_number_within(df, [key], order, "_pos", None)
    prev = numbered.select(
        key,
        (F.col("_pos") + 1).alias("_pos"),
        F.col(id_col).alias(prev_col),
        F.col(date).alias("_prev_date"),
    )
    return (
        numbered.join(prev, [key, "_pos"], "left")
        .withColumn(seq_col, (F.col("_pos") + 1).cast("int"))
        .withColumn(gap_col, F.datediff(F.col(date), F.col("_prev_date")).cast("int"))
        .drop("_pos", "_prev_date")
    )


def share_of_total(
    df: DataFrame, value: str, by: Sequence[str] = (), total_col: str = "total", pct_col: str = "share_pct", places: int = 2
) -> DataFrame:
    """Add the ``by``-group total of an exact ``value`` and each row's percent of it, rounded exactly.

    The total is a window sum over the group. Use it on already-aggregated
    rows: without ``by`` the whole input is one window partition.
    """
    return df.withColumn(total_col, F.sum(value).over(Window.partitionBy(*by))).withColumn(
        pct_col, round_ratio(F.col(value), F.col(total_col), places, times=100)
    )
