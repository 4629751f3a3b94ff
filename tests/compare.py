"""Comparing a Spark report with its DuckDB statement, row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> str:
    """Empty when the two multisets of rows are equal, else a short description."""
    g, w = Counter(got), Counter(want)
    if g == w:
        return ""
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"rows {len(got)} vs {len(want)}; only in Spark: {extra}; only in SQL: {missing}"
