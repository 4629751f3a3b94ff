"""Streaming and upsert jobs: final results equal their SQL statements, across stops and replays.

The order log is cut into arrival files (in ingested_at order) in a scratch
folder; this split is made up for the test so that a stream sees several
micro-batches and can be stopped half-way and restarted.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from omakase.sources.tables import schema_of, table_path
from omakase.streaming import upsert
from tests.compare import diff_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck, tables_dir

PARTS = 6


def _arrival_files(spark, tables: str, table: str, order_col: str) -> tuple[str, list[str]]:
    """Cut a table into PARTS files by arrival order; returns the folder and file globs."""
    src = spark.read.parquet(table_path(tables_dir(tables), table))
    staged = tempfile.mkdtemp(prefix=f"arrivals-{table}-")
    ranked = src.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order_col)))
    for p in range(1, PARTS + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(staged, f"part{p:02d}"))
    return staged, [os.path.join(staged, f"part{p:02d}") for p in range(1, PARTS + 1)]


def _check(got_df, sql, tables):
    want = rows_of_duck(duck(tables_dir(tables)), sql)
    problem = diff_rows(rows_of_spark(got_df), want)
    assert not problem, problem


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def order_arrivals(request, spark):
    return request.param, _arrival_files(spark, request.param, "meal_orders", "ingested_at")[1]


@pytest.fixture(scope="module")
def review_arrivals(spark, order_arrivals):
    return _arrival_files(spark, order_arrivals[0], "reviews", "review_date")[1]


@pytest.mark.parametrize("tables", ["odd"])
def test_upsert_is_idempotent_and_resumable(spark, tables):
    orders = spark.read.parquet(table_path(tables_dir(tables), "meal_orders"))
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    batches = list(upsert.arrival_batches(orders).items())
    # Latest arrivals first, and one batch twice: the order of batches plays no part.
    for name, arrived in [*batches[::-1], batches[0]]:
        upsert.upsert_orders(table, arrived, name)
    assert len(batches) > 2
    assert upsert.high_water_mark(spark, table) == orders.agg(F.max("ingested_at")).first()[0]
    _check(upsert.read_current_orders(spark, table), upsert.CURRENT_ORDERS_UPSERT_SQL, tables)


def _order_rows(spark, rows):
    """Order-log rows with the given columns, all others NULL."""
    schema = schema_of("meal_orders")
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_upsert_keeps_ties_and_late_rows(spark):
    at = lambda day: dt.datetime(2020, 1, day)
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    first = [{"order_id": 1, "ingested_at": at(5), "tip": Decimal(1)}, {"order_id": 2, "ingested_at": at(3), "tip": Decimal(1)}]
    later = [{"order_id": 3, "ingested_at": at(5)}, {"order_id": 4, "ingested_at": at(1)}, {"order_id": 1, "ingested_at": at(4), "tip": Decimal(9)}, {"order_id": 2, "ingested_at": at(4), "tip": Decimal(2)}]
    for name, rows in {"a": first, "b": later, "c": []}.items():
        upsert.upsert_orders(table, _order_rows(spark, rows), name)
    found = upsert.read_current_orders(spark, table).collect()
    assert {r["order_id"]: r["tip"] and int(r["tip"]) for r in found} == {1: 1, 2: 2, 3: None, 4: None}
