"""Batch upsert of order records into a table of current orders, restartable after any batch.

The table is a folder with one plain Parquet folder per batch. Applying a batch again
overwrites its folder; reading takes each order's newest version from all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omakase.operators.versions import latest_version
from omakase.sources.tables import SCHEMAS

UPSERT_COLUMNS_DDL = SCHEMAS["meal_orders"].replace("date_ DATE", "order_date DATE")

CURRENT_ORDERS_UPSERT_SQL = """
SELECT * RENAME (date_ AS order_date) FROM meal_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
"""


def upsert_orders(table_dir: str, meal_orders: DataFrame, batch: str) -> None:
    """Apply order records as the batch named ``batch``.

    Batches may come in any order and overlap: ties and older versions lose against
    newer ones, whatever batch they are in. A run stopped half-way leaves a folder
    that its next run overwrites. Rows with NULL order_id are dropped.
    """
    rows = meal_orders.where("order_id IS NOT NULL").withColumnRenamed("date_", "order_date")
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch}")


def _versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(f"{UPSERT_COLUMNS_DDL}, batch STRING").parquet(table_dir).drop("batch")


def read_current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per order: its newest version in any batch (every order-log column, date_ named order_date)."""
    return latest_version(_versions(spark, table_dir), "order_id", "ingested_at")


def high_water_mark(spark: SparkSession, table_dir: str) -> dt.datetime | None:
    """The latest arrival applied so far, which tells a new run where to go on; it never rejects a record."""
    return _versions(spark, table_dir).agg(F.max("ingested_at")).first()[0]


def arrival_batches(meal_orders: DataFrame) -> dict[str, DataFrame]:
    """The log split by calendar year of arrival, oldest first; records without an arrival time come last."""
    year = F.year("ingested_at")
    years = sorted((r[0] for r in meal_orders.select(year).distinct().collect()), key=lambda y: (y is None, y))
    return {str(y or "undated"): meal_orders.filter(year.eqNullSafe(F.lit(y))) for y in years}
