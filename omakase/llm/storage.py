"""Intermediate tables in the folder that the cluster shares, and joins with checked sizes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omakase.session import checkpoint_dir


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into ``spark.checkpoint.dir`` and return it read back.

    This cuts lineage: a lost executor costs no rerun of what came before. Like
    Spark's own checkpoints, the table stays until the folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_bucketed(df: DataFrame, name: str, by: str, buckets: int) -> DataFrame:
    """Like ``save``, but dealt into ``buckets`` files by ``by``: such tables join by it without a shuffle."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    path = f"{checkpoint_dir(spark).rstrip('/')}/{table}"
    df.write.bucketBy(buckets, by).option("path", path).format("parquet").saveAsTable(table)
    saved = spark.table(table)
    # The files stay and can be read; only their entry in the catalogue goes.
    spark.sql(f"DROP TABLE {table}")
    return saved


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has at most ``most_rows`` (narrow) rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` rows at a time to Python in this session, since whole texts can be long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(setting))
    if not 0 < current <= rows:
        spark.conf.set(setting, rows)
