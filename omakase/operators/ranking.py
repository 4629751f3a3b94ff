"""Ranking operators: per-group top-n and exact tiles that scale past one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omakase.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    metric: str | Column,
    n: int,
    require_full: bool = False,
    rank_col: str | None = None,
) -> DataFrame:
    """Each group's rows whose rank by ``metric`` (descending) is at most ``n``, ties kept.

    The rank is 1 plus the number of rows in the group with a strictly higher
    metric. Spark plans a partial group limit before the shuffle, so even a
    very large group is cut to its leaders map-side. With ``require_full``,
    groups that keep fewer than ``n`` rows are dropped.
    """
    m = F.col(metric) if isinstance(metric, str) else metric
    w = Window.partitionBy(*by).orderBy(m.desc())
    ranked = df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") <= n)
    if require_full:
        ranked = ranked.withColumn("_kept", F.count(F.lit(1)).over(Window.partitionBy(*by))).filter(
            F.col("_kept") >= n
        ).drop("_kept")
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def row_number_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    name: str = "_rn",
    size_col: str | None = "_n",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: each row's 0-based position within its ``by`` group in ``order``.

    ``order`` is ascending unless a column says otherwise and must make rows
    unique within a group (end it with a key). A window over the group would
    sort the whole group in one task, and a single customer or quarter can
    hold a large share of all rows. Instead rows are range-partitioned on
    (by, order) and sorted across the cluster; each row takes its index
    inside its partition, the result is checkpointed to the shared checkpoint
    folder so those indices stay fixed if tasks are retried, and a small table
    of per-(partition, group) counts turns local indices into group
    positions. That table has at most partitions + groups rows. With
    ``size_col``, the group's row count is added too.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(c) for c in by], *[F.col(c) if isinstance(c, str) else c for c in order]]
    ordered = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    numbered = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    stats = numbered.groupBy("_pid", *by).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    grp = Window.partitionBy(*by)
    stats = stats.select(
        F.col("_pid").alias("_spid"),
        *[F.col(c).alias(f"_s_{c}") for c in by],
        "_first",
        F.coalesce(
            F.sum("_cnt").over(grp.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_cnt").over(grp).alias("_gsize"),
    )
    on = numbered["_pid"] == stats["_spid"]
    for c in by:
        on = on & numbered[c].eqNullSafe(stats[f"_s_{c}"])
    joined = numbered.join(stats, on).withColumn(
        name, F.col("_offset") + F.col("_local") - F.col("_first")
    )
    if size_col:
        joined = joined.withColumn(size_col, F.col("_gsize"))
    return joined.drop("_mid", "_pid", "_local", "_spid", "_first", "_offset", "_gsize", *[f"_s_{c}" for c in by])


def exact_ntile(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    buckets: int,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the NTILE(``buckets``) of each row within its ``by`` group.

    Rows are numbered in ``order`` by ``row_number_within`` (so no group is
    sorted in one task) and cut into consecutive tiles whose sizes differ by
    at most one, larger tiles first, exactly as SQL NTILE does.
    """
    numbered = row_number_within(df, by, order, "_r", "_nn", partitions)
    r = F.col("_r")
    n = F.col("_nn")
    base = F.call_function("div", n, F.lit(buckets))
    rem = n - base * buckets
    big = rem * (base + 1)
    tile = F.when(r < big, F.call_function("div", r, base + 1) + 1).otherwise(
        rem + F.call_function("div", r - big, F.greatest(base, F.lit(1))) + 1
    )
    return numbered.withColumn(name, tile.cast("int")).drop("_r", "_nn")
