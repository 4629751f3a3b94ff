"""Level-and-trend (Holt) exponential smoothing as a parallel prefix scan.

The recurrence
    level_t = a*y_t + (1-a)*(level_{t-1} + trend_{t-1})
    trend_t = b*(level_t - level_{t-1}) + (1-b)*trend_{t-1}
is an affine map of the state (level, trend): s_t = A s_{t-1} + c y_t with
    A = [[1-a, 1-a], [-a*b, 1-a*b]],  c = [a, a*b].
Affine maps compose associatively, so the series is range-partitioned by
date; each partition folds its rows into one composed map (first pass), the
maps of the few partitions are chained on the driver to give each partition's
starting state, and each partition then replays its rows from that state
(second pass). No task ever holds more than its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omakase.session import checkpoint_dir


def _matrices(alpha: float, beta: float) -> tuple[np.ndarray, np.ndarray]:
    a = np.array([[1 - alpha, 1 - alpha], [-alpha * beta, 1 - alpha * beta]])
    c = np.array([alpha, alpha * beta])
    return a, c


def holt_smoothing(
    df: DataFrame,
    order_col: str,
    value_col: str,
    alpha: float = 0.3,
    beta: float = 0.05,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``level``, ``trend``, ``forecast`` (made before seeing the row) and ``next_forecast``.

    Rows are taken in ``order_col`` order (unique per row). The first row
    starts with level = its value and trend = 0 and has no forecast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    a, c = _matrices(alpha, beta)
    ordered = (
        df.select(order_col, F.col(value_col).cast("double").alias("_y"))
        .repartitionByRange(n_parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Compose the maps of every row after the partition's first; keep the first value apart.
        m, v, first_y, pid, n = np.eye(2), np.zeros(2), None, None, 0
        for pdf in batches:
            for p, y in zip(pdf["_pid"].to_numpy(), pdf["_y"].to_numpy()):
                pid = int(p)
                n += 1
                if first_y is None:
                    first_y = float(y)
                    continue
                m = a @ m
                v = a @ v + c * y
        if pid is not None:
            yield pd.DataFrame(
                [{"pid": pid, "n": n, "first_y": first_y, "m": m.ravel().tolist(), "v": v.tolist()}]
            )

    # One summary row per non-empty partition: bounded by the partition count.
    summaries = sorted(
        ordered.mapInPandas(summarize, "pid int, n long, first_y double, m array<double>, v array<double>").collect(),
        key=lambda r: r.pid,
    )
    starts: dict[int, list[float] | None] = {}
    state = None
    for r in summaries:
        rest_m, rest_v = np.array(r.m).reshape(2, 2), np.array(r.v)
        if state is None:
            starts[r.pid] = None
            state = rest_m @ np.array([r.first_y, 0.0]) + rest_v
        else:
            starts[r.pid] = state.tolist()
            state = rest_m @ (a @ state + c * r.first_y) + rest_v
    starts_b = spark.sparkContext.broadcast(starts)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for pdf in batches:
            out = np.empty((len(pdf), 4))
            for i, (p, y) in enumerate(zip(pdf["_pid"].to_numpy(), pdf["_y"].to_numpy())):
                if state is None:
                    start = starts_b.value.get(int(p))
                    state = None if start is None else np.array(start)
                if state is None:
                    level, trend, forecast = y, 0.0, np.nan
                    state = np.array([level, trend])
                else:
                    level, trend = state
                    forecast = level + trend
                    new_level = alpha * y + (1 - alpha) * (level + trend)
                    state = np.array([new_level, beta * (new_level - level) + (1 - beta) * trend])
                out[i] = (state[0], state[1], forecast, state[0] + state[1])
            res = pdf.drop(columns=["_pid"]).copy()
            res["level"], res["trend"], res["forecast"], res["next_forecast"] = out.T
            yield res

    schema = (
        ordered.drop("_pid").schema.add("level", "double").add("trend", "double")
        .add("forecast", "double").add("next_forecast", "double")
    )
    smoothed = ordered.mapInPandas(replay, schema)
    return smoothed.withColumn("forecast", F.when(~F.isnan("forecast"), F.col("forecast"))).withColumnRenamed(
        "_y", value_col
    )

