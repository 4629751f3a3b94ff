"""Exact search for the vectors with the highest inner products, as tiled matrix products.

Queries are packed into tiles and candidates into blocks. Both are dealt over a grid
of cells, so that every tile meets every block in one task. A task multiplies one
tile with one block at a time, selects the best of each product and keeps one list
per query. The lists of different tasks are merged as a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omakase.llm.blocks import pack, unpack
from omakase.llm.storage import save

TILE_ROWS = 1024
BLOCK_ROWS = 4096
# A task multiplies about so many pairs of components, unless that takes too many tasks.
TASK_PRODUCTS = 1_000_000_000
MOST_TASKS = 20_000
# Lists of so many tasks merge into one at a time.
FAN_IN = 16
# Stands for a missing entry; no score is so low.
NONE = np.iinfo(np.int64).min
TILE_SCHEMA = "tile long, width int, n int, ids binary, points binary"
LIST_SCHEMA = "tile long, part int, queries binary, ids binary, scores binary"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def tiles(vectors: DataFrame, rows: int, scale: int) -> DataFrame:
    """Pack usable vectors of the same length into matrices of at most ``rows`` rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for width, same in batch.groupby(batch["embedding"].map(len)):
                for at in range(0, len(same), rows):
                    part = same.iloc[at : at + rows]
                    points = np.floor(np.stack(part["embedding"].to_numpy()) * scale) if width else np.zeros((len(part), 0))
                    if width and np.abs(points).max() >= 2**53:
                        raise ValueError(f"a component times {scale} is 2^53 or more")
                    yield pd.DataFrame([{
                        "tile": number, "width": width, "n": len(part),
                        "ids": part["vec_id"].to_numpy(np.int64).tobytes(), "points": pack(points.astype(np.int64).ravel()),
                    }])
                    number += 1

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite)
    return usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInPandas(run, TILE_SCHEMA)


def product(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """All inner products, exact: in floating point where every partial sum is a whole number that it can hold."""
    bound = queries.shape[1] * int(np.abs(queries).max(initial=0)) * int(np.abs(block).max(initial=0))
    if bound >= 2**63:
        raise ValueError("inner products do not fit into 64 bits")
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return (queries.astype(kind) @ block.astype(kind).T).astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, ties to the smaller id, as (ids, scores)."""
    # ~x falls as x rises, also for the lowest number.
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)


def select(query_ids: np.ndarray, block_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of one product for each query, leaving out the query's own id."""
    order = np.argsort(block_ids, kind="stable")
    block_ids, scores = block_ids[order], scores[:, order]
    at = np.searchsorted(block_ids, query_ids)
    inside = np.flatnonzero(block_ids[np.minimum(at, len(block_ids) - 1)] == query_ids)
    for q in inside:
        scores[q, at[q] : np.searchsorted(block_ids, query_ids[q], "right")] = NONE
    keep = min(k, len(block_ids))
    # At most k columns reach the k-th highest score with ties broken by place, the order of ids.
    least = np.partition(scores, len(block_ids) - keep, axis=1)[:, len(block_ids) - keep, None]
    above = scores > least
    equal = scores == least
    wanted = above | (equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= keep - above.sum(axis=1, keepdims=True)))
    columns = np.nonzero(wanted)[1].reshape(len(query_ids), keep)
    return best(block_ids[columns], np.take_along_axis(scores, columns, axis=1), k)


def _list_row(tile: int, part: int, queries: bytes, ids: np.ndarray, scores: np.ndarray) -> dict:
    return {"tile": tile, "part": part, "queries": queries, "ids": ids.tobytes(), "scores": scores.tobytes()}


def _multiply(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists: dict[tuple, tuple] = {}
        for batch in batches:
            for row in batch.itertuples():
                queries, block = (unpack(p, np.int64).reshape(n, row.width) if row.width else np.zeros((n, 0), np.int64) for p, n in ((row.points, row.n), (row.block_points, row.block_n)))
                query_ids = np.frombuffer(row.ids, np.int64)
                found = select(query_ids, np.frombuffer(row.block_ids, np.int64), product(queries, block), k)
                key = (row.tile, row.part)
                if key in lists:
                    _, ids, scores = lists[key]
                    found = best(np.hstack([ids, found[0]]), np.hstack([scores, found[1]]), k)
                lists[key] = (row.ids, *found)
        for (tile, part), found in lists.items():
            yield pd.DataFrame([_list_row(tile, part, *found)])

    return run


def _merge(k: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        n = len(group["queries"].iloc[0]) // 8
        ids, scores = (np.hstack([np.frombuffer(x, np.int64).reshape(n, -1) for x in group[c]]) for c in ("ids", "scores"))
        return pd.DataFrame([_list_row(group["tile"].iloc[0], group["part"].iloc[0], group["queries"].iloc[0], *best(ids, scores, k))])

    return run


def _ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            queries = np.frombuffer(row.queries, np.int64)
            ids, scores = (np.frombuffer(x, np.int64).reshape(len(queries), -1) for x in (row.ids, row.scores))
            k = ids.shape[1]
            out = pd.DataFrame({"query_id": np.repeat(queries, k), "rank": np.tile(np.arange(1, k + 1), len(queries)), "vec_id": ids.ravel(), "score": scores.ravel()})
            yield out[out["score"] != NONE]


def grid(queries: int, candidates: int, width: int) -> tuple[int, int]:
    """Rows and columns of cells: how many groups of tiles and of blocks are dealt out.

    Lists of results grow with the columns, copies of blocks with the rows; at about
    eight times as many columns as rows the two cost the same.
    """
    cells = min(MOST_TASKS, math.ceil(queries * candidates * width / TASK_PRODUCTS))
    columns = max(1, min(math.ceil(candidates / BLOCK_ROWS), math.ceil(math.sqrt(8 * cells))))
    return max(1, math.ceil(cells / columns)), columns


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """For every query the ``k`` candidates with the highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; components count as
    ``floor(scale * x)`` and scores are exact. Ties go to the smaller ``vec_id``. A
    query never finds its own id; with fewer than ``k`` others it gets them all.
    Rows without an id, and vectors that are NULL or hold a NULL, NaN or infinite
    component, take no part; vectors of different lengths are not compared. A
    repeated id counts each time, as a query and as a candidate. Other columns are
    left out. Without queries or candidates the result is empty. Scores beyond 64
    bits raise an error.
    """
    asked = save(tiles(queries, TILE_ROWS, scale), "queries")
    blocks = save(tiles(candidates, BLOCK_ROWS, scale), "candidates")
    size = lambda df: df.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("width"), F.lit(0))).first()
    (n_queries, width), (n_candidates, _) = size(asked), size(blocks)
    rows, columns = grid(n_queries, n_candidates, width)
    deal = lambda n: F.pmod(F.xxhash64("tile"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = F.col("row") * columns + F.col("part")
    left = asked.withColumn("row", deal(rows)).withColumn("part", spread(columns)).withColumn("cell", cell)
    right = blocks.withColumn("part", deal(columns)).withColumn("row", spread(rows)).withColumn("cell", cell)
    right = right.select("cell", "width", F.col("n").alias("block_n"), F.col("ids").alias("block_ids"), F.col("points").alias("block_points"))
    # The work is in the products, not in the bytes: deal cells out by number, or Spark merges small ones into one task.
    tasks = rows * columns
    pairs = left.repartition(tasks, "cell").join(right.repartition(tasks, "cell").hint("shuffle_hash"), ["cell", "width"])
    lists = save(pairs.mapInPandas(_multiply(k), LIST_SCHEMA), "lists")
    while columns > 1:
        columns = math.ceil(columns / FAN_IN)
        near = lists.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        lists = near.groupBy("tile", "part").applyInPandas(_merge(k), LIST_SCHEMA)
    return lists.mapInPandas(_ranked, RESULT_SCHEMA)
