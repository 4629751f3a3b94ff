"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omakase.llm.storage import save

# So many links (two numbers each) fit into any task's memory.
TASK_LINKS = 1_000_000


def spanning_forest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links from each of ``ids`` to the smallest one that it reaches by the links ``a[i]``-``b[i]`` (positions)."""
    low = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
    start = low.copy()
    while True:
        least = low.copy()
        np.minimum.at(least, a, low[b])
        np.minimum.at(least, b, low[a])
        # Follow each label to its own label, so that long chains close quickly.
        by_rank = np.empty_like(least)
        by_rank[start] = least
        least = by_rank[least]
        if np.array_equal(least, low):
            break
        low = least
    ranked = np.sort(ids, kind="stable")
    moved = low != start
    return np.column_stack([ids[moved], ranked[low[moved]]])


def _finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Components of all the links of one task."""
    links = pd.concat([pd.DataFrame({"a": [], "b": []}, dtype=np.int64), *batches])
    ids, place = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
    place = place.reshape(-1, 2)
    forest = spanning_forest(ids, place[:, 0], place[:, 1])
    roots = np.setdiff1d(ids, forest[:, 0])
    yield pd.DataFrame(np.concatenate([forest, np.column_stack([roots, roots])]), columns=["id", "component"])


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id in ``links`` (``a``, ``b``).

    While there are more than ``task_links`` links, the graph shrinks: every vertex
    moves onto the neighbour that comes first in a random order, a new one each
    round, which leaves about two thirds of the vertices even in long chains. One
    task finishes the rest. Every round is written to the shared folder. Ids
    without links to others have no row.
    """
    ordered = lambda df: df.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left, rounds = save(ordered(links), "links"), []
    while left.count() > task_links:
        rank = lambda v: F.struct(F.xxhash64(v, F.lit(len(rounds))).alias("rank"), F.col(v).alias("id"))
        both = left.union(left.select("b", "a"))
        near = both.groupBy("a").agg(F.min(rank("b")).alias("near"))
        moves = save(near.select(F.col("a").alias("id"), F.least(rank("a"), "near")["id"].alias("onto")), "moves")
        of = lambda end: moves.select(F.col("id").alias(end), F.col("onto").alias(f"new_{end}"))
        left = save(ordered(left.join(of("a"), "a").join(of("b"), "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))), "links")
        rounds.append(moves)
    found = left.repartition(1).mapInPandas(_finish, "id long, component long")
    if not rounds:
        return found
    for moves in reversed(rounds):
        later = found.select(F.col("id").alias("onto"), "component")
        found = save(moves.join(later, "onto", "left").select("id", F.coalesce("component", "onto").alias("component")), "labels")
    names = found.groupBy("component").agg(F.min("id").alias("least"))
    return found.join(names, "component").select("id", F.col("least").alias("component"))
