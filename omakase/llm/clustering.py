"""Exact k-means over integer vectors, with heaps of expiring distance gaps.

For each vector the gap between its distances to the nearest and the second
nearest centroid is known. It shrinks at most by what centroids move. In each
block of vectors, every cluster keeps a heap of gaps, offset by the movement up
to the time of entry. A round pops only vectors whose gap may be used up and
measures those anew; the rest of the heap, and the vectors in it, stay untouched.

Blocks and heaps are tables dealt by block into the same buckets, so that a round
joins them without a shuffle; a lost executor costs the buckets it was working on.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omakase.llm.blocks import pack, unpack
from omakase.llm.storage import save, save_bucketed

BLOCK_ROWS = 2048
BUCKET_ROWS = 8192
MOST_BUCKETS = 20_000
# Squared distances must fit into 64 bits; so do those of vectors within this bound.
MOST_COMPONENT = 2**27
# Far above the rounding errors of a few dozen additions, far below any gap that saves work.
MARGIN = 1e-9
BLOCK_SCHEMA = "block long, ids binary, points binary"
STATE_SCHEMA = "block long, gaps binary, members binary, sizes array<int>, sums array<long>"
RESULT_SCHEMA = "vec_id long, cluster int, distance long"


def usable(dimensions: int) -> Column:
    """Whether a row has an id and exactly ``dimensions`` components, all of them numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions) & finite, F.lit(False))


def whole_numbers(vectors: pd.Series, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component."""
    scaled = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * scale)
    if np.abs(scaled).max() > MOST_COMPONENT:
        raise ValueError(f"a component times {scale} is over {MOST_COMPONENT}")
    return scaled.astype(np.int64)


def measure(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point (the first of equal ones), and how much farther the next one is at least."""
    squares = np.stack([np.einsum("ij,ij->i", d, d) for d in (points - c for c in centroids)], axis=1)
    nearest = squares.argmin(axis=1)
    if len(centroids) == 1:
        return nearest, np.full(len(points), np.inf)
    first, second = np.sqrt(np.partition(squares, 1, axis=1)[:, :2]).T
    return nearest, second - first - MARGIN * (1 + second)


class Heaps:
    """One heap of (gap, vector) per cluster for the vectors of one block, with the sums of their components."""

    def __init__(self, clusters: int, dimensions: int):
        self.heaps: list[list] = [[] for _ in range(clusters)]
        # The last column counts the vectors.
        self.sums = np.zeros((clusters, dimensions + 1), np.int64)

    @classmethod
    def read(cls, row, dimensions: int) -> Heaps:
        out = cls(len(row.sizes), dimensions)
        gaps, members = np.frombuffer(row.gaps), np.frombuffer(row.members, np.int32)
        ends = np.cumsum(row.sizes)[:-1]
        out.heaps = [list(zip(g.tolist(), m.tolist(), strict=True)) for g, m in zip(np.split(gaps, ends), np.split(members, ends), strict=True)]
        out.sums = np.array(row.sums, np.int64).reshape(len(row.sizes), -1)
        return out

    def row(self, block: int) -> dict:
        entries = [e for heap in self.heaps for e in heap]
        return {
            "block": block,
            "gaps": np.array([g for g, _ in entries], np.float64).tobytes(),
            "members": np.array([m for _, m in entries], np.int32).tobytes(),
            "sizes": [len(h) for h in self.heaps],
            "sums": self.sums.ravel(),
        }

    def clusters(self, n: int) -> np.ndarray:
        out = np.zeros(n, np.int64)
        for c, heap in enumerate(self.heaps):
            out[[m for _, m in heap]] = c
        return out

    def enter(self, points: np.ndarray, members: np.ndarray, centroids: np.ndarray, moved: np.ndarray) -> None:
        """Measure ``members`` and put each on the heap of its nearest centroid."""
        nearest, gaps = measure(points[members], centroids)
        for gap, member, c in zip((gaps + moved[nearest]).tolist(), members.tolist(), nearest.tolist(), strict=True):
            heapq.heappush(self.heaps[c], (gap, member))
        for c in np.unique(nearest):
            mine = points[members[nearest == c]]
            self.sums[c] += [*mine.sum(axis=0), len(mine)]

    def expire(self, points: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Pop the vectors whose gap may be used up after ``moved``."""
        popped: list[int] = []
        for c, heap in enumerate(self.heaps):
            mine = []
            while heap and heap[0][0] <= moved[c] * (1 + MARGIN):
                mine.append(heapq.heappop(heap)[1])
            if mine:
                self.sums[c] -= [*points[mine].sum(axis=0), len(mine)]
                popped += mine
        return np.array(popped, np.int64)


def _blocks(scale: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at : at + BLOCK_ROWS]
                points = whole_numbers(part["embedding"], scale)
                yield pd.DataFrame([{"block": number, "ids": part["vec_id"].to_numpy(np.int64).tobytes(), "points": pack(points.ravel())}])
                number += 1

    return run


def _round(centroids: np.ndarray, moved: np.ndarray, last: bool) -> Callable:
    """Bring the heaps of each block up to date with ``centroids``; the last round gives vectors instead of heaps."""
    dimensions = centroids.shape[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                points = unpack(row.points, np.int64).reshape(-1, dimensions)
                if "gaps" in batch:
                    heaps = Heaps.read(row, dimensions)
                    due = heaps.expire(points, moved)
                else:
                    heaps, due = Heaps(len(centroids), dimensions), np.arange(len(points))
                heaps.enter(points, due, centroids, moved)
                if last:
                    own = heaps.clusters(len(points))
                    distance = ((points - centroids[own]) ** 2).sum(axis=1)
                    yield pd.DataFrame({"vec_id": np.frombuffer(row.ids, np.int64), "cluster": own, "distance": distance})
                else:
                    yield pd.DataFrame([heaps.row(row.block)])

    return run


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; a cluster without vectors keeps its centroid."""
    sums = state.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    totals = [int(r["total"]) for r in sums.orderBy("pos").collect()]
    width = centroids.shape[1] + 1
    rows = [totals[i : i + width] for i in range(0, len(totals), width)]
    return np.array([[s // n for s in sums] if n else old for (*sums, n), old in zip(rows, centroids.tolist(), strict=True)])


def _offsets(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How much the gaps of each cluster can have shrunk: by its own centroid's way and the longest of the others."""
    way = np.sqrt(((after - before) ** 2).sum(axis=1))
    return np.array([w + max(np.delete(way, c), default=0.0) for c, w in enumerate(way)])


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024, dimensions: int = 64
) -> tuple[DataFrame, list[list[int]]]:
    """k-means in exact integer arithmetic: each vector's cluster and squared distance, and the final centroids.

    Takes ``vec_id`` and ``embedding``; components count as ``floor(scale * x)``.
    The ``clusters`` vectors whose ``sha256("<seed>:<vec_id>")`` is smallest start
    as centroids (equal ids: the smaller vector first; fewer vectors: fewer
    clusters). Each round assigns every vector to its nearest centroid (ties: the
    smaller number), then moves each centroid to the floor of its vectors' mean; an
    assignment to the final centroids follows. Rows without an id or with other than
    ``dimensions`` finite components are left out, as are other columns; repeated
    rows count each time. An empty table gives an empty one and no centroids. A
    component of over 2^27 after scaling raises an error.
    """
    kept = vectors.where(usable(dimensions)).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(named, "embedding").limit(clusters).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA), []
    centroids = whole_numbers(pd.Series([r["embedding"] for r in first]), scale)
    moved = np.zeros(len(centroids))
    buckets = min(MOST_BUCKETS, math.ceil(kept.count() / BUCKET_ROWS))
    blocks = save_bucketed(kept.mapInPandas(_blocks(scale), BLOCK_SCHEMA), "blocks", "block", buckets)
    joined = blocks
    for _ in range(rounds):
        state = save_bucketed(joined.mapInPandas(_round(centroids, moved, last=False), STATE_SCHEMA), "heaps", "block", buckets)
        after = _means(state, centroids)
        moved = moved + _offsets(centroids, after)
        centroids = after
        joined = blocks.join(state, "block")
    return save(joined.mapInPandas(_round(centroids, moved, last=True), RESULT_SCHEMA), "clusters"), centroids.tolist()
