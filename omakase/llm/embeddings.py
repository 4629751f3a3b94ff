"""Near-equal embedding vectors by lattice hashing.

Random projections map every vector to points of the E8 lattice, the densest
packing of eight dimensions; a lattice point is a cell. Each table has projections
of its own. A vector lives in its nearest cell and also visits the next nearest
ones, so that a pair on both sides of a boundary still meets. Pairs that meet are
verified by their cosine in double precision and counted where they first meet.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omakase.llm.blocks import scramble
from omakase.llm.components import connected_components, spanning_forest
from omakase.llm.storage import save

# Size of a lattice cell, for unit vectors scaled to length sqrt(dimensions).
CELL = 2.0
VISITS = 2
# Measured for a pair of cosine 0.95: the chance to meet in a table with one lattice
# point per cell, and how many cells of that kind random vectors spread over.
MEET, SPREAD = 0.83, 250
MISSED = 0.005
CELL_ROWS = 10_000
GROUP_ROWS = 512
ENTRY_SCHEMA = "point long, cell long, no int, home boolean"
FOUND_SCHEMA = "a long, b long, n long"


@cache
def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its neighbours."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [x for x in itertools.product((0.5, -0.5), repeat=8) if sum(x) % 2 == 0]
    return np.array([*whole, *halves])


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """E8 is the integer points with an even sum, and the same points moved by a half in each direction."""
    a, b = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1)
    return np.where(closer[:, None], a, b)


@cache
def projection(dimensions: int, no: int, points: int) -> np.ndarray:
    """Orthonormal directions of table ``no``, eight for each lattice point of a cell."""
    size = max(dimensions, 8 * points)
    full = np.linalg.qr(np.random.default_rng([dimensions, no]).normal(size=(size, 8 * points)))[0]
    return full[:dimensions] * math.sqrt(size) / CELL


def cells(units: np.ndarray, no: int, points: int) -> np.ndarray:
    """For each unit vector, its own cell of table ``no`` and then the cells that it visits."""
    x, keys = units @ projection(units.shape[1], no, points), []
    weights = np.random.default_rng(0).integers(1, 2**62, 8).astype(np.uint64)
    for i in range(points):
        part = x[:, 8 * i : 8 * i + 8]
        own = nearest_lattice_point(part)
        towards = np.argsort(-((part - own) @ minimal_vectors().T), axis=1, kind="stable")[:, :VISITS]
        all_points = np.concatenate([own[:, None], own[:, None] + minimal_vectors()[towards]], axis=1)
        keys.append(((2 * all_points).astype(np.int64).view(np.uint64) * weights).sum(axis=2, dtype=np.uint64))
    first = np.uint64(units.shape[1] << 16 | no)
    out = []
    for choice in itertools.product(range(VISITS + 1), repeat=points):
        h = np.full(len(units), first)
        for key, c in zip(keys, choice, strict=True):
            h = scramble(h * np.uint64(0x9E3779B97F4A7C15) + key[:, c])
        out.append(h)
    return np.column_stack(out).view(np.int64)


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def tables_for(n: int) -> tuple[int, int]:
    """Lattice points per cell so that random vectors fill no cell with over ``CELL_ROWS``, and tables so that few pairs are missed."""
    points = max(1, math.ceil(math.log(max(n, 1) / CELL_ROWS) / math.log(SPREAD)))
    return points, math.ceil(math.log(MISSED) / math.log(1 - MEET**points))


def _met(places: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the vectors ``a[i]`` and ``b[i]`` meet in any of the tables given."""
    met = np.zeros(len(a), bool)
    for p in places:
        met |= (p[a, :1] == p[b]).any(axis=1) | (p[b, :1] == p[a]).any(axis=1)
    return met


def verified(group: pd.DataFrame, least: float, points: int) -> pd.DataFrame:
    """Links between two parts of a cell, or within one part.

    Returns how many vectors each one links with, and links that span the groups.
    """
    group = group.sort_values("point", kind="stable")
    units, ids = unit_vectors(group["vector"]), group["point"].to_numpy()
    home, copies, part = group["home"].to_numpy(bool), group["copies"].to_numpy(), group["part"].to_numpy()
    no, cell, low, high = (int(group[c].iloc[0]) for c in ("no", "cell", "low", "high"))
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    i, j = np.nonzero(units[left] @ units[right].T >= least)
    a, b = left[i], right[j]
    use = (home[a] | home[b]) & ((a < b) | (low < high))
    a, b = a[use], b[use]
    if not len(a):
        return pd.DataFrame(columns=["a", "b", "n"])
    # A pair can meet again: in a later table, or in the other one's own cell.
    places = [cells(units, t, points) for t in range(no + 1)]
    again = _met(places[:no], a, b)
    own = places[no]
    both_visit = (own[a, 0] != own[b, 0]) & (own[a, :1] == own[b]).any(axis=1) & (own[b, :1] == own[a]).any(axis=1)
    again |= both_visit & (np.minimum(own[a, 0], own[b, 0]) != cell)
    a, b = a[~again], b[~again]
    n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    some = np.flatnonzero(n)
    forest = spanning_forest(ids, a, b)
    return pd.concat([
        pd.DataFrame({"a": ids[some], "b": ids[some], "n": n[some].astype(np.int64)}),
        pd.DataFrame({"a": forest[:, 0], "b": forest[:, 1], "n": 0}),
    ])


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is at least ``least``, and the groups that they form.

    Takes ``vec_id`` and ``embedding``; returns per row ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest vec_id reachable)
    and ``kept`` (whether that is its own). Equal vectors link with each other and
    are searched once. NULL, empty and zero vectors, and those with a NULL, NaN or
    infinite component, link with nothing; vectors of different lengths neither.
    Other columns are left out. An empty table gives an empty one. No link is
    below ``least``; of those at 0.95 about one in two hundred is missed, of
    closer ones fewer.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    marked = vectors.select(F.col("vec_id").cast("long"), "embedding", F.when(valid, F.xxhash64("embedding")).alias("point"))
    # Equal vectors become one point, so copies cost nothing in the search.
    known = save(
        marked.where("point IS NOT NULL").groupBy("point").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("vector")),
        "points",
    )
    points, tables = tables_for(known.count())

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                units = unit_vectors(same["vector"])
                for no in range(tables):
                    entered = cells(units, no, points)
                    width = entered.shape[1]
                    yield pd.DataFrame({
                        "point": np.repeat(same["point"].to_numpy(), width),
                        "cell": entered.ravel(),
                        "no": no,
                        "home": np.tile(np.arange(width) == 0, len(units)),
                    })

    entries = save(known.select("point", "vector").mapInPandas(enter, ENTRY_SCHEMA), "cells")
    # A cell with many rows is dealt out as pairs of its parts.
    parts = F.ceil(F.col("rows") / GROUP_ROWS).cast("int")
    sizes = entries.groupBy("cell").agg(F.count("*").alias("rows")).where("rows > 1").select("cell", parts.alias("parts"))
    dealt = (
        entries.join(sizes, "cell")
        .withColumn("part", F.pmod(F.xxhash64("point"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .join(known.select("point", "copies", "vector"), "point")
    )
    found = save(dealt.groupBy("cell", "low", "high").applyInPandas(lambda g: verified(g, least, points), FOUND_SCHEMA), "links")
    degrees = found.groupBy(F.col("a").alias("point")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("a <> b")).withColumnRenamed("id", "point")
    joined = known.select("point", "first_id", "copies").join(degrees, "point", "left").join(groups, "point", "left")
    joined = joined.withColumn("component", F.coalesce("component", "point"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "component").select("point", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), "component_id")
    out = marked.select("vec_id", "point").join(named, "point", "left")
    group = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), F.coalesce(F.col("vec_id") == group, F.lit(True)).alias("kept"))
