"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Texts with mostly the same word shingles get 64-bit fingerprints that differ in
few bits. Distances between unrelated fingerprints all lie close to 32, where
bounds prune little, so the bits are cut into ``FIELDS`` fields: fingerprints at
most ``bits`` apart are at most ``bits // FIELDS`` apart in some field. Each field
has a vantage-point tree that cuts the fingerprints into shards by distance from
chosen points. Close fingerprints have nearly the same distance from any point
(triangle inequality), so only those near a boundary enter the shards on both
sides. Every close pair meets in some shard; pairs are then judged on all bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omakase.llm.components import connected_components, spanning_forest
from omakase.llm.storage import broadcast_if_small, save, small_batches

SHARD_SIZE = 4096
# Fingerprints that walk through the trees together.
WALK = 200_000
HELD_LINKS = 500_000
SAMPLE = 50_000
FIELDS = 3
FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate([[0], np.cumsum(lengths)])
    n = max(1, len(words) - shingle + 1)
    ends = (starts[min(shingle, len(words)) :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends, strict=True)], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):
        ones += np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the signed 64-bit fingerprint of each row's whole text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": made.view(np.int64)})

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, FINGERPRINT_SCHEMA)


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def fields(points: np.ndarray) -> list[np.ndarray]:
    """The fingerprints with all bits but those of one field set to zero, for each field."""
    edges = np.linspace(0, 64, FIELDS + 1).astype(int).tolist()
    return [points & np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]


def sides(points: np.ndarray, vantage: int, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points enter the inner and the outer branch; those just inside the boundary enter both."""
    d = distance(points, np.uint64(vantage))
    return d <= radius, d + reach > radius


def plant(points: np.ndarray, size: float, reach: int) -> list[tuple[int, int, int, int]]:
    """Vantage-point tree: nodes (vantage point, radius, inner, outer).

    A child is a node's position, or -1 - shard for a leaf. Branches are cut until
    at most ``size`` points enter them, or no vantage point makes them smaller.
    """
    rng, nodes, leaves = np.random.default_rng(0), [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        best, least = None, 0.9 * len(rows) ** 2
        for vantage in rng.choice(rows, min(8, len(rows)), replace=False).tolist() if len(rows) > size else []:
            radius = int(np.median(distance(rows, np.uint64(vantage))))
            for r in (radius - 1, radius):
                inner, outer = sides(rows, vantage, r, reach)
                if (work := int(inner.sum()) ** 2 + int(outer.sum()) ** 2) < least:
                    best, least = (vantage, r, inner, outer), work
        if best is None:
            leaves += 1
            return -leaves
        at = len(nodes)
        nodes.append((0, 0, 0, 0))
        nodes[at] = (*best[:2], grow(rows[best[2]]), grow(rows[best[3]]))
        return at

    grow(points)
    return nodes


def route(points: np.ndarray, nodes: list[tuple[int, int, int, int]], reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the positions of the points that enter it."""
    todo = [(0 if nodes else -1, np.arange(len(points)))]
    while todo:
        at, rows = todo.pop()
        if at < 0:
            yield -at, rows
        elif len(rows):
            vantage, radius, inner, outer = nodes[at]
            inside, outside = sides(points[rows], vantage, radius, reach)
            todo += [(inner, rows[inside]), (outer, rows[outside])]


def links(points: np.ndarray, field: int, bits: int) -> np.ndarray:
    """A forest that spans the same points as all pairs at most ``bits`` apart.

    A large shard is first cut further by a tree of its own. Pairs are reduced to a
    forest whenever ``HELD_LINKS`` have come together, so memory doesn't grow with them.
    """
    reach, own = bits // FIELDS, fields(points)[field]
    nodes = plant(own, SHARD_SIZE, reach) if len(points) > SHARD_SIZE else []
    a, b, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for _, rows in route(own, nodes, reach):
        there = points[rows]
        for i in range(0, len(rows), 128):
            x, y = np.nonzero(distance(there[i : i + 128, None], there[None, i:]) <= bits)
            new = x != y
            # Of all that one row is close to, a link to each is enough: no pairs among them.
            a.append(rows[x[new] + i])
            b.append(rows[y[new] + i])
            held += len(a[-1])
            if held > HELD_LINKS:
                forest = spanning_forest(np.arange(len(points)), np.concatenate(a), np.concatenate(b))
                a, b, held = [forest[:, 0]], [forest[:, 1]], 0
    return spanning_forest(points.view(np.int64), np.concatenate(a), np.concatenate(b))


def gathered(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The arrays put together into ones of at least ``WALK`` values, but for the last."""
    held: list[np.ndarray] = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) >= WALK:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


def near_copies(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``bits`` bits.

    Takes ``doc_id`` and ``text``; returns per row ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id``, the smallest doc_id of its group. A-Z
    count as a-z. Texts shorter than a shingle are one shingle; NULL, empty and
    blank texts have fingerprint zero and are linked like others. Repeated rows
    stay. A NULL doc_id never names a group unless the group has no other. Other
    columns are left out. An empty table gives an empty one.
    """
    marked = save(fingerprints(docs, shingle), "fingerprints")
    # Equal fingerprints become one point, so copies cost nothing in the search.
    points = save(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "points")
    n = points.count()
    # The sample only decides where the trees cut; every fingerprint is searched.
    sample = points.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"]
    size = max(16, SHARD_SIZE * len(sample) / max(n, 1))
    trees = [plant(x, size, bits // FIELDS) for x in fields(sample.to_numpy(np.int64).view(np.uint64))]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A walk through the trees costs little more for many fingerprints than for a few.
        for signed in gathered(batch["fingerprint"].to_numpy(np.int64) for batch in batches):
            for field, own in enumerate(fields(signed.view(np.uint64))):
                for shard, rows in route(own, trees[field], bits // FIELDS):
                    yield pd.DataFrame({"field": field, "shard": shard, "fingerprint": signed[rows]})

    def search(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        found = links(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), int(key[0]), bits)
        return pd.DataFrame(found, columns=["a", "b"])

    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(n / WALK))
    dealt = points.select("fingerprint").repartition(tasks, "fingerprint").mapInPandas(deal, "field int, shard long, fingerprint long")
    found = dealt.groupBy("field", "shard").applyInPandas(search, "a long, b long")
    groups = connected_components(found).withColumnRenamed("id", "fingerprint")
    joined = points.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "component")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    All columns stay. Rows that share a doc_id stay or go together, and of rows
    with the same doc_id and text one is kept. Rows without a doc_id stay. For
    other odd rows see ``near_copies``.
    """
    groups = near_copies(docs, shingle, bits)
    # Short lists of ids decide, so that the texts needn't be shuffled.
    marked = save(groups.groupBy("doc_id").agg(F.min("component_id").alias("least"), F.count("*").alias("n")).where("doc_id <> least OR n > 1"), "copies")
    dropped, repeated = marked.where("doc_id <> least").select("doc_id"), marked.where("doc_id = least").select("doc_id")
    left = docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return left
    once = left.join(broadcast_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return left.join(broadcast_if_small(repeated), "doc_id", "left_anti").select(*docs.columns).unionByName(once)
