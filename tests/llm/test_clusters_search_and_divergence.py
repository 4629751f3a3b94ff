"""Exact clustering, exact search and the comparison of sources against plain versions of each."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.compare import diff_rows, rows_of_duck, rows_of_spark
from tests.conftest import tables_dir
from omakase.llm import clustering, divergence, queries, search

VECTORS = "vec_id long, embedding array<float>, cluster string"


def made_vectors(n: int, dimensions: int, seed: int) -> list[tuple]:
    """Made-up vectors in loose groups, with copies, ties on a grid and unusable rows."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, dimensions))
    x = centres[draw.integers(0, 6, n)] + draw.normal(size=(n, dimensions)) * 0.7
    x[: n // 4] = x[0]
    x[n // 4 : n // 2] = np.rint(x[n // 4 : n // 2])
    odd = [(-1, None), (-2, []), (-3, [None] + [1.0] * (dimensions - 1)), (-4, [math.nan] * dimensions), (-5, [math.inf] * dimensions), (None, [1.0] * dimensions)]
    return [(7 * i, v.astype(np.float32).tolist(), "other") for i, v in enumerate(x)] + [(i, v, None) for i, v in odd]


def plain_k_means(points: dict[int, list[int]], clusters: int, rounds: int, seed: int) -> tuple[dict, list]:
    """Lloyd's algorithm in Python integers."""
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda p: min((square(p, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for p in points.values():
            groups.setdefault(nearest(p)[1], []).append(p)
        centroids = [[sum(c) // len(c) for c in zip(*groups[k], strict=True)] if k in groups else old for k, old in enumerate(centroids)]
    return {i: nearest(p)[::-1] for i, p in points.items()}, centroids


@pytest.mark.parametrize(("clusters", "seed"), [(8, 3), (1, 0), (5, 1)])
def test_clusters_equal_plain_k_means(spark, monkeypatch, clusters, seed):
    monkeypatch.setattr(clustering, "BUCKET_ROWS", 100)
    rows = made_vectors(500, 6, seed)
    points = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows if i is not None and i >= 0}
    found, centroids = clustering.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), clusters=clusters, seed=seed, dimensions=6)
    want, want_centroids = plain_k_means(points, clusters, 10, seed)
    assert centroids == want_centroids
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == want


def test_heaps_measure_only_vectors_whose_gap_expires():
    points = np.concatenate([np.arange(1000)[:, None], np.arange(5000, 6000)[:, None]])
    centroids = np.array([[500], [5500]])
    heaps = clustering.Heaps(2, 1)
    heaps.enter(points, np.arange(2000), centroids, np.zeros(2))
    moved = clustering._offsets(centroids, centroids + [[10], [0]])
    assert moved.tolist() == [10, 10]
    assert len(heaps.expire(points, moved)) == 0
    # After a long way of one centroid only the vectors near the boundary are due.
    due = heaps.expire(points, np.array([4100.0, 4100.0]))
    assert 0 < len(due) < 200 and heaps.sums[:, 1].sum() == 2000 - len(due)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0], ""), (1, [0.5, 1.0], ""), (2, [3.0, 1.0], "")], VECTORS)
    found, centroids = clustering.cluster_vectors(few, dimensions=2)
    assert found.count() == 3 and len(centroids) == 3 and {r["distance"] for r in found.collect()} == {0}
    found, centroids = clustering.cluster_vectors(few.limit(0))
    assert found.count() == 0 and centroids == []
    assert search.top_matches(few.limit(0), few).count() == 0
    assert search.top_matches(few, few.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [64, 2**20, 2**27])
def test_search_equals_brute_force(spark, monkeypatch, scale):
    for name, value in {"TILE_ROWS": 16, "BLOCK_ROWS": 30, "TASK_PRODUCTS": 500, "FAN_IN": 3}.items():
        monkeypatch.setattr(search, name, value)
    rows = made_vectors(400, 5, scale) + [(10_001, [1.0, 2.0], "short"), (10_002, [3.0, 2.0], "short")]
    vectors = spark.createDataFrame(rows, VECTORS)
    got = search.top_matches(vectors.where("vec_id % 3 = 0"), vectors.repartition(4), k=20, scale=scale)
    points = {i: [math.floor(scale * x) for x in v] for i, v, _ in rows if i is not None and i >= 0}
    want = []
    for q, a in points.items():
        if q % 3 == 0:
            scores = [(-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in points.items() if i != q and len(a) == len(b)]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def made_documents() -> list[tuple]:
    """Made-up documents with words of many kinds, and rows that lack a text, language or source."""
    draw = np.random.default_rng(5)
    words = [*"The the THE Éa éa ß 犬 x-y a1b it's 𝒳 İ".split(), *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12))]
    weights = 1 / np.arange(1, len(words) + 1)
    rows = [(["en", "de", None, ""][i % 4], f"s{min(i % 9, 5)}", " \x00\n.".join(draw.choice(words, i % 60, p=weights / weights.sum())), 0) for i in range(600)]
    return [*rows, ("en", None, None, 1), ("en", "empty", "", 1), ("fr", "alone", "few words", 1), ("it", "a", "few", 1), ("it", "b", None, 1), ("en", "ü", "the " * 50_000, 1)]


@pytest.mark.parametrize("cells", [1_000_000, 50])
def test_divergence_equals_its_statement(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CHUNK_CELLS", cells)
    monkeypatch.setattr(divergence, "HELD_TERMS", 100)
    rows = made_documents()
    got = divergence.compare_sources(spark.createDataFrame(rows, "lang string, source string, text string, term int").repartition(3))
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (lang VARCHAR, source VARCHAR, text VARCHAR, term INT)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", rows)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert diff_rows(rows_of_spark(got), rows_of_duck(con, divergence.SOURCE_DIVERGENCE_SQL)) == ""
    assert divergence.compare_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_on_tables(spark, folder):
    where = tables_dir(folder)
    con = duckdb.connect()
    for name in ("documents", "embeddings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(where, name)}.parquet')")
    got = queries.source_divergence(spark, where)
    assert diff_rows(rows_of_spark(got), rows_of_duck(con, divergence.SOURCE_DIVERGENCE_SQL)) == ""

    vectors = {i: v for i, v in con.execute("SELECT vec_id, embedding FROM embeddings").fetchall() if v and all(x is not None and math.isfinite(x) for x in v)}
    points = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    want, centroids = plain_k_means(points, 8, 10, 3)
    inertia = Counter()
    for cluster, distance in want.values():
        inertia[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = queries.vector_clusters(spark, where)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert {tuple(r) for r in got.collect()} == {(i, c, d, inertia[c], inertia.total(), digest[c]) for i, (c, d) in want.items()}

    ids = np.array(sorted(vectors))
    x = np.floor(np.array([vectors[i] for i in ids], np.float64) * 64).astype(np.int64)
    want = set()
    for q in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:20]
        want |= {(int(ids[q]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)}
    assert {tuple(r) for r in queries.top_vectors(spark, where).collect()} == want
