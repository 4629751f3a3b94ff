"""Repeated passages, near copies and near vectors against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from omakase.llm.components import connected_components
from omakase.llm.embeddings import minimal_vectors, near_vectors, nearest_lattice_point
from omakase.llm.fingerprints import drop_near_copies, near_copies
from omakase.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string"


def groups(ids, linked) -> dict:
    """Smallest id that each id reaches by links."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if low[b] < low[a] and linked(a, b):
                    low[a], changed = low[b], True
    return low


def texts(seed: int = 1) -> list[tuple[int, str | None]]:
    """Made-up documents that share passages, with near copies, exact copies and odd rows."""
    rng = random.Random(seed)
    words = ["Alpha", "beta", "gamma", "delta x", "epsilon", "zeta", "eta", "été", "kappa", "-"]
    passage = [rng.choice(words) + str(rng.randrange(50)) for _ in range(60)]
    out = []
    for i in range(60):
        own = [rng.choice(words) + str(rng.randrange(2000)) for _ in range(rng.choice([3, 20, 90]))]
        if i % 3 == 0:
            a = rng.randrange(0, 45)
            own[1:1] = passage[a : a + rng.choice([12, 13, 14, 30])]
        out.append((i * 7 % 61, " ".join(own)))
    base = out[5][1] + " " + out[8][1] + " " + out[11][1]
    out += [(100, base), (101, base.upper().replace("É", "é")), (102, base + " more"), (103, base), (104, None), (105, ""), (106, " \t\n"), (107, "one"), (108, "x " * 40), (109, "x " * 55)]
    return out


def test_repeats_equal_brute_force(spark):
    rows = texts()
    words = {i: WORD.findall(t or "") for i, t in rows}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    # Small blocks, so that passages are shared between blocks and within them.
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = {r["doc_id"]: r for r in remove_repeats(docs, block_words=300).collect()}
    assert len(found) == len(rows)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone)), i
        assert found[i]["text"] == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert sum(s["end"] - s["start"] for s in found[i]["spans"]) == len(gone)
    assert sum(r["n_removed"] for r in found.values()) > 100


def simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(spark):
    rows = texts()
    marks = {i: simhash(t) for i, t in rows}
    want = groups(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    found = {r["doc_id"]: r for r in near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == marks
    assert {i: r["component_id"] for i, r in found.items()} == want
    assert want[103] == want[101] == want[100] and want[106] == 104


def test_one_near_copy_stays_with_all_columns(spark):
    rows = [(i, t, i % 2) for i, t in texts()] + [(100, texts()[60][1], 0), (None, "a row without an id stays", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    groups_ = near_copies(docs.where("doc_id IS NOT NULL")).select("component_id").distinct().count()
    assert left.count() == groups_ + 1


@pytest.mark.parametrize("task_links", [1000, 60])
def test_long_chains_are_one_component(spark, task_links):
    ids = np.random.default_rng(0).permutation(400).tolist()
    links = spark.createDataFrame(list(zip(ids[:-1], ids[1:], strict=True)) + [(1000, 1001), (5, 5)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links, task_links).collect()}
    assert found == {**dict.fromkeys(range(400), 0), 1000: 1000, 1001: 1000}


def test_lattice_decoding_finds_the_nearest_point():
    x = np.random.default_rng(3).normal(size=(200, 8)) * 2
    near = nearest_lattice_point(x)
    assert len(minimal_vectors()) == 240
    assert np.allclose((minimal_vectors() ** 2).sum(axis=1), 2)
    others = near[:, None] + minimal_vectors()
    assert (((x - near) ** 2).sum(axis=1) <= ((x[:, None] - others) ** 2).sum(axis=2).min(axis=1) + 1e-9).all()


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 24))
    # Groups from two to hundreds of near copies, all closer than 0.97 or farther than 0.9.
    rows = [b * rng.uniform(0.5, 3) + rng.normal(size=24) * 0.03 for k, b in enumerate(base) for _ in range(1 + k % 3 + 700 * (k == 7))]
    vectors = [[float(np.float32(v)) for v in r] for r in rows] + [[float(np.float32(v)) for v in rows[0]]] * 3
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0]]
    table = [(i * 3 + 2, v, 1) for i, v in enumerate([*vectors, *odd])]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, n_links int")).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    for i in range(len(vectors)):
        r = found[i * 3 + 2]
        assert (r["n_links"], r["component_id"]) == (close[i].sum() - 1, np.flatnonzero(close[i])[0] * 3 + 2)
        assert r["kept"] == (r["component_id"] == r["vec_id"])
    ids = [t[0] for t in table[len(vectors) :]]
    assert [found[i]["n_links"] for i in ids] == [0, 0, 0, 0, 0, 1, 1]
    assert [found[i]["component_id"] for i in ids] == [*ids[:6], ids[5]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert remove_repeats(docs).count() == 0
    assert near_copies(docs).count() == 0
    assert drop_near_copies(docs).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
