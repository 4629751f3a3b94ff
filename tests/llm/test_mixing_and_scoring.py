"""Source mixes and language-model scores against their definitions."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from omakase.llm.mixing import permuted, share_out
from omakase.llm.queries import weighted_mix
from omakase.llm.scoring import score_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shares_stop_at_twice_the_size():
    got = share_out({"a": 100, "b": 1000, "c": 1000, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5}, 3150)
    assert got["a"] == 200 and got["d"] == 0
    assert got["b"] == pytest.approx(2950 * 2 / 3) and got["c"] == pytest.approx(2950 / 3)


@pytest.mark.parametrize("n", [1, 2, 3, 1000, 4097])
def test_permutations_are_one_to_one(n):
    out = permuted(np.arange(n), np.full(n, n), np.full(n, 99, np.uint64))
    assert sorted(out) == list(range(n))


def made_documents() -> list[tuple]:
    """Made-up documents: one source holds most words, one is NULL, some texts are odd."""
    rows = [(i, f"s{min(i % 7, 3)}", " ".join(f"w{i}_{k}" for k in range(20 + i * 37 % 900))) for i in range(120)]
    return rows + [(200, None, "no source " * 300), (201, "s1", None), (202, "s1", ""), (203, "empty", " \t"), (204, "s2", "long " * 30_000), (204, "s2", "long " * 30_000)]


def test_mix_comes_near_its_targets(spark):
    docs = spark.createDataFrame(made_documents(), "doc_id long, source string, text string")
    sizes = Counter()
    for _, source, text in made_documents():
        sizes[source] += len(WORD.findall(text or ""))
    mix = weighted_mix(docs.repartition(5), with_text=True)
    taken = Counter({r["source"]: r["n"] for r in mix.blocks().groupBy("source").agg(F.sum("n_words").alias("n")).collect()})
    for r in mix.sources.collect():
        assert r["source_size"] == sizes[r["source"]]
        assert abs(taken[r["source"]] - r["target"]) <= 0.01 * r["target"] + 128
    assert sum(r["target"] for r in mix.sources.collect()) == pytest.approx(1.5 * sizes.total())
    # Each block holds the words of its documents, none is taken over twice, and a rerun agrees.
    words = {i: WORD.findall(t or "") for i, _, t in made_documents()}
    out = mix.blocks().collect()
    used = Counter()
    for b in out:
        got = b["text"].split(" ")
        assert len(got) == b["n_words"] <= 128
        assert set(got) <= {w for i in b["doc_ids"] for w in words[i]}
        used.update(got)
    assert max(n for w, n in used.items() if "_" in w) <= 2
    again = weighted_mix(docs.repartition(2), with_text=True).blocks().collect()
    assert sorted((b["shard"], str(b["source"]), b["slot"], b["text"]) for b in out) == sorted((b["shard"], str(b["source"]), b["slot"], b["text"]) for b in again)


def test_scores_follow_their_definition(spark):
    rows = [(i, " ".join(("The", "cat" if i % 2 else "dog", "sat", f"on{k % 5}") [k % 4] for k in range(i % 40))) for i in range(300)] + [(900, None), (901, ""), (902, "unseen words only")]
    found = {r["doc_id"]: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), block_words=500).collect()}
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    n, v = counts.total(), len(counts)
    for i, ws in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(ws), sum(counts[w] > 0 for w in ws), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws))
        assert -1000 < r["score"] < 0
    # Word order is regular, so pairs predict unseen documents far better than single words.
    out = [r for i, r in found.items() if held[i] and i < 900]
    assert sum(r["score"] for r in out) > 0.6 * sum(r["base_score"] for r in out)


def test_empty_tables(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert weighted_mix(spark.createDataFrame([], "doc_id long, source string, text string")).pieces().count() == 0
