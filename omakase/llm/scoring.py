"""Language-model scores by deleted interpolation.

Word n-gram estimates of every order are mixed. How much each order counts
depends on how often the context was seen: contexts fall into buckets by
frequency, and each bucket has weights of its own. The weights are learned by
expectation-maximisation on counts held out of the training text: one fold of
it is deleted from the counts and predicted from the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omakase.llm.blocks import (
    ASK_SCHEMA,
    BLOCK_WORDS,
    Block,
    answer,
    asks,
    encode,
    parts_for,
    received,
    scramble,
)
from omakase.llm.storage import save

SCORED, HELD_OUT, TRAINING = 0, 1, 2
END, START = (np.uint64(xxhash.xxh64_intdigest(x)) for x in (b" end ", b" start "))
COUNTS = np.dtype([("learned", np.int64), ("held", np.int64)])
BINS_PER_DECADE = 40
BIN_SCHEMA = "bucket int, b2 int, b1 int, n long"
OUT = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def fold_of(doc_id: int | None) -> int:
    """A tenth of the documents is only scored, a tenth is held out for the weights, the rest trains."""
    return min(zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 10, TRAINING)


class Grams:
    """A block's tokens (words, then one end per document) and its distinct words and word pairs."""

    def __init__(self, block: Block):
        ends = np.cumsum(block.lengths + 1) - 1
        self.first = np.concatenate([[0], ends[:-1] + 1])
        is_end = np.zeros(ends[-1] + 1, bool)
        is_end[ends] = True
        hashes = np.concatenate([block.word_hashes(), [END]]).astype(np.uint64)
        self.word = np.full(len(is_end), len(block.words), np.int64)
        self.word[~is_end] = block.tokens
        self.opens = np.roll(is_end, 1)
        before = np.where(self.opens, START, hashes[np.roll(self.word, 1)])
        pairs, self.pair = np.unique(scramble(before * np.uint64(0x9E3779B97F4A7C15) + hashes[self.word]), return_inverse=True)
        self.keys, place = np.unique(np.concatenate([scramble(hashes), pairs]), return_inverse=True)
        self.word_place, self.pair_place = place[: len(hashes)], place[len(hashes) :]
        self.counts, self.is_word = np.zeros(len(self.keys), np.int64), np.zeros(len(self.keys), np.int64)
        self.counts[self.pair_place] = np.bincount(self.pair, minlength=len(pairs))
        self.counts[self.word_place] = np.bincount(self.word, minlength=len(hashes))
        self.is_word[self.word_place] = 1

    def looked_up(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: the counts of its context, of its word and of both together."""
        by_word = counts[self.word_place]
        word = by_word[self.word]
        # A document's start is the context of its first token: as frequent as document ends.
        context = np.where(self.opens, by_word[-1], np.roll(word, 1))
        return context, word, counts[self.pair_place][self.pair]


def bucket(context: np.ndarray) -> np.ndarray:
    """Contexts by frequency: 0 if never seen, then one bucket per power of two."""
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def binned(p: np.ndarray) -> np.ndarray:
    """Probabilities on a logarithmic grid; 1 stands for zero."""
    return np.where(p > 0, np.round(np.log10(np.maximum(p, 1e-300)) * BINS_PER_DECADE), 1).astype(np.int32)


def learn_weights(bins: pd.DataFrame, kinds: int, tolerance: float = 1e-7) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation.

    ``bins`` has, per bucket, how often each pair of binned estimates occurred in
    the held-out text. A bucket without held-out text takes the weights of the
    one before it. Order 0 keeps a small weight, so that every word has a
    probability.
    """
    weights, last = np.zeros((66, 3)), np.array([0.0, 0.9, 0.1])
    seen = {int(b): x for b, x in bins.groupby("bucket")}
    for b in range(len(weights)):
        if b in seen:
            grid = seen[b][["b2", "b1"]].to_numpy(float)
            p = np.column_stack([np.where(grid > 0, 0, 10 ** (grid / BINS_PER_DECADE)), np.full(len(grid), 1 / (kinds + 1))])
            n, last, change = seen[b]["n"].to_numpy(float), np.full(3, 1 / 3), 1.0
            while change > tolerance:
                share = p * last
                new = (share / share.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
                new = np.maximum(new, [0, 0, 1e-6])
                new /= new.sum()
                last, change = new, np.abs(new - last).max()
        weights[b] = last
        if b == 0:
            last = np.array([0.3, 0.6, 0.1])
    return weights


def _add_up(same: np.ndarray, sent: np.ndarray, n: int) -> tuple[np.ndarray, int]:
    """Counts of each n-gram in what is learned from, and in its held-out fold; the new words among them."""
    fold, is_word, count = sent & 3, sent >> 2 & 1, sent >> 3
    learned, held = (np.bincount(same, np.where(use, count, 0), n).astype(np.int64) for use in (fold != SCORED, fold == HELD_OUT))
    words = np.bincount(same, is_word * (fold != SCORED), n) > 0
    out = np.zeros(len(sent), COUNTS)
    out["learned"], out["held"] = learned[same], np.where(fold == HELD_OUT, held[same], 0)
    return out, int(words.sum())


def score_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Score every document by a word-pair model of the training documents.

    Takes ``doc_id`` and ``text``. Documents whose CRC-32 of the id's decimal text
    leaves remainder 0 by ten are held out: they are scored and not learned from.
    A-Z count as a-z; tokens are the words and one end per document. Returns
    per row ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (by the mixture). NULL and empty texts consist of the end alone, a
    NULL doc_id is held out, repeated rows are scored each. Other columns are
    left out. An empty table gives an empty one.
    """
    blocks = save(encode(docs, lower=True, fold=fold_of, block_words=block_words), "blocks")
    parts = parts_for(blocks)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                g = Grams(block := Block(row))
                yield from asks(block, g.keys, g.counts << 3 | g.is_word << 2 | block.fold, parts)

    answers = save(answer(blocks.mapInPandas(ask, ASK_SCHEMA), _add_up, np.int64), "counts")
    kinds = answers.agg(F.sum("n_new")).first()[0] or 0
    learned = blocks.where(f"fold <> {SCORED}")
    tokens = learned.agg(F.sum(F.col("n_words") + F.size("doc_ids"))).first()[0] or 0
    held = blocks.where(f"fold = {HELD_OUT}")
    held_tokens = held.agg(F.sum(F.col("n_words") + F.size("doc_ids"))).first()[0] or 0

    def bins(key: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        g = Grams(Block(rows.iloc[0]))
        counts = received(found, COUNTS)
        context, word, pair = g.looked_up(counts["learned"] - counts["held"])
        table = np.column_stack([bucket(context), binned(pair / np.maximum(context, 1)), binned(word / max(tokens - held_tokens, 1))])
        kinds_of, n = np.unique(table, axis=0, return_counts=True)
        return pd.DataFrame(kinds_of, columns=["bucket", "b2", "b1"]).assign(n=n)

    of_held = answers.where(f"fold = {HELD_OUT}").groupBy("block")
    grid = held.groupBy("block").cogroup(of_held).applyInPandas(bins, BIN_SCHEMA)
    weights = learn_weights(grid.groupBy("bucket", "b2", "b1").agg(F.sum("n").alias("n")).toPandas(), kinds)

    def score(key: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        g = Grams(block := Block(rows.iloc[0]))
        context, word, pair = g.looked_up(received(found, COUNTS)["learned"])
        w = weights[bucket(context)]
        mixed = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(tokens, 1) + w[:, 2] / (kinds + 1)
        base = (word + 0.1) / (tokens + 0.1 * (kinds + 1))
        total = lambda x: np.add.reduceat(x, g.first)
        return pd.DataFrame({
            "doc_id": pd.array([None if pd.isna(x) else int(x) for x in block.doc_ids], "Int64"),
            "held_out": block.fold == SCORED,
            "n_tokens": block.lengths + 1,
            "n_known": total((word > 0).astype(np.int64)),
            "base_score": total(np.log10(base)),
            "score": total(np.log10(mixed)),
        })

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, OUT)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
