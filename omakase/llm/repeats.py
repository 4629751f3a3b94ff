"""Removal of passages that an earlier document already holds.

Seed and extend: winnowing picks anchors (short word sequences) so that any
shared passage of ``length`` words has a common one. Anchors found in two
documents are the seeds. Every window of ``length`` words around a seed is then
looked up by its hash, and windows that an earlier document holds as well merge
where they overlap; what comes out are the maximal repeats of at least ``length`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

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

TOP = np.uint64(2**64 - 1)
LAST_ID = 2**63 - 1
SEVERAL = -(2**63)
OUT = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def sequence_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive entries of ``h``."""
    out = np.zeros(len(h) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i : i + len(out)]
    return scramble(out)


def sliding(a: np.ndarray, n: int, least: bool = True) -> np.ndarray:
    """Least or greatest of each ``n`` consecutive entries."""
    f, width = (np.minimum if least else np.maximum), 1
    while width < n:
        step = min(width, n - width)
        a, width = f(a[: len(a) - step], a[step:]), width + step
    return a


class Windows:
    """Hashes of a block's anchors and word windows; those that cross documents do not count."""

    def __init__(self, block: Block, length: int, anchor: int):
        h = block.word_hashes()[block.tokens] if len(block.tokens) else np.zeros(0, np.uint64)
        left = np.repeat(np.cumsum(block.lengths), block.lengths) - np.arange(len(h))
        self.span, self.length = length - anchor + 1, length
        self.empty = len(h) < length
        if self.empty:
            return
        grams = sequence_hashes(h, anchor)
        self.grams = np.where(left[: len(grams)] >= anchor, grams, TOP)
        self.whole = left[: len(h) - length + 1] >= length
        self.windows = sequence_hashes(h, length)
        self.least = sliding(self.grams, self.span)
        edge = np.full(self.span - 1, 0, np.uint64)
        chosen = sliding(np.concatenate([edge, self.least, edge]), self.span, least=False) == self.grams
        self.anchors = np.flatnonzero(chosen & (self.grams != TOP))

    def seeded(self, shared: np.ndarray) -> np.ndarray:
        """Starts of the windows whose own anchor is a seed."""
        seeds = np.full(len(self.grams), TOP)
        at = self.anchors[shared]
        seeds[at] = self.grams[at]
        return np.flatnonzero((sliding(seeds, self.span) == self.least) & self.whole & (self.least != TOP))


def _least_ids(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct, same = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), LAST_ID, np.int64)
    np.minimum.at(least, same, ids)
    return distinct, same, least


def _ids(block: Block) -> np.ndarray:
    return np.array([LAST_ID if x is None or pd.isna(x) else int(x) for x in block.doc_ids], np.int64)


def _several(same: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, int]:
    """Whether a key came with two different document ids; SEVERAL stands for two in one block."""
    least, most = np.full(n, LAST_ID, np.int64), np.full(n, SEVERAL, np.int64)
    np.minimum.at(least, same, ids)
    np.maximum.at(most, same, ids)
    return (least != most)[same] | (ids == SEVERAL), 0


def _earlier(same: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, int]:
    """Whether another block holds the key in a document with a smaller id."""
    least = np.full(n, LAST_ID, np.int64)
    np.minimum.at(least, same, ids)
    return least[same] < ids, 0


def remove_repeats(docs: DataFrame, length: int = 13, anchor: int = 7, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Drop every word of a passage of ``length`` words that also starts in a document with a smaller id.

    Takes ``doc_id`` and ``text``; returns one row per input row with the text
    that is left (its words joined by one space), word counts and the removed
    maximal repeats as word ranges, end exclusive. Passages are judged on the
    input. NULL and empty texts have no words; rows that share a doc_id count as
    one document to each other; a NULL doc_id counts as the largest. Other
    columns are left out. An empty table gives an empty one.
    """
    blocks = save(encode(docs, block_words=block_words), "blocks")
    parts = parts_for(blocks)

    def ask_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                block = Block(row)
                w = Windows(block, length, anchor)
                if not w.empty and len(w.anchors):
                    ids = _ids(block)[block.doc[w.anchors]]
                    keys, same, least = _least_ids(w.grams[w.anchors], ids)
                    several = np.zeros(len(keys), bool)
                    several[same[ids != least[same]]] = True
                    yield from asks(block, keys, np.where(several, SEVERAL, least), parts)

    def ask_windows(key: tuple, rows: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows.iloc[0])
        w = Windows(block, length, anchor)
        if w.empty or not len(seeds):
            return pd.DataFrame(columns=["part", "block", "fold", "keys", "values"])
        starts = w.seeded(_spread(w, received(seeds, np.bool_)))
        keys, _, least = _least_ids(w.windows[starts], _ids(block)[block.doc[starts]])
        return next(asks(block, keys, least, parts))

    def cut(key: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows.iloc[0])
        w = Windows(block, length, anchor)
        gone = np.zeros(len(block.tokens) + 1, np.int64)
        seeds, windows = found[found["fold"] == 0], found[found["fold"] == 1]
        if not w.empty and len(windows):
            starts = w.seeded(_spread(w, received(seeds, np.bool_)))
            ids = _ids(block)[block.doc[starts]]
            _, same, least = _least_ids(w.windows[starts], ids)
            covered = starts[received(windows, np.bool_)[same] | (ids > least[same])]
            np.add.at(gone, covered, 1)
            np.add.at(gone, covered + length, -1)
        return _left(block, np.cumsum(gone[:-1]) > 0)

    seeds = save(answer(blocks.mapInPandas(ask_anchors, ASK_SCHEMA), _several, np.int64), "seeds")
    asked = blocks.groupBy("block").cogroup(seeds.groupBy("block")).applyInPandas(ask_windows, ASK_SCHEMA)
    windows = answer(asked, _earlier, np.int64).selectExpr("block", "1 AS fold", "part", "values", "n_new")
    found = seeds.unionByName(windows)
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(cut, OUT)


def _spread(w: Windows, answers: np.ndarray) -> np.ndarray:
    """Answers for distinct anchors, dealt to every place where they occur."""
    return answers[np.unique(w.grams[w.anchors], return_inverse=True)[1]]


def _left(block: Block, gone: np.ndarray) -> pd.DataFrame:
    ends = np.cumsum(block.lengths)
    out = []
    for doc_id, start, end in zip(block.doc_ids, ends - block.lengths, ends, strict=True):
        lost = gone[start:end]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], lost, [False]]))).tolist()
        left = b" ".join(map(block.words.__getitem__, block.tokens[start:end][~lost].tolist()))
        spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
        out.append((doc_id, left.decode(), int(end - start), int(lost.sum()), spans))
    frame = pd.DataFrame(out, columns=["doc_id", "text", "n_words", "n_removed", "spans"])
    return frame.astype({"doc_id": "Int64"})
