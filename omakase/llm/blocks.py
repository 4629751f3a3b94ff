"""Documents as blocks of numbered words, and n-gram lookups between blocks.

A block holds the words of some whole documents, coded by a vocabulary of its
own. Work on n-grams then runs on NumPy arrays inside tasks: each block asks for
its distinct n-gram hashes, the asks are dealt out by hash range, and each range
sends one answer back per block. A frequent n-gram costs one entry per block
however often it occurs, so no key is hot.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omakase.llm.storage import small_batches

BLOCK_WORDS = 2_000_000
BLOCK_SCHEMA = "block long, fold int, n_words long, doc_ids array<long>, lengths binary, tokens binary, vocabulary binary"
ASK_SCHEMA = "part int, block long, fold int, keys binary, values binary"
ANSWER_SCHEMA = "block long, fold int, part int, values binary, n_new long"


def pack(values: np.ndarray) -> bytes:
    """Compress an integer array with its bytes regrouped by significance."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=keys.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


class Numbering(dict):
    """Number words in the order in which they first occur."""

    def __missing__(self, word: bytes) -> int:
        n = self[word] = len(self)
        return n


def _block(number: int, fold: int, ids: list, coded: list[np.ndarray], vocabulary: dict) -> dict:
    return {
        "block": (TaskContext.get().partitionId() << 32) + number,
        "fold": fold,
        "n_words": sum(map(len, coded)),
        "doc_ids": ids,
        "lengths": pack(np.array([len(c) for c in coded], np.int64)),
        "tokens": pack(np.concatenate(coded)),
        "vocabulary": zstandard.ZstdCompressor(level=1).compress(b" ".join(vocabulary)),
    }


def encode(docs: DataFrame, lower: bool = False, fold: Callable | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of about ``block_words`` words of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space; ``lower`` folds A-Z.
    ``fold`` maps a document's id to a small number; a block holds documents of
    one fold only. NULL and empty texts have no words. A document is never split.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_blocks: dict[int, tuple[list, list, Numbering]] = {}
        sizes: dict[int, int] = {}
        number = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                k = fold(doc_id) if fold else 0
                ids, coded, vocabulary = open_blocks.setdefault(k, ([], [], Numbering()))
                raw = (text or "").encode()
                words = (raw.lower() if lower else raw).split()
                ids.append(doc_id)
                coded.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
                sizes[k] = sizes.get(k, 0) + len(words) + 1
                if sizes[k] >= block_words:
                    yield pd.DataFrame([_block(number, k, *open_blocks.pop(k))])
                    number, sizes[k] = number + 1, 0
        for k, rest in open_blocks.items():
            yield pd.DataFrame([_block(number, k, *rest)])
            number += 1

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, BLOCK_SCHEMA)


class Block:
    """One block read back: ``tokens`` of all its documents in a row, ``doc`` the document of each."""

    def __init__(self, row):
        self.id, self.fold, self.doc_ids = int(row["block"]), int(row["fold"]), list(row["doc_ids"])
        self.lengths = unpack(row["lengths"], np.int64)
        self.tokens = unpack(row["tokens"], np.int32)
        words = zstandard.ZstdDecompressor().decompress(row["vocabulary"])
        self.words = words.split(b" ") if words else []

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def word_hashes(self) -> np.ndarray:
        digest = xxhash.xxh64_intdigest
        return np.fromiter(map(digest, self.words), np.uint64, len(self.words))


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash evenly over its range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def parts_for(blocks: DataFrame, per_part: int = BLOCK_WORDS) -> int:
    """Hash ranges so that each holds about ``per_part`` n-grams whatever the size of the corpus."""
    return max(1, math.ceil((blocks.agg(F.sum("n_words")).first()[0] or 0) / per_part))


def asks(block: Block, keys: np.ndarray, values: np.ndarray, parts: int) -> Iterator[pd.DataFrame]:
    """Rows that carry sorted distinct ``keys`` and their ``values`` to the hash ranges."""
    cuts = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    at = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
    rows = [
        (p, block.id, block.fold, pack_sorted(keys[a:b]), pack(values[a:b]))
        for p, (a, b) in enumerate(zip(at, at[1:], strict=False))
        if b > a
    ]
    yield pd.DataFrame(rows, columns=["part", "block", "fold", "keys", "values"])


def answer(asked: DataFrame, combine: Callable, kind: type) -> DataFrame:
    """One answer per ask, in the order of its keys.

    ``combine(same, values, n)`` gets a number below ``n`` for each key asked for
    (equal keys share one) and the values sent along; it returns a value for each
    key asked for, and a count that the sum of ``n_new`` adds up over all ranges.
    """

    def run(group: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_sorted(k) for k in group["keys"]]
        distinct, same = np.unique(np.concatenate(keys), return_inverse=True)
        found, new = combine(same, np.concatenate([unpack(v, kind) for v in group["values"]]), len(distinct))
        ends = np.cumsum([len(k) for k in keys])[:-1]
        out = group[["block", "fold", "part"]].assign(values=[pack(x) for x in np.split(found, ends)], n_new=0)
        out.iloc[0, out.columns.get_loc("n_new")] = new
        return out

    return asked.groupBy("part").applyInPandas(run, ANSWER_SCHEMA)


def received(answers: pd.DataFrame, kind: type) -> np.ndarray:
    """The answers to one block's keys, in the order of the keys."""
    if not len(answers):
        return np.zeros(0, kind)
    return np.concatenate([unpack(v, kind) for v in answers.sort_values("part")["values"]])
