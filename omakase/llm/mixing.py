"""Mixing text sources to target weights.

Each source's words are packed into blocks of fixed length, documents running on
from one block into the next. Every output shard draws its number of blocks per
source from a multinomial distribution. The draws of a source are numbered
through all shards; a pseudorandom permutation of the source's block numbers maps
them to blocks, once through all blocks before any is taken again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from omakase.llm.storage import small_batches

BLOCK_WORDS = 128
TASK_SLOTS = 100_000
SHARD_BLOCKS = 4096
CHUNK_DOCS = 500
WORD = r"[^\x20\x09-\x0D]+"
DRAW_SCHEMA = "shard long, source_no int, draws long"
SLOT_SCHEMA = "shard long, slot long, source_no int, block long"
CUT_SCHEMA = "source_no int, offset long, doc_id long, block long, start long, length long, text string"


def share_out(sizes: Mapping, weights: Mapping, total: float, most: float = 2.0) -> dict:
    """Words to take from each source: ``total`` by weight, none above ``most`` times its size.

    What a full source leaves over goes to the others by weight, until none is
    above its limit. Sources without words get nothing.
    """
    out, left, open_sources = dict.fromkeys(sizes, 0.0), total, [s for s in sizes if sizes[s] > 0]
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * unit > most * sizes[s]]
        for s in full or open_sources:
            out[s] = float(most * sizes[s]) if full else weights[s] * unit
        left -= sum(out[s] for s in full)
        open_sources = [s for s in open_sources if s not in full] if full else []
    return out


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index below ``n`` one to one to another below ``n``, by a Feistel network.

    Numbers that leave the range are mapped on until they are back in it.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(n, 2)) / 2)).astype(np.uint64)
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        a, b = out[todo] >> half[todo], out[todo] & mask[todo]
        for i in range(4):
            mixed = (b + key[todo] + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15)
            a, b = b, a ^ (((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)) & mask[todo])
        out[todo] = a << half[todo] | b
        todo = todo[out[todo] >= n[todo]]
    return out.astype(np.int64)


def source_sizes(docs: DataFrame) -> dict:
    """Words per source. One row per source reaches the driver; a mix names each of them anyway."""
    n = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum(n).alias("size")).collect()}


def place(docs: DataFrame, sources: DataFrame, n_docs: int, with_text: bool) -> DataFrame:
    """Documents with their size and the place of their first word among all words of their source.

    The words of a source are counted in chunks of some hundred documents and
    then over the chunks, so that no task sees a whole source.
    """
    # By id and text, so that rows without an id spread as well.
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, n_docs // CHUNK_DOCS)))
    sized = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("content"),
        chunk.alias("chunk"),
        *([F.col("text")] if with_text else []),
    )
    named = sized.join(sources.select("source", "source_no"), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    before = W.partitionBy("source_no", "chunk").orderBy("doc_id", "content")
    counted = named.withColumn("offset", F.sum("size").over(before.rowsBetween(W.unboundedPreceding, 0)) - F.col("size"))
    chunks = named.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    starts = chunks.select("source_no", "chunk", (F.sum("words").over(W.partitionBy("source_no").orderBy("chunk")) - F.col("words")).alias("first"))
    return counted.join(starts, ["source_no", "chunk"]).withColumn("offset", F.col("offset") + F.col("first")).drop("first", "chunk", "content")


def draw(sources: list[dict], shard_blocks: int, seed: int, docs: DataFrame) -> DataFrame:
    """Output slots (shard, slot, source_no, block): each source fills exactly its number of slots.

    Draws beyond a source's number are dropped; what it still lacks after all
    shards forms one closing shard.
    """
    quota = np.array([s["slots"] for s in sources], np.int64)
    blocks = np.array([s["blocks"] for s in sources], np.int64)
    shards = math.ceil(quota.sum() / shard_blocks)

    def multinomial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                n = int(min(shard_blocks, quota.sum() - shard * shard_blocks))
                draws = np.random.default_rng([seed, shard]).multinomial(n, quota / quota.sum())
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(draws)), "draws": draws})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, source, first, n in batch[["shard", "source_no", "first", "draws"]].itertuples(index=False):
                k = np.arange(first, min(first + n, quota[source]))
                size = np.full(len(k), blocks[source])
                key = ((k // size) * len(quota) + source).astype(np.uint64) * np.uint64(0x94D049BB133111EB) + np.uint64(seed)
                yield pd.DataFrame({"shard": shard, "slot": k, "source_no": source, "block": permuted(k % size, size, key)})

    spark = docs.sparkSession
    drawn = spark.range(shards).mapInPandas(multinomial, DRAW_SCHEMA)
    wanted = spark.createDataFrame([(i, int(q)) for i, q in enumerate(quota)], "source_no int, quota long")
    lacking = wanted.join(drawn.groupBy("source_no").agg(F.sum("draws").alias("got")), "source_no", "left").select(
        F.lit(shards).cast("long").alias("shard"), "source_no", F.greatest(F.lit(0), F.col("quota") - F.coalesce("got", F.lit(0))).alias("draws")
    )
    numbered = drawn.union(lacking).withColumn("first", F.sum("draws").over(W.partitionBy("source_no").orderBy("shard")) - F.col("draws"))
    # Spark takes a table made from a few draws for small and would broadcast it; a merge join holds at any size.
    # The number of tasks follows from the slots that they make, not from the few draws.
    tasks = math.ceil(int(quota.sum()) / TASK_SLOTS) or 1
    return numbered.where("draws > 0").repartition(tasks, "shard", "source_no").mapInPandas(fill, SLOT_SCHEMA).hint("merge")


def cut_texts(placed: DataFrame, block_words: int) -> DataFrame:
    """The text of each document cut at the ends of its source's blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source, offset, doc_id, text in batch.itertuples(index=False):
                words, at = (text or "").encode().split(), 0
                while at < len(words):
                    block = (offset + at) // block_words
                    end = min(len(words), (block + 1) * block_words - offset)
                    rows.append((source, offset, None if pd.isna(doc_id) else int(doc_id), block, at, end - at, b" ".join(words[at:end]).decode()))
                    at = end
            yield pd.DataFrame(rows, columns=["source_no", "offset", "doc_id", "block", "start", "length", "text"]).astype({"doc_id": "Int64"})

    return placed.select("source_no", "offset", "doc_id", "text").mapInPandas(run, CUT_SCHEMA)


def cut_places(placed: DataFrame, block_words: int) -> DataFrame:
    """As ``cut_texts``, without the texts."""
    b, end = F.lit(block_words), F.col("offset") + F.col("size")
    exploded = placed.where("size > 0").select(
        "source_no", "offset", "doc_id", "size", F.explode(F.sequence(F.floor(F.col("offset") / b), F.floor((end - 1) / b))).alias("block")
    )
    start = F.greatest(F.lit(0), F.col("block") * b - F.col("offset"))
    return exploded.select("source_no", "offset", "doc_id", "block", start.alias("start"), (F.least(F.col("size"), (F.col("block") + 1) * b - F.col("offset")) - start).alias("length"))


class Mix:
    """A mix of ``docs`` (doc_id, source, text) that takes ``targets[source]`` words of each source.

    ``documents``: every input row with its size and its source's; ``pieces()``:
    the word ranges taken, by output shard and slot; ``blocks()``: the mixed text,
    if the mix was made ``with_text``.
    No document is taken more than twice where targets are at most twice the
    source's size. The same input gives the same mix however it is partitioned.
    NULL is a source of its own; NULL, empty and blank texts have no words and
    are in no block; repeated rows are taken as separate documents. Other columns
    are left out. An empty table gives an empty mix.
    """

    def __init__(self, docs: DataFrame, sizes: Mapping, targets: Mapping, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0, with_text: bool = False):
        small_batches(docs.sparkSession)
        self.block_words = block_words
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        sources = []
        for i, s in enumerate(order):
            blocks = math.ceil(sizes[s] / block_words)
            slots = round(targets[s] * blocks / sizes[s]) if sizes[s] else 0
            sources.append({"source": s, "source_no": i, "source_size": sizes[s], "target": float(targets[s]), "blocks": blocks, "slots": slots})
        schema = T.StructType([T.StructField("source", docs.schema["source"].dataType), *T._parse_datatype_string("source_no int, source_size long, target double, blocks long, slots long")])
        self.sources = docs.sparkSession.createDataFrame([tuple(s.values()) for s in sources], schema)
        self.documents = place(docs, self.sources, docs.count(), with_text)
        self.slots = draw(sources, shard_blocks, seed, docs)

    def pieces(self) -> DataFrame:
        return cut_places(self.documents, self.block_words).join(self.slots, ["source_no", "block"])

    def blocks(self) -> DataFrame:
        # Blocks are put together before they are drawn: both steps share one shuffle of the texts.
        part = F.struct("offset", "start", "doc_id", "text")
        whole = cut_texts(self.documents, self.block_words).groupBy("source_no", "block").agg(F.sort_array(F.collect_list(part)).alias("parts"), F.sum("length").alias("n_words"))
        named = whole.join(self.slots, ["source_no", "block"]).join(F.broadcast(self.sources.select("source", "source_no")), "source_no")
        return named.select("shard", "source", "slot", "n_words", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", " ").alias("text"))
