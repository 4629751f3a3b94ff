"""Benchmark items inside documents.

A short item inside a long document makes the two texts hardly similar as a whole,
so the search is for containment: the share of the item's word shingles that the
document holds. Items are partitioned by size; each partition keeps so many minima
per item that at least one is in every document that holds enough of the item. The
order in which minima are taken is random, but puts shingles that few items have
first, so that a phrase common to many items leads to none of them. Documents found
by a minimum are then verified by all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omakase.llm.storage import broadcast_if_small, save

SHINGLE = 5
LEAST_SHARE = 0.8


def word_list(text: Column) -> Column:
    """The words of a text, A-Z as a-z."""
    return F.filter(F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def run_hashes(words: Column, n: int) -> Column:
    """A hash for each run of ``n`` words; NULL if there are fewer."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))


def shingle_hashes(text: Column, lengths: Iterable[int]) -> Column:
    """The hashes of all runs of words of the given lengths."""
    none = F.array().cast("array<bigint>")
    # The words are bound to a variable, so that they are split once and not for each shingle.
    hashed = F.transform(F.array(word_list(text)), lambda w: F.concat(*(F.coalesce(run_hashes(w, n), none) for n in lengths)))
    return F.coalesce(hashed[0], none)


def item_hashes(text: Column, shingle: int) -> Column:
    """The shingles of an item; one of fewer words than a shingle is a single shingle of its own length."""
    words = F.size(word_list(text))
    hashes = F.when(words >= shingle, shingle_hashes(text, [shingle]))
    for n in range(1, shingle):
        hashes = hashes.when(words == n, shingle_hashes(text, [n]))
    return F.array_sort(F.array_distinct(hashes))


def minima(wanted: DataFrame, least_share: float) -> DataFrame:
    """The least shingles of each item (rows of ``item``, ``shingle``), as many as its size partition needs.

    A partition holds the items of 2**k to 2**(k + 1) - 1 shingles. A document that
    holds ``least_share`` of an item lacks fewer shingles than are kept, whichever
    these are, so the search misses none.
    """
    item = Window.partitionBy("item")
    size = F.count("*").over(item)
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    sharing = wanted.groupBy("shingle").agg(F.count("*").alias("sharing"))
    ranked = wanted.join(sharing, "shingle").select(
        "item", "shingle",
        (F.floor(largest * (1 - least_share) + 1e-9) + 1).alias("keep"),
        F.row_number().over(item.orderBy("sharing", F.xxhash64("shingle"), "shingle")).alias("rank"),
    )
    return ranked.where("rank <= keep").select("item", "shingle")


def text_digest(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def leaks_by_text(docs: DataFrame, benchmark: DataFrame, shingle: int, least_share: float) -> DataFrame:
    """The rows of ``find_leaks`` with the ``digest`` of the text, which tells texts under one doc_id apart."""
    hashed = benchmark.select(F.col("item_id").cast("long"), F.size(word_list(F.col("text"))).alias("words"), item_hashes(F.col("text"), shingle).alias("shingles"))
    # Items with the same shingles are searched as one.
    items = save(hashed.where("size(shingles) > 0").distinct().withColumn("item", F.xxhash64("shingles")), "items")
    shorter = [r["words"] for r in items.where(F.col("words") < shingle).select("words").distinct().collect()]
    lengths = [shingle, *sorted(shorter)]
    distinct_items = items.dropDuplicates(["item"])
    wanted = distinct_items.select("item", F.explode("shingles").alias("shingle"))
    sizes = distinct_items.select("item", F.size("shingles").cast("long").alias("n_shingles"))
    seeds = save(minima(wanted, least_share), "seeds")

    texts = docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest"), F.col("text").cast("string"))
    seen = texts.select("doc_id", "digest", F.explode(shingle_hashes(F.col("text"), lengths)).alias("shingle"))
    candidates = save(seen.join(broadcast_if_small(seeds), "shingle").select("doc_id", "digest", "item").distinct(), "candidates")

    same_text = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of_text"))
    named = candidates.select(F.col("doc_id").alias("id"), F.col("digest").alias("of_text")).distinct()
    again = texts.join(broadcast_if_small(named), same_text, "left_semi")
    held = again.select("doc_id", "digest", F.explode(F.array_distinct(shingle_hashes(F.col("text"), lengths))).alias("shingle"))
    held = held.join(broadcast_if_small(wanted.select("shingle").distinct()), "shingle", "left_semi")
    # Each document is compared with its own candidates, not with all items that share a phrase with it.
    asked = candidates.join(broadcast_if_small(wanted), "item").select(F.col("doc_id").alias("id"), F.col("digest").alias("of_text"), "item", F.col("shingle").alias("part"))
    verified = held.join(asked, same_text & (F.col("shingle") == F.col("part"))).groupBy("doc_id", "digest", "item").agg(F.count_distinct("shingle").alias("n_held"))
    share = (F.col("n_held") / F.col("n_shingles")).alias("share")
    enough = verified.join(broadcast_if_small(sizes), "item").select("doc_id", "digest", "item", "n_shingles", share).where(F.col("share") >= least_share - 1e-9)
    return enough.join(broadcast_if_small(items.select("item", "item_id")), "item").select("doc_id", "digest", "item_id", "n_shingles", "share")


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = SHINGLE, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold at least ``least_share`` of the word shingles of a benchmark item.

    Takes ``docs`` (doc_id, text) and ``benchmark`` (item_id, text); returns one
    row per document and item: ``doc_id``, ``item_id``, ``n_shingles`` of the item
    and the ``share`` of them that the document holds. A-Z count as a-z. An item of
    fewer words than a shingle is found where all its words stand in a row. NULL and
    empty texts hold nothing, and empty items are found nowhere. Items with the same
    shingles are all named. Repeated rows give one
    row; different texts under one doc_id, or under none, are documents of their
    own. Other columns are left out. Empty tables give an empty one.
    """
    return leaks_by_text(docs, benchmark, shingle, least_share).drop("digest")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = SHINGLE, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns stay. For odd rows see ``find_leaks``."""
    found = leaks_by_text(docs, benchmark, shingle, least_share)
    leaks = save(found.select(F.col("doc_id").alias("leaked_id"), F.col("digest").alias("leaked_text")).distinct(), "leaks")
    same = docs["doc_id"].eqNullSafe(leaks["leaked_id"]) & (text_digest(docs["text"]) == leaks["leaked_text"])
    return docs.join(broadcast_if_small(leaks), same, "left_anti")
