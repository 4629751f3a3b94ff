"""Runnable jobs on training data: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``documents.parquet``, ``pages.parquet``,
``embeddings.parquet`` and ``benchmark.parquet``. The operators themselves take
DataFrames and are in the other modules of this package.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omakase.llm import (
    clustering,
    decontamination,
    divergence,
    embeddings,
    extraction,
    fingerprints,
    languages,
    licenses,
    mixing,
    repeats,
    scoring,
    search,
    secrets,
)
from omakase.llm.storage import small_batches

# Sources in order of their names weigh so much, over and over.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def weighted_mix(docs: DataFrame, with_text: bool = False) -> mixing.Mix:
    """A mix of one and a half times all words, sources weighing 5, 2, 1, 5, ... by name, NULL last."""
    sizes = mixing.source_sizes(docs)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(order)}
    targets = mixing.share_out(sizes, weights, MIX_SHARE * sum(sizes.values()))
    return mixing.Mix(docs, sizes, targets, with_text=with_text)


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mix = weighted_mix(table(spark, tables_dir, "documents"))
    taken = mix.pieces().groupBy("source_no", "offset", "doc_id").agg(F.sum("length").alias("taken"))
    # A place among the source's words belongs to one document with words; those without have none taken.
    placed = mix.documents.withColumn("place", F.when(F.col("size") > 0, F.col("offset")))
    joined = placed.join(taken.select(F.col("source_no").alias("s"), F.col("offset").alias("o"), "taken"), (F.col("source_no") == F.col("s")) & (F.col("place") == F.col("o")), "left")
    return joined.join(F.broadcast(mix.sources.select("source_no", "source_size", "target")), "source_no").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a word-pair model of the training documents."""
    return scoring.score_documents(table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph that states a licence, with its family."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and digest of every document without the passages that earlier documents hold."""
    left = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the secrets in every document, with counts by pattern."""
    small_batches(spark)
    found = table(spark, tables_dir, "documents").select("doc_id", secrets.secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    small_batches(spark)
    pages = table(spark, tables_dir, "pages").select("page_id", "url", extraction.extracted_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page from its text, markup, address and host."""
    return languages.identify_pages(table(spark, tables_dir, "pages"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-equal embedding vectors."""
    return embeddings.near_vectors(table(spark, tables_dir, "embeddings"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return fingerprints.near_copies(table(spark, tables_dir, "documents"), shingle=4, bits=4)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k-means cluster of every embedding vector, with the cluster's inertia and a digest of its centroid."""
    found, centroids = clustering.cluster_vectors(table(spark, tables_dir, "embeddings"))
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    facts = [(c, inertia[c], sum(inertia.values()), digest(centroids[c])) for c in sorted(inertia)]
    per_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each source is from the other sources of its language, and its ten most typical words."""
    return divergence.compare_sources(table(spark, tables_dir, "documents"))


def top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth embedding vector among all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return search.top_matches(vectors.where("vec_id % 20 = 0"), vectors)
