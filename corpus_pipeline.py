"""From raw documents to a training mix.

Documents in no language go, one of each group of near copies stays, documents
with benchmark items go, secrets are masked, and the rest is mixed by source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omakase.llm import decontamination, fingerprints, languages, queries, secrets
from omakase.llm.storage import save, small_batches


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in some language."""
    return languages.identify_documents(docs).where("language IS NOT NULL").select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with nearly the same text."""
    return fingerprints.drop_near_copies(docs, shingle=4, bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark.parquet``."""
    return decontamination.drop_leaks(docs, queries.table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars`` counted anew."""
    small_batches(spark)
    masked = docs.withColumn("text", secrets.redacted(F.col("text").cast("string")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blocks of text, with sources in their target shares."""
    return queries.weighted_mix(docs, with_text=True).blocks()


STAGES = [
    ("language identification", in_a_language),
    ("near-copy removal", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("secret masking", without_secrets),
    ("source mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet``; each result is written and read again by the next."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
