"""The whole pipeline on a small corpus, with documents made up for the tests added to it."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import tables_dir

SECRET = "AKIA" + "ABCDEFGH12345678"  # made up for the test


@pytest.fixture(scope="module")
def stages(spark, scratch_dir):
    """The rows after each stage, by its name, and the planted texts by doc_id."""
    docs = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "benchmark.parquet"))
    item = max((r["text"] for r in benchmark.collect()), key=len)
    english = docs.where("lang = 'en'").orderBy(F.desc("n_chars"), "doc_id").first()["text"].split()

    def prose(seed: int) -> list[str]:
        return random.Random(seed).choices(english, k=300)

    texts = {
        -6: " ".join(prose(1)),
        -5: " ".join([*prose(1)[:-1], "otherwise"]),  # a near copy of the one before
        -4: " ".join([*prose(2), item, *prose(3)]),
        -3: " ".join([*prose(4), SECRET, *prose(5)]),
        -2: "12345 67890 !!! 555 " * 20,  # in no language
        -1: " ".join(prose(6)),
    }
    planted = spark.createDataFrame([(i, t, "en", "planted", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    folder = os.path.join(scratch_dir, "corpus")
    docs.select(planted.columns).unionByName(planted).write.parquet(os.path.join(folder, "documents.parquet"))
    benchmark.write.parquet(os.path.join(folder, "benchmark.parquet"))
    found, rows = {}, spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        rows = found[name] = corpus_pipeline.save(stage(spark, rows, folder), name.replace(" ", "-"))
    return found, texts, folder


def planted_ids(rows):
    return {r["doc_id"] for r in rows.where("source = 'planted'").select("doc_id").collect()}


def test_each_stage_removes_what_it_is_for_and_keeps_clean_documents(stages):
    found, _, _ = stages
    assert planted_ids(found["language identification"]) == {-6, -5, -4, -3, -1}
    assert planted_ids(found["near-copy removal"]) == {-6, -4, -3, -1}
    assert planted_ids(found["benchmark decontamination"]) == {-6, -3, -1}
    assert planted_ids(found["secret masking"]) == {-6, -3, -1}


def test_secrets_are_masked_and_the_rest_of_a_text_stays(stages):
    found, texts, _ = stages
    kept = {r["doc_id"]: r for r in found["secret masking"].where("source = 'planted'").collect()}
    assert kept[-3]["text"] == texts[-3].replace(SECRET, "[secret]")
    assert kept[-3]["n_chars"] == len(kept[-3]["text"])
    assert kept[-1]["text"] == texts[-1]


def test_the_mix_holds_the_words_of_the_kept_documents(spark, stages):
    found, _, folder = stages
    mixed = found["source mixing"].where("source = 'planted'").collect()
    ids = {i for r in mixed for i in r["doc_ids"]}
    assert ids == {-6, -3, -1}
    assert all(len(r["text"].split()) == r["n_words"] for r in mixed)
    again = corpus_pipeline.run(spark, folder)
    assert sorted(map(str, again.where("source = 'planted'").collect())) == sorted(map(str, mixed))
