"""What reviews talk about, on reviews made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from omakase import jobs
from omakase.plans.reviews import review_topics
from omakase.sources.tables import schema_of
from tests.conftest import tables_dir


def found(spark, *texts):
    rows = [(i, i, Decimal(i % 5 + 1), dt.date(2024, 5, 1), text, "web") for i, text in enumerate(texts)]
    return {r["topic"]: (r["reviews"], r["share_pct"], r["avg_rating"]) for r in review_topics(spark.createDataFrame(rows + rows[:1], schema_of("reviews"))).collect()}


def test_topics_in_several_languages(spark):
    got = found(spark, "We WAITED for an hour", "Demasiado caro", "とても新鮮でした", "Très cher, et du retard", "Came with friends", "  \n", None)
    assert got == {
        "waiting": (2, 40.0, 2.5), "price": (2, 40.0, 3.0), "freshness": (1, 20.0, 3.0), "other": (1, 20.0, 5.0)
    }


def test_only_whole_words_count(spark):
    assert set(found(spark, "Chocolates, breakfast and an unfriendly translator")) == {"other"}


def test_every_written_review_is_on_some_topic(spark):
    folder = tables_dir("sf0.01")
    written = jobs.read_table(spark, folder, "reviews").distinct().where(r"review_text RLIKE '(?U)\\S'").count()
    topics = jobs.review_topics(spark, folder).groupBy("topic").sum("reviews").collect()
    counts = {r[0]: r[1] for r in topics}
    assert sum(counts.values()) >= written and counts["other"] < written / 4
