"""What guests write in their reviews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omakase.functions import double_mean, month_text, round_ratio

# Punctuation, separators and control characters end a word; letters of any script and emoji make one.
WORD_BREAK = r"[\p{P}\p{Z}\p{Cc}]+"

REVIEW_WORDS_BY_RATING_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM reviews WHERE rating IS NOT NULL AND review_text IS NOT NULL),
w AS (SELECT rating, unnest(list_distinct(regexp_extract_all(lower(review_text), '[^\p{P}\p{Z}\p{Cc}]+'))) AS word FROM r)
SELECT word, count(*) AS reviews, CAST(sum(rating) AS DOUBLE) / count(*) AS avg_rating,
       100.0::DOUBLE * count(CASE WHEN rating >= 4 THEN 1 END) / count(*) AS high_pct,
       CAST(sum(rating) AS DOUBLE) / count(*) - (SELECT CAST(sum(rating) AS DOUBLE) / count(*) FROM r) AS rating_gap
FROM w GROUP BY word
"""


def review_words_by_rating(reviews: DataFrame) -> DataFrame:
    """Every word of the rated reviews, with the reviews that use it and their mean rating against that of all.

    A review counts once per word. Every review also has an empty word, so that the
    mean of all reviews comes from the same pass as those of the words.
    """
    rated = reviews.where("rating IS NOT NULL AND review_text IS NOT NULL").distinct()
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower("review_text"), WORD_BREAK)))
    mean = F.sum("rating").cast("double") / F.count(F.lit(1))
    by_word = rated.select("rating", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"),
        mean.alias("avg_rating"),
        (F.lit(100.0) * F.count(F.when(F.col("rating") >= 4, 1)) / F.count(F.lit(1))).alias("high_pct"),
    )
    overall = by_word.where("word = ''").select(F.col("avg_rating").alias("overall"))
    return by_word.where("word <> ''").join(F.broadcast(overall)).select(
        "word", "reviews", "avg_rating", "high_pct", (F.col("avg_rating") - F.col("overall")).alias("rating_gap")
    )


# Words by which reviews in English, Spanish, French and Japanese name a topic.
TOPIC_WORDS = {
    "waiting": "wait waited waiting late slow quick quickly fast delay delayed espera tarde lento rápido attente attendu retard lent rapide 待 遅 早",
    "price": "price prices priced overpriced expensive cheap value cent worth precio caro barato prix cher chère 値段 高い 安い",
    "freshness": "fresh freshness stale smelled smelly spoiled fresco fresca frescura frais fraîche fraîcheur 新鮮",
    "taste": "taste tasty delicious salty bland dry soggy crispy flavour flavor rico sabroso soso délicieux bon fade salé 美味 旨 まずい",
    "service": "service staff waiter waitress rude friendly welcome chef servicio camarero camarera amable accueil serveur serveuse 接客 店員",
    "portions": "portion portions tiny generous filling hungry porción porciones ración copieux copieuse 量",
    "room": "room noisy loud atmosphere table tables sticky dirty clean parking ambiente ruido mesa ambiance bruyant salle 店内 雰囲気",
    "order": "wrong missing forgot forgotten napkins equivocado falta faltaba erreur oublié manquant 間違",
}


def names_any(text: Column, words: str) -> Column:
    """Whether a text has one of the words, in any case; in scripts without spaces, anywhere in the text."""
    spaced = "|".join(w for w in words.split() if w[0] < "\u2e80")
    unspaced = "|".join(w for w in words.split() if w[0] >= "\u2e80")
    return text.rlike("|".join(filter(None, (spaced and rf"(?iU)\b(?:{spaced})\b", unspaced))))


def review_topics(reviews: DataFrame, topics: Mapping[str, str] = TOPIC_WORDS) -> DataFrame:
    """What reviews talk about, per month: reviews on each topic, their share and their mean rating.

    A review counts for every topic that it names, and as ``other`` if it names none, so
    shares can add up to more than 100. Repeated rows count once; blank texts are left
    out. Every review also has an empty topic, which gives the month's total in the same pass.
    """
    written = reviews.where(r"review_text RLIKE '(?U)\\S'").distinct()
    named = F.array_compact(F.array(*(F.when(names_any(F.col("review_text"), words), F.lit(topic)) for topic, words in topics.items())))
    counted = written.select(month_text(F.col("review_date")).alias("month"), "rating", named.alias("named")).select(
        "month", "rating", F.explode(F.concat(F.array(F.lit("")), F.when(F.size("named") > 0, F.col("named")).otherwise(F.array(F.lit("other"))))).alias("topic")
    )
    by_topic = counted.groupBy("month", "topic").agg(F.count(F.lit(1)).alias("reviews"), double_mean(F.col("rating")).alias("avg_rating"))
    total = F.max(F.when(F.col("topic") == "", F.col("reviews"))).over(Window.partitionBy("month"))
    return by_topic.withColumn("total", total).where("topic <> ''").select(
        "month", "topic", "reviews", round_ratio(F.col("reviews"), F.col("total"), 2, times=100).alias("share_pct"), "avg_rating"
    )
