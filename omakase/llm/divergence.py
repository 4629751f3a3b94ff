"""How the word use of sources differs within a language, over run-length coded count columns.

Most words are missing from, or equally rare in, most sources. So the vocabulary is
reordered until equal counts stand together, and each source's column is stored as
runs. Two columns are compared run by run: where the runs of both overlap, one term
of the divergence stands for all the words in the overlap.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omakase.llm.storage import save, small_batches

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
# A task counts about so many distinct words before it hands them on.
HELD_TERMS = 500_000
# Words times sources that one task compares at a time.
CHUNK_CELLS = 1_000_000
COUNT_SCHEMA = "lang string, source string, term string, count long, docs long"
PAIR_SCHEMA = "lang string, a int, b int, value long"
# Letters and all but ASCII make words; A-Z turn to lower case and the rest into spaces.
FOLD = bytes(i | 32 if 65 <= i <= 90 else i if i >= 128 or 97 <= i <= 122 else 32 for i in range(256))

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
vocabulary AS (SELECT lang, count(*) AS v FROM kept GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (
  SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
  FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, n, 1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang, source) + 2 * v)::HUGEINT AS p
  FROM cells JOIN vocabulary USING (lang)),
whole AS (
  SELECT lang, term, 1 + 1000000000 * (n + 2) // (sum(n) OVER (PARTITION BY lang) + 2 * v)::HUGEINT AS q
  FROM (SELECT lang, term, sum(n)::HUGEINT AS n FROM cells GROUP BY ALL) JOIN vocabulary USING (lang)),
pairs AS (
  SELECT s.lang, s.source, o.source AS item, coalesce(d.value, 0) AS value
  FROM sources s JOIN sources o ON s.lang = o.lang AND s.source <> o.source
  LEFT JOIN (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL) d
  ON d.lang = s.lang AND d.source = s.source AND d.item = o.source),
terms AS (
  SELECT lang, source, term AS item, (p - q) * (p - q) // (p + q) AS value
  FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
  SELECT lang, source, part, item, value::BIGINT AS value,
         row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
  FROM (SELECT *, 'pair' AS part FROM pairs UNION ALL SELECT *, 'term' AS part FROM terms))
SELECT lang, source, part, item, value, rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of words, and documents with them, by language and source; the empty word marks each source."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pd.DataFrame]:
        for (lang, source), found in uses.items():
            held = docs[lang, source]
            out = pd.DataFrame({"term": [t.decode() for t in found], "count": list(found.values()), "docs": [held[t] for t in found]})
            yield out.assign(lang=lang, source=source)[["lang", "source", "term", "count", "docs"]]
        uses.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            terms = text.encode().translate(FOLD).split()
            uses[lang, source].update(terms)
            uses[lang, source][b""] = 0
            docs[lang, source].update(set(terms))
        if sum(map(len, uses.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def share(count: str, total: str, vocabulary: str) -> Column:
    """``1 + floor(10^9 * (count + 2) / (total + 2 * vocabulary))``, exact; without a vocabulary the value is of no use."""
    return F.expr(f"1 + (CAST({count} + 2 AS DECIMAL(20, 0)) * {UNIT}) DIV CAST(greatest({total} + 2 * {vocabulary}, 1) AS DECIMAL(20, 0))")


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its value."""
    starts = np.flatnonzero(np.diff(column, prepend=column[:1] - 1))
    return starts, column[starts]


def run_divergence(a: tuple, b: tuple, n: int) -> int:
    """Sum of ``floor((p - q)^2 / (p + q))`` over ``n`` words, one step for each overlap of runs."""
    cuts = np.union1d(a[0], b[0])
    p, q = (values[np.searchsorted(starts, cuts, "right") - 1] for starts, values in (a, b))
    return int(((p - q) ** 2 // (p + q) * np.diff(cuts, append=n)).sum())


def _compare(chunk: pd.DataFrame) -> pd.DataFrame:
    """Compare all sources of a language over some of its words.

    Rows without a term give the share of words that a source lacks.
    """
    lacking = chunk[chunk["term"] == ""].sort_values("no")
    used = chunk[chunk["term"] != ""]
    words, vocabulary = pd.factorize(used["term"])
    columns = np.repeat(lacking["p"].to_numpy()[:, None], len(vocabulary), axis=1)
    columns[np.searchsorted(lacking["no"], used["no"]), words] = used["p"]
    if len(vocabulary):
        # Sort by the most uniform source first, then within its runs by the next one.
        varied = np.argsort([-len(np.unique(c)) for c in columns], kind="stable")
        columns = columns[:, np.lexsort(columns[varied])]
    coded = [runs(c) for c in columns]
    found = [(a, b, run_divergence(coded[a], coded[b], len(vocabulary))) for a, b in itertools.combinations(range(len(coded)), 2)]
    out = pd.DataFrame(found, columns=["a", "b", "value"])
    names = lacking["no"].to_numpy()
    return pd.DataFrame({"lang": chunk["lang"].iloc[0], "a": names[out["a"]], "b": names[out["b"]], "value": out["value"]})


def compare_sources(docs: DataFrame) -> DataFrame:
    """Divergence between the sources of each language (part ``pair``) and the words that mark a source (``term``).

    Takes ``lang``, ``source`` and ``text``. Words are runs of letters and
    characters beyond ASCII, A-Z in lower case; a language keeps those in at least
    ten of its documents. ``pair`` gives every other source of the language, ``term``
    the ten words that a source overuses most against its language; ``rank`` goes by
    falling ``value``, ties by ``item``. NULL in any of the three columns counts as
    empty text, so rows without a language or source form groups of their own. A
    source without words is compared as well; one alone in its language has no
    pairs. Repeated rows count each time, other columns are left out, and an empty
    table gives an empty one.
    """
    small_batches(docs.sparkSession)
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    word = Window.partitionBy("lang", "term")
    # Dealt by word at once, so that neither the sums nor the windows shuffle again.
    counted = filled.mapInPandas(_count, COUNT_SCHEMA).repartition("lang", "term").groupBy("lang", "source", "term")
    sums = counted.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    marked = sums.select(
        "lang", "source", "term", "count",
        F.sum("docs").over(word).alias("lang_docs"),
        F.sum("count").over(word).alias("lang_count"),
        (F.col("source") == F.min("source").over(word)).alias("new"),
    )
    kept = save(marked.where((F.col("term") == "") | (F.col("lang_docs") >= LEAST_DOCUMENTS)), "terms")

    language = Window.partitionBy("lang")
    words = F.when(F.col("new") & (F.col("term") != ""), 1).otherwise(0)
    by_source = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.sum(words).alias("words"))
    sources = save(
        by_source.select(
            "lang", "source", "total",
            F.row_number().over(language.orderBy("source")).alias("no"),
            F.sum("total").over(language).alias("lang_total"),
            F.sum("words").over(language).alias("vocabulary"),
            F.count("*").over(language).alias("sources"),
        ).withColumn("chunks", F.ceil(F.col("vocabulary") * F.col("sources") / CHUNK_CELLS + F.lit(0.5)).cast("int")),
        "sources",
    )

    shares = kept.where("term <> ''").join(sources, ["lang", "source"]).withColumn("p", share("count", "total", "vocabulary"))
    p_and_q = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "p", share("lang_count", "lang_total", "vocabulary").alias("q"))
    terms = p_and_q.where("p > q").select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top_terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)

    lacking = sources.withColumn("count", F.lit(0)).select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), "no", F.lit("").alias("term"), share("count", "total", "vocabulary").alias("p")
    )
    chunk = F.pmod(F.xxhash64("term"), F.col("chunks")).cast("int").alias("chunk")
    cells = shares.select("lang", chunk, "no", "term", "p").union(lacking)
    values = cells.groupBy("lang", "chunk").applyInPandas(_compare, PAIR_SCHEMA).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = values.union(values.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    named = lambda no, name: sources.select("lang", F.col("no").alias(no), F.col("source").alias(name))
    pairs = both.join(named("a", "source"), ["lang", "a"]).join(named("b", "item"), ["lang", "b"])
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked.union(top_terms)
