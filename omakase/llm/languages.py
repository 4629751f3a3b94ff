"""Language of texts and web pages by Bayesian evidence fusion.

The text gives likelihoods from letter trigrams. The declared language (markup or
a catalogue column) counts by how often such declarations agree with the text. The
prior is the mix of languages on the host, smoothed by its domain, that by its
address suffix and that by all rows; each level comes from a grouped aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omakase.llm.extraction import main_text
from omakase.llm.storage import broadcast_if_small, save, small_batches

GRAMS = 1 << 15
# Rows of each declared language that the text model is learned from; rarer languages give all of theirs.
ROWS_PER_LANGUAGE = 5_000
COUNT_SCHEMA = "language string, gram int, n double"
# Neighbouring trigrams share letters, so each counts as a third of a piece of evidence.
TEXT_WEIGHT = 1 / 3
# The most pieces of evidence that one text gives about its language, since its words repeat.
TEXT_EVIDENCE = 50
# The likelihood of a text without a language: every trigram as likely as any other.
NONE = "none"
# How much of a language's probability goes to all trigrams alike.
UNSEEN = 0.05
SMOOTHING = 5.0
DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?\s*([A-Za-z]+)", re.IGNORECASE)


@cache
def is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigrams(text: str | None) -> np.ndarray:
    """Hashes of the letter trigrams of a text, with one space for all that is no letter; none without letters."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    letter = is_letter()[codes]
    keep = letter | np.roll(letter, 1)
    keep[0] = True
    a = np.where(letter, codes, 32)[keep]
    if len(a) < 3:
        return np.zeros(0, np.int64)
    mixed = (a[:-2] * np.uint32(0x9E3779B1) + a[1:-1]) * np.uint32(0x85EBCA6B) + a[2:]
    return ((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(17)).astype(np.int64)


def language_code(declared: Column) -> Column:
    """The primary code of a language tag such as ``en-GB``; NULL if there is none."""
    return F.nullif(F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)), F.lit(""))


class TextModel:
    """Log-likelihoods of letter trigrams by language, with a last row for texts without a language."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["language"].unique())
        table = np.full((len(self.languages) + 1, GRAMS), 1 / GRAMS)
        for i, language in enumerate(self.languages):
            own = counts[counts["language"] == language]
            table[i] *= UNSEEN
            table[i, own["gram"]] += (1 - UNSEEN) * own["n"] / own["n"].sum()
        self.table = np.ascontiguousarray(np.log(table).T.astype(np.float32))

    def evidence(self, text: str | None) -> list[float]:
        """Weighted log-likelihood of the text in each language and in none; empty without letters."""
        grams = trigrams(text)
        if not len(grams):
            return []
        total = np.zeros(self.table.shape[1])
        for i in range(0, len(grams), 1 << 16):
            total += self.table[grams[i : i + (1 << 16)]].sum(axis=0, dtype=np.float64)
        return ((total - total.max()) * TEXT_WEIGHT).tolist()


def without_slips(counts: pd.DataFrame) -> pd.DataFrame:
    """Trigram counts without the declared languages whose texts are in another one.

    A declaration is a slip if its texts fit the model of a language with more
    evidence as well as that language's own texts do, within three standard errors.
    The less text there is, the further it has to differ.
    """
    if counts.empty:
        return counts
    model = TextModel(counts)
    logs = model.table[:, :-1]
    shares = np.zeros(logs.T.shape, np.float32)
    shares[np.searchsorted(model.languages, counts["language"]), counts["gram"]] = counts["n"]
    evidence = shares.sum(axis=1)
    shares /= evidence[:, None]
    fit = shares @ logs
    own = fit.diagonal()
    spread = np.sqrt(np.maximum(np.einsum("lg,gl->l", shares, logs**2) - own**2, 0))
    kept: list[int] = []
    for i in np.argsort(-evidence, kind="stable"):
        if not any(own[k] - fit[i, k] <= 3 * spread[k] / np.sqrt(evidence[i]) for k in kept):
            kept.append(i)
    return counts[counts["language"].isin([model.languages[i] for i in kept])]


def learn(texts: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> TextModel:
    """Trigram counts by declared language, from rows of ``texts`` (id, text, declared).

    Each declared language gives about ``rows_per_language`` whole texts, spread
    evenly, or all it has if these are fewer; so a language is known however small
    its share of the table. For declarations that are left out see ``without_slips``.
    """
    labelled = texts.where("declared IS NOT NULL")
    # A code has two or three letters, which bounds their number.
    sizes = labelled.groupBy("declared").agg(F.count("*").alias("rows"))
    sample = labelled.join(F.broadcast(sizes), "declared").where(F.pmod(F.xxhash64("id", "text"), F.col("rows")) < rows_per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, declared in zip(batch["text"], batch["declared"], strict=True):
                grams = trigrams(text)
                own = sums.setdefault(declared, np.zeros(GRAMS))
                # Long texts have the same weight, however long.
                np.add.at(own, grams, min(TEXT_WEIGHT, TEXT_EVIDENCE / max(len(grams), 1)))
        for declared, own in sums.items():
            some = np.flatnonzero(own)
            yield pd.DataFrame({"language": declared, "gram": some.astype(np.int32), "n": own[some]})

    counted = sample.select("text", "declared").mapInPandas(count, COUNT_SCHEMA)
    return TextModel(without_slips(counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()))


def evidence_of(model: TextModel):
    """Column function: text likelihoods for each language of ``model``."""

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(t) for t in texts], dtype=object)

    return evidence


def added(arrays: list[Column]) -> Column:
    return reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), arrays)


def summed(column: str, n: int) -> Column:
    """Element-wise sum of an array column within groups."""
    return F.array(*[F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0)) for i in range(n)])


def posterior(scores: Column) -> Column:
    """Log scores as probabilities."""
    shifted = F.transform(F.array(scores), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))[0]
    return F.transform(F.array(shifted), lambda s: F.transform(s, lambda x: x / F.aggregate(s, F.lit(0.0), lambda a, b: a + b)))[0]


def smoothed(own: Column, above: Column) -> Column:
    """Counts of one level as shares, with some rows' weight given to the level above."""
    total = F.aggregate(own, F.lit(SMOOTHING), lambda a, b: a + b)
    return F.zip_with(own, above, lambda x, p: (x + p * SMOOTHING) / total)


def fuse(rows: DataFrame, languages: list[str]) -> DataFrame:
    """``row``, ``language`` and ``confidence`` for rows of ``row``, ``evidence``, ``declared`` and ``host``.

    Rows without letters, and those most likely in no language, get NULL.
    """
    kinds = [*languages, NONE]
    n = len(kinds)
    known = rows.where(F.size("evidence") > 0).select("host", F.when(F.col("declared").isin(languages), F.col("declared")).alias("declared"), posterior(F.col("evidence")).alias("p"))
    # One pass: rows per host and declaration; all other levels are sums of these.
    counts = save(known.groupBy("host", "declared").agg(summed("p", n).alias("p")), "languages-by-host")
    agree = {r["declared"]: r["p"] for r in counts.groupBy("declared").agg(summed("p", n).alias("p")).collect()}
    total = np.sum(list(agree.values()), axis=0) + 1e-9 if agree else np.ones(n)
    chance = lambda declared: F.array(*[F.lit(float(np.log((x + 0.5) / (t + n / 2)))) for x, t in zip(agree.get(declared, [0.0] * n), total, strict=True)])
    said = reduce(lambda c, l: c.when(F.col("declared") == l, chance(l)), languages, F.when(F.col("declared").isNull() | ~F.col("declared").isin(languages), chance(None)))

    overall = F.array(*[F.lit(float(x)) for x in (total + 1) / (total + 1).sum()])
    hosts = counts.groupBy("host").agg(summed("p", n).alias("by_host")).withColumns({
        "domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)
    })
    domains = hosts.groupBy("domain").agg(summed("by_host", n).alias("by_domain"), F.first("suffix").alias("suffix"))
    suffixes = domains.groupBy("suffix").agg(summed("by_domain", n).alias("by_suffix")).select("suffix", smoothed(F.col("by_suffix"), overall).alias("above"))
    above = domains.join(suffixes, "suffix").select("domain", smoothed(F.col("by_domain"), F.col("above")).alias("above"))
    priors = save(hosts.join(above, "domain").select(F.col("host").alias("of_host"), smoothed(F.col("by_host"), F.col("above")).alias("prior")), "host-priors")

    joined = rows.join(broadcast_if_small(priors, 100_000), F.col("host") == F.col("of_host"), "left")
    prior = F.transform(F.coalesce("prior", overall), lambda x: F.log(x))
    scored = joined.withColumn("fused", F.when(F.size("evidence") > 0, posterior(added([F.col("evidence"), prior, said]))))
    best = F.array_max("fused")
    language = F.get(F.array(*map(F.lit, kinds)), (F.array_position("fused", best) - 1).cast("int"))
    return scored.select("row", F.nullif(language, F.lit(NONE)).alias("language"), best.alias("confidence"))


def identify_documents(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``language`` and ``confidence`` of each document.

    Takes ``doc_id``, ``text``, ``lang`` (the declared language) and ``source``
    (which stands for the host). NULL and empty texts and those without letters
    have no language; any other column may be NULL. Repeated rows stay. An empty
    table, or one that declares no language anywhere, gives no languages.
    """
    small_batches(docs.sparkSession)
    declared, host = language_code(F.col("lang").cast("string")), F.coalesce(F.col("source").cast("string"), F.lit(""))
    text = F.col("text").cast("string")
    model = learn(docs.select(F.col("doc_id").alias("id"), text.alias("text"), declared.alias("declared")))
    rows = docs.select(F.struct("*").alias("row"), evidence_of(model)(text).alias("evidence"), declared.alias("declared"), host.alias("host"))
    return fuse(rows, model.languages)


def identify_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``language`` and ``confidence`` of each page (page_id, url, html).

    The text is the page's main text; the declared language is that of the
    ``html`` element. NULL and empty pages and those without letters have no
    language; a NULL or broken address is a host of its own. Repeated rows stay,
    other columns are left out. An empty table gives an empty one.
    """

    small_batches(pages.sparkSession)

    @F.pandas_udf("text string, declared string")
    def read(html: pd.Series) -> pd.DataFrame:
        found = [DECLARED.search(x) if x else None for x in html]
        return pd.DataFrame({"text": [main_text(x) for x in html], "declared": [m and m[1] for m in found]})

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    texts = save(pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), read("html").alias("read")).select("page_id", "url", "host", "read.text", language_code(F.col("read.declared")).alias("declared")), "page-texts")
    model = learn(texts.select(F.col("page_id").alias("id"), "text", "declared"))
    rows = texts.select(F.struct("page_id", "url").alias("row"), "host", "declared", evidence_of(model)("text").alias("evidence"))
    return fuse(rows, model.languages).select("row.*", "language", "confidence")
