"""Licence notices in text, found by a trained paragraph classifier.

Logistic regression on word n-grams tells the licence families apart from each
other and from ordinary text. Its probabilities are calibrated on paragraphs that
it did not learn from; a notice without a sure family is ``unknown``. A family only
stands if the paragraph also matches one of its template notices.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omakase.llm.storage import small_batches

# Usual notices of each licence family.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "isc": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely.",
        "Released under the zlib License.",
        "SPDX-License-Identifier: Zlib",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL-1.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "License: GPL-2.0-only",
    ),
    "lgpl": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "License: LGPL-3.0-only",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "License: AGPL-3.0-only",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "eclipse": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "creative-commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution-ShareAlike License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0).",
        "SPDX-License-Identifier: Unlicense",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved. No part of this publication may be reproduced without prior written permission.",
    ),
}
# Notices that name no family, as examples of the unknown class.
UNNAMED = (
    "This work is licensed under its own license.",
    "See the LICENSE file for license terms.",
    "Distributed under the terms of the license that comes with this software.",
    "Use is subject to license terms.",
)
UNKNOWN, TEXT = "unknown", "text"
COPIES = 60
TEXT_SAMPLE = 4_000
LEAST_PROBABILITY = 0.7
LEAST_MATCH = 0.6
# A notice wrapped over several lines is looked for in so many words.
WINDOW_WORDS = 60
WORD = re.compile(r"[^\W_]+")
OUT = "doc_id long, paragraph long, family string, probability double, match double, text string"


def words_of(paragraph: str) -> list[str]:
    return WORD.findall(paragraph.lower())


def features(words: list[str]) -> list[str]:
    """Words, word pairs and word triples, each once."""
    return list(dict.fromkeys(" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)))


def match(words: set[str], template: set[str]) -> float:
    """Share of the template's words that the paragraph has."""
    return len(words & template) / len(template)


TEMPLATE_WORDS = {family: [frozenset(words_of(t)) for t in those] for family, those in TEMPLATES.items()}
COMMON = frozenset("a an and any as at by in is it its no not of or that the this to with without you your all are be for from may has".split())
# No template has so many common words that these alone make a match.
TELLING = frozenset().union(*(t for those in TEMPLATE_WORDS.values() for t in those)) - COMMON


def examples(texts: list[str], seed: int = 0) -> pd.DataFrame:
    """Labelled paragraphs: notices with words lost and ordinary words around them, and ordinary text."""
    rng, rows = np.random.default_rng(seed), []
    ordinary = [w for w in map(words_of, texts) if w]
    plain = [w for words in ordinary for w in words] or ["and"]
    notices = [(family, t) for family, those in TEMPLATES.items() for t in those] + [(UNKNOWN, t) for t in UNNAMED]
    for family, notice in notices:
        words = words_of(notice)
        for _ in range(COPIES):
            kept = [w for w in words if rng.random() > 0.05 * (len(words) > 4)]
            around = [[plain[i] for i in rng.integers(0, len(plain), rng.integers(0, 8))] for _ in range(2)]
            rows.append((family, features(around[0] + kept + around[1])))
    rows += [(TEXT, features(w)) for w in ordinary]
    frame = pd.DataFrame(rows, columns=["family", "grams"])
    return frame.assign(held_out=rng.random(len(frame)) < 0.25)


class Classifier:
    """Sparse weights per n-gram and calibrated probabilities per family."""

    def __init__(self, families: list[str], weights: dict[str, np.ndarray], intercept: np.ndarray, temperature: float = 1.0):
        self.families, self.weights, self.intercept, self.temperature = families, weights, intercept, temperature
        self.words = {w for gram in weights for w in gram.split(" ")}

    def scores(self, grams: list[str]) -> np.ndarray:
        return self.intercept + sum((self.weights[g] for g in grams if g in self.weights), np.zeros(len(self.families)))

    def probabilities(self, grams: list[str]) -> np.ndarray:
        x = self.scores(grams) / self.temperature
        x = np.exp(x - x.max())
        return x / x.sum()

    def calibrate(self, frame: pd.DataFrame) -> None:
        """Choose the temperature under which held-out families are most likely."""
        at = [self.families.index(f) for f in frame["family"]]
        scores = np.array([self.scores(g) for g in frame["grams"]])

        def loss(t: float) -> float:
            x = scores / t
            top = x.max(axis=1)
            return float(np.mean(top + np.log(np.exp(x - top[:, None]).sum(axis=1)) - x[np.arange(len(at)), at]))

        self.temperature = min(np.geomspace(0.5, 5, 24).tolist(), key=loss)

    def judge(self, words: list[str]) -> tuple[str, float, float] | None:
        """Family, probability and template match of a paragraph that is a notice."""
        # A paragraph scores by the n-grams of known words alone, so others are skipped early.
        if len(self.words.intersection(words)) < 2:
            return None
        p = self.probabilities(features(words))
        best = int(p.argmax())
        if self.families[best] == TEXT:
            return None
        own = set(words)
        matches = {f: max(match(own, t) for t in those) for f, those in TEMPLATE_WORDS.items()}
        family = self.families[best]
        sure = family != UNKNOWN and p[best] >= LEAST_PROBABILITY and matches[family] >= LEAST_MATCH
        return (family if sure else UNKNOWN), float(p[best]), matches.get(family, max(matches.values()))

    def wrapped(self, lines: list[list[str]], start: int, end: int) -> tuple[int, tuple[str, float, float]] | None:
        """The end of the notice of a sure family that begins in line ``start`` and goes on in the next, and its judgement."""
        best, words = None, list(lines[start])
        for i in range(start + 1, end):
            if len(words) >= WINDOW_WORDS:
                break
            words += lines[i]
            own = set(words)
            if len(own & TELLING) < 2 or not any(match(own, t) >= LEAST_MATCH for those in TEMPLATE_WORDS.values() for t in those):
                continue
            found = self.judge(words)
            if not found or found[0] == UNKNOWN:
                continue
            if best and found[0] != best[1][0]:
                break
            if best is None or found[2] > best[1][2]:
                best = i + 1, found
        return best

    def notices(self, text: str) -> Iterator[tuple[int, str, float, float, str]]:
        """First line, judgement and text of each notice: single lines, and neighbouring lines that make one together.

        Lines without words, such as bare comment marks, part the paragraphs.
        """
        texts = text.splitlines()
        lines = [words_of(t) for t in texts]
        single = [self.judge(words) for words in lines]
        sure = [bool(found) and found[0] != UNKNOWN for found in single]
        i = 0
        while i < len(lines):
            end = i + 1
            if not sure[i] and not TELLING.isdisjoint(lines[i]):
                stop = i + 1
                while stop < len(lines) and stop - i < WINDOW_WORDS and lines[stop] and not sure[stop]:
                    stop += 1
                joined = self.wrapped(lines, i, stop)
                # An ordinary line before the notice adds nothing to its match.
                later = joined and self.wrapped(lines, i + 1, joined[0])
                if joined and not (later and later[1][2] >= joined[1][2]):
                    end, found = joined
                    # What follows in the paragraph and names no family goes on with the notice.
                    while end < stop and single[end]:
                        end += 1
                    yield i, *found, "\n".join(texts[i:end])
                    i = end
                    continue
            if single[i]:
                yield i, *single[i], texts[i]
            i = end


def train(docs: DataFrame, text_sample: int = TEXT_SAMPLE) -> Classifier:
    """Fit the classifier on notices made from the templates, and on ordinary paragraphs.

    The ordinary ones are the last lines of about ``text_sample`` documents, spread
    evenly by id and text and never more than twice as many, without those that
    match a template.
    """
    every = max(1, docs.count() // text_sample)
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0)
    lines = sample.select(F.element_at(F.split(F.col("text").cast("string"), r"\R"), -1).alias("line"))
    texts = sorted(r["line"] for r in lines.where("length(line) BETWEEN 1 AND 2000").distinct().limit(2 * text_sample).collect())
    notices = [set(words_of(t)) for those in (*TEMPLATES.values(), UNNAMED) for t in those]
    frame = examples([t for t in texts if not any(match(set(words_of(t)), n) >= LEAST_MATCH for n in notices)])
    families = [*TEMPLATES, UNKNOWN, TEXT]
    learned = docs.sparkSession.createDataFrame(
        [(float(families.index(f)), g) for f, g, held in frame.itertuples(index=False) if not held], "label double, grams array<string>"
    )
    counter = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=5, vocabSize=1 << 20).fit(learned)
    fitted = LogisticRegression(family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=60).fit(counter.transform(learned))
    matrix, intercept = np.zeros((len(families), len(counter.vocabulary))), np.full(len(families), -20.0)
    matrix[: fitted.numClasses], intercept[: fitted.numClasses] = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    weights = {g: matrix[:, i] for i, g in enumerate(counter.vocabulary) if matrix[:, i].any()}
    found = Classifier(families, weights, intercept)
    found.calibrate(frame[frame["held_out"]])
    return found


def find_licenses(docs: DataFrame, text_sample: int = TEXT_SAMPLE) -> DataFrame:
    """Every paragraph that states a licence, one row each.

    A paragraph is a line, or several that make a notice together. Takes ``doc_id``
    and ``text``; returns ``doc_id``, the number of the ``paragraph``'s first line
    from 0, its licence ``family`` (``unknown`` if the classifier is unsure or no
    template matches), the ``probability``, the share of the template's words that
    ``match`` and the ``text``. NULL and empty texts have no paragraphs; repeated
    rows are judged each; other columns are left out. An empty table gives an
    empty one.
    """
    small_batches(docs.sparkSession)
    classifier = train(docs, text_sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                rows += [(None if pd.isna(doc_id) else int(doc_id), *notice) for notice in classifier.notices(text or "")]
            yield pd.DataFrame(rows, columns=["doc_id", "paragraph", "family", "probability", "match", "text"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, OUT)
