"""Secrets in text: known patterns, and random-looking strings found by entropy."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Least entropy (bits a character) of a window of random characters, by character class.
CLASSES = (("hex", re.compile(r"[0-9a-fA-F-]+"), 2.9), ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7))
# Strings that look random and are no secrets: words, numbers and UUIDs ...
ALLOWED = re.compile(r"[A-Za-z]?[a-z]+|[A-Z]+|[0-9_=+/-]+|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# ... and paths and hyphenated names, every part of which is a word with a short number.
SEPARATOR = re.compile(r"[-_/+=]")
NAME_PART = re.compile(r"[A-Za-z]?[a-z]*[0-9]{0,4}")
C_LOG_C = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def allowed(s: str) -> bool:
    """Whether ``s`` is a word, a number, a UUID, a path or a hyphenated name."""
    parts = SEPARATOR.split(s)
    return bool(ALLOWED.fullmatch(s)) or (len(parts) > 1 and all(map(NAME_PART.fullmatch, parts)))


def random_part(s: str, least: float) -> tuple[int, int] | None:
    """From the first to the last window of ``s`` whose Shannon entropy is at least ``least``.

    The counts of characters change by two as the window moves on by one.
    """
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for i, c in enumerate(s):
        if i >= WINDOW:
            gone = s[i - WINDOW]
            n = counts[gone] = counts[gone] - 1
            total += C_LOG_C[n] - C_LOG_C[n + 1]
        n = counts[c] = counts.get(c, 0) + 1
        total += C_LOG_C[n] - C_LOG_C[n - 1]
        if i >= WINDOW - 1 and math.log2(WINDOW) - total / WINDOW >= least:
            first, last = i - WINDOW + 1 if first is None else first, i + 1
    return None if first is None else (first, last)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, end exclusive, by start and then kind.

    NULL and empty texts have none.
    """
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        s = m[0]
        if allowed(s):
            continue
        least = next(t for _, kind, t in CLASSES if kind.fullmatch(s))
        if part := random_part(s, least):
            found.append(("entropy", m.start() + part[0], m.start() + part[1]))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by ``[secret]``; overlapping spans count as one."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """Spans of secrets in each whole text."""
    return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts], dtype=object)


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Each whole text without its secrets; NULL stays NULL."""
    return pd.Series([redact(t) for t in texts], dtype=object)
