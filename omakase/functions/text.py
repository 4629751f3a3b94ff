"""Column expressions that conform loosely typed text exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: \s with the UNICODE_CHARACTER_CLASS flag covers the
# no-break space, the other space separators and line breaks.
_UNICODE_SPACE = r"(?U)\s+"


def blank_to_null(col: Column) -> Column:
    """NULL for empty or white-space-only text; other text unchanged."""
    return F.when(F.regexp_replace(col, _UNICODE_SPACE, "") != "", col)


def squeeze_spaces(col: Column) -> Column:
    """Every run of Unicode white space becomes one space; ends trimmed; empty is NULL."""
    squeezed = F.trim(F.regexp_replace(col, _UNICODE_SPACE, " "))
    return F.when(squeezed != "", squeezed)


def trimmed_or_null(col: Column) -> Column:
    """Trim ASCII spaces; empty becomes NULL."""
    t = F.trim(col)
    return F.when(t != "", t)


def parse_flag(col: Column) -> Column:
    """Text or integer flag to boolean.

    After trimming, 'true' or '1' in any case is true, 'false' or '0' is false,
    anything else (empty, NULL, other text) is NULL.
    """
    t = F.lower(F.trim(col.cast("string")))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def flag_is_true(col: Column) -> Column:
    """True only for a flag that parses as true; NULL and unknown text are false."""
    return F.coalesce(parse_flag(col), F.lit(False))


def parse_iso_date(col: Column) -> Column:
    """Text 'YYYY-MM-DD' or 'YYYY/MM/DD' (after trimming) to a date; anything else NULL."""
    t = F.trim(col)
    well_formed = t.rlike(r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}$") & (
        F.substring(t, 5, 1) == F.substring(t, 8, 1)
    )
    return F.when(well_formed, F.try_to_date(F.regexp_replace(t, "/", "-"), "yyyy-MM-dd"))


def canonical_channel(col: Column) -> Column:
    """Sales channel trimmed and lower-cased, with 'take away' read as 'takeaway'.

    Empty text becomes NULL.
    """
    t = F.lower(F.trim(col))
    t = F.when(t == "take away", F.lit("takeaway")).otherwise(t)
    return F.when(t != "", t)


def item_name(item: str) -> Column:
    """A menu item's name in lower case, trimmed and with single spaces, whatever white space it came with."""
    return F.coalesce(F.lower(squeeze_spaces(F.col(item))), F.when(F.col(item).isNotNull(), ""))
