"""Calendar expressions used for report periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_text(d: Column) -> Column:
    """The year of a date as 4-digit text."""
    return F.date_format(d, "yyyy")


def month_text(d: Column) -> Column:
    """The year and month of a date as 'YYYY-MM' text."""
    return F.date_format(d, "yyyy-MM")


def monday_week(d: Column) -> Column:
    """Monday-based week of the year as 2-digit text.

    Days before the year's first Monday are '00' and that Monday starts '01'
    (not the ISO week). ``weekday`` is 0 for Monday.
    """
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.lpad(week.cast("string"), 2, "0")


def months_between_whole(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def day_name(d: Column) -> Column:
    """English day name of a date or timestamp, such as 'Monday'."""
    return F.date_format(d, "EEEE")
