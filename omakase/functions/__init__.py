"""Column expressions: exact rounding, text conforming and calendar periods."""

from omakase.functions.calendar import day_name, monday_week, month_text, months_between_whole, year_text
from omakase.functions.numeric import double_mean, double_ratio, exact_mean, ratio_units, round_decimal, round_ratio
from omakase.functions.text import (
    blank_to_null,
    canonical_channel,
    flag_is_true,
    item_name,
    parse_flag,
    parse_iso_date,
    squeeze_spaces,
    trimmed_or_null,
)

__all__ = [
    "blank_to_null",
    "canonical_channel",
    "day_name",
    "double_mean",
    "double_ratio",
    "exact_mean",
    "flag_is_true",
    "item_name",
    "monday_week",
    "month_text",
    "months_between_whole",
    "parse_flag",
    "parse_iso_date",
    "ratio_units",
    "round_decimal",
    "round_ratio",
    "squeeze_spaces",
    "trimmed_or_null",
    "year_text",
]
