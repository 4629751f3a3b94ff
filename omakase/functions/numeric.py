"""Exact rounding of ratios.

Reports round money means and percentages half away from zero. Rounding a
double, or Spark's decimal ``avg`` (which rounds to six places first), can land
one unit off in the last place. These helpers divide exact integer
representations instead, so the result is the correctly rounded value of the
exact ratio, returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _as_int(col: Column, scale: int) -> Column:
    """The value times 10**scale, as an exact wide integer decimal."""
    if scale:
        col = col.cast(f"decimal(38,{scale})") * F.lit(10**scale).cast(_WIDE)
    return col.cast(_WIDE)


def ratio_units(
    num: Column,
    den: Column,
    places: int,
    num_scale: int = 0,
    den_scale: int = 0,
    times: int = 1,
) -> Column:
    """``times * num / den`` rounded half away from zero, as a whole number of 10**-places.

    ``num`` and ``den`` must be exact (integral or decimal) columns whose scales
    are ``num_scale`` and ``den_scale``. NULL when either is NULL or ``den`` is 0.
    The result is a BIGINT.
    """
    n = _as_int(num, num_scale) * F.lit(times).cast(_WIDE)
    d = _as_int(den, den_scale)
    shift = places + den_scale - num_scale
    if shift >= 0:
        n = n * F.lit(10**shift).cast(_WIDE)
    else:
        d = d * F.lit(10 ** (-shift)).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    q = F.call_function("div", two * F.abs(n) + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed)


def round_ratio(
    num: Column,
    den: Column,
    places: int,
    num_scale: int = 0,
    den_scale: int = 0,
    times: int = 1,
) -> Column:
    """``times * num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` and ``den`` must be exact (integral or decimal) columns whose scales
    are ``num_scale`` and ``den_scale``. NULL when either is NULL or ``den`` is 0.
    """
    units = ratio_units(num, den, places, num_scale, den_scale, times)
    return units.cast("double") / F.lit(float(10**places))


def round_decimal(value: Column, places: int, scale: int) -> Column:
    """An exact decimal of the given scale rounded half away from zero, as a double."""
    return round_ratio(value, F.lit(1), places, num_scale=scale)


def exact_mean(value: Column, places: int, scale: int) -> Column:
    """Aggregate: mean of the non-NULL values of an exact column, rounded exactly."""
    return round_ratio(F.sum(value), F.count(value), places, num_scale=scale)


def double_ratio(num: Column, den: Column) -> Column:
    """Unrounded ratio of two exact values, each converted to double once.

    NULL when the denominator is 0 or NULL.
    """
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def double_mean(value: Column) -> Column:
    """Aggregate: unrounded mean as exact sum over count, one double division."""
    return double_ratio(F.sum(value), F.count(value))
