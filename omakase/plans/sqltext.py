"""Building blocks for the DuckDB statements that state what each report returns.

Each report module keeps a SQL statement beside its Spark plan, written
directly from the report's definition, and the tests compare the two. These
helpers spell out, in SQL text, the same exact-rounding and conforming rules
the Spark expressions use.
"""

from __future__ import annotations

# Unicode white space (the White_Space property): ASCII controls tab to
# carriage return, next line, and every separator in \p{Z}.
UNICODE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"


def exact_round(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0, times: int = 1) -> str:
    """SQL for ``times * num / den`` rounded half away from zero, as DOUBLE."""
    n = f"CAST(({num}) * {10**num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10**den_scale} AS HUGEINT)"
    shift = places + den_scale - num_scale
    n_mult = times * (10**shift if shift >= 0 else 1)
    d_mult = 10 ** (-shift) if shift < 0 else 1
    q = f"((2 * abs({n}) * {n_mult} + abs({d}) * {d_mult}) // (2 * abs({d}) * {d_mult}))"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL "
        f"WHEN ({n} < 0) <> ({d} < 0) THEN -CAST({q} AS DOUBLE) / CAST({10**places} AS DOUBLE) "
        f"ELSE CAST({q} AS DOUBLE) / CAST({10**places} AS DOUBLE) END)"
    )


def exact_mean(col: str, places: int, scale: int) -> str:
    """SQL aggregate: exactly rounded mean of the non-NULL values of ``col``."""
    return exact_round(f"sum({col})", f"count({col})", places, num_scale=scale)


def double_mean(col: str) -> str:
    """SQL aggregate: unrounded mean as exact sum over count."""
    return f"(CASE WHEN count({col}) = 0 THEN NULL ELSE CAST(sum({col}) AS DOUBLE) / CAST(count({col}) AS DOUBLE) END)"


def current_orders(table: str = "meal_orders") -> str:
    """SQL for the current orders: latest ingested_at per non-NULL order_id."""
    return (
        f"SELECT * FROM {table} WHERE order_id IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST) = 1"
    )


def parse_flag(expr: str) -> str:
    """SQL: text flag to boolean, as ``parse_flag`` does in Spark."""
    t = f"lower(trim(CAST({expr} AS VARCHAR)))"
    return f"(CASE WHEN {t} IN ('true', '1') THEN true WHEN {t} IN ('false', '0') THEN false END)"


def parse_iso_date(expr: str) -> str:
    """SQL: 'YYYY-MM-DD' or 'YYYY/MM/DD' text to a date, else NULL."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"OR regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN try_strptime(replace({t}, '/', '-'), '%Y-%m-%d')::DATE END)"
    )


def canonical_channel(expr: str) -> str:
    """SQL: channel trimmed, lower-cased, 'take away' as 'takeaway', empty as NULL."""
    t = f"lower(trim({expr}))"
    return f"(CASE WHEN {t} = 'take away' THEN 'takeaway' WHEN {t} = '' THEN NULL ELSE {t} END)"


def item_name(expr: str) -> str:
    """SQL: a menu item's name in lower case, trimmed and with single spaces."""
    return rf"lower(trim(regexp_replace({expr}, '{UNICODE_SPACE}', ' ', 'g')))"


def ratio_units(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0, times: int = 1) -> str:
    """SQL for ``times * num / den`` rounded half away from zero, in whole 10**-places (HUGEINT)."""
    n = f"CAST(({num}) * {10**num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10**den_scale} AS HUGEINT)"
    shift = places + den_scale - num_scale
    n_mult = times * (10**shift if shift >= 0 else 1)
    d_mult = 10 ** (-shift) if shift < 0 else 1
    q = f"((2 * abs({n}) * {n_mult} + abs({d}) * {d_mult}) // (2 * abs({d}) * {d_mult}))"
    return f"(CASE WHEN {d} = 0 THEN NULL WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
