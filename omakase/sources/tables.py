"""Readers for the six restaurant tables.

Tables arrive as Parquet (one dataset per table under a folder) or as CSV
exports with a header. Readers return the columns under their stored names
and types; conforming (renames, flags, text dates) is a separate step so that
reports can follow the raw values where a report is defined on them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"
RATING = "decimal(3,1)"

# Stored schema of each table, in column order (positions matter for
# positional readers).
SCHEMAS: dict[str, str] = {
    "meal_orders": (
        "order_id BIGINT, date_ DATE, year INT, quarter INT, month INT, day_of_week STRING, "
        "order_hour INT, channel STRING, customer_id BIGINT, customer_segment STRING, "
        "party_size INT, payment_method STRING, revenue DECIMAL(18,2), discount DECIMAL(18,2), "
        "tip DECIMAL(18,2), delivery_fee DECIMAL(18,2), food_cost DECIMAL(18,2), "
        "wait_minutes INT, promo_code STRING, table_no INT, rating DECIMAL(3,1), "
        "ordered_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
    ),
    "order_items": (
        "order_id BIGINT, date DATE, item STRING, category STRING, "
        "unit_price DECIMAL(18,2), gross_profit DECIMAL(18,2)"
    ),
    "diners": (
        "customer_id BIGINT, segment STRING, is_local STRING, drinks_alcohol STRING, "
        "joined_date STRING, age_band STRING, home_area STRING, signup_source STRING"
    ),
    "reviews": (
        "customer_id BIGINT, order_id BIGINT, rating DECIMAL(3,1), review_date DATE, "
        "review_text STRING, source STRING"
    ),
    "daily_pnl": (
        "date DATE, year INT, month INT, day_of_week STRING, is_weekend INT, is_holiday INT, "
        "covers INT, gross_revenue DECIMAL(18,2), food_cost DECIMAL(18,2), "
        "labor_cost DECIMAL(18,2), gross_profit DECIMAL(18,2), operating_profit DECIMAL(18,2), "
        "gp_margin_pct DECIMAL(9,4)"
    ),
    "staff": (
        "staff_id BIGINT, role STRING, hire_date STRING, termination_date STRING, "
        "hourly_wage DECIMAL(18,2), employment_type STRING"
    ),
}

TABLES = tuple(SCHEMAS)

# Alternative names under which a column may arrive, mapped to the stored name.
ALIASES: dict[str, dict[str, str]] = {
    "meal_orders": {"date": "date_"},
}


def column_names(table: str) -> list[str]:
    """The stored column names of one of the six tables; needs no running session."""
    return re.findall(r"(?:^|, )(\w+) ", SCHEMAS[table])


def schema_of(table: str) -> StructType:
    """The stored schema of one of the six tables."""
    return StructType.fromDDL(SCHEMAS[table])


def table_path(tables_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of a table's files inside a folder of tables."""
    return os.path.join(tables_dir, f"{table}.{fmt}")


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Scan one of the six tables from Parquet under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, table))


def _typed_by_name(df: DataFrame, table: str) -> DataFrame:
    """Rename known aliases and cast each column to its stored type by name.

    Text that does not parse as the stored type becomes NULL (``try_cast``),
    the loose typing a CSV export calls for. Flags given as text such as
    'True' in an integer flag column read as 1 and 0.
    """
    schema = schema_of(table)
    aliases = ALIASES.get(table, {})
    lower = {c.lower().strip(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = lower.get(field.name)
        if source is None:
            for alt, target in aliases.items():
                if target == field.name and alt in lower:
                    source = lower[alt]
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw = F.col(f"`{source}`")
        if field.dataType.simpleString() == "int" and field.name.startswith("is_"):
            t = F.lower(F.trim(raw.cast("string")))
            value = F.when(t.isin("true", "1"), F.lit(1)).when(t.isin("false", "0"), F.lit(0))
        elif field.dataType.simpleString() == "string":
            value = raw.cast("string")
        elif dict(df.dtypes)[source] == "string":
            value = F.trim(raw).try_cast(field.dataType)
        else:
            value = raw.cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def read_csv_table(spark: SparkSession, path: str, table: str, line_breaks: bool = False) -> DataFrame:
    """Read a table's CSV export with a header, binding columns by name.

    All values are read as text first and cast by name, because a declared
    schema on a CSV binds by position. Set ``line_breaks`` for exports whose
    quoted text holds line breaks; each file is then read by one task.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .csv(path)
    )
    return _typed_by_name(df, table)


def read_any(spark: SparkSession, path: str, table: str, line_breaks: bool = False) -> DataFrame:
    """Read a table from Parquet or, for a path ending in .csv, a CSV with header."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv_table(spark, path, table, line_breaks)
    return _typed_by_name(spark.read.parquet(path), table)


def read_positional(
    spark: SparkSession, path: str, positions: Mapping[int, str], header: bool | None = None
) -> DataFrame:
    """Read only the columns at the given 1-based positions, under new names.

    Works for Parquet and for CSV with or without a header; names in the file
    are ignored, which suits exports whose headers are missing or generic. CSV
    values stay text; ``headerless.read_headerless`` gives a table's typed columns.
    """
    if path.rstrip("/").lower().endswith(".csv"):
        df = spark.read.option("header", bool(header)).csv(path)
    else:
        df = spark.read.parquet(path)
    names = df.columns
    return df.select(*[F.col(f"`{names[p - 1]}`").alias(name) for p, name in positions.items()])
