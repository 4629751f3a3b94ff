"""Typed tables from CSV exports that have no header, whose columns are known by position alone.

Every value must fit its column's type exactly. A record with a value that does not,
or with too few or too many values, is set aside as text together with the names of
the columns at fault; it never turns up with NULL in place of what it said.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omakase.sources.tables import SCHEMAS, schema_of

# Quotes are doubled inside quoted text; backslashes are plain characters.
CSV_OPTIONS = {"header": False, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": ""}
MISFIT_COLUMNS = "misfit_columns ARRAY<STRING>, record STRING"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def exact_value(text: Column, kind: T.DataType) -> Column:
    """Text as a value of ``kind``, or NULL where it has none or would have to be rounded."""
    if isinstance(kind, T.StringType):
        return text
    value = F.trim(text)
    shape = {
        T.DateType: f"^{_DAY}$",
        T.TimestampNTZType: rf"^{_DAY}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}}0*)?$",
        T.DecimalType: rf"^[+-]?[0-9]*([.][0-9]{{0,{getattr(kind, 'scale', 0)}}}0*)?$",
    }.get(type(kind))
    typed = value.try_cast(kind)
    return F.when(value.rlike(shape), typed) if shape else typed


def read_headerless(spark: SparkSession, path: str, table: str, line_breaks: bool = True) -> DataFrame:
    """Read an export of one of the six tables by position.

    Returns the table's columns, ``misfit_columns`` (NULL for a record that fits)
    and ``record`` (the text of one that does not). Empty values are NULL. With
    ``line_breaks``, quoted text may hold line breaks and each file is read by one
    task, so exports should come in many files; without it, large files are split.
    """
    fields = schema_of(table).fields
    raw_schema = T.StructType([*(T.StructField(f"_{i}", T.StringType()) for i in range(len(fields))), T.StructField("_broken", T.StringType())])
    lines = (
        spark.read.schema(raw_schema)
        .options(**CSV_OPTIONS, multiLine=line_breaks, mode="PERMISSIVE", columnNameOfCorruptRecord="_broken")
        .csv(path)
    )
    raw = [F.when(F.col(f"_{i}") != "", F.col(f"_{i}")) for i in range(len(fields))]
    # Each value is converted in a step of its own; what follows only looks at the results.
    typed = lines.select("*", *(exact_value(text, f.dataType).alias(f.name) for text, f in zip(raw, fields, strict=True)))
    at_fault = F.array_compact(F.array(*(F.when(text.isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for text, f in zip(raw, fields, strict=True))))
    checked = typed.withColumn("_at_fault", at_fault)
    broken, misfit = F.col("_broken").isNotNull(), F.size("_at_fault") > 0
    as_text = F.to_csv(F.struct(*(F.col(f"_{i}") for i in range(len(fields)))), {k: str(v) for k, v in CSV_OPTIONS.items()})
    return checked.select(
        *(f.name for f in fields),
        F.when(broken, F.array(F.lit("number of columns"))).when(misfit, F.col("_at_fault")).alias("misfit_columns"),
        F.coalesce("_broken", F.when(misfit, as_text)).alias("record"),
    )


def import_exports(spark: SparkSession, exports: Mapping[str, str], out_dir: str, line_breaks: bool = True) -> None:
    """Load each table's export into ``out_dir/<table>``, reading it once.

    Records that fit and records set aside lie in partitions of their own;
    ``imported`` and ``misfits`` read them. A second import replaces the first.
    """
    for table, path in exports.items():
        loaded = read_headerless(spark, path, table, line_breaks)
        status = F.when(F.col("misfit_columns").isNull(), "typed").otherwise("misfit")
        loaded.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/{table}")


def _loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS[table]}, {MISFIT_COLUMNS}, status STRING").parquet(f"{out_dir}/{table}")


def imported(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The typed table that ``import_exports`` wrote."""
    return _loaded(spark, out_dir, table).where("status = 'typed'").select(*schema_of(table).fieldNames())


def misfits(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Records set aside by ``import_exports``, with the columns at fault."""
    return _loaded(spark, out_dir, table).where("status = 'misfit'").select("misfit_columns", "record")
