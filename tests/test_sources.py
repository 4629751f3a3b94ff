"""Readers and conformers: CSV exports by name and by position, and written conformed tables.

The CSV rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from omakase.plans import revenue
from omakase.sources import headerless
from omakase.sources.tables import TABLES, read_any, read_positional, read_table
from tests.compare import diff_rows, rows_of_spark
from tests.conftest import tables_dir

ORDERS_CSV = """order_id,date,year,quarter,month,day_of_week,order_hour,channel,customer_id,customer_segment,party_size,payment_method,revenue,discount,tip,delivery_fee,food_cost,wait_minutes,promo_code,table_no,rating,ordered_at,ingested_at
1,2024-01-05,2024,1,1,Friday,12,DINE-IN,42,Business,4,card,100.50,0,5,0,30,10,,3,4.0,2024-01-05 12:00:00,2024-01-05 13:00:00
2,,,,,,19,Take Away ,,,2,cash,20.00,1.5,,0,6,5,  ,,,2024-01-06 19:00:00,2024-01-06 19:30:00
3,2024-01-07,2024,1,1,Sunday,20,delivery,7,Regular,0,card,10.00,0,1,2,3,30,P1,,6.0,2024-01-07 20:00:00,2024-01-07 20:10:00
"""


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_positional_csv_without_header(spark):
    path = _write("5,Family,x\n6,,y\n", "diners.csv")
    df = read_positional(spark, path, {1: "customer_id", 2: "segment"})
    assert [tuple(r) for r in df.collect()] == [("5", "Family"), ("6", None)]


def test_parquet_read_any_matches_table(spark):
    folder = tables_dir("sf0.001")
    a = read_any(spark, os.path.join(folder, "meal_orders.parquet"), "meal_orders")
    b = read_table(spark, folder, "meal_orders")
    assert a.schema == b.schema or [f.name for f in a.schema] == [f.name for f in b.schema]
    assert a.count() == b.count()


# Made-up reviews: customer_id, order_id, rating, review_date, review_text, source.
HEADERLESS_REVIEWS = (
    '1,10,4.5,2024-01-05," two  words, ""quoted"" \\ and\na new line ",web\n'
    '2,11,,2024-01-06,,\n'
    '3,12,4.55,2024-01-07,rating with two places,web\n'
    '4,13,4.50,2024-01-08,rating with a zero more,web\n'
    'x5,14,4,2024-13-01,"no number,\nno date",web\n'
    '6,15,4,2024-01-09,one value too few\n'
    '7,16,4,2024-01-09,one too many,web,more\n'
    '8,99999999999999999999,4,2024-01-09,number too long,web\n'
    '9,17,123.4,2024,rating too large and half a date,web\n'
)


def test_headerless_records_fit_exactly_or_are_set_aside_whole(spark, tmp_path):
    path = _write(HEADERLESS_REVIEWS, "reviews.csv")
    out = str(tmp_path)
    headerless.import_exports(spark, {"reviews": path}, out)
    got = {r.customer_id: tuple(r)[1:] for r in headerless.imported(spark, out, "reviews").collect()}
    assert got == {
        1: (10, Decimal("4.5"), dt.date(2024, 1, 5), ' two  words, "quoted" \\ and\na new line ', "web"),
        2: (11, None, dt.date(2024, 1, 6), None, None),
        4: (13, Decimal("4.5"), dt.date(2024, 1, 8), "rating with a zero more", "web"),
    }
    aside = {r.record[:2].strip('"x'): r for r in headerless.misfits(spark, out, "reviews").collect()}
    assert {k: r.misfit_columns for k, r in aside.items()} == {
        "3,": ["rating"], "5": ["customer_id", "review_date"], "6,": ["number of columns"], "7,": ["number of columns"],
        "8,": ["order_id"], "9,": ["rating", "review_date"],
    }
    assert aside["5"].record == 'x5,14,4,2024-13-01,"no number,\nno date",web'
    assert aside["7,"].record == "7,16,4,2024-01-09,one too many,web,more"


def test_headerless_values_are_converted_once(spark):
    read = headerless.read_headerless(spark, _write(HEADERLESS_REVIEWS, "reviews.csv"), "reviews")
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"as {kind})") for kind in ("date", "decimal(3,1)")] == [1, 1]


def test_headerless_import_round_trips_every_table(spark, tmp_path):
    folder = tables_dir("odd")
    for table in TABLES:
        rows = read_table(spark, folder, table)
        texts = [F.when(F.col(n) != "", F.col(n)).alias(n) if t == "string" else F.col(n) for n, t in rows.dtypes]
        rows.select(*(F.col(c).cast("string") for c in rows.columns)).write.options(**headerless.CSV_OPTIONS, quoteAll=True).csv(f"{tmp_path}/{table}")
        headerless.import_exports(spark, {table: f"{tmp_path}/{table}"}, f"{tmp_path}/out")
        got = headerless.imported(spark, f"{tmp_path}/out", table)
        assert got.dtypes == rows.dtypes
        assert diff_rows(rows_of_spark(got), rows_of_spark(rows.select(*texts))) == ""
        assert headerless.misfits(spark, f"{tmp_path}/out", table).count() == 0


def test_large_csv_files_are_split_unless_text_holds_line_breaks(spark):
    path = _write(ORDERS_CSV.splitlines()[0] + "\n" + "\n".join(f"{i},,,,,,1,delivery" + "," * 15 for i in range(2000)), "orders.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert read_any(spark, path, "meal_orders").rdd.getNumPartitions() > 1
        assert read_any(spark, path, "meal_orders", line_breaks=True).rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
