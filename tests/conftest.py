"""Shared fixtures: a local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from omakase.session import RECOMMENDED_CONF
from omakase.sources.tables import TABLES


def data_root() -> str:
    """Folder that holds sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="omakase-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("omakase-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        # Tests set their own checkpoint folder only where the session has none.
        if not session.conf.get("spark.checkpoint.dir", None):
            session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="omakase-out-")


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables: str):
    """A DuckDB connection with one view per restaurant table in ``tables``."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    return con
