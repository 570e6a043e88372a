"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from arrivals_mart.workspace import checkpoint_root

RAW_TABLES = ("arrivals", "city_demographics", "state_temperatures", "port_cities")
REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers of the local session import the package from the checkout.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("arrivals-mart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def tmp_out(spark) -> str:
    """A fresh folder under the checkpoint root for one test's output."""
    root = checkpoint_root(spark)
    base = root[len("file:") :] if root.startswith("file:") else root
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="test-", dir=base)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, con, sql: str, drop: tuple[str, ...] = ()):
    """The DataFrame holds the rows and columns of the DuckDB statement (as a multiset)."""
    rel = con.sql(sql)
    cols = [c for c in df.columns if c not in drop]
    assert cols == rel.columns
    got = normalized(df.select(*cols).collect())
    expected = normalized(rel.fetchall())
    assert len(got) == len(expected)
    assert got == expected
