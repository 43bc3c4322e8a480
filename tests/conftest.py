"""Shared fixtures: one local Spark session, DuckDB over the same tables, and data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("reviews", "products", "features_train", "features_test")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="revscope-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("revscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def duck_rows(source_dir: str, sql: str) -> tuple[list[tuple], list[str]]:
    con = duck_over(source_dir)
    rel = con.sql(sql)
    return [tuple(r) for r in rel.fetchall()], rel.columns


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, source_dir: str, sql: str, rel_tol: float = 1e-6) -> None:
    """Compare a Spark result with DuckDB over the same tables, as sets of rows with tolerance."""
    got = [tuple(r) for r in spark_df.collect()]
    want, cols = duck_rows(source_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    g = sorted(got, key=lambda r: repr(tuple(_key(v) for v in r)))
    w = sorted(want, key=lambda r: repr(tuple(_key(v) for v in r)))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            _close(x, y, rel_tol)


def _key(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 4)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    return v


def _close(x, y, rel_tol):
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        assert len(x) == len(y), (x, y)
        for a, b in zip(x, y):
            _close(a, b, rel_tol)
        return
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            assert x is None and y is None, (x, y)
            return
        if math.isnan(float(x)) or math.isnan(float(y)):
            assert math.isnan(float(x)) and math.isnan(float(y)), (x, y)
            return
        assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-9), (x, y)
        return
    if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
        assert x.isoformat() == y.isoformat(), (x, y)
        return
    assert x == y, (x, y)


# Hand-written catalog and reviews (made up for the tests): two reviewers, four products, one
# review of a product missing from the catalog, blank and empty category lists, NaN-free prices.
HAND_REVIEWS = [
    ("u1", "a", None, "[2, 3]", "fine", 5.0, "s", 1378166400, "09 3, 2013"),
    ("u1", "a", None, "[0, 1]", "meh", 3.0, "s", 1324771200, "12 25, 2011"),
    ("u2", "b", "Bea", "[0, 0]", "bad", 1.0, "s", 1388534400, "01 1, 2014"),
    ("u2", "zz", "Bea", "[4, 4]", "", None, "s", 1339200000, "06 9, 2012"),
]

HAND_PRODUCTS = [
    ("a", "{'Books': 7}", None, "[['Books', 'Art']]", "Red Bolt", None, 10.0,
     "{'also_viewed': ['b', 'b', 'c', 'd', 'zz']}", None),
    ("b", "{}", None, "[['']]", None, None, 30.0, "{'also_viewed': []}", None),
    ("c", None, None, "[[]]", "unknown", None, 0.0, "{'also_bought': ['a']}", None),
    ("d", "{'Toys': 9, 'Art': 2}", None, '[["Children\'s"]]', "", None, None, None, None),
]


def make_source(spark, reviews=None, products=None, extra: dict | None = None) -> str:
    """Write hand rows as Parquet tables in a fresh folder and return the folder."""
    from revscope.sources.tables import FEATURES_SCHEMA, PRODUCTS_SCHEMA, REVIEWS_SCHEMA

    folder = tempfile.mkdtemp(prefix="run-src-")
    tables = {
        "reviews": (HAND_REVIEWS if reviews is None else reviews, REVIEWS_SCHEMA),
        "products": (HAND_PRODUCTS if products is None else products, PRODUCTS_SCHEMA),
    }
    for name, rows in (extra or {}).items():
        tables[name] = (rows, FEATURES_SCHEMA)
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
