"""General relational operators on small hand-made frames (made up for the tests)."""


import pytest
from pyspark.sql import functions as F

from revscope.operators import relational as rel


@pytest.fixture(scope="module")
def people(spark):
    rows = [("a", 1.0, "x"), ("b", float("nan"), None), ("c", None, "y"), ("a", 3.0, "x")]
    return spark.createDataFrame(rows, "k string, v double, s string")


def test_project_cast_filter_drop(spark, people):
    assert rel.project(people, {"k": "key", "s": "text"}).columns == ["key", "text"]
    cast = rel.cast_columns(people.select("s"), {"s": "int"}).collect()
    assert [r.s for r in cast] == [None, None, None, None]
    assert rel.filter_equals(people, "k", "a").count() == 2
    assert sorted(r.k for r in rel.drop_missing(people, ["v"]).collect()) == ["a", "a"]


def test_aggregate_and_counts(spark, people):
    got = {r.k: r for r in rel.aggregate(people, ["k"], {"v": ["count", "sum"]}).collect()}
    assert got["a"].count_v == 2 and got["a"].sum_v == 4.0
    assert rel.distinct_counts(people, ["k", "s"]).first().asDict() == {
        "countDistinct_k": 3, "countDistinct_s": 2}
    conds = {"has_s": F.col("s").isNotNull(), "big": F.col("v") > 2}
    # Spark orders NaN above every number, so NaN > 2 holds.
    assert rel.count_where(people, conds).first().asDict() == {"has_s": 3, "big": 2}
    assert [r.k for r in rel.preview(people, 2, ["k"]).collect()] == ["a", "a"]


def test_impute(spark, people):
    mean = {r.k + str(i): r.filled for i, r in enumerate(
        rel.impute(people, "v", "mean", "filled").collect())}
    assert sorted(mean.values()) == [1.0, 2.0, 2.0, 3.0]
    med = sorted(r.filled for r in rel.impute(people, "v", "median", "filled").collect())
    assert med[1] in (1.0, 3.0) and med[0] == 1.0
    const = [r.filled for r in rel.impute(people, "s", "constant", "filled", "none").collect()]
    assert const.count("none") == 1


def test_explode_map_keeps_empty_rows_when_outer(spark):
    df = spark.createDataFrame([("p", {"a": 1}), ("q", {}), ("r", None)],
                               "id string, m map<string,int>")
    assert rel.explode_map(df, "m", ["id"]).count() == 1
    assert rel.explode_map(df, "m", ["id"], outer=True).count() == 3


def test_vector_mean(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([3.0, 6.0],)], "f array<double>")
    assert [(r.position, r.mean) for r in rel.vector_mean(df, "f").collect()] == [(0, 2.0), (1, 4.0)]


def test_dangling_and_membership(spark):
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    assert [r.k for r in rel.dangling_keys(child, "k", parent, "k").collect()] == ["z"]
    flags = rel.flag_membership(child, "k", parent, "k", "known").collect()
    assert sorted((r.k or "", r.known) for r in flags) == [
        ("", False), ("a", True), ("z", False), ("z", False)]
