"""CSV round trips keep ids, quotes, commas, newlines, padding and non-ASCII text."""

import tempfile

from pyspark.sql import functions as F

from revscope.sources.csv import read_csv_inferred, read_csv_typed, write_csv
from revscope.sources.tables import PRODUCTS_SCHEMA, REVIEWS_SCHEMA

# Made-up review rows with awkward text.
ODD_REVIEWS = [
    ("A0001", "0516005759", ' "Quoted", Name ', "[1, 2]", 'said "hi",\nthen left', 4.0, "", 853027200,
     "01 12, 1997"),
    ("A0002", "B000000001", None, "[]", "Crème brûlée, naïve", 5.0, "ok", 1406073600, "2014-07-23"),
    ("A0003", "0000000003", "back\\slash", "[0,0]", None, 1.0, "  padded  ", 0, "01 1, 1970"),
]


def test_inferred_scan_keeps_ids_and_text(spark):
    path = tempfile.mkdtemp(prefix="run-csv-")
    src = spark.createDataFrame(ODD_REVIEWS, REVIEWS_SCHEMA)
    write_csv(src, path)
    got = read_csv_inferred(spark, path, text_columns=["reviewerID", "asin"],
                            long_columns=["unixReviewTime"], multi_line=True)
    assert dict(got.dtypes)["overall"] == "double"
    assert dict(got.dtypes)["unixReviewTime"] == "bigint"
    assert dict(got.dtypes)["asin"] == "string"
    want = src.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                        for c, t in src.dtypes])
    assert sorted(got.collect()) == sorted(want.collect())


def test_typed_scan_counts_misfits(spark):
    path = tempfile.mkdtemp(prefix="run-csv-")
    rows = [("a", "{'x': 1}", None, "[['c']]", "t", "d", "1.5", None, None),
            ("b", None, None, None, "t, with comma", None, "not a number", None, None),
            ("c", None, None, None, None, None, "NaN", None, None)]
    spark.createDataFrame(rows, ", ".join(f"{f.name} string" for f in PRODUCTS_SCHEMA.fields)) \
        .transform(lambda d: write_csv(d, path) or d)
    got, misfits = read_csv_typed(spark, path, PRODUCTS_SCHEMA)
    prices = {r.asin: r.price for r in got.collect()}
    assert prices["a"] == 1.5 and prices["b"] is None
    assert misfits.first().rows_not_fitting == 1


def test_missing_tokens_are_null(spark):
    path = tempfile.mkdtemp(prefix="run-csv-")
    write_csv(spark.createDataFrame([("a", "NA"), ("NA", "2.5")], "name string, price string"), path)
    rows, misfits = read_csv_typed(
        spark, path, spark.createDataFrame([], "name string, price double").schema, missing=["NA"])
    assert sorted(rows.collect(), key=repr) == [("a", None), (None, 2.5)]
    assert misfits.first()[0] == 0


def test_large_exports_are_read_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="run-csv-")
    rows = spark.range(0, 120_000, 1, 1).select(F.format_string("line %d\nbreak", "id").alias("text"))
    write_csv(rows, path)
    got = read_csv_inferred(spark, path, multi_line=True)
    sizes = got.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in sizes) == 120_000
    assert max(r["count"] for r in sizes) <= 50_000
