"""The JSON reports written by the two entry points keep their nested shape."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from revscope.plans import csv_reports, quality, reviewers
from revscope.sources.csv import write_csv
from revscope.sources.tables import read_products, read_reviews


def _one_json(folder):
    files = [f for f in os.listdir(folder) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0]), encoding="utf-8") as fh:
        lines = [json.loads(line) for line in fh if line.strip()]
    assert len(lines) == 1
    return lines[0]


def test_reviewer_report_json(spark, sf01):
    out = tempfile.mkdtemp(prefix="run-report-")
    rows = reviewers.run_reviewer_report(spark, f"{sf01}/reviews.parquet", out).collect()
    report = _one_json(out)
    assert list(report) == reviewers.PROFILE_MEASURES
    for r in rows:
        entry = report[r.measure]
        assert list(entry) == ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
        assert entry["count"] == float(r["count"])
        assert entry["50%"] == r.p50 and entry["max"] == r["max"]


def test_quality_report_json(spark, sf01):
    out = tempfile.mkdtemp(prefix="run-report-")
    rows = quality.run_quality_report(
        spark, f"{sf01}/reviews.parquet", f"{sf01}/products.parquet", out
    ).collect()
    report = _one_json(f"{out}/report")
    assert list(report) == ["q1", "q2", "q3", "q4", "q5", "q6"]
    assert set(report["q1"]) == {"products", "reviews"}
    assert len(report["q1"]["products"]) == 9 and len(report["q1"]["reviews"]) == 9
    assert set(report["q3"]) == {"mean", "std", "50%", "min", "max"}
    values = {(r.question, r.item): r.value for r in rows}
    assert report["q2"] == values[("q2", "price_overall")]
    assert report["q5"] in (0, 1) and report["q6"] in (0, 1)
    assert sum(report["q4"].values()) == sum(v for (q, _), v in values.items() if q == "q4")


def _report_values(summary, rows):
    values = {
        ("reviewer_report", r.measure, c): None if r[c] is None else float(r[c])
        for r in summary
        for c in r.asDict()
        if c != "measure"
    }
    return values | {("quality_report", r.question, r.item): r.value for r in rows}


def test_csv_exports_give_the_reports_of_their_tables(spark, sf01):
    out = tempfile.mkdtemp(prefix="run-csv-report-")
    # Made-up missing values: names and ids as exports of other tools write them.
    missing = F.when(F.col("helpful") == "[0, 0]", "NA")
    reviews = read_reviews(spark, sf01)
    products = read_products(spark, sf01)
    write_csv(reviews.withColumn("asin", F.coalesce(missing, "asin")), f"{out}/reviews")
    write_csv(products, f"{out}/products")
    got = csv_reports.run_csv_reports(spark, f"{out}/reviews", f"{out}/products", f"{out}/saved")

    def blank_as_null(table):
        texts = [c for c, t in table.dtypes if t == "string"]
        return table.withColumns({c: F.when(~F.col(c).isin(*csv_reports.MISSING_TEXTS), F.col(c)) for c in texts})

    reviews = blank_as_null(reviews.withColumn("asin", F.when(missing.isNull(), F.col("asin"))))
    products = blank_as_null(products)
    want = _report_values(
        reviewers.reviewer_summary(reviews).collect(),
        quality.quality_rows(reviews, products).collect(),
    )
    assert {(r.report, r.question, r.item): r.value for r in got.collect()} == want
    assert _one_json(f"{out}/saved/reviewer_report")


def test_missing_review_ids_are_not_dangling(spark):
    reviews = spark.createDataFrame([("A1", None, 5.0), ("A2", "B1", 4.0)], "reviewerID string, asin string, overall double")
    products = spark.createDataFrame(
        [("B1", 1.0, None, None)], "asin string, price double, categories string, related string"
    )
    rows = {(r.question, r.item): r.value for r in quality.quality_rows(reviews, products).collect()}
    assert rows["q5", "dangling_reviews"] == 0
