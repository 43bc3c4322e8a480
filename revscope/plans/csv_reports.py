"""The reviewer report and the data-quality report from CSV exports of both tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.plans.quality import save_quality_report
from revscope.plans.reviewers import save_reviewer_report
from revscope.sources.csv import read_csv_typed
from revscope.sources.tables import PRODUCTS_SCHEMA, REVIEWS_SCHEMA

#: Texts that stand for a missing value in exports of common data tools.
MISSING_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def run_csv_reports(
    spark: SparkSession,
    reviews_csv: str,
    products_csv: str,
    output_path: str,
    missing: Sequence[str] = MISSING_TEXTS,
    multi_line: bool = True,
) -> DataFrame:
    """Entry point taking both CSV locations: writes both JSON reports and returns their values.

    One row per value: report, question, item and value. For the reviewer report the question is
    the measure and the item the statistic. A field is missing if its whole text is one of
    ``missing``. Turn ``multi_line`` off for exports without line breaks inside fields: large
    files are then split between tasks.
    """
    reviews, _ = read_csv_typed(spark, reviews_csv, REVIEWS_SCHEMA, multi_line, missing)
    products, _ = read_csv_typed(spark, products_csv, PRODUCTS_SCHEMA, multi_line, missing)
    summary = save_reviewer_report(reviews, f"{output_path}/reviewer_report")
    quality = save_quality_report(reviews, products, f"{output_path}/quality_report")
    statistics = [c for c in summary.columns if c != "measure"]
    values = summary.select("measure", *[F.col(c).cast("double").alias(c) for c in statistics])
    values = values.unpivot("measure", statistics, "statistic", "value").select(
        F.lit("reviewer_report").alias("report"),
        F.col("measure").alias("question"),
        F.col("statistic").alias("item"),
        "value",
    )
    return values.unionByName(quality.withColumn("report", F.lit("quality_report")))
