"""Declared schemas and readers for the review, catalog and feature tables.

Readers always pass an explicit schema: ids stay text (``0516005759`` keeps its zero), nested
product fields stay literal text until :mod:`revscope.functions.literals` decodes them, and no
file is sampled to guess types. Parquet then reads only the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revscope.workspace import table_path

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("salesRank", T.StringType()),
        T.StructField("imUrl", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("related", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("example_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("overall", T.DoubleType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEWS_SCHEMA.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS_SCHEMA.fields]


def read_table(
    spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review table with its declared schema."""
    return read_table(spark, source_dir, "reviews", REVIEWS_SCHEMA)


def read_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw catalog with its declared schema (literal columns as text)."""
    return read_table(spark, source_dir, "products", PRODUCTS_SCHEMA)


def read_features(spark: SparkSession, source_dir: str, split: str) -> DataFrame:
    """``split`` is 'train' or 'test'."""
    return read_table(spark, source_dir, f"features_{split}", FEATURES_SCHEMA)


def distinct_products(products: DataFrame) -> DataFrame:
    """One row per asin. Catalog rows sharing an asin are copies, so any one may stand for all.

    Planned as a hash aggregate on asin with partial aggregation before the shuffle.
    """
    return products.dropDuplicates(["asin"])
