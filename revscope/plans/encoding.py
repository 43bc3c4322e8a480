"""Category encoding jobs: index, one-hot vectors, PCA projection, explained variance, report."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from revscope.operators import encoding
from revscope.plans import sql_fragments as q
from revscope.sources.tables import read_products

PCA_K = 15


def _prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    return encoding.prepared_categories(read_products(spark, source_dir)).select("asin", "category")


def category_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """(category, rows, category_index) by falling frequency, ties by code point."""
    return encoding.category_counts(_prepared(spark, source_dir))


CATEGORY_INDEX_SQL = f"""
SELECT category, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, category COLLATE "binary") - 1 AS INTEGER)
         AS category_index
FROM (SELECT {q.first_category_or_unknown()} AS category, count(*) AS rows
      FROM products GROUP BY 1)
"""


def category_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    """(asin, category, one_hot) per product row; every category keeps its slot."""
    prepared = _prepared(spark, source_dir)
    model = encoding.fit_category_pipeline(prepared, k=None)
    out = encoding.encode_categories(model, prepared)
    return out.select("asin", "category", vector_to_array("one_hot_vec").alias("one_hot"))


def category_pca_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """(asin, category, category_index, category_pca) per product row."""
    prepared = _prepared(spark, source_dir)
    model = encoding.fit_category_pipeline(prepared, k=PCA_K)
    out = encoding.encode_categories(model, prepared)
    return out.select(
        "asin", "category", "category_index", vector_to_array("pca_vec").alias("category_pca")
    )


def category_pca_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """(component, explained_variance) for the 15 leading principal axes."""
    model = encoding.fit_category_pipeline(_prepared(spark, source_dir), k=PCA_K)
    shares = encoding.explained_variance(model)
    return spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(shares)], "component int, explained_variance double"
    )


def category_encoding_summary(products: DataFrame) -> DataFrame:
    """Row count and mean one-hot and PCA vectors of the products' first categories."""
    prepared = encoding.prepared_categories(products).select("asin", "category")
    model = encoding.fit_category_pipeline(prepared, k=PCA_K)
    return encoding.mean_vectors(encoding.encode_categories(model, prepared)).select(
        "count_total", "meanVector_categoryOneHot", "meanVector_categoryPCA"
    )


def category_encoding_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`category_encoding_summary` of the stored catalog."""
    return category_encoding_summary(read_products(spark, source_dir))
