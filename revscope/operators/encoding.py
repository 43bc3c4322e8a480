"""Category encoding with ``pyspark.ml``: string index, one-hot vectors and PCA.

``StringIndexer`` orders labels by falling frequency with ties in code-point order;
``OneHotEncoder`` keeps every slot; ``PCA`` projects the (uncentred) one-hot vector on the
leading eigenvectors of their covariance. The label list and the C x C covariance live on the
driver, so their size grows with the number of categories, not with rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.columns import first_category
from revscope.functions.literals import decode_categories


def prepared_categories(products: DataFrame) -> DataFrame:
    """(asin, title, category) per product row; 'unknown' for missing titles and categories."""
    category = F.coalesce(
        first_category(decode_categories("categories"), blank_as_null=True), F.lit("unknown")
    )
    return products.select(
        "asin", F.coalesce(F.col("title"), F.lit("unknown")).alias("title"), category.alias("category")
    )


def category_counts(prepared: DataFrame) -> DataFrame:
    """(category, rows, category_index): index 0 for the most frequent, ties by code point.

    The window runs over the aggregated counts, one row per category.
    """
    counts = prepared.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.col("rows").desc(), F.col("category").asc())
    return counts.select(
        "category", "rows", (F.row_number().over(order) - 1).cast("int").alias("category_index")
    )


def fit_category_pipeline(prepared: DataFrame, k: int | None = 15) -> PipelineModel:
    """Fit index -> one-hot -> PCA(k) on the ``category`` column; ``k=None`` stops at one-hot.

    Fails with a clear error when PCA is asked for and fewer than k categories exist.
    """
    stages = [
        StringIndexer(
            inputCol="category",
            outputCol="category_index",
            stringOrderType="frequencyDesc",
            handleInvalid="error",
        ),
        OneHotEncoder(inputCol="category_index", outputCol="one_hot_vec", dropLast=False),
    ]
    if k is not None:
        n_categories = prepared.select("category").distinct().count()
        if n_categories < k:
            raise ValueError(f"PCA with k={k} needs at least {k} categories; found {n_categories}")
        stages.append(PCA(k=k, inputCol="one_hot_vec", outputCol="pca_vec"))
    return Pipeline(stages=stages).fit(prepared)


def encode_categories(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Adds ``category_index`` (int), ``one_hot_vec`` and ``pca_vec`` vector columns."""
    out = model.transform(prepared)
    return out.withColumn("category_index", F.col("category_index").cast("int"))


def mean_vectors(encoded: DataFrame) -> DataFrame:
    """One row: element-wise means of the one-hot and PCA vectors, as arrays."""
    return encoded.agg(
        vector_to_array(Summarizer.mean(F.col("one_hot_vec"))).alias("meanVector_categoryOneHot"),
        vector_to_array(Summarizer.mean(F.col("pca_vec"))).alias("meanVector_categoryPCA"),
        F.count(F.lit(1)).alias("count_total"),
    )


def explained_variance(model: PipelineModel) -> list[float]:
    """Share of variance per principal axis, in order of falling eigenvalue."""
    return [float(v) for v in model.stages[-1].explainedVariance.toArray()]
