"""Rating prediction from the raw reviews: examples that know only the past, and a model tested on
the newest reviews."""

from __future__ import annotations

import math

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.functions.columns import calendar_year, present, vote_counts
from revscope.operators import models
from revscope.operators.encoding import category_counts, prepared_categories
from revscope.operators.profile import values_at
from revscope.plans import sql_fragments as q
from revscope.plans.models import SEED
from revscope.sources.sinks import write_table
from revscope.sources.tables import distinct_products, read_products, read_reviews
from revscope.workspace import ensure_checkpoint_dir, job_dir

#: A product's history is added up within spans of this many seconds, and over whole spans.
_SPAN = 30 * 86400
TRAIN_SHARE = 0.75


def earlier_ratings(reviews: DataFrame) -> DataFrame:
    """(asin, unixReviewTime, n, rating_sum) of the product's reviews before each of its times.

    Reviews are first counted by product and time. Running sums then go over the times of one
    span, and over a product's spans, so that a popular product's history is shared by many tasks.
    """
    span = F.floor(F.col("unixReviewTime") / _SPAN).alias("span")
    times = reviews.groupBy("asin", span, "unixReviewTime").agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall").alias("rating_sum")
    )
    spans = times.groupBy("asin", "span").agg(
        F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum")
    )

    def running(rows: DataFrame, keys: list[str], order: str, names: tuple[str, str]) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        sums = [
            F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name)
            for c, name in zip(("n", "rating_sum"), names)
        ]
        return rows.select(*keys, order, *sums)

    within = running(times, ["asin", "span"], "unixReviewTime", ("n", "rating_sum"))
    whole = running(spans, ["asin"], "span", ("n_before", "sum_before"))
    return within.join(whole, ["asin", "span"]).select(
        "asin",
        "unixReviewTime",
        (F.col("n") + F.col("n_before")).alias("n"),
        (F.col("rating_sum") + F.col("sum_before")).alias("rating_sum"),
    )


def product_facts(products: DataFrame) -> tuple[DataFrame, float]:
    """(asin, price, category_index) per product, and the mean price, which fills missing ones."""
    numbers = category_counts(prepared_categories(products)).select("category", "category_index")
    distinct = distinct_products(products)
    mean_price = distinct.agg(F.avg(present("price"))).first()[0] or 0.0
    prices = distinct.select("asin", F.coalesce(present("price"), F.lit(mean_price)).alias("price"))
    categories = prepared_categories(distinct).select("asin", "category").join(numbers, "category")
    return prices.join(categories.select("asin", "category_index"), "asin"), mean_price


def rating_example_table(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(reviewerID, asin, unixReviewTime, overall, features): one row per review.

    The features are: helpful share of the votes, log of the votes, price, mean rating of the
    product so far, log of its number of reviews so far, log of the text's length, years since
    1997, and number of the category (-1 outside the catalog). "So far" means strictly earlier, so
    no feature tells anything of ratings given at the same time or later. Malformed votes count as
    none.
    """
    facts, mean_price = product_facts(products)
    # Products' facts join the histories, which have fewer rows than the reviews.
    known = earlier_ratings(reviews).join(facts, "asin", "left")
    helpful, votes = (F.coalesce(c, F.lit(0)) for c in vote_counts("helpful"))
    numbers = [
        F.coalesce(F.try_divide(helpful, votes), F.lit(0.0)),
        F.log1p(votes),
        F.coalesce("price", F.lit(mean_price)),
        F.coalesce(F.try_divide("rating_sum", "n"), F.lit(0.0)),
        F.log1p(F.coalesce("n", F.lit(0))),
        F.log1p(F.coalesce(F.length("reviewText"), F.lit(0))),
        calendar_year("unixReviewTime") - 1997,
        F.coalesce("category_index", F.lit(-1)),
    ]
    features = F.array(*[n.cast("double") for n in numbers]).alias("features")
    return reviews.join(known, ["asin", "unixReviewTime"], "left").select(
        "reviewerID", "asin", "unixReviewTime", "overall", features
    )


def rating_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the example table of all reviews, replacing earlier output."""
    table = rating_example_table(read_reviews(spark, source_dir), read_products(spark, source_dir))
    return write_table(table, job_dir(spark, "rating_examples", source_dir))


RATING_EXAMPLES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (asin) asin, {q.present()} AS price,
                  {q.first_category_or_unknown()} AS category FROM products),
numbers AS (
  SELECT category, row_number() OVER (ORDER BY n DESC, category COLLATE "binary") - 1 AS number
  FROM (SELECT {q.first_category_or_unknown()} AS category, count(*) AS n FROM products GROUP BY 1)),
mean AS (SELECT coalesce(avg(price), 0) AS price FROM d),
votes AS (SELECT *, coalesce({q.helpful_votes()}, 0) AS a, coalesce({q.total_votes()}, 0) AS b,
                 count(*) OVER earlier AS n, avg(overall) OVER earlier AS so_far
          FROM reviews WINDOW earlier AS (PARTITION BY asin ORDER BY unixReviewTime
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT reviewerID, asin, unixReviewTime, overall,
       [CASE WHEN b = 0 THEN 0 ELSE a / b END, ln(1 + b), coalesce(d.price, mean.price),
        coalesce(so_far, 0), ln(1 + n), ln(1 + coalesce(length(reviewText), 0)),
        {q.calendar_year()} - 1997, coalesce(number, -1)]::DOUBLE[] AS features
FROM votes CROSS JOIN mean LEFT JOIN d USING (asin) LEFT JOIN numbers USING (category)
"""


def time_cutoff(examples: DataFrame, share: float = TRAIN_SHARE) -> int | None:
    """The first review time with at least ``share`` of all rows at or before it."""

    def place(n: int) -> list[int]:
        return [math.ceil(share * n) - 1]

    _, found = values_at(examples, ["unixReviewTime"], place)[0]
    return int(next(iter(found.values()))) if found else None


def predict_newest(examples: DataFrame, model_path: str) -> DataFrame:
    """Predictions for all rows after the cutoff, by a forest trained on the rows up to it.

    The fitted model is saved at ``model_path``. Without later rows there are no predictions.
    """
    ensure_checkpoint_dir(examples.sparkSession)  # forest training checkpoints its node-id cache
    cutoff = time_cutoff(examples)
    rows = models.with_vectors(examples)
    columns = ["reviewerID", "asin", "unixReviewTime", "overall"]
    later = rows.where(F.col("unixReviewTime") > F.lit(cutoff))
    if cutoff is None or not later.limit(1).count():
        return later.select(*columns, F.lit(0.0).alias("prediction"))
    train = rows.where(F.col("unixReviewTime") <= cutoff)
    models.forest(max_depth=5, seed=SEED).fit(train).write().overwrite().save(model_path)
    return RandomForestRegressionModel.load(model_path).transform(later).select(*columns, "prediction")


def prediction_errors(examples: DataFrame, predictions: DataFrame) -> DataFrame:
    """(test_rows, test_rmse, mean_rmse): the error beside that of predicting the training mean."""
    cutoff = time_cutoff(examples)
    mean = examples.where(F.col("unixReviewTime") <= F.lit(cutoff)).agg(F.avg("overall")).first()[0]
    return predictions.withColumn("mean", F.lit(mean).cast("double")).agg(
        F.count(F.lit(1)).alias("test_rows"),
        models.rmse().alias("test_rmse"),
        models.rmse(prediction="mean").alias("mean_rmse"),
    )


def rating_model_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write predictions for the newest quarter of the reviews, the model, and both errors."""
    examples = rating_examples(spark, source_dir)
    out = job_dir(spark, "rating_model_from_raw", source_dir)
    predictions = write_table(predict_newest(examples, f"{out}/model"), f"{out}/predictions")
    write_table(prediction_errors(examples, predictions), f"{out}/errors")
    return predictions
