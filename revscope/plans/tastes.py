"""What reviewers and products have in common: the dense core of the reviews, ratings without their
reviewers' leniency, days on which ratings shifted, and praise learned from wording."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.functions.columns import utc_date
from revscope.plans import sql_fragments as q
from revscope.plans.examples import time_cutoff
from revscope.sources.sinks import write_table
from revscope.sources.tables import read_reviews
from revscope.workspace import cut_lineage, job_dir

#: Scores this close to a product's greatest, as a share of it, count as equal to it.
_TIE = 1e-9
FAVOURABLE = 4


def dense_core(reviews: DataFrame, least: int = 5) -> DataFrame:
    """The most reviews in which every reviewer has ``least`` products and every product as many
    reviewers.

    Each round drops the reviewers that fall short, then the products, until none does. Rounds
    work on distinct pairs of reviewer and product; whole reviews are read once, at the end.
    """
    pairs = cut_lineage(reviews.select("reviewerID", "asin").distinct())
    n = pairs.count()
    while n:
        left = pairs
        for key in ("reviewerID", "asin"):
            enough = left.groupBy(key).count().where(F.col("count") >= least)
            left = left.join(enough, key, "left_semi")
        pairs, before = cut_lineage(left), n
        n = pairs.count()
        if n == before:
            break
    return reviews.join(pairs, ["reviewerID", "asin"], "left_semi").select(*reviews.columns)


def five_core_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the reviews among reviewers and products with five of each other."""
    core = dense_core(read_reviews(spark, source_dir))
    return write_table(core, job_dir(spark, "five_core_reviews", source_dir))


def lenience_free_ratings(
    reviews: DataFrame, weight: float = 5.0, tolerance: float = 1e-4
) -> DataFrame:
    """(asin, reviews, mean_rating, fair_rating): ratings with the reviewers' leniency taken out.

    A rating is taken as the mean of all ratings plus an offset of its reviewer and one of its
    product. The offsets are those with the least sum of squared errors plus ``weight`` times
    their own squares; a fair rating is the mean plus the product's offset.

    Reviewers' offsets follow from the products', which leaves one linear equation for each
    product. These are solved by conjugate gradients. A round sends the products' values to their
    reviewers and back, as two joins with aggregations over the distinct pairs; the driver
    sees three numbers. All entries of the inverse matrix are positive, so an offset's error is
    at most the greatest ratio of what an equation misses to the sum of its row. Rounds stop when
    that is below ``tolerance``.
    """
    pairs = cut_lineage(
        reviews.groupBy("reviewerID", "asin").agg(
            F.count(F.lit(1)).alias("n"), F.sum("overall").alias("stars")
        )
    )
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0
    over = F.sum("n") + F.lit(weight)

    def through_reviewers(by_reviewer: DataFrame, *names: str) -> DataFrame:
        """For each product, the sums of its reviewers' values."""
        sums = [F.sum(F.col("n") * F.col(name)).alias(name) for name in names]
        return pairs.join(by_reviewer, "reviewerID").groupBy("asin").agg(*sums)

    own = F.sum(F.col("stars") - F.lit(mean) * F.col("n"))
    start = pairs.groupBy("reviewerID").agg(
        (own / over).alias("explained"), (F.sum("n") / over).alias("row")
    )
    products = pairs.groupBy("asin").agg(
        F.sum("n").alias("reviews"),
        (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        over.alias("diagonal"),
        own.alias("own"),
    )
    missed = F.col("own") - F.col("explained")
    state = cut_lineage(
        products.join(through_reviewers(start, "explained", "row"), "asin").select(
            "asin",
            "reviews",
            "mean_rating",
            "diagonal",
            (F.col("diagonal") - F.col("row")).alias("row_sum"),
            F.lit(0.0).alias("offset"),
            missed.alias("missed"),
            (missed / F.col("diagonal")).alias("step"),
        )
    )
    size = F.sum(F.col("missed") * F.col("missed") / F.col("diagonal"))
    error = F.max(F.abs("missed") / F.col("row_sum"))
    old, worst = state.agg(size, error).first()
    while worst and worst > tolerance:
        moved = pairs.join(state.select("asin", "step"), "asin")
        passed = moved.groupBy("reviewerID").agg(
            (F.sum(F.col("n") * F.col("step")) / over).alias("back")
        )
        change = F.col("diagonal") * F.col("step") - F.col("back")
        state = cut_lineage(
            state.join(through_reviewers(passed, "back"), "asin").withColumn("change", change)
        )
        length = old / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = state.withColumns(
            {
                "offset": F.col("offset") + F.lit(length) * F.col("step"),
                "missed": F.col("missed") - F.lit(length) * F.col("change"),
            }
        ).drop("back", "change")
        new, worst = state.agg(size, error).first()
        turned = F.col("missed") / F.col("diagonal") + F.lit(new / old) * F.col("step")
        state, old = state.withColumn("step", turned), new
    fair = (F.lit(mean) + F.col("offset")).alias("fair_rating")
    return state.select("asin", "reviews", "mean_rating", fair)


def fair_product_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every reviewed product's rating with its reviewers' leniency taken out."""
    table = lenience_free_ratings(read_reviews(spark, source_dir))
    return write_table(table, job_dir(spark, "fair_product_ratings", source_dir))


def greatest_shifts(reviews: DataFrame) -> DataFrame:
    """One row per product reviewed on two days or more: the day that best splits its ratings.

    The best day is the one for which the means before and from it on leave the least squared
    error. Reviews are counted by day first, so a product's history is a row per day however
    popular it is.
    """
    days = reviews.groupBy("asin", utc_date("unixReviewTime").alias("shift_day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall").alias("stars")
    )
    product = Window.partitionBy("asin")
    before = product.orderBy("shift_day").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        days.select(
            "asin",
            "shift_day",
            F.sum("n").over(before).alias("reviews_before"),
            F.sum("stars").over(before).alias("stars_before"),
            F.sum("n").over(product).alias("n"),
            F.sum("stars").over(product).alias("stars"),
        )
        .where(F.col("reviews_before").isNotNull())
        .select(
            "asin",
            "shift_day",
            "reviews_before",
            (F.col("stars_before") / F.col("reviews_before")).alias("mean_before"),
            (F.col("n") - F.col("reviews_before")).alias("reviews_after"),
            ((F.col("stars") - F.col("stars_before")) / (F.col("n") - F.col("reviews_before"))).alias(
                "mean_after"
            ),
        )
    )
    b, a = F.col("reviews_before"), F.col("reviews_after")
    gain = b * a / (b + a) * F.pow(F.col("mean_before") - F.col("mean_after"), F.lit(2))
    columns = splits.columns[1:]
    return (
        splits.withColumn("gain", gain)
        .withColumn("best", F.max("gain").over(product))
        .where(F.col("gain") >= F.col("best") * (1 - _TIE))
        .groupBy("asin")
        .agg(F.min(F.struct(*columns)).alias("first"))
        .select("asin", "first.*")
    )


def rating_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every product, the day on which its ratings changed most."""
    return greatest_shifts(read_reviews(spark, source_dir))


RATING_SHIFTS_SQL = f"""
WITH days AS (SELECT asin, {q.utc_date()} AS day, count(*) AS n, sum(overall) AS stars
              FROM reviews GROUP BY ALL),
splits AS (SELECT x.asin, x.day, sum(y.n) FILTER (WHERE y.day < x.day) AS b,
                  sum(y.n) FILTER (WHERE y.day >= x.day) AS a,
                  sum(y.stars) FILTER (WHERE y.day < x.day) / b AS mean_b,
                  sum(y.stars) FILTER (WHERE y.day >= x.day) / a AS mean_a
           FROM days x JOIN days y USING (asin) GROUP BY ALL HAVING b > 0),
gains AS (SELECT *, b * a / (b + a) * (mean_b - mean_a) ^ 2 AS gain,
                 max(gain) OVER (PARTITION BY asin) AS best FROM splits)
SELECT DISTINCT ON (asin) asin, day AS shift_day, b::BIGINT AS reviews_before,
       mean_b AS mean_before, a::BIGINT AS reviews_after, mean_a AS mean_after
FROM gains WHERE gain >= best * (1 - {_TIE}) ORDER BY asin, day
"""


def learn_praise(reviews: DataFrame, model_path: str, features: int = 1 << 18) -> DataFrame:
    """Scores of all reviews after the cutoff, from the wording of those up to it.

    ``favourable`` is the probability of four stars or more, by logistic regression on which
    words, in lower case, the text has. The fitted pipeline is saved at ``model_path`` and scores
    any table with a column ``words_of`` of texts that aren't NULL. Without later reviews there are
    no scores.
    """
    cutoff = time_cutoff(reviews)
    rows = reviews.select(
        "reviewerID",
        "asin",
        "unixReviewTime",
        "reviewText",
        "overall",
        F.lower(F.coalesce("reviewText", F.lit(""))).alias("words_of"),
    )
    later = rows.where(F.col("unixReviewTime") > F.lit(cutoff))
    if cutoff is None or not later.limit(1).count():
        return later.drop("words_of").withColumn("favourable", F.lit(0.0))
    label = (F.col("overall") >= FAVOURABLE).cast("double").alias("label")
    train = rows.where(F.col("unixReviewTime") <= cutoff).select("words_of", label)
    stages = [
        RegexTokenizer(inputCol="words_of", outputCol="words", pattern=r"[^\p{L}\p{N}']+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(regParam=0.01, maxIter=30),
    ]
    Pipeline(stages=stages).fit(train).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(later)
    favourable = vector_to_array("probability")[1].alias("favourable")
    return scored.select(
        "reviewerID", "asin", "unixReviewTime", "reviewText", "overall", favourable
    )


def praise_errors(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """(test_rows, test_error, share_error): mean squared errors of the scores and of giving every
    text the share of favourable reviews up to the cutoff."""
    favourable = (F.col("overall") >= FAVOURABLE).cast("double")
    earlier = reviews.where(F.col("unixReviewTime") <= F.lit(time_cutoff(reviews)))
    share = F.lit(earlier.agg(F.avg(favourable)).first()[0]).cast("double")
    return scores.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.pow(F.col("favourable") - favourable, F.lit(2))).alias("test_error"),
        F.avg(F.pow(share - favourable, F.lit(2))).alias("share_error"),
    )


def review_text_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the scores of the newest quarter's texts, the model, and both errors."""
    reviews = read_reviews(spark, source_dir)
    out = job_dir(spark, "review_text_sentiment", source_dir)
    scores = write_table(learn_praise(reviews, f"{out}/model"), f"{out}/scores")
    write_table(praise_errors(reviews, scores), f"{out}/errors")
    return scores
