"""Reviewer-side jobs: profiles, their summary reports, activity over time, duplicates, ingest.

Reviewer counts are heavy-tailed and one bulk account writes about a tenth of all reviews. Every
aggregation by reviewer therefore relies on partial aggregation inside each task before the
shuffle, so the hot reviewer reaches the final task as one partial row per input partition,
never as its raw rows. Windows are only used over results that are already aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.functions.columns import (
    calendar_year,
    epoch_year,
    text_year,
    utc_date,
    vote_counts,
)
from revscope.operators.profile import describe
from revscope.plans import sql_fragments as q
from revscope.sources.sinks import write_json_report, write_table
from revscope.sources.tables import REVIEW_COLUMNS, read_reviews
from revscope.workspace import job_dir

PROFILE_MEASURES = [
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
]


def reviewer_profile_table(reviews: DataFrame) -> DataFrame:
    """One row per reviewerID: reviews written, mean rating, first text year, vote sums.

    Rows count as reviews (repeats included); malformed vote pairs and years are skipped.
    """
    helpful, total = vote_counts("helpful")
    return (
        reviews.where(F.col("reviewerID").isNotNull())
        .groupBy("reviewerID")
        .agg(
            F.count(F.lit(1)).alias("number_products_rated"),
            F.avg("overall").alias("avg_ratings"),
            F.min(text_year("reviewTime")).alias("reviewing_since"),
            F.sum(helpful).alias("helpful_votes"),
            F.sum(total).alias("total_votes"),
        )
    )


def reviewer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the reviewer profile table (replacing earlier output)."""
    profiles = reviewer_profile_table(read_reviews(spark, source_dir))
    return write_table(profiles, job_dir(spark, "reviewer_profiles", source_dir))


REVIEWER_PROFILES_SQL = f"""
SELECT reviewerID,
       count(*) AS number_products_rated,
       avg(overall) AS avg_ratings,
       min({q.text_year()}) AS reviewing_since,
       sum({q.helpful_votes()}) AS helpful_votes,
       sum({q.total_votes()}) AS total_votes
FROM reviews
WHERE reviewerID IS NOT NULL
GROUP BY reviewerID
"""


def reviewer_summary(reviews: DataFrame, exact: bool = True, rounded: int | None = 2) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the five profile measures; one row each."""
    return describe(
        reviewer_profile_table(reviews), PROFILE_MEASURES, exact=exact, rounded=rounded
    )


def _nested_reviewer_report(spark: SparkSession, rows) -> DataFrame:
    """The report as one row of per-measure structs, named as the saved JSON expects."""
    fields = []
    for r in rows:
        fields.append(
            F.struct(
                F.lit(float(r["count"])).alias("count"),
                F.lit(r["mean"]).cast("double").alias("mean"),
                F.lit(r["std"]).cast("double").alias("std"),
                F.lit(r["min"]).cast("double").alias("min"),
                F.lit(r["p25"]).cast("double").alias("25%"),
                F.lit(r["p50"]).cast("double").alias("50%"),
                F.lit(r["p75"]).cast("double").alias("75%"),
                F.lit(r["max"]).cast("double").alias("max"),
            ).alias(r["measure"])
        )
    return spark.range(1).select(*fields)


def save_reviewer_report(reviews: DataFrame, output_path: str) -> DataFrame:
    """Profile ``reviews`` and write the JSON report; returns one row per measure.

    The five-row summary is collected (it has one row per measure) and written as one JSON
    object ``{measure: {count, mean, std, min, 25%, 50%, 75%, max}}``, replacing earlier output.
    """
    spark = reviews.sparkSession
    summary = reviewer_summary(reviews)
    rows = summary.collect()
    write_json_report(_nested_reviewer_report(spark, rows), output_path)
    return spark.createDataFrame(rows, summary.schema)


def run_reviewer_report(spark: SparkSession, reviews_path: str, output_path: str) -> DataFrame:
    """Entry point: profile the reviews at ``reviews_path`` and write the JSON report."""
    from revscope.sources.tables import REVIEWS_SCHEMA

    return save_reviewer_report(
        spark.read.schema(REVIEWS_SCHEMA).parquet(reviews_path), output_path
    )


def reviewer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewer activity summary, rounded to two decimals, also written as a JSON report."""
    from revscope.workspace import table_path

    return run_reviewer_report(
        spark, table_path(source_dir, "reviews"), job_dir(spark, "reviewer_report", source_dir)
    )


def _describe_sql(measure: str, rounded: bool) -> str:
    r = q.round2 if rounded else (lambda e: e)
    return f"""
SELECT '{measure}' AS measure, count({measure}) AS count,
       {r(f"avg({measure})")} AS mean, {r(f"stddev_samp({measure})")} AS std,
       {r(f"min({measure})")} AS min,
       {r(f"quantile_cont({measure}, 0.25)")} AS p25,
       {r(f"quantile_cont({measure}, 0.5)")} AS p50,
       {r(f"quantile_cont({measure}, 0.75)")} AS p75,
       {r(f"max({measure})")} AS max
FROM profile"""


REVIEWER_REPORT_SQL = (
    f"WITH profile AS ({REVIEWER_PROFILES_SQL})"
    + " UNION ALL ".join(_describe_sql(m, True) for m in PROFILE_MEASURES)
)


def reviewer_summary_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile summary with approximate quartiles (bounded memory); other values exact, unrounded."""
    summary = reviewer_summary(read_reviews(spark, source_dir), exact=False, rounded=None)
    return summary.select("measure", "count", "mean", "std", "min", "max", "p25", "p50", "p75")


def top_reviewers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k reviewers with the most reviews, with distinct products and mean rating.

    The distinct count is planned as an aggregation on (reviewerID, asin) first, so the bulk
    reviewer's rows are spread over tasks before being counted. Top-k keeps k rows per task.
    """
    reviews = read_reviews(spark, source_dir)
    per_reviewer = reviews.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("asin").alias("distinct_products"),
        F.avg("overall").alias("mean_rating"),
    )
    order = [F.col("reviews").desc(), F.col("reviewerID").asc()]
    top = per_reviewer.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "reviewerID",
        "reviews",
        "distinct_products",
        "mean_rating",
    )


TOP_REVIEWERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, reviewerID) AS INTEGER) AS rank,
       reviewerID, reviews, distinct_products, mean_rating
FROM (SELECT reviewerID, count(*) AS reviews, count(DISTINCT asin) AS distinct_products,
             avg(overall) AS mean_rating
      FROM reviews GROUP BY reviewerID)
ORDER BY reviews DESC, reviewerID
LIMIT 10
"""


def reviewer_activity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC calendar year: reviews, active reviewers, reviewers new that year, mean rating.

    One scan: reviews are first reduced to one row per (reviewer, year); each reviewer's first
    year comes from a window over those few rows; a final small aggregation groups by year.
    """
    reviews = read_reviews(spark, source_dir)
    per_reviewer_year = reviews.groupBy(
        "reviewerID", calendar_year("unixReviewTime").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("overall").alias("rating_sum"),
        F.count("overall").alias("rating_n"),
    )
    first_year = F.min("year").over(Window.partitionBy("reviewerID"))
    flagged = per_reviewer_year.withColumn("is_first", F.col("year") == first_year)
    return flagged.groupBy("year").agg(
        F.sum("n").alias("reviews"),
        F.count(F.lit(1)).alias("active_reviewers"),
        F.count_if("is_first").alias("new_reviewers"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).alias("mean_rating"),
    )


REVIEWER_ACTIVITY_BY_YEAR_SQL = f"""
WITH r AS (SELECT reviewerID, overall, {q.calendar_year()} AS year FROM reviews),
firsts AS (SELECT reviewerID, min(year) AS year FROM r GROUP BY reviewerID),
y AS (SELECT year, count(*) AS reviews, count(DISTINCT reviewerID) AS active_reviewers,
             avg(overall) AS mean_rating FROM r GROUP BY year)
SELECT y.year, y.reviews, y.active_reviewers,
       coalesce((SELECT count(*) FROM firsts f WHERE f.year = y.year), 0) AS new_reviewers,
       y.mean_rating
FROM y
"""


def reviews_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year written in reviewTime (NULL when not four digits): reviews, reviewers, mean rating."""
    reviews = read_reviews(spark, source_dir)
    return reviews.groupBy(text_year("reviewTime").alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("reviewerID").alias("reviewers"),
        F.avg("overall").alias("mean_rating"),
    )


REVIEWS_PER_YEAR_SQL = f"""
SELECT {q.text_year()} AS year, count(*) AS reviews, count(DISTINCT reviewerID) AS reviewers,
       avg(overall) AS mean_rating
FROM reviews GROUP BY 1
"""


def epoch_year_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar year: reviews whose 365-day epoch year, or text year, disagrees with it."""
    reviews = read_reviews(spark, source_dir)
    cal = calendar_year("unixReviewTime")
    txt = text_year("reviewTime")
    return (
        reviews.select(
            cal.alias("calendar_year"),
            epoch_year("unixReviewTime").alias("epoch_year"),
            txt.alias("text_year"),
        )
        .groupBy("calendar_year")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(F.col("epoch_year") != F.col("calendar_year")).alias("drifted"),
            F.count_if(
                F.col("text_year").isNull() | (F.col("text_year") != F.col("calendar_year"))
            ).alias("text_mismatch"),
        )
    )


EPOCH_YEAR_DRIFT_SQL = f"""
SELECT {q.calendar_year()} AS calendar_year, count(*) AS reviews,
       count(*) FILTER (WHERE {q.epoch_year()} <> {q.calendar_year()}) AS drifted,
       count(*) FILTER (WHERE {q.text_year()} IS NULL OR {q.text_year()} <> {q.calendar_year()})
         AS text_mismatch
FROM reviews GROUP BY 1
"""


def _row_copies(reviews: DataFrame) -> DataFrame:
    """Distinct review rows with their number of copies (NULL equals NULL).

    Grouping on all nine columns combines identical copies inside each task before the shuffle,
    and hashing on every column (text included) spreads the distinct rows of even a very hot
    (reviewer, product, time) key over many tasks. Later groupings by fewer keys then only move
    (keys, count) rows, again with partial aggregation.
    """
    return reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows, repeated groups, extra copies, and keys held by differing rows."""
    copies = _row_copies(read_reviews(spark, source_dir))
    per_key = copies.groupBy("reviewerID", "asin", "unixReviewTime").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_groups"),
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum("repeated_groups"), F.lit(0)).cast("bigint").alias("repeated_groups"),
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0))
        .cast("bigint")
        .alias("extra_copies"),
        F.count_if(F.col("distinct_rows") > 1).alias("same_key_different"),
    )


_ALL_REVIEW_COLUMNS = ", ".join(REVIEW_COLUMNS)

DUPLICATE_REVIEW_COUNTS_SQL = f"""
WITH g AS (SELECT {_ALL_REVIEW_COLUMNS}, count(*) AS copies FROM reviews
           GROUP BY ALL),
k AS (SELECT reviewerID, asin, unixReviewTime, count(*) AS variants FROM g
      GROUP BY reviewerID, asin, unixReviewTime)
SELECT (SELECT count(*) FROM reviews) AS rows,
       (SELECT count(*) FROM g) AS distinct_rows,
       (SELECT count(*) FROM g WHERE copies > 1) AS repeated_groups,
       (SELECT count(*) FROM reviews) - (SELECT count(*) FROM g) AS extra_copies,
       (SELECT count(*) FROM k WHERE variants > 1) AS same_key_different
"""


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of reviews at each star rating, with and without exact repeated rows."""
    copies = _row_copies(read_reviews(spark, source_dir))
    per_rating = copies.groupBy("overall").agg(
        F.sum("copies").alias("reviews"), F.count(F.lit(1)).alias("distinct_reviews")
    )
    total = F.sum("reviews").over(Window.partitionBy())
    return per_rating.select(
        "overall",
        F.col("reviews").cast("bigint").alias("reviews"),
        (F.col("reviews") / total).alias("share"),
        "distinct_reviews",
    )


RATING_DISTRIBUTION_SQL = f"""
WITH g AS (SELECT {_ALL_REVIEW_COLUMNS}, count(*) AS copies FROM reviews GROUP BY ALL)
SELECT overall, CAST(sum(copies) AS BIGINT) AS reviews,
       sum(copies) / (SELECT count(*) FROM reviews) AS share,
       count(*) AS distinct_reviews
FROM g GROUP BY overall
"""


TYPED_REVIEW_COLUMNS = [
    "reviewerID",
    "asin",
    "reviewerName",
    "reviewText",
    "overall",
    "summary",
    "helpful_votes",
    "total_votes",
    "review_date",
    "review_year",
    "valid",
]


def typed_reviews(reviews: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Parse vote pairs, the UTC review date and the text year; flag rows that failed to parse."""
    helpful, total = vote_counts("helpful")
    year = text_year("reviewTime")
    cols = [
        "reviewerID",
        "asin",
        "reviewerName",
        "reviewText",
        "overall",
        "summary",
        helpful.alias("helpful_votes"),
        total.alias("total_votes"),
        utc_date("unixReviewTime").alias("review_date"),
        year.alias("review_year"),
        (helpful.isNotNull() & year.isNotNull()).alias("valid"),
    ]
    if keep_raw:
        cols += ["helpful", "unixReviewTime", "reviewTime"]
    return reviews.select(*cols)


def ingest_review_table(
    spark: SparkSession, reviews: DataFrame, typed_path: str, quarantine_path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write the typed table and the quarantine of malformed rows; return the table and counts.

    The typed table is written once, partitioned by ``valid``, with the raw vote and date text
    kept beside the parsed values; the quarantine is then read from the ``valid=false``
    partition alone instead of scanning the source again.
    """
    staged = write_table(typed_reviews(reviews, keep_raw=True), typed_path, partition_by=["valid"])
    staged = staged.withColumn("valid", F.col("valid").cast("boolean"))
    bad = staged.where(~F.col("valid"))
    quarantine = write_table(
        bad.select("reviewerID", "asin", "helpful", "unixReviewTime", "reviewTime"),
        quarantine_path,
    )
    counts = {
        "rows_read": reviews.count(),
        "rows_written": staged.count(),
        "rows_quarantined": quarantine.count(),
    }
    return staged.select(*TYPED_REVIEW_COLUMNS), counts


def ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed review table with parsed votes, date and year; malformed rows also quarantined."""
    out = job_dir(spark, "ingest_reviews", source_dir)
    typed, counts = ingest_review_table(
        spark, read_reviews(spark, source_dir), f"{out}/typed", f"{out}/quarantine"
    )
    write_json_report(spark.createDataFrame([counts]), f"{out}/counts")
    return typed


INGEST_REVIEWS_SQL = f"""
SELECT reviewerID, asin, reviewerName, reviewText, overall, summary,
       {q.helpful_votes()} AS helpful_votes, {q.total_votes()} AS total_votes,
       {q.utc_date()} AS review_date, {q.text_year()} AS review_year,
       ({q.helpful_votes()} IS NOT NULL AND {q.text_year()} IS NOT NULL) AS valid
FROM reviews
"""


def reviewer_helpfulness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reviewer: helpful and total votes received and the helpful share.

    The share is helpful / total votes, NULL when the reviewer has no parseable votes or none
    were cast. Built from the profile aggregation, so the bulk reviewer is one ordinary row.
    """
    profiles = reviewer_profile_table(read_reviews(spark, source_dir))
    share = F.when(F.col("total_votes") > 0, F.col("helpful_votes") / F.col("total_votes"))
    return profiles.select(
        "reviewerID", "helpful_votes", "total_votes", share.alias("helpful_share")
    )


REVIEWER_HELPFULNESS_SQL = f"""
SELECT reviewerID, helpful_votes, total_votes,
       CASE WHEN total_votes > 0 THEN helpful_votes / total_votes END AS helpful_share
FROM ({REVIEWER_PROFILES_SQL})
"""


def helpfulness_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per star rating: reviews, reviews with at least one parseable vote, and their mean
    helpful share (helpful / total votes of each such review)."""
    helpful, total = vote_counts("helpful")
    share = F.when(total > 0, helpful / total)
    return (
        read_reviews(spark, source_dir)
        .select("overall", share.alias("share"))
        .groupBy("overall")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("share").alias("voted_reviews"),
            F.avg("share").alias("mean_helpful_share"),
        )
    )


HELPFULNESS_BY_RATING_SQL = f"""
SELECT overall, count(*) AS reviews, count(share) AS voted_reviews,
       avg(share) AS mean_helpful_share
FROM (SELECT overall,
             CASE WHEN {q.total_votes()} > 0 THEN {q.helpful_votes()} / {q.total_votes()} END
               AS share
      FROM reviews)
GROUP BY overall
"""


#: Tasks over which the reviewers that use the same text are spread.
_TEXT_SALTS = 16


def spam_signals(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, copied_reviews, busiest_day_reviews and five_star_share.

    A review is copied if its text, not empty, also stands in a review of another product, by
    whoever. A text does so if the least and the greatest of its product ids differ, so no list
    of its reviews is needed. Reviews are counted by reviewer and text before they meet that
    finding, and a common text's reviewers are spread over several tasks.
    """
    texts = reviews.where(F.col("reviewText") != "").select(
        "reviewerID", "asin", F.unhex(F.sha2("reviewText", 256)).alias("digest")
    )
    copied = (
        texts.groupBy("digest")
        .agg(F.min("asin").alias("least"), F.max("asin").alias("greatest"))
        .where(F.col("least") != F.col("greatest"))
        .select("digest", F.explode(F.sequence(F.lit(0), F.lit(_TEXT_SALTS - 1))).alias("salt"))
    )
    uses = (
        texts.groupBy("reviewerID", "digest")
        .agg(F.count(F.lit(1)).alias("copied"))
        .withColumn("salt", F.pmod(F.hash("reviewerID"), F.lit(_TEXT_SALTS)))
        .join(copied, ["digest", "salt"], "left_semi")
    )
    days = reviews.groupBy("reviewerID", utc_date("unixReviewTime").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("overall") == 5).alias("five_stars")
    )
    none = F.lit(0).cast("long")
    facts = days.select("reviewerID", "reviews", "five_stars", none.alias("copied")).unionByName(
        uses.select("reviewerID", none.alias("reviews"), none.alias("five_stars"), "copied")
    )
    return facts.groupBy("reviewerID").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("copied").alias("copied_reviews"),
        F.max("reviews").alias("busiest_day_reviews"),
        (F.sum("five_stars") / F.sum("reviews")).alias("five_star_share"),
    )


def reviewer_spam_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signs of canned or bought reviews for every reviewer."""
    return spam_signals(read_reviews(spark, source_dir))


REVIEWER_SPAM_SIGNALS_SQL = f"""
WITH copied AS (SELECT reviewText FROM reviews WHERE reviewText <> ''
                GROUP BY reviewText HAVING count(DISTINCT asin) > 1),
days AS (SELECT reviewerID, {q.utc_date()} AS day, count(*) AS n FROM reviews GROUP BY ALL),
busiest AS (SELECT reviewerID, max(n) AS n FROM days GROUP BY reviewerID)
SELECT reviewerID, count(*) AS reviews,
       count(*) FILTER (WHERE reviewText IN (FROM copied)) AS copied_reviews,
       any_value(b.n) AS busiest_day_reviews,
       avg(CASE WHEN overall = 5 THEN 1.0 ELSE 0.0 END) AS five_star_share
FROM reviews JOIN busiest b USING (reviewerID) GROUP BY reviewerID
"""
