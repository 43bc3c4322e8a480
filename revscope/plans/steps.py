"""Single-operator jobs: each applies one library operator to the full review or catalog tables.

They make every operator runnable on its own over real data, which is how a data team checks
and reuses one step of a larger report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from revscope.functions.columns import (
    all_related,
    calendar_year,
    epoch_year,
    first_category,
    present,
    round_half_even,
    text_year,
    tokenize,
    vote_counts,
    related_count as related_count_of,
)
from revscope.functions.literals import decode_categories, first_entry, with_decoded
from revscope.operators import relational as rel
from revscope.operators.graph import neighbor_prices
from revscope.operators.profile import describe, moments, null_percent, value_counts
from revscope.operators.stats import combined_sums, correlation_from_sums, keyed_y_sums
from revscope.plans import sql_fragments as q
from revscope.plans.catalog import decoded_products
from revscope.plans.quality import QUALITY_REPORT_SQL, quality_rows
from revscope.plans.ratings import ratings_per_asin
from revscope.sources.sinks import write_json_report
from revscope.sources.tables import distinct_products, read_features, read_products, read_reviews
from revscope.workspace import job_dir

RELATIONS = ("also_viewed", "also_bought", "bought_together", "buy_after_viewing")


def decode_literals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog row with its literal columns decoded and a per-row count of failures."""
    return decoded_products(read_products(spark, source_dir))


def json_report_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quality report rows as JSON (NULLs kept) and read them back."""
    rows = quality_rows(read_reviews(spark, source_dir), read_products(spark, source_dir))
    path = job_dir(spark, "json_report_sink", source_dir)
    write_json_report(rows, path)
    schema = "question string, item string, value double"
    return spark.read.schema(schema).json(path)


JSON_REPORT_SINK_SQL = QUALITY_REPORT_SQL


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews projected to four columns and renamed to reviewer_id, product_id, rating, review_time."""
    mapping = {"reviewerID": "reviewer_id", "asin": "product_id", "overall": "rating",
               "unixReviewTime": "review_time"}
    return rel.project(read_reviews(spark, source_dir), mapping)


PROJECT_RENAME_SQL = """
SELECT reviewerID AS reviewer_id, asin AS product_id, overall AS rating,
       unixReviewTime AS review_time FROM reviews
"""


def cast_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with the rating cast to int and the epoch seconds to double (misfits become NULL)."""
    reviews = read_reviews(spark, source_dir).select("reviewerID", "asin", "overall", "unixReviewTime")
    return rel.cast_columns(reviews, {"overall": "int", "unixReviewTime": "double"})


CAST_COLUMNS_SQL = """
SELECT reviewerID, asin, TRY_CAST(overall AS INTEGER) AS overall,
       CAST(unixReviewTime AS DOUBLE) AS unixReviewTime FROM reviews
"""


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-star reviews (the equality filter is pushed into the Parquet scan)."""
    reviews = read_reviews(spark, source_dir).select("reviewerID", "asin", "overall", "unixReviewTime")
    return rel.filter_equals(reviews, "overall", 5.0)


FILTER_EQUALS_SQL = """
SELECT reviewerID, asin, overall, unixReviewTime FROM reviews WHERE overall = 5.0
"""


def drop_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews joined to their product's price, keeping only pairs with both values present."""
    reviews = read_reviews(spark, source_dir).select("reviewerID", "asin", "overall")
    prices = distinct_products(read_products(spark, source_dir)).select("asin", "price")
    joined = rel.enrich(reviews, prices, "asin", "inner")
    return rel.drop_missing(joined, ["overall", "price"]).select("asin", "reviewerID", "overall", "price")


DROP_MISSING_SQL = """
SELECT r.asin, r.reviewerID, r.overall, p.price
FROM reviews r JOIN (SELECT DISTINCT ON (asin) asin, price FROM products) p USING (asin)
WHERE r.overall IS NOT NULL AND NOT isnan(r.overall) AND p.price IS NOT NULL AND NOT isnan(p.price)
"""


def vote_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review's vote text with its parsed helpful and total votes."""
    helpful, total = vote_counts("helpful")
    return read_reviews(spark, source_dir).select(
        "reviewerID", "asin", "helpful", helpful.alias("helpful_votes"), total.alias("total_votes")
    )


VOTE_SPLIT_SQL = f"""
SELECT reviewerID, asin, helpful, {q.helpful_votes()} AS helpful_votes,
       {q.total_votes()} AS total_votes FROM reviews
"""


def year_from_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review's date text with the year read from its last four characters."""
    return read_reviews(spark, source_dir).select(
        "reviewerID", "asin", "reviewTime", text_year("reviewTime").alias("year")
    )


YEAR_FROM_TEXT_SQL = f"SELECT reviewerID, asin, reviewTime, {q.text_year()} AS year FROM reviews"


def year_from_epoch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review's epoch seconds with the 365-day year and the UTC calendar year."""
    return read_reviews(spark, source_dir).select(
        "reviewerID",
        "asin",
        "unixReviewTime",
        epoch_year("unixReviewTime").alias("epoch_year"),
        calendar_year("unixReviewTime").alias("calendar_year"),
    )


YEAR_FROM_EPOCH_SQL = f"""
SELECT reviewerID, asin, unixReviewTime, {q.epoch_year()} AS epoch_year,
       {q.calendar_year()} AS calendar_year FROM reviews
"""


def first_category_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog row: first category with '' kept, and with '' as NULL."""
    cats = decode_categories("categories")
    return read_products(spark, source_dir).select(
        "asin",
        first_category(cats, blank_as_null=False).alias("category"),
        first_category(cats, blank_as_null=True).alias("category_or_null"),
    )


FIRST_CATEGORY_NAMES_SQL = f"""
SELECT asin, {q.first_category()} AS category,
       {q.first_category(blank_as_null=True)} AS category_or_null FROM products
"""


def first_map_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog row, the first sales-rank entry in written order."""
    products = with_decoded(read_products(spark, source_dir), {"salesRank": "rank_map"})
    entry = first_entry("rank_map")
    return products.select(
        "asin", entry["key"].alias("bestSalesCategory"), entry["value"].alias("bestSalesRank")
    )


FIRST_MAP_ENTRY_SQL = f"""
SELECT asin, {q.sales_rank_keys()}[1] AS bestSalesCategory,
       {q.sales_rank_values()}[1] AS bestSalesRank FROM products
"""


def explode_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog row, one row per sales-rank entry; rows without entries keep one NULL row."""
    products = with_decoded(read_products(spark, source_dir), {"salesRank": "rank_map"})
    return rel.explode_map(products, "rank_map", ["asin"], outer=True)


EXPLODE_MAP_SQL = f"""
SELECT asin, ks[i] AS key, vs[i] AS value
FROM (SELECT asin, ks, vs,
             unnest(CASE WHEN coalesce(len(ks), 0) = 0 THEN [NULL::INTEGER]
                         ELSE range(1, len(ks) + 1)::INTEGER[] END) AS i
      FROM (SELECT asin, {q.sales_rank_keys()} AS ks, {q.sales_rank_values()} AS vs
            FROM products))
"""


def related_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog row, the length of each relation's list (NULL when the relation is absent)."""
    products = with_decoded(read_products(spark, source_dir), {"related": "related_map"})
    return products.select(
        "asin", *[related_count_of("related_map", r).alias(r) for r in RELATIONS]
    )


RELATED_COUNT_SQL = "SELECT asin, " + ", ".join(
    f"CAST(len({q.related_list(r)}) AS INTEGER) AS {r}" for r in RELATIONS
) + " FROM products"


def flatten_map_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog row, the ids of all relations in one list (NULL without a related map)."""
    products = with_decoded(read_products(spark, source_dir), {"related": "related_map"})
    return products.select("asin", all_related("related_map").alias("related_ids"))


def tokenize_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog row, the lower-cased title split at single spaces ('unknown' when missing)."""
    return read_products(spark, source_dir).select(
        "asin", tokenize(F.coalesce(F.col("title"), F.lit("unknown"))).alias("tokens")
    )


def rounded_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reviewed asin, the mean rating and its value rounded to 2 decimals, ties to even."""
    per_asin = ratings_per_asin(read_reviews(spark, source_dir))
    return per_asin.select(
        "asin", "meanRating", round_half_even("meanRating", 2).alias("meanRating_2dp")
    )


ROUNDED_RATINGS_SQL = f"""
SELECT asin, avg(overall) AS meanRating, {q.round2('avg(overall)')} AS meanRating_2dp
FROM reviews GROUP BY asin
"""


def join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review of a catalog product with the product's price (NaN as NULL)."""
    reviews = read_reviews(spark, source_dir).select("reviewerID", "asin", "overall")
    prices = distinct_products(read_products(spark, source_dir)).select(
        "asin", present("price").alias("price")
    )
    return rel.enrich(reviews, prices, "asin", "inner").select(
        "asin", "reviewerID", "overall", "price"
    )


JOIN_INNER_SQL = f"""
SELECT r.asin, r.reviewerID, r.overall, {q.present('p.price')} AS price
FROM reviews r JOIN (SELECT DISTINCT ON (asin) asin, price FROM products) p USING (asin)
"""


def neighbor_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per distinct product, the mean present price of its also-viewed neighbours (or NULL)."""
    distinct = distinct_products(read_products(spark, source_dir))
    stats = neighbor_prices(distinct, "also_viewed").select(
        "asin", F.col("mean_price").alias("meanPriceAlsoViewed")
    )
    return distinct.select("asin").join(stats, "asin", "left")


def dangling_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct reviewed product ids that the catalog lacks."""
    return rel.dangling_keys(
        read_reviews(spark, source_dir), "asin", read_products(spark, source_dir), "asin"
    )


DANGLING_KEYS_SQL = """
SELECT DISTINCT asin FROM reviews
WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
"""


def key_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review row flagged by whether its product id is in the catalog."""
    reviews = read_reviews(spark, source_dir).select("reviewerID", "asin", "unixReviewTime")
    products = read_products(spark, source_dir)
    return rel.flag_membership(reviews, "asin", products, "asin", "in_catalog")


KEY_MEMBERSHIP_SQL = """
SELECT reviewerID, asin, unixReviewTime,
       asin IN (SELECT asin FROM products WHERE asin IS NOT NULL) AS in_catalog FROM reviews
"""


def group_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reviewed asin: count, mean, min and sum of the rating."""
    return rel.aggregate(
        read_reviews(spark, source_dir), ["asin"], {"overall": ["count", "mean", "min", "sum"]}
    )


GROUP_AGGREGATE_SQL = """
SELECT asin, count(overall) AS count_overall, avg(overall) AS mean_overall,
       min(overall) AS min_overall, sum(overall) AS sum_overall FROM reviews GROUP BY asin
"""


def category_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows per first category, the most frequent first ('' kept, missing ones skipped)."""
    cats = read_products(spark, source_dir).select(
        first_category(decode_categories("categories"), False).alias("category")
    )
    return value_counts(cats, "category", "products")


CATEGORY_VALUE_COUNTS_SQL = f"""
SELECT category, count(*) AS products
FROM (SELECT {q.first_category()} AS category FROM products)
WHERE category IS NOT NULL GROUP BY category
"""


def _product_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    distinct = distinct_products(read_products(spark, source_dir))
    ratings = ratings_per_asin(read_reviews(spark, source_dir))
    return distinct.select("asin", present("price").alias("price")).join(ratings, "asin", "left")


def describe_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, std, min, interpolated quartiles and max of price and rating aggregates."""
    return describe(_product_measures(spark, source_dir), ["price", "meanRating", "countRating"])


_MEASURES_SQL = """
WITH m AS (SELECT p.asin, CASE WHEN NOT isnan(p.price) THEN p.price END AS price,
                  r.meanRating, CAST(r.countRating AS DOUBLE) AS countRating
           FROM (SELECT DISTINCT ON (asin) asin, price FROM products) p
           LEFT JOIN (SELECT asin, avg(overall) AS meanRating, count(*) AS countRating
                      FROM reviews GROUP BY asin) r USING (asin))
"""

DESCRIBE_EXACT_SQL = _MEASURES_SQL + " UNION ALL ".join(
    f"""SELECT '{c}' AS measure, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM m"""
    for c in ["price", "meanRating", "countRating"]
)


def describe_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`describe_exact` with approximate quartiles (rank error at most n / 10000)."""
    return describe(
        _product_measures(spark, source_dir), ["price", "meanRating", "countRating"], exact=False
    )


def null_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of missing values in every column of both tables (NaN counts as missing)."""
    return null_percent(read_reviews(spark, source_dir), "reviews.").unionByName(
        null_percent(read_products(spark, source_dir), "products.")
    )


def _null_sql(table: str, cols: list[str], nan_cols: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}.{c}' AS item, 100.0 * avg(CASE WHEN {c} IS NULL"
        + (f" OR isnan({c})" if c in nan_cols else "")
        + f" THEN 1.0 ELSE 0.0 END) AS value FROM {table}"
        for c in cols
    )


NULL_SHARES_SQL = (
    _null_sql("reviews", ["reviewerID", "asin", "reviewerName", "helpful", "reviewText",
                          "overall", "summary", "unixReviewTime", "reviewTime"], ("overall",))
    + " UNION ALL "
    + _null_sql("products", ["asin", "salesRank", "imUrl", "categories", "title",
                             "description", "price", "related", "brand"], ("price",))
)


def pearson_corr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of product price and review rating over reviews of priced products.

    Reviews meet the price as one row of sums for each product.
    """
    per_asin = read_reviews(spark, source_dir).groupBy("asin").agg(*keyed_y_sums("overall"))
    priced = distinct_products(read_products(spark, source_dir)).select(
        "asin", present("price").alias("price")
    )
    sums = per_asin.join(priced.where(F.col("price").isNotNull()), "asin").agg(*combined_sums("price"))
    return sums.select(F.coalesce("n", F.lit(0)).alias("n"), correlation_from_sums().alias("corr"))


PEARSON_CORR_SQL = f"""
SELECT count(*) FILTER (WHERE price IS NOT NULL AND overall IS NOT NULL) AS n,
       corr(overall, price) AS corr
FROM ({JOIN_INNER_SQL})
"""


def column_moments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and mean, sample variance and NULL count of price and rating aggregates."""
    return moments(_product_measures(spark, source_dir), ["price", "meanRating", "countRating"])


COLUMN_MOMENTS_SQL = _MEASURES_SQL + "SELECT count(*) AS count_total, " + ", ".join(
    f"avg({c}) AS mean_{c}, var_samp({c}) AS variance_{c}, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS numNulls_{c}"
    for c in ["price", "meanRating", "countRating"]
) + " FROM m"


def count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct reviewers, reviewed products and reviewer names."""
    return rel.distinct_counts(
        read_reviews(spark, source_dir), ["reviewerID", "asin", "reviewerName"]
    )


COUNT_DISTINCT_SQL = """
SELECT count(DISTINCT reviewerID) AS countDistinct_reviewerID,
       count(DISTINCT asin) AS countDistinct_asin,
       count(DISTINCT reviewerName) AS countDistinct_reviewerName FROM reviews
"""


def count_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows meeting several quality conditions, from one aggregation."""
    p = read_products(spark, source_dir)
    return rel.count_where(
        p,
        {
            "title_missing": F.col("title").isNull(),
            "title_unknown": F.col("title") == "unknown",
            "price_missing": F.col("price").isNull() | F.isnan("price"),
            "price_zero": F.col("price") == 0.0,
            "brand_present": F.col("brand").isNotNull(),
        },
    )


COUNT_WHERE_SQL = """
SELECT count(*) FILTER (WHERE title IS NULL) AS title_missing,
       count(*) FILTER (WHERE title = 'unknown') AS title_unknown,
       count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price_missing,
       count(*) FILTER (WHERE price = 0.0) AS price_zero,
       count(*) FILTER (WHERE brand IS NOT NULL) AS brand_present FROM products
"""


def vector_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Element-wise mean of the training feature vectors."""
    return rel.vector_mean(read_features(spark, source_dir, "train"), "features")


VECTOR_MEAN_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, avg(features[{i + 1}]) AS mean FROM features_train" for i in range(8)
)


def preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first five catalog rows in asin order."""
    return rel.preview(read_products(spark, source_dir), n, ["asin"])


PREVIEW_SQL = "SELECT * FROM products ORDER BY asin LIMIT 5"


def _imputed(spark, source_dir, strategy, value=None) -> DataFrame:
    products = read_products(spark, source_dir).select("asin", "price", "title")
    if strategy == "constant":
        return rel.impute(products, "title", "constant", "filled_title", value).select(
            "asin", "title", "filled_title"
        )
    return rel.impute(products, "price", strategy, "filled_price").select(
        "asin", present("price").alias("price"), "filled_price"
    )


def impute_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog prices with NULL and NaN filled by the mean present price."""
    return _imputed(spark, source_dir, "mean")


IMPUTE_MEAN_SQL = f"""
SELECT asin, {q.present()} AS price,
       coalesce({q.present()}, (SELECT avg({q.present()}) FROM products)) AS filled_price
FROM products
"""


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog prices filled by an observed approximate median (rank error 0.1%)."""
    return _imputed(spark, source_dir, "median")


def impute_constant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog titles with NULL filled by 'unknown'; empty titles stay."""
    return _imputed(spark, source_dir, "constant", "unknown")


IMPUTE_CONSTANT_SQL = "SELECT asin, title, coalesce(title, 'unknown') AS filled_title FROM products"
