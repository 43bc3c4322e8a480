"""Jobs joining reviews to the catalog: product ratings, enriched reviews, category statistics.

Reviews outnumber products by far, so wherever the result allows, reviews are first reduced to
one row per asin (partial aggregation before the shuffle) and only that reduced table is joined
to the catalog. Joins on asin are left to adaptive execution, which handles the popular products
with its skew-join split; the catalog side is never broadcast without a size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import first_category, present, text_year, vote_counts
from revscope.functions.literals import decode_categories, first_entry, with_decoded
from revscope.operators.graph import neighbor_prices
from revscope.operators.relational import enrich
from revscope.operators.profile import corr_matrix, moments
from revscope.operators.stats import combined_sums, correlation_from_sums, keyed_y_sums
from revscope.plans import sql_fragments as q
from revscope.plans.catalog import imputed_columns, lookup_products, price_fill_values
from revscope.sources.sinks import write_table
from revscope.sources.tables import distinct_products, read_products, read_reviews
from revscope.workspace import job_dir


def ratings_per_asin(reviews: DataFrame) -> DataFrame:
    """(asin, meanRating, countRating) over all reviews, repeats counting each time."""
    return reviews.groupBy("asin").agg(
        F.avg("overall").alias("meanRating"), F.count(F.lit(1)).alias("countRating")
    )


def product_rating_table(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct catalog asin; both values NULL (not 0) for an unreviewed product."""
    keys = products.select("asin").distinct()
    return keys.join(ratings_per_asin(reviews), "asin", "left")


def product_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the per-product rating table keyed by asin (replacing earlier output)."""
    table = product_rating_table(read_reviews(spark, source_dir), read_products(spark, source_dir))
    return write_table(table, job_dir(spark, "product_ratings", source_dir), sort_within=["asin"])


PRODUCT_RATINGS_SQL = """
SELECT p.asin, r.meanRating, r.countRating
FROM (SELECT DISTINCT asin FROM products) p
LEFT JOIN (SELECT asin, avg(overall) AS meanRating, count(*) AS countRating
           FROM reviews GROUP BY asin) r USING (asin)
"""


def rating_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Mean, sample variance and NULL count of meanRating and countRating over product rows."""
    rated = products.select("asin").join(ratings_per_asin(reviews), "asin", "left")
    return moments(rated, ["meanRating", "countRating"])


def rating_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`rating_summary` of the stored reviews and catalog."""
    return rating_summary(read_reviews(spark, source_dir), read_products(spark, source_dir))


RATING_REPORT_SQL = """
WITH t AS (SELECT p.asin, r.meanRating, r.countRating FROM products p
           LEFT JOIN (SELECT asin, avg(overall) AS meanRating, count(*) AS countRating
                      FROM reviews GROUP BY asin) r USING (asin))
SELECT count(*) AS count_total,
       avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating,
       count(*) FILTER (WHERE meanRating IS NULL) AS numNulls_meanRating,
       avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating,
       count(*) FILTER (WHERE countRating IS NULL) AS numNulls_countRating
FROM t
"""


def _product_categories(products: DataFrame, blank_as_null: bool) -> DataFrame:
    return distinct_products(products).select(
        "asin",
        first_category(decode_categories("categories"), blank_as_null).alias("category"),
        present("price").alias("price"),
    )


def category_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first category of reviewed products: reviews, reviewers, products, mean rating.

    Reviews are reduced to (asin, reviewer) pairs before the join to the catalog.
    """
    reviews = read_reviews(spark, source_dir)
    pairs = reviews.groupBy("asin", "reviewerID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"), F.count("overall").alias("k")
    )
    cats = _product_categories(read_products(spark, source_dir), blank_as_null=False)
    joined = enrich(pairs, cats.select("asin", "category"), "asin", "inner")
    return joined.groupBy("category").agg(
        F.sum("n").alias("reviews"),
        F.count_distinct("reviewerID").alias("reviewers"),
        F.count_distinct("asin").alias("products"),
        F.try_divide(F.sum("s"), F.sum("k")).alias("mean_rating"),
    )


_CATS_SQL = f"""
cats AS (SELECT asin, {q.first_category()} AS category, {q.present()} AS price
         FROM (SELECT DISTINCT ON (asin) * FROM products))
"""

CATEGORY_RATING_STATS_SQL = f"""
WITH {_CATS_SQL}
SELECT c.category, count(*) AS reviews, count(DISTINCT r.reviewerID) AS reviewers,
       count(DISTINCT r.asin) AS products, avg(r.overall) AS mean_rating
FROM reviews r JOIN cats c USING (asin)
GROUP BY c.category
"""


def price_rating_corr_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first category, Pearson correlation of product price and review rating over reviews.

    Price is constant within a product, so reviews are reduced to per-asin sums first and the
    correlation is assembled from combined sums after the join.
    """
    per_asin = read_reviews(spark, source_dir).groupBy("asin").agg(*keyed_y_sums("overall"))
    cats = _product_categories(read_products(spark, source_dir), blank_as_null=False).where(
        F.col("price").isNotNull()
    )
    joined = per_asin.join(cats, "asin", "inner")
    sums = joined.groupBy("category").agg(*combined_sums("price"))
    return sums.where(F.col("n") > 0).select(
        "category", F.col("n").cast("bigint").alias("n"), correlation_from_sums().alias("corr")
    )


PRICE_RATING_CORR_BY_CATEGORY_SQL = f"""
WITH {_CATS_SQL}
SELECT c.category, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(c.price) < max(c.price)
                 AND min(r.overall) < max(r.overall)
            THEN corr(c.price, r.overall) END AS corr
FROM reviews r JOIN cats c USING (asin)
WHERE c.price IS NOT NULL
GROUP BY c.category
"""


def enriched_review_table(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every review with its product's title, present price and first category (blank as NULL).

    The output is as large as the reviews; adaptive execution splits the tasks of products that
    draw many of them.
    """
    cats = distinct_products(products).select(
        "asin",
        "title",
        present("price").alias("price"),
        first_category(decode_categories("categories"), blank_as_null=True).alias("category"),
    )
    joined = enrich(
        reviews.select("reviewerID", "asin", "overall", "unixReviewTime"), cats, "asin", "left"
    )
    return joined.select(
        "reviewerID", "asin", "overall", "unixReviewTime", "title", "price", "category"
    )


def enriched_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with product attributes; reviews of unknown products keep NULL attributes."""
    return enriched_review_table(
        read_reviews(spark, source_dir), read_products(spark, source_dir)
    )


ENRICHED_REVIEWS_SQL = f"""
SELECT r.reviewerID, r.asin, r.overall, r.unixReviewTime, p.title, {q.present('p.price')} AS price,
       {q.first_category('p.categories', blank_as_null=True)} AS category
FROM reviews r LEFT JOIN (SELECT DISTINCT ON (asin) * FROM products) p USING (asin)
"""


def top_reviewed_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k most-reviewed asins (catalog or not) with mean rating and catalog title.

    The ranking runs once (top-k per task, then merged) and its k rows come back to the driver;
    their ids then become an ``IN`` filter pushed into the catalog scan, so only those products
    are read for titles.
    """
    reviews = read_reviews(spark, source_dir)
    order = [F.col("reviews").desc(), F.col("asin").asc()]
    top = (
        reviews.groupBy("asin")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("mean_rating"))
        .orderBy(*order)
        .limit(k)
        .collect()
    )
    ranked = spark.createDataFrame(
        [(i + 1, r["asin"], r["reviews"], r["mean_rating"]) for i, r in enumerate(top)],
        "rank int, asin string, reviews bigint, mean_rating double",
    )
    titles = distinct_products(
        lookup_products(read_products(spark, source_dir), [r["asin"] for r in top])
    ).select("asin", "title")
    return ranked.join(titles, "asin", "left").select(
        "rank", "asin", "reviews", "mean_rating", "title"
    )


TOP_REVIEWED_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t.reviews DESC, t.asin) AS INTEGER) AS rank,
       t.asin, t.reviews, t.mean_rating, p.title
FROM (SELECT asin, count(*) AS reviews, avg(overall) AS mean_rating FROM reviews
      GROUP BY asin ORDER BY reviews DESC, asin LIMIT 10) t
LEFT JOIN (SELECT DISTINCT ON (asin) asin, title FROM products) p USING (asin)
"""

REVIEW_MEASURES = ["overall", "price", "helpful_votes", "total_votes", "year"]
_PER_REVIEW = ["overall", "helpful_votes", "total_votes", "year"]


def review_corr_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations of all pairs of five review measures (25 ordered pairs).

    Four measures live on the review row and are correlated in one aggregation over reviews,
    with no join. Price is constant within a product, so its pairs come from per-product sums
    of the other measures joined to the priced catalog -- a join of one row per product, not
    of every review.
    """
    reviews = read_reviews(spark, source_dir)
    helpful, total = vote_counts("helpful")
    measures = reviews.select(
        "asin",
        F.col("overall").cast("double").alias("overall"),
        helpful.cast("double").alias("helpful_votes"),
        total.cast("double").alias("total_votes"),
        text_year("reviewTime").cast("double").alias("year"),
    )
    within = corr_matrix(measures, _PER_REVIEW)

    per_asin = measures.groupBy("asin").agg(
        F.count(F.lit(1)).alias("rows"),
        *[s for m in _PER_REVIEW for s in keyed_y_sums(m, f"{m}__")],
    )
    prices = (
        distinct_products(read_products(spark, source_dir))
        .select("asin", present("price").alias("price"))
        .where(F.col("price").isNotNull())
    )
    joined = per_asin.join(prices, "asin", "inner").withColumns(
        {
            "price__n": F.col("rows"),
            "price__sy": F.col("rows") * F.col("price"),
            "price__syy": F.col("rows") * F.col("price") * F.col("price"),
            "price__ymin": F.col("price"),
            "price__ymax": F.col("price"),
        }
    )
    others = _PER_REVIEW + ["price"]
    sums = joined.agg(*[c for m in others for c in combined_sums("price", f"{m}__")])
    pairs = []
    for m in others:
        n = F.coalesce(F.col(f"{m}__n"), F.lit(0)).cast("bigint")
        r = correlation_from_sums(f"{m}__")
        pairs.append(F.struct(F.lit("price").alias("col_a"), F.lit(m).alias("col_b"),
                              n.alias("n"), r.alias("corr")))
        if m != "price":
            pairs.append(F.struct(F.lit(m).alias("col_a"), F.lit("price").alias("col_b"),
                                  n.alias("n"), r.alias("corr")))
    with_price = sums.select(F.inline(F.array(*pairs)))
    return within.unionByName(with_price)


def _pair_sql(a: str, b: str) -> str:
    return f"""
SELECT '{a}' AS col_a, '{b}' AS col_b,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0
             AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN corr({b}, {a}) END AS corr
FROM m"""


REVIEW_CORR_MATRIX_SQL = (
    f"""WITH m AS (
SELECT CAST(r.overall AS DOUBLE) AS overall, CAST({q.present('p.price')} AS DOUBLE) AS price,
       CAST({q.helpful_votes('r.helpful')} AS DOUBLE) AS helpful_votes,
       CAST({q.total_votes('r.helpful')} AS DOUBLE) AS total_votes,
       CAST({q.text_year('r.reviewTime')} AS DOUBLE) AS year
FROM reviews r LEFT JOIN (SELECT DISTINCT ON (asin) * FROM products) p USING (asin))"""
    + " UNION ALL ".join(_pair_sql(a, b) for a in REVIEW_MEASURES for b in REVIEW_MEASURES)
)


def product_feature_rows(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One feature row per distinct asin (see :func:`product_feature_table`)."""
    distinct = distinct_products(products)
    mean, median = price_fill_values(distinct)
    ratings = ratings_per_asin(reviews)
    also_viewed = neighbor_prices(distinct, "also_viewed").select(
        "asin",
        F.col("listed").alias("countAlsoViewed"),
        F.col("mean_price").alias("meanPriceAlsoViewed"),
    )
    rank = first_entry("rank_map")
    base = with_decoded(distinct, {"salesRank": "rank_map"}).select(
        "asin",
        first_category(decode_categories("categories"), blank_as_null=True).alias("category"),
        rank["key"].alias("bestSalesCategory"),
        rank["value"].alias("bestSalesRank"),
        *imputed_columns(mean, median),
    )
    return (
        base.join(ratings, "asin", "left")
        .join(also_viewed, "asin", "left")
        .select(
            "asin",
            "meanRating",
            "countRating",
            "category",
            "bestSalesCategory",
            "bestSalesRank",
            "countAlsoViewed",
            "meanPriceAlsoViewed",
            "meanImputedPrice",
            "medianImputedPrice",
            "unknownImputedTitle",
        )
    )


def product_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product features: ratings, category, first sales rank, also-viewed stats, imputations.

    All parts are keyed by asin, so the joins line up on one hash partitioning of asin. The
    table is written keyed by asin, replacing earlier output.
    """
    needed = ["asin", "categories", "salesRank", "related", "price", "title"]
    catalog = distinct_products(read_products(spark, source_dir).select(*needed)).persist()
    try:
        # The deduplicated catalog feeds four branches (features, prices for the fill values,
        # neighbour lists and neighbour prices); it is computed once and released after the
        # write.
        rows = product_feature_rows(read_reviews(spark, source_dir), catalog)
        return write_table(
            rows, job_dir(spark, "product_feature_table", source_dir), sort_within=["asin"]
        )
    finally:
        catalog.unpersist()


PRODUCT_FEATURE_TABLE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (asin) * FROM products),
r AS (SELECT asin, avg(overall) AS meanRating, count(*) AS countRating FROM reviews GROUP BY asin),
prices AS (SELECT asin, {q.present()} AS price FROM d),
s AS (SELECT avg(price) AS m, quantile_disc(price, 0.5) AS md FROM prices),
lists AS (SELECT asin, {q.related_list('also_viewed')} AS ids FROM d),
e AS (SELECT l.asin, unnest(l.ids) AS target FROM lists l WHERE l.ids IS NOT NULL),
av AS (SELECT l.asin, CAST(len(l.ids) AS INTEGER) AS countAlsoViewed,
              (SELECT avg(p.price) FROM e JOIN prices p ON p.asin = e.target
               WHERE e.asin = l.asin) AS meanPriceAlsoViewed
       FROM lists l WHERE l.ids IS NOT NULL)
SELECT d.asin, r.meanRating, r.countRating,
       {q.first_category('d.categories', blank_as_null=True)} AS category,
       {q.sales_rank_keys('d.salesRank')}[1] AS bestSalesCategory,
       {q.sales_rank_values('d.salesRank')}[1] AS bestSalesRank,
       av.countAlsoViewed, av.meanPriceAlsoViewed,
       coalesce({q.present('d.price')}, (SELECT m FROM s)) AS meanImputedPrice,
       coalesce({q.present('d.price')}, (SELECT md FROM s)) AS medianImputedPrice,
       coalesce(d.title, 'unknown') AS unknownImputedTitle
FROM d LEFT JOIN r USING (asin) LEFT JOIN av USING (asin)
"""


def category_review_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first category ('' kept, missing as NULL) and UTC calendar year: reviews and mean
    rating of reviews of catalog products.

    Reviews are first reduced to one row per (asin, year), so the catalog join sees at most
    one row per product and year however popular the product is.
    """
    from revscope.functions.columns import calendar_year

    per_asin_year = read_reviews(spark, source_dir).groupBy(
        "asin", calendar_year("unixReviewTime").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("overall").alias("s"),
        F.count("overall").alias("k"),
    )
    cats = _product_categories(read_products(spark, source_dir), blank_as_null=False)
    joined = per_asin_year.join(cats.select("asin", "category"), "asin", "inner")
    return joined.groupBy("category", "year").agg(
        F.sum("n").alias("reviews"), F.try_divide(F.sum("s"), F.sum("k")).alias("mean_rating")
    )


CATEGORY_REVIEW_TREND_SQL = f"""
WITH {_CATS_SQL}
SELECT c.category, CAST(year(DATE '1970-01-01' + CAST(floor(r.unixReviewTime / 86400) AS INTEGER))
                        AS INTEGER) AS year,
       count(*) AS reviews, avg(r.overall) AS mean_rating
FROM reviews r JOIN cats c USING (asin)
GROUP BY 1, 2
"""
