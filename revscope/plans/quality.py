"""Data-quality jobs: missing values, dangling product references, membership flags, and the
combined quality report.

Membership questions ("is this id in the catalog?") are answered with anti and semi joins on the
executors; reviews are first reduced to one row per asin so the join input is the set of ids,
not the review rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import first_category, present, round_half_even
from revscope.functions.literals import decode_categories
from revscope.operators.graph import all_related_ids
from revscope.operators.profile import missing_percents
from revscope.operators.stats import combined_sums, correlation_from_sums, keyed_y_sums
from revscope.plans import sql_fragments as q
from revscope.sources.sinks import write_json_report, write_table
from revscope.sources.tables import distinct_products, read_products, read_reviews
from revscope.workspace import job_dir, table_path


def _catalog_ids(products: DataFrame) -> DataFrame:
    return products.select("asin").distinct()


def dangling_review_ids(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(asin, reviews) for reviewed ids with no catalog row of exactly that asin."""
    per_asin = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    return per_asin.join(_catalog_ids(products), "asin", "left_anti")


def dangling_review_asins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewed product ids missing from the catalog, with how many reviews name each."""
    return dangling_review_ids(read_reviews(spark, source_dir), read_products(spark, source_dir))


DANGLING_REVIEW_ASINS_SQL = """
SELECT asin, count(*) AS reviews FROM reviews
WHERE asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
GROUP BY asin
"""


def dangling_related_ids(products: DataFrame) -> DataFrame:
    """(asin, sources, occurrences) for ids in related lists that name no catalog product."""
    edges = all_related_ids(distinct_products(products))
    # Aggregate per listed id first (partial counts per task), so the anti join sees one row
    # per id however often a popular id is listed.
    per_id = edges.groupBy(F.col("target").alias("asin")).agg(
        F.count_distinct("source").alias("sources"), F.count(F.lit(1)).alias("occurrences")
    )
    return per_id.join(_catalog_ids(products), "asin", "left_anti")


def dangling_related_asins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids in related lists missing from the catalog, with listing products and occurrences."""
    return dangling_related_ids(read_products(spark, source_dir))


DANGLING_RELATED_ASINS_SQL = f"""
WITH e AS (SELECT asin AS source, unnest({q.related_ids()}) AS target
           FROM (SELECT DISTINCT ON (asin) * FROM products))
SELECT target AS asin, count(DISTINCT source) AS sources, count(*) AS occurrences
FROM e WHERE target NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
GROUP BY target
"""


def membership_flags(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(asin, has_reviews, is_related) per distinct catalog asin."""
    ids = _catalog_ids(products)
    reviewed = reviews.select("asin").distinct().withColumn("has_reviews", F.lit(True))
    listed = (
        all_related_ids(distinct_products(products))
        .select(F.col("target").alias("asin"))
        .distinct()
        .withColumn("is_related", F.lit(True))
    )
    return (
        ids.join(reviewed, "asin", "left")
        .join(listed, "asin", "left")
        .select(
            "asin",
            F.coalesce("has_reviews", F.lit(False)).alias("has_reviews"),
            F.coalesce("is_related", F.lit(False)).alias("is_related"),
        )
    )


def product_membership_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per distinct catalog asin: whether it has reviews and whether any related list names it."""
    return membership_flags(read_reviews(spark, source_dir), read_products(spark, source_dir))


PRODUCT_MEMBERSHIP_FLAGS_SQL = f"""
WITH ids AS (SELECT DISTINCT asin FROM products),
listed AS (SELECT DISTINCT unnest({q.related_ids()}) AS asin
           FROM (SELECT DISTINCT ON (asin) * FROM products))
SELECT asin, asin IN (SELECT asin FROM reviews) AS has_reviews,
       asin IN (SELECT asin FROM listed) AS is_related
FROM ids
"""


def _answers(table: DataFrame, values: dict[tuple[str, str], Column]) -> DataFrame:
    """(question, item, value) rows of aggregates that are all taken in one pass over ``table``."""
    rows = [
        F.struct(
            F.lit(question).alias("question"),
            F.lit(item).alias("item"),
            value.cast("double").alias("value"),
        )
        for (question, item), value in values.items()
    ]
    return table.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def quality_rows(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The report as (question, item, value) rows.

    q1 percent missing per column; q2 price/rating correlation over reviews of priced products;
    q3 price mean, std, interpolated median, min, max over product rows; q4 product rows per
    first category ('' kept); q5 and q6 flags for dangling review and related ids. q1-q3 are
    rounded to two decimals, ties to even.
    """

    def rounded(values: dict[tuple[str, str], Column]) -> dict[tuple[str, str], Column]:
        return {key: round_half_even(value, 2) for key, value in values.items()}

    in_reviews = {("q1", f"reviews.{c}"): v for c, v in missing_percents(reviews).items()}
    p = present("price")
    in_products = {("q1", f"products.{c}"): v for c, v in missing_percents(products).items()} | {
        ("q3", "mean"): F.avg(p),
        ("q3", "std"): F.stddev_samp(p),
        ("q3", "50%"): F.percentile(p, 0.5),
        ("q3", "min"): F.min(p),
        ("q3", "max"): F.max(p),
    }

    # One join of the reviewed ids to the catalog answers q2 and q5.
    per_asin = reviews.groupBy("asin").agg(*keyed_y_sums("overall"))
    catalog = distinct_products(products).select(
        "asin", present("price").alias("price"), F.lit(True).alias("known")
    )
    joined = per_asin.join(catalog, "asin", "left")
    # A missing id names no product, so it isn't dangling.
    dangling = F.coalesce(F.max(F.col("known").isNull() & F.col("asin").isNotNull()), F.lit(False))
    priced = {
        c: F.when(F.col("price").isNotNull(), F.col(c)) for c in ("n", "sy", "syy", "ymin", "ymax")
    }
    sums = joined.withColumns(priced).agg(*combined_sums("price"), dangling.alias("dangling"))
    matched = sums.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("q2").alias("question"),
                    F.lit("price_overall").alias("item"),
                    round_half_even(correlation_from_sums(), 2).alias("value"),
                ),
                F.struct(
                    F.lit("q5").alias("question"),
                    F.lit("dangling_reviews").alias("item"),
                    F.col("dangling").cast("double").alias("value"),
                ),
            )
        )
    )

    category = first_category(decode_categories("categories"), blank_as_null=False)
    q4 = (
        products.select(category.alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("q4").alias("question"), "item", "value")
    )

    listed = all_related_ids(products).select(F.col("target").alias("asin")).distinct()
    dangling_related = listed.join(_catalog_ids(products), "asin", "left_anti").limit(1)

    return (
        _answers(reviews, rounded(in_reviews))
        .unionByName(_answers(products, rounded(in_products)))
        .unionByName(matched)
        .unionByName(q4)
        .unionByName(_answers(dangling_related, {("q6", "dangling_related"): F.count(F.lit(1))}))
    )


def _nested_quality_report(table: DataFrame) -> DataFrame:
    """One row shaped as the saved report: q1 per table and column, q3 and q4 keyed by item."""

    def entries(question: str, prefix: str = "") -> Column:
        keep = (F.col("question") == question) & F.col("item").startswith(prefix)
        name = F.substr(F.col("item"), F.lit(len(prefix) + 1))
        return F.map_from_entries(
            F.array_compact(F.collect_list(F.when(keep, F.struct(name, F.col("value")))))
        )

    def scalar(question: str) -> Column:
        return F.max(F.when(F.col("question") == question, F.col("value")))

    return table.agg(
        F.struct(
            entries("q1", "products.").alias("products"), entries("q1", "reviews.").alias("reviews")
        ).alias("q1"),
        scalar("q2").alias("q2"),
        entries("q3").alias("q3"),
        entries("q4").alias("q4"),
        scalar("q5").cast("int").alias("q5"),
        scalar("q6").cast("int").alias("q6"),
    )


def save_quality_report(reviews: DataFrame, products: DataFrame, output_path: str) -> DataFrame:
    """Write the report's rows and its nested JSON form below ``output_path``; returns the rows."""
    table = write_table(quality_rows(reviews, products), f"{output_path}/rows")
    write_json_report(_nested_quality_report(table), f"{output_path}/report")
    return table


def run_quality_report(
    spark: SparkSession, reviews_path: str, products_path: str, output_path: str
) -> DataFrame:
    """Entry point taking both table locations: writes the rows and the nested JSON report."""
    from revscope.sources.tables import PRODUCTS_SCHEMA, REVIEWS_SCHEMA

    return save_quality_report(
        spark.read.schema(REVIEWS_SCHEMA).parquet(reviews_path),
        spark.read.schema(PRODUCTS_SCHEMA).parquet(products_path),
        output_path,
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality report over both tables; also writes its rows and the nested JSON report."""
    return run_quality_report(
        spark,
        table_path(source_dir, "reviews"),
        table_path(source_dir, "products"),
        job_dir(spark, "quality_report", source_dir),
    )


def _null_pct_sql(table: str, cols: list[str], nan_cols: tuple[str, ...] = ()) -> str:
    parts = []
    for c in cols:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if c in nan_cols else "")
        parts.append(
            f"SELECT 'q1' AS question, '{table}.{c}' AS item, "
            f"{q.round2(f'100.0 * avg(CASE WHEN {cond} THEN 1.0 ELSE 0.0 END)')} AS value "
            f"FROM {table}"
        )
    return " UNION ALL ".join(parts)


QUALITY_REPORT_SQL = (
    _null_pct_sql(
        "reviews",
        ["reviewerID", "asin", "reviewerName", "helpful", "reviewText", "overall", "summary",
         "unixReviewTime", "reviewTime"],
        ("overall",),
    )
    + " UNION ALL "
    + _null_pct_sql(
        "products",
        ["asin", "salesRank", "imUrl", "categories", "title", "description", "price", "related",
         "brand"],
        ("price",),
    )
    + f"""
UNION ALL
SELECT 'q2', 'price_overall', {q.round2('corr(p.price, r.overall)')}
FROM reviews r JOIN (SELECT DISTINCT ON (asin) asin, {q.present()} AS price FROM products) p
  USING (asin) WHERE p.price IS NOT NULL
UNION ALL
SELECT 'q3', 'mean', {q.round2(f'avg({q.present()})')} FROM products
UNION ALL
SELECT 'q3', 'std', {q.round2(f'stddev_samp({q.present()})')} FROM products
UNION ALL
SELECT 'q3', '50%', {q.round2(f'quantile_cont({q.present()}, 0.5)')} FROM products
UNION ALL
SELECT 'q3', 'min', {q.round2(f'min({q.present()})')} FROM products
UNION ALL
SELECT 'q3', 'max', {q.round2(f'max({q.present()})')} FROM products
UNION ALL
SELECT 'q4', category, CAST(count(*) AS DOUBLE)
FROM (SELECT {q.first_category()} AS category FROM products) WHERE category IS NOT NULL
GROUP BY category
UNION ALL
SELECT 'q5', 'dangling_reviews',
       CASE WHEN EXISTS (SELECT 1 FROM reviews
                         WHERE asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL))
            THEN 1.0 ELSE 0.0 END
UNION ALL
SELECT 'q6', 'dangling_related',
       CASE WHEN EXISTS (SELECT 1 FROM (SELECT unnest({q.related_ids()}) AS t FROM products)
                         WHERE t NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL))
            THEN 1.0 ELSE 0.0 END
"""
)
