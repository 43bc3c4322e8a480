"""Catalog jobs: typed ingest, literal audits, sales ranks, categories, prices and imputation.

The catalog is far smaller than the reviews (one row per product), but it is still a table: all
statistics are single aggregations, the only values brought to the driver are scalar results of
those aggregations (a mean and a median for imputation), and the literal columns are decoded
with JVM expressions in the scan's task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import first_category, present
from revscope.functions.literals import LITERAL_TYPES, decode_categories, first_entry, with_decoded
from revscope.operators.profile import approx_quantiles
from revscope.plans import sql_fragments as q
from revscope.sources.sinks import write_table
from revscope.sources.tables import (
    PRODUCT_COLUMNS,
    distinct_products,
    read_products,
    read_reviews,
)
from revscope.workspace import job_dir

LITERAL_COLUMNS = list(LITERAL_TYPES)


def decoded_products(products: DataFrame) -> DataFrame:
    """Typed catalog: nested literal columns decoded, NaN prices as NULL, and ``decode_errors``.

    ``decode_errors`` counts the literal columns of the row that hold text but did not decode.
    """
    decoded = with_decoded(products, {c: f"_decoded_{c}" for c in LITERAL_COLUMNS})
    errors = F.lit(0)
    for c in LITERAL_COLUMNS:
        errors = errors + (F.col(c).isNotNull() & F.col(f"_decoded_{c}").isNull()).cast("int")
    cols: list[Column] = []
    for name in PRODUCT_COLUMNS:
        if name in LITERAL_COLUMNS:
            cols.append(F.col(f"_decoded_{name}").alias(name))
        elif name == "price":
            cols.append(present("price").alias("price"))
        else:
            cols.append(F.col(name))
    return decoded.select(*cols, errors.alias("decode_errors"))


def ingest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the typed catalog (one row per asin) and quarantine rows with undecodable literals."""
    out = job_dir(spark, "ingest_products", source_dir)
    raw = distinct_products(read_products(spark, source_dir))
    typed = write_table(decoded_products(raw), f"{out}/typed")
    # Failed ids come from the written table (a pushed-down filter), so nothing is decoded twice.
    failed = typed.where(F.col("decode_errors") > 0).select("asin")
    write_table(raw.join(failed, "asin", "left_semi"), f"{out}/quarantine")
    return typed


def catalog_summary(products: DataFrame) -> DataFrame:
    """Catalog size (rows as given) and mean of present prices."""
    return products.agg(
        F.count(F.lit(1)).alias("count_total"), F.avg(present("price")).alias("mean_price")
    )


def catalog_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`catalog_summary` of the stored catalog."""
    return catalog_summary(read_products(spark, source_dir))


CATALOG_OVERVIEW_SQL = f"""
SELECT count(*) AS count_total, avg({q.present()}) AS mean_price FROM products
"""


def category_rank_summary(products: DataFrame) -> DataFrame:
    """Summary of first categories and sales-rank entries over product rows.

    Each row yields one row per sales-rank entry (one row of NULLs when there is none), all with
    the row's first category (blank as NULL).
    """
    rows = with_decoded(products, {"salesRank": "rank_map"}).select(
        first_category(decode_categories("categories"), blank_as_null=True).alias("category"),
        F.explode_outer("rank_map").alias("bestSalesCategory", "bestSalesRank"),
    )
    return rows.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("bestSalesRank").alias("mean_bestSalesRank"),
        F.var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        F.count_if(F.col("category").isNull()).alias("numNulls_category"),
        F.count_distinct("category").alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )


def category_rank_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`category_rank_summary` of the stored catalog."""
    return category_rank_summary(read_products(spark, source_dir))


_RANK_ROWS_SQL = f"""
WITH p AS (SELECT {q.first_category(blank_as_null=True)} AS category,
                  {q.sales_rank_keys()} AS ks, {q.sales_rank_values()} AS vs FROM products),
e AS (SELECT category,
             unnest(CASE WHEN coalesce(len(ks), 0) = 0 THEN [NULL::INTEGER]
                         ELSE range(1, len(ks) + 1)::INTEGER[] END) AS i, ks, vs FROM p)
"""

CATEGORY_RANK_REPORT_SQL = (
    _RANK_ROWS_SQL
    + """
SELECT count(*) AS count_total, avg(vs[i]) AS mean_bestSalesRank,
       var_samp(vs[i]) AS variance_bestSalesRank,
       count(*) FILTER (WHERE category IS NULL) AS numNulls_category,
       count(DISTINCT category) AS countDistinct_category,
       count(*) FILTER (WHERE ks[i] IS NULL) AS numNulls_bestSalesCategory,
       count(DISTINCT ks[i]) AS countDistinct_bestSalesCategory
FROM e
"""
)


def first_sales_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per distinct asin, the first sales-rank entry in written order (not the least rank)."""
    products = with_decoded(
        distinct_products(read_products(spark, source_dir)), {"salesRank": "rank_map"}
    )
    entry = first_entry("rank_map")
    return products.select(
        "asin",
        entry["key"].alias("bestSalesCategory"),
        entry["value"].alias("bestSalesRank"),
    )


FIRST_SALES_RANK_SQL = f"""
SELECT asin, ks[1] AS bestSalesCategory, vs[1] AS bestSalesRank
FROM (SELECT DISTINCT asin, {q.sales_rank_keys()} AS ks, {q.sales_rank_values()} AS vs
      FROM products)
"""


def sales_rank_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (distinct asin, sales-rank category) with its rank."""
    products = with_decoded(
        distinct_products(read_products(spark, source_dir)), {"salesRank": "rank_map"}
    )
    return products.select("asin", F.explode("rank_map").alias("category", "rank"))


SALES_RANK_ENTRIES_SQL = f"""
SELECT asin, ks[i] AS category, vs[i] AS rank
FROM (SELECT asin, ks, vs, unnest(range(1, len(ks) + 1)::INTEGER[]) AS i
      FROM (SELECT DISTINCT asin, {q.sales_rank_keys()} AS ks, {q.sales_rank_values()} AS vs
            FROM products)
      WHERE len(ks) > 0)
"""


def category_price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first category ('' its own group, missing the NULL group): product and price stats."""
    products = distinct_products(read_products(spark, source_dir))
    p = present("price")
    return (
        products.select(
            first_category(decode_categories("categories"), blank_as_null=False).alias("category"),
            p.alias("price"),
        )
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count("price").alias("priced"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum("price").alias("sum_price"),
        )
    )


CATEGORY_PRICE_STATS_SQL = f"""
SELECT category, count(*) AS products, count(price) AS priced, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price, sum(price) AS sum_price
FROM (SELECT {q.first_category()} AS category, {q.present()} AS price
      FROM (SELECT DISTINCT ON (asin) * FROM products))
GROUP BY category
"""


def literal_decode_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per literal column: rows, NULLs, empty containers, undecodable and decoded values."""
    products = with_decoded(
        read_products(spark, source_dir), {c: f"_decoded_{c}" for c in LITERAL_COLUMNS}
    )
    structs = []
    for name in LITERAL_COLUMNS:
        raw = F.col(name)
        decoded = F.col(f"_decoded_{name}")
        undecodable = raw.isNotNull() & decoded.isNull()
        structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(raw.isNull()).alias("nulls"),
                F.count_if(F.size(decoded) == 0).alias("empty"),
                F.count_if(undecodable).alias("undecodable"),
                (F.count(F.lit(1)) - F.count_if(raw.isNull()) - F.count_if(undecodable)).alias(
                    "decoded"
                ),
            )
        )
    return products.agg(F.array(*structs).alias("a")).select(F.inline("a"))


def duplicate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asins held by several catalog rows, their number of rows, and whether all rows agree.

    Grouping by every column (NULL equals NULL, NaN equals NaN) collapses identical copies in
    each task before the shuffle; the grouping by asin then moves only (asin, count) rows.
    """
    products = read_products(spark, source_dir)
    variants = products.groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("asin")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
        .select("asin", "copies", (F.col("variants") == 1).alias("identical"))
    )


DUPLICATE_PRODUCTS_SQL = """
WITH v AS (SELECT asin, salesRank, imUrl, categories, title, description,
                  CASE WHEN isnan(price) THEN 'NaN' ELSE CAST(price AS VARCHAR) END AS price_key,
                  related, brand, count(*) AS n
           FROM products GROUP BY ALL)
SELECT asin, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM v GROUP BY asin HAVING sum(n) > 1
"""


def lookup_products(products: DataFrame, ids: list[str] | DataFrame, id_column: str = "asin"):
    """Catalog rows whose asin equals one of ``ids`` exactly; repeated ids do not repeat rows.

    A Python list becomes an ``IN`` filter pushed into the Parquet scan; a DataFrame of ids
    becomes a left semi join, which Spark broadcasts only when the id side is known to be small.
    """
    if isinstance(ids, DataFrame):
        # Distinct ids first: partial aggregation collapses repeated ids (a popular product
        # named by millions of reviews) before the shuffle.
        keys = (
            ids.select(F.col(id_column).alias("asin")).where(F.col("asin").isNotNull()).distinct()
        )
        return products.join(keys, "asin", "left_semi")
    return products.where(F.col("asin").isin(list(dict.fromkeys(ids))))


def product_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows of every product id named by a review (ids taken from the reviews table).

    The ids arrive as a DataFrame, so the lookup is a left semi join: repeated ids do not
    repeat rows, repeated catalog rows are all returned, ids without a product give nothing.
    """
    ids = read_reviews(spark, source_dir).select("asin")
    return lookup_products(read_products(spark, source_dir), ids)


PRODUCT_LOOKUP_SQL = """
SELECT p.* FROM products p WHERE p.asin IN (SELECT asin FROM reviews)
"""

PRICE_FRACTIONS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def price_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price percentiles (rank error at most 0.001 x n) in one bounded-memory pass."""
    quantiles = approx_quantiles(read_products(spark, source_dir), "price", PRICE_FRACTIONS)
    return quantiles.select("fraction", F.col("value").alias("price"))


def median_price_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median of present prices, rows it fills, and the mean price after filling."""
    products = read_products(spark, source_dir)
    p = present("price")
    stats = products.agg(
        F.percentile_approx(p, 0.5, 10000).alias("median_price"),
        F.count_if(p.isNull()).alias("filled_rows"),
        F.sum(p).alias("present_sum"),
        F.count(F.lit(1)).alias("rows"),
    )
    filled_sum = F.coalesce(F.col("present_sum"), F.lit(0.0)) + F.col("median_price") * F.col(
        "filled_rows"
    )
    return stats.select(
        "median_price",
        "filled_rows",
        F.when(F.col("rows") > 0, filled_sum / F.col("rows")).alias("mean_filled_price"),
    )


def _lower_median(column: str) -> Column:
    """Smallest value with at least half of the values at or below it (exact)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")


def price_fill_values(products: DataFrame) -> tuple[float | None, float | None]:
    """Mean and lower median of present prices: two scalars from one aggregation.

    ``percentile_disc`` keeps one counter per distinct price, which stays small for prices.
    """
    row = (
        products.select(present("price").alias("p"))
        .agg(F.avg("p").alias("mean"), _lower_median("p").alias("median"))
        .first()
    )
    return row["mean"], row["median"]


def imputed_columns(mean: float | None, median: float | None) -> list[Column]:
    """The price filled by mean and by median, and the title filled with 'unknown'."""
    p = present("price")
    return [
        F.coalesce(p, F.lit(mean).cast("double")).alias("meanImputedPrice"),
        F.coalesce(p, F.lit(median).cast("double")).alias("medianImputedPrice"),
        F.coalesce(F.col("title"), F.lit("unknown")).alias("unknownImputedTitle"),
    ]


def imputed_products(products: DataFrame, mean: float | None, median: float | None) -> DataFrame:
    """Every product's price with the columns of :func:`imputed_columns`."""
    return products.select("asin", present("price").alias("price"), *imputed_columns(mean, median))


def imputation_summary(products: DataFrame) -> DataFrame:
    """Moments of the mean- and median-filled prices, and titles equal to 'unknown' after filling."""
    mean, median = price_fill_values(products)
    return imputed_products(products, mean, median).agg(*_imputation_aggs())


def imputation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`imputation_summary` of the stored catalog."""
    return imputation_summary(read_products(spark, source_dir))


def _imputation_aggs() -> list[Column]:
    aggs: list[Column] = [F.count(F.lit(1)).alias("count_total")]
    for c in ["meanImputedPrice", "medianImputedPrice"]:
        aggs += [
            F.avg(c).alias(f"mean_{c}"),
            F.var_samp(c).alias(f"variance_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"numNulls_{c}"),
        ]
    aggs.append(
        F.count_if(F.col("unknownImputedTitle") == "unknown").alias(
            "numUnknowns_unknownImputedTitle"
        )
    )
    return aggs


_FILLED_SQL = f"""
WITH s AS (SELECT avg({q.present()}) AS m, quantile_disc({q.present()}, 0.5) AS md FROM products),
f AS (SELECT asin, {q.present()} AS price,
             coalesce({q.present()}, (SELECT m FROM s)) AS meanImputedPrice,
             coalesce({q.present()}, (SELECT md FROM s)) AS medianImputedPrice,
             coalesce(title, 'unknown') AS unknownImputedTitle
      FROM products)
"""

IMPUTATION_REPORT_SQL = (
    _FILLED_SQL
    + """
SELECT count(*) AS count_total,
       avg(meanImputedPrice) AS mean_meanImputedPrice,
       var_samp(meanImputedPrice) AS variance_meanImputedPrice,
       count(*) FILTER (WHERE meanImputedPrice IS NULL) AS numNulls_meanImputedPrice,
       avg(medianImputedPrice) AS mean_medianImputedPrice,
       var_samp(medianImputedPrice) AS variance_medianImputedPrice,
       count(*) FILTER (WHERE medianImputedPrice IS NULL) AS numNulls_medianImputedPrice,
       count(*) FILTER (WHERE unknownImputedTitle = 'unknown') AS numUnknowns_unknownImputedTitle
FROM f
"""
)


def impute_product_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the catalog rows with filled prices and titles (replacing earlier output)."""
    products = read_products(spark, source_dir)
    mean, median = price_fill_values(products)
    filled = imputed_products(products, mean, median)
    return write_table(filled, job_dir(spark, "impute_product_fields", source_dir))


IMPUTE_PRODUCT_FIELDS_SQL = _FILLED_SQL + "SELECT * FROM f"


def approx_distinct(column: str, lg_config_k: int = 16) -> Column:
    """Estimated number of distinct non-NULL values (0 for none).

    A DataSketches HLL sketch with 2^lg_config_k buckets (relative error about
    1.04 / 2^(lg_config_k / 2), 0.4% at 16). Its buffer is one object per task rather than
    thousands of register fields, and sketches can be merged across partitions or stored.
    """
    # The sketch skips empty strings, so every value gets a prefix.
    value = F.concat(F.lit("="), F.col(column).cast("string"))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)), F.lit(0))


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reviewers, reviewed products, catalog products and brands."""
    reviews = read_reviews(spark, source_dir).agg(
        approx_distinct("reviewerID").alias("reviewers"),
        approx_distinct("asin").alias("reviewed_products"),
    )
    products = read_products(spark, source_dir).agg(
        approx_distinct("asin").alias("catalog_products"),
        approx_distinct("brand").alias("brands"),
    )

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("approx_distinct")
                        )
                        for n in names
                    ]
                )
            )
        )

    return rows(reviews, ["reviewers", "reviewed_products"]).unionByName(
        rows(products, ["catalog_products", "brands"])
    )


def category_rank_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales-rank category: number of ranked products and approximate rank quartiles.

    Over distinct asins, one value per (product, category) entry; quartiles come from
    ``percentile_approx`` (rank error at most 1/10000 of the entries), so a category holding
    most of the catalog needs no sort.
    """
    products = with_decoded(
        distinct_products(read_products(spark, source_dir)), {"salesRank": "rank_map"}
    )
    entries = products.select(F.explode("rank_map").alias("category", "rank"))
    q = F.percentile_approx("rank", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000)
    return entries.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("rank").alias("min_rank"),
        F.get(q, 0).alias("p25_rank"),
        F.get(q, 1).alias("p50_rank"),
        F.get(q, 2).alias("p75_rank"),
        F.max("rank").alias("max_rank"),
    )
