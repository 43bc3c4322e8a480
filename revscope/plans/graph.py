"""Jobs over the related-products graph: edge table, neighbour prices, also-viewed summary,
connected clusters, centrality and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.operators import graph
from revscope.operators.profile import moments
from revscope.plans import sql_fragments as q
from revscope.sources.sinks import write_table
from revscope.sources.tables import distinct_products, read_products, read_reviews
from revscope.workspace import cut_lineage, job_dir


def related_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the (source, relation, position, target) edge table, replacing earlier output."""
    edges = graph.related_edges(distinct_products(read_products(spark, source_dir)))
    return write_table(edges, job_dir(spark, "related_edges", source_dir))


def neighbor_price_by_relation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and relation: listed neighbours, priced ones and their mean price."""
    return graph.neighbor_prices(distinct_products(read_products(spark, source_dir))).select(
        "asin", "relation", "listed", "priced", "mean_price"
    )


def also_viewed_summary(products: DataFrame) -> DataFrame:
    """Moments over product rows of the also-viewed count and mean neighbour price."""
    stats = graph.neighbor_prices(distinct_products(products), "also_viewed").select(
        "asin",
        F.col("mean_price").alias("meanPriceAlsoViewed"),
        F.col("listed").alias("countAlsoViewed"),
    )
    per_row = products.select("asin").join(stats, "asin", "left")
    return moments(per_row, ["meanPriceAlsoViewed", "countAlsoViewed"])


def also_viewed_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`also_viewed_summary` of the stored catalog."""
    return also_viewed_summary(read_products(spark, source_dir))


_AV_SQL = f"""
WITH d AS (SELECT DISTINCT ON (asin) * FROM products),
prices AS (SELECT asin, {q.present()} AS price FROM d),
lists AS (SELECT asin, {q.related_list('also_viewed')} AS ids FROM d),
e AS (SELECT l.asin, len(l.ids) AS listed, unnest(l.ids) AS target FROM lists l
      WHERE l.ids IS NOT NULL),
s AS (SELECT l.asin, len(l.ids) AS countAlsoViewed,
             (SELECT avg(p.price) FROM e JOIN prices p ON p.asin = e.target
              WHERE e.asin = l.asin) AS meanPriceAlsoViewed
      FROM lists l WHERE l.ids IS NOT NULL)
"""

ALSO_VIEWED_REPORT_SQL = (
    _AV_SQL
    + """
SELECT count(*) AS count_total,
       avg(s.meanPriceAlsoViewed) AS mean_meanPriceAlsoViewed,
       var_samp(s.meanPriceAlsoViewed) AS variance_meanPriceAlsoViewed,
       count(*) FILTER (WHERE s.meanPriceAlsoViewed IS NULL) AS numNulls_meanPriceAlsoViewed,
       avg(s.countAlsoViewed) AS mean_countAlsoViewed,
       var_samp(s.countAlsoViewed) AS variance_countAlsoViewed,
       count(*) FILTER (WHERE s.countAlsoViewed IS NULL) AS numNulls_countAlsoViewed
FROM products p LEFT JOIN s USING (asin)
"""
)


def related_component_table(products: DataFrame) -> DataFrame:
    """(asin, component, size): the least asin of each product's connected cluster, and its size.

    Edges join a product to each listed id that is also a product, in either direction.
    """
    distinct = distinct_products(products)
    ids = distinct.select(F.col("asin").alias("id"))
    edges = graph.all_related_ids(distinct).join(
        ids.withColumnRenamed("id", "target"), "target", "left_semi"
    )
    labels = graph.connected_components(
        ids, edges.select(F.col("source").alias("src"), F.col("target").alias("dst"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("asin"), "component", "size"
    )


def related_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product cluster table, replacing earlier output."""
    table = related_component_table(read_products(spark, source_dir))
    return write_table(table, job_dir(spark, "related_components", source_dir))


def product_centrality_table(products: DataFrame) -> DataFrame:
    """(asin, links_in, score): each product's standing among those whose lists name it."""
    distinct = distinct_products(products)
    ids = distinct.select(F.col("asin").alias("id"))
    scores = graph.centrality(ids, graph.named_pairs(distinct))
    return scores.select(F.col("id").alias("asin"), "links_in", "score")


def product_centrality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product score table, replacing earlier output."""
    table = product_centrality_table(read_products(spark, source_dir))
    return write_table(table, job_dir(spark, "product_centrality", source_dir))


#: Candidates of a reviewer with more products than this are counted by several tasks.
PRODUCTS_PER_TASK = 10_000


def recommended_products(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """(reviewerID, rank, asin, score): up to ``k`` products that a reviewer hasn't reviewed.

    ``score`` counts the reviewer's products whose related lists name the recommended one; ties
    go to the smaller asin. Products are numbered in the order of their asins, and each reviewed
    one travels to its reviewer's task with the numbers that it names as one row. What was reviewed
    is counted in the same grouping as the candidates, as a mark that removes them. A reviewer of
    very many products is dealt over several tasks by candidate, and each keeps its best ``k``
    before they meet in one place.
    """
    distinct = distinct_products(products)
    in_order = distinct.select("asin").orderBy("asin")
    # Kept, as another run of the plan could number the products otherwise.
    ids = cut_lineage(in_order.select("asin", F.monotonically_increasing_id().alias("node")))
    named = (
        graph.named_pairs(distinct)
        .join(ids.withColumnRenamed("asin", "target"), "target")
        .groupBy(F.col("source").alias("asin"))
        .agg(F.collect_list("node").alias("named"))
    )
    reviewed = reviews.select("reviewerID", "asin").distinct()
    tasks = F.ceil(F.count(F.lit(1)) / PRODUCTS_PER_TASK)
    busy = reviewed.groupBy("reviewerID").agg(tasks.alias("tasks")).where("tasks > 1")
    own_first = F.concat(F.array("node"), F.coalesce("named", F.array().cast("array<bigint>")))
    lists = ids.join(named, "asin", "left").select("asin", own_first.alias("nodes"))
    dealt = (
        reviewed.join(lists, "asin")
        .join(F.broadcast(busy), "reviewerID", "left")
        .withColumn("tasks", F.coalesce("tasks", F.lit(1)))
        .withColumn("parts", F.array_distinct(F.transform("nodes", lambda n: n % F.col("tasks"))))
        .select("reviewerID", "nodes", "tasks", F.explode("parts").alias("part"))
        .repartition("reviewerID", "part")
    )
    candidates = (
        dealt.select("reviewerID", "part", "tasks", F.posexplode("nodes").alias("position", "node"))
        .where(F.col("node") % F.col("tasks") == F.col("part"))
        .groupBy("reviewerID", "part", "node")
        .agg(F.count(F.lit(1)).alias("score"), F.min("position").alias("first"))
        .where("first > 0")
    )
    best = Window.partitionBy("reviewerID").orderBy(F.col("score").desc(), "node")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(ids, "node").select("reviewerID", "rank", "asin", "score")


def reviewer_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write up to ten recommended products for every reviewer, replacing earlier output."""
    table = recommended_products(read_reviews(spark, source_dir), read_products(spark, source_dir))
    return write_table(table, job_dir(spark, "reviewer_recommendations", source_dir))


_RELATIONS = ("also_bought", "also_viewed", "bought_together", "buy_after_viewing")

_LISTS_SQL = "lists AS (" + " UNION ALL ".join(
    f"SELECT asin, '{r}' AS relation, {q.related_list(r)} AS ids FROM d" for r in _RELATIONS
) + ")"

NEIGHBOR_PRICE_BY_RELATION_SQL = f"""
WITH d AS (SELECT DISTINCT ON (asin) * FROM products),
prices AS (SELECT asin, {q.present()} AS price FROM d),
{_LISTS_SQL},
e AS (SELECT asin, relation, unnest(ids) AS target FROM lists WHERE ids IS NOT NULL),
j AS (SELECT e.asin, e.relation, p.price FROM e JOIN prices p ON p.asin = e.target
      WHERE p.price IS NOT NULL)
SELECT l.asin, l.relation, CAST(len(l.ids) AS INTEGER) AS listed,
       CAST((SELECT count(*) FROM j WHERE j.asin = l.asin AND j.relation = l.relation) AS INTEGER)
         AS priced,
       (SELECT avg(j.price) FROM j WHERE j.asin = l.asin AND j.relation = l.relation) AS mean_price
FROM lists l WHERE l.ids IS NOT NULL
"""

RELATED_EDGES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (asin) * FROM products),
{_LISTS_SQL}
SELECT asin AS source, relation, CAST(i - 1 AS INTEGER) AS position, ids[i] AS target
FROM (SELECT asin, relation, ids, unnest(range(1, len(ids) + 1)) AS i
      FROM lists WHERE ids IS NOT NULL AND len(ids) > 0)
"""

REVIEWER_RECOMMENDATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (asin) * FROM products),
{_LISTS_SQL},
links AS (SELECT DISTINCT source, target
          FROM (SELECT asin AS source, unnest(ids) AS target FROM lists)
          WHERE source <> target AND target IN (SELECT asin FROM products)),
own AS (SELECT DISTINCT reviewerID, asin FROM reviews),
scores AS (SELECT reviewerID, target AS asin, count(*) AS score
           FROM own JOIN links ON asin = source GROUP BY ALL),
ranked AS (SELECT reviewerID, asin, score, row_number() OVER (
             PARTITION BY reviewerID ORDER BY score DESC, asin COLLATE "binary") AS rank
           FROM scores ANTI JOIN own USING (reviewerID, asin))
SELECT reviewerID, CAST(rank AS INTEGER) AS rank, asin, score FROM ranked WHERE rank <= 10
"""
