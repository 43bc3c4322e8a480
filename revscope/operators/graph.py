"""The product graph held in the ``related`` literal: edges, neighbour prices, components,
centrality.

Edges are produced by ``explode`` in the scan's task. Joins on a listed id are skewed, as a few
products are listed by very many others; they are plain joins, whose large tasks adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import present
from revscope.functions.literals import with_decoded


def related_lists(products: DataFrame, relation: str | None = None) -> DataFrame:
    """(asin, relation, ids): one row per entry of each product's decoded related map."""
    lists = with_decoded(products, {"related": "related_map"}).select(
        "asin", F.explode("related_map").alias("relation", "ids")
    )
    if relation is not None:
        lists = lists.where(F.col("relation") == relation)
    return lists


def related_edges(products: DataFrame) -> DataFrame:
    """(source, relation, position, target): one row per listed id, repeats and self-links kept."""
    return related_lists(products).select(
        F.col("asin").alias("source"),
        "relation",
        F.posexplode("ids").alias("position", "target"),
    )


def all_related_ids(products: DataFrame) -> DataFrame:
    """(source, target) for every id of every relation."""
    return related_edges(products).select("source", "target")


def neighbor_prices(products: DataFrame, relation: str | None = None) -> DataFrame:
    """(asin, relation, listed, priced, mean_price) per product and relation.

    ``listed`` is the list length; ``priced`` the listed occurrences naming a product with a
    present price, whose mean is ``mean_price`` (each occurrence counts, so a repeated id weighs
    twice). ``products`` must hold one row per asin.
    """
    lists = related_lists(products, relation).withColumn("listed", F.size("ids").cast("int"))
    edges = lists.select("asin", "relation", "listed", F.explode_outer("ids").alias("target"))
    prices = products.select(
        F.col("asin").alias("target"), present("price").alias("target_price")
    ).where(F.col("target_price").isNotNull())
    return (
        edges.join(prices, "target", "left")
        .groupBy("asin", "relation", "listed")
        .agg(
            F.count("target_price").cast("int").alias("priced"),
            F.avg("target_price").alias("mean_price"),
        )
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components by alternating large-star and small-star rounds.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst``. Each node's ``component``
    is the least id reachable from it. Every round is a join and an aggregation -- no adjacency
    list is ever collected -- and the number of rounds grows with the logarithm of the graph
    size rather than its diameter (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). Each round's edges are written to the reliable checkpoint folder, which
    cuts lineage and lets a lost executor's work be re-read instead of recomputed.

    As rounds progress each component's least node gathers edges to the whole component, so
    the star joins become skewed on it. They are plain inner joins of an edge table with one
    row per node, which adaptive execution's skew-join handling splits; computing hot keys
    every round would cost more jobs than it saves.
    """
    from revscope.workspace import cut_lineage

    e = (
        edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )
    e = cut_lineage(e)
    while not _all_stars(e):
        e = cut_lineage(_small_star(_large_star(e)))
    # Now every non-root node has exactly one edge (root, node), root least.
    parent = e.groupBy(F.col("v").alias("id")).agg(F.min("u").alias("component"))
    return nodes.join(parent, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the least member of that node's neighbourhood."""
    sym = _both_ways(e)
    least = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    bigger = sym.where(F.col("v") > F.col("u"))
    out = bigger.join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    sym = _both_ways(e)
    smaller = sym.where(F.col("v") < F.col("u"))
    least = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    own = least.select(F.col("m").alias("a"), F.col("u").alias("b"))
    out = linked.unionByName(own)
    return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct()


def _all_stars(e: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and no such neighbour has one.

    Each edge links a node to a smaller one, so then the smaller ends are the components' least
    nodes and the work is done. One aggregation decides it.
    """
    roles = e.select(F.col("v").alias("id"), F.lit(1).alias("child"), F.lit(0).alias("parent"))
    roles = roles.unionByName(
        e.select(F.col("u").alias("id"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    nodes = roles.groupBy("id").agg(F.sum("child").alias("up"), F.max("parent").alias("down"))
    return nodes.where("up > 1 OR (up = 1 AND down = 1)").limit(1).count() == 0


def named_pairs(products: DataFrame) -> DataFrame:
    """(source, target) for each pair of different ids where any list of the source names the target.

    ``products`` must hold one row per asin. All lists of a product stand in its row, so pairs are
    made distinct there, without a shuffle.
    """
    lists = F.filter(F.map_values("related_map"), lambda ids: ids.isNotNull())
    others = F.array_remove(F.array_distinct(F.flatten(lists)), F.col("asin"))
    return with_decoded(products, {"related": "related_map"}).select(
        F.col("asin").alias("source"), F.explode(others).alias("target")
    )


def catalog_links(products: DataFrame) -> DataFrame:
    """(source, target) for each pair of different products where any list of one names the other.

    ``products`` must hold one row per asin.
    """
    ids = products.select(F.col("asin").alias("target"))
    return named_pairs(products).join(ids, "target", "left_semi").select("source", "target")


def centrality(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """(id, links_in, score): the standing of every node, given by the nodes that link to it.

    A score is ``(1 - damping) / n`` plus ``damping`` times what arrives: every node passes its
    score on in equal parts to the nodes that it links to, or to all nodes if it has no link.
    ``nodes`` has one column ``id`` without repeats; ``links`` has distinct (source, target)
    pairs of different ids, of which those between two nodes count. Scores sum to 1.

    The scores are the sum of a series: what arrives after no step, one step, two, and so on. Each
    round adds a term. Passing on keeps order, so once every node's term lies between ``least``
    and ``most`` times its last one, all later terms do too, and the rest of the series lies
    between two geometric ones. Rounds stop when these differ by less than ``tolerance`` of every
    score, or when less than that can be left for any node.

    Links hold numbers in place of ids and are dealt by source once, then kept on the executors.
    So a round moves the nodes and, from each task, one sum for each node that it reaches, but no
    links. Its result is written to the checkpoint folder; the driver sees four numbers of it. The
    links that leave one node lie in one task.
    """
    from revscope.workspace import cut_lineage

    # Kept, as another run of the plan could number the nodes otherwise.
    ids = cut_lineage(nodes.select("id", F.monotonically_increasing_id().alias("node")))
    n = ids.count()
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (
        links.join(ids.select(F.col("id").alias("source"), F.col("node").alias("from")), "source")
        .join(ids.select(F.col("id").alias("target"), F.col("node").alias("to")), "target")
        .select("from", "to")
        .repartition(partitions, "from")
        .persist()
    )
    links_out = links.groupBy(F.col("from").alias("node")).agg(F.count(F.lit(1)).alias("links_out"))
    links_in = links.groupBy(F.col("to").alias("node")).agg(F.count(F.lit(1)).alias("links_in"))
    start = F.lit((1 - damping) / max(n, 1))
    state = cut_lineage(
        ids.join(links_out, "node", "left")
        .join(links_in, "node", "left")
        .select("node", "links_in", "links_out", start.alias("total"), start.alias("term"))
    )
    unlinked = F.sum(F.when(F.col("links_out").isNull(), F.col("term")))
    lost, left = state.agg(unlinked).first()[0] or 0.0, damping
    while True:
        part = (F.col("term") / F.col("links_out")).alias("part")
        passed = state.where("links_out > 0").select(F.col("node").alias("from"), part)
        arrived = (
            links.join(passed, "from")
            .groupBy(F.col("to").alias("node"))
            .agg(F.sum("part").alias("arrived"))
        )
        term = damping * (F.coalesce("arrived", F.lit(0.0)) + F.lit(lost / max(n, 1)))
        state = cut_lineage(
            state.join(arrived, "node", "left").select(
                "node",
                "links_in",
                "links_out",
                (F.col("total") + term).alias("total"),
                term.alias("term"),
                F.col("term").alias("last"),
            )
        )
        ratio = F.try_divide("term", "last")
        lost, least, most, share = state.agg(
            unlinked, F.min(ratio), F.max(ratio), F.max(F.col("term") / F.col("total"))
        ).first()
        lost = lost or 0.0
        if not share:  # no nodes, or nothing left to pass on
            rest = 0.0
            break
        if most < 1:
            low, high = least / (1 - least), most / (1 - most)
            rest = (low + high) / 2
            if share * (high - low) / 2 <= tolerance:
                break
        # All terms to come sum to ``left``, and no score is below ``(1 - damping) / n``. This ends
        # the rounds where scores go to and fro between nodes, so that ratios never settle.
        left *= damping
        if left <= tolerance * (1 - damping) / n:
            rest = 0.0
            break
    links.unpersist()
    return state.join(ids, "node").select(
        "id",
        F.coalesce("links_in", F.lit(0)).alias("links_in"),
        (F.col("total") + F.col("term") * rest).alias("score"),
    )
