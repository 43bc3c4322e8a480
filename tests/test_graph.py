"""Edge table, connected components and centrality against brute-force Python over the raw tables."""

import ast
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from conftest import make_source

from revscope import workspace
from revscope.operators.graph import centrality, connected_components
from revscope.plans import graph


def _raw_products(folder):
    df = pd.read_parquet(os.path.join(folder, "products.parquet"))
    return df.drop_duplicates("asin")


def _decode(text):
    # Test-side decoder for the literal text; the library never evaluates data.
    if text is None:
        return None
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None


def test_related_edges_match_literal_eval(spark, sf01):
    want = set()
    for asin, related in _raw_products(sf01)[["asin", "related"]].itertuples(index=False):
        for rel, ids in (_decode(related) or {}).items():
            for pos, t in enumerate(ids):
                want.add((asin, rel, pos, t))
    got = {tuple(r) for r in graph.related_edges(spark, sf01).collect()}
    assert got == want


def _union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    roots = {n: find(n) for n in nodes}
    least = {}
    for n, r in roots.items():
        least[r] = min(least.get(r, n), n)
    return {n: least[r] for n, r in roots.items()}


def test_related_components_match_union_find(spark, sf01):
    products = _raw_products(sf01)
    nodes = set(products["asin"])
    edges = []
    for asin, related in products[["asin", "related"]].itertuples(index=False):
        for ids in (_decode(related) or {}).values():
            edges += [(asin, t) for t in ids if t in nodes and t != asin]
    want = _union_find_components(nodes, edges)
    got = {r.asin: (r.component, r.size) for r in graph.related_components(spark, sf01).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    sizes = pd.Series(list(want.values())).value_counts()
    assert all(got[n][1] == sizes[want[n]] for n in nodes)


def test_long_chain_and_isolated_nodes(spark):
    # A path of 40 nodes given in shuffled order, plus two isolated nodes.
    n = 40
    ids = [f"n{i:03d}" for i in range(n)]
    order = [(i * 17) % (n - 1) for i in range(n - 1)]
    edges = [(ids[i + 1], ids[i]) for i in order]
    nodes_df = spark.createDataFrame([(x,) for x in ids + ["x1", "x2"]], "id string")
    edges_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes_df, edges_df).collect()}
    assert all(got[x] == "n000" for x in ids)
    assert got["x1"] == "x1" and got["x2"] == "x2"


def test_self_links_and_unknown_ids_add_nothing(spark):
    rows = [
        ("a", None, None, None, None, None, 1.0, "{'also_viewed': ['a', 'zz']}", None),
        ("b", None, None, None, None, None, 1.0, "{'also_bought': ['c']}", None),
        ("c", None, None, None, None, None, 1.0, None, None),
    ]
    src = make_source(spark, products=rows)
    got = {r.asin: (r.component, r.size) for r in graph.related_components(spark, src).collect()}
    assert got == {"a": ("a", 1), "b": ("b", 2), "c": ("b", 2)}


def test_neighbour_prices_with_many_empty_lists(spark):
    # Made-up catalog: a sixth of the products list nothing, the others list many different ones.
    from revscope.operators.graph import neighbor_prices
    from revscope.sources.tables import PRODUCTS_SCHEMA

    rows = []
    for i in range(240):
        listed = [] if i % 6 == 0 else [f"p{(i + k) % 240}" for k in (1, 2, 3)]
        rows.append((f"p{i}", None, None, None, None, None, float(i), str({"also_viewed": listed}), None))
    got = neighbor_prices(spark.createDataFrame(rows, PRODUCTS_SCHEMA), "also_viewed").collect()
    assert len(got) == 240
    assert sum(r.priced for r in got) == 600
    by_id = {r.asin: r for r in got}
    assert by_id["p0"].mean_price is None and by_id["p0"].listed == 0
    assert by_id["p1"].mean_price == 3.0


def _solved_scores(nodes, links, damping):
    """Scores from the linear equations, solved densely."""
    number = {n: i for i, n in enumerate(sorted(nodes))}
    size = len(number)
    passed = np.zeros((size, size))
    for source, target in links:
        passed[number[target], number[source]] = 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / size)
    scores = np.linalg.solve(np.eye(size) - damping * passed, np.full(size, (1 - damping) / size))
    return {n: scores[i] for n, i in number.items()}


def _assert_scores(rows, nodes, links, damping=0.85):
    want, arriving = _solved_scores(nodes, links, damping), Counter(target for _, target in links)
    assert {r[0] for r in rows} == set(nodes) and len(rows) == len(nodes)
    for node, links_in, score in rows:
        assert links_in == arriving[node]
        assert abs(score - want[node]) <= 1e-3 * want[node]
    assert abs(sum(r[2] for r in rows) - 1) < 1e-3


def test_product_centrality_matches_solved_equations(spark, sf01):
    products = _raw_products(sf01)
    nodes = set(products["asin"])
    links = {
        (asin, target)
        for asin, related in products[["asin", "related"]].itertuples(index=False)
        for ids in (_decode(related) or {}).values()
        for target in ids
        if target in nodes and target != asin
    }
    _assert_scores(graph.product_centrality(spark, sf01).collect(), nodes, links)


@pytest.mark.parametrize(
    "links",
    [
        set(),
        {("a", "b"), ("b", "a"), ("c", "a")},  # two nodes that pass everything to each other
        {("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")},  # a chain that ends
        {("a", "e"), ("b", "e"), ("c", "e"), ("e", "a")},
    ],
)
def test_centrality_of_small_graphs(spark, links):
    nodes = "abcde"
    ids = spark.createDataFrame([(n,) for n in nodes], "id string")
    rows = spark.createDataFrame(sorted(links), "source string, target string")
    _assert_scores(centrality(ids, rows, damping=0.5).collect(), nodes, links, damping=0.5)


def _depth(line):
    return len(line) - len(line.lstrip(" :+-"))


def test_centrality_rounds_leave_the_links_in_place(spark, monkeypatch):
    plans, cut_lineage = [], workspace.cut_lineage

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString().splitlines())
        return cut_lineage(df)

    monkeypatch.setattr(workspace, "cut_lineage", noted)
    no_broadcasts = ("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "b"), ("a", "unknown")]
    links_df = spark.createDataFrame(links, "source string, target string")
    spark.conf.set(*no_broadcasts)
    try:
        rows = centrality(ids, links_df).collect()
    finally:
        spark.conf.unset(no_broadcasts[0])
    _assert_scores(rows, "abc", set(links[:4]))
    plan = plans[-1]
    at = next(i for i, line in enumerate(plan) if "InMemoryTableScan" in line)
    above, depth = [], _depth(plan[at])
    for line in reversed(plan[:at]):
        if _depth(line) < depth:
            above.append(line)
            depth = _depth(line)
    join = next(i for i, line in enumerate(above) if "Join" in line)
    assert not any("Exchange" in line for line in above[:join])


def test_centrality_of_no_nodes(spark):
    none = spark.createDataFrame([], "id string")
    links = spark.createDataFrame([], "source string, target string")
    assert centrality(none, links).collect() == []


def test_recommendations_keep_few_candidates_before_the_shuffle(spark, sf01):
    table = graph.recommended_products(
        spark.read.parquet(f"{sf01}/reviews.parquet"), spark.read.parquet(f"{sf01}/products.parquet")
    )
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan.split("WindowGroupLimit")[2]


def test_candidates_are_counted_where_their_reviewer_is_dealt_to(spark, sf01, monkeypatch):
    reviews, products = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("reviews", "products"))
    table = graph.recommended_products(reviews, products)
    plan = table._jdf.queryExecution().executedPlan().toString()
    counted = plan.rpartition("WindowGroupLimit")[2].partition("posexplode")
    assert counted[1] and "Exchange" not in counted[0]
    # Reviewers of many products are dealt over several tasks, with the same outcome.
    want = sorted(table.collect())
    monkeypatch.setattr(graph, "PRODUCTS_PER_TASK", 2)
    assert sorted(graph.recommended_products(reviews, products).collect()) == want
