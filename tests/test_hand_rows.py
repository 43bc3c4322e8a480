"""Jobs on the hand-written reviews and catalog, with results worked out by hand."""

import math

import pytest
from conftest import HAND_PRODUCTS, make_source

from revscope.plans import catalog, graph, quality, ratings, reviewers


@pytest.fixture(scope="module")
def hand(spark):
    return make_source(spark)


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_reviewer_profiles(spark, hand):
    got = _by(reviewers.reviewer_profiles(spark, hand), "reviewerID")
    assert got["u1"] == {"reviewerID": "u1", "number_products_rated": 2, "avg_ratings": 4.0,
                         "reviewing_since": 2011, "helpful_votes": 2, "total_votes": 4}
    # u2's second review has no rating: it still counts as a review, not in the mean.
    assert got["u2"]["number_products_rated"] == 2
    assert got["u2"]["avg_ratings"] == 1.0
    assert got["u2"]["reviewing_since"] == 2012
    assert (got["u2"]["helpful_votes"], got["u2"]["total_votes"]) == (4, 4)


def test_reviewer_report_single_values(spark, hand):
    rows = _by(reviewers.reviewer_report(spark, hand), "measure")
    assert rows["number_products_rated"]["count"] == 2
    assert rows["number_products_rated"]["p50"] == 2.0
    assert rows["avg_ratings"]["mean"] == 2.5
    assert rows["reviewing_since"]["p25"] == 2011.25


def test_product_ratings_null_when_unreviewed(spark, hand):
    got = _by(ratings.product_ratings(spark, hand), "asin")
    assert (got["a"]["meanRating"], got["a"]["countRating"]) == (4.0, 2)
    assert (got["b"]["meanRating"], got["b"]["countRating"]) == (1.0, 1)
    for k in ("c", "d"):
        assert got[k]["meanRating"] is None and got[k]["countRating"] is None
    assert "zz" not in got


def test_first_sales_rank_and_entries(spark, hand):
    first = _by(catalog.first_sales_rank(spark, hand), "asin")
    assert (first["d"]["bestSalesCategory"], first["d"]["bestSalesRank"]) == ("Toys", 9)
    assert first["b"]["bestSalesCategory"] is None and first["c"]["bestSalesRank"] is None
    entries = catalog.sales_rank_entries(spark, hand).collect()
    assert sorted((r.asin, r.category, r.rank) for r in entries) == [
        ("a", "Books", 7), ("d", "Art", 2), ("d", "Toys", 9)]


def test_category_rank_report_counts_exploded_rows(spark, hand):
    r = catalog.category_rank_report(spark, hand).first()
    assert r.count_total == 5  # a:1, b:1 (empty), c:1 (NULL), d:2
    assert r.numNulls_category == 2  # b blank, c empty path
    assert r.countDistinct_category == 2


def test_related_counts_and_neighbour_mean(spark, hand):
    rows = _by(graph.neighbor_price_by_relation(spark, hand), "asin")
    a = rows["a"]
    assert (a["listed"], a["priced"]) == (5, 3)  # d has no price, zz is no product
    assert math.isclose(a["mean_price"], (30 + 30 + 0) / 3)
    assert (rows["b"]["listed"], rows["b"]["priced"], rows["b"]["mean_price"]) == (0, 0, None)


def test_also_viewed_report(spark, hand):
    r = graph.also_viewed_report(spark, hand).first()
    assert r.count_total == 4
    assert r.numNulls_countAlsoViewed == 2  # c lacks the key, d has no related map
    assert r.mean_countAlsoViewed == 2.5
    assert r.numNulls_meanPriceAlsoViewed == 3


def test_dangling_keys_and_flags(spark, hand):
    assert [tuple(r) for r in quality.dangling_review_asins(spark, hand).collect()] == [("zz", 1)]
    assert [tuple(r) for r in quality.dangling_related_asins(spark, hand).collect()] == [
        ("zz", 1, 1)]
    flags = {(r.question, r.item): r.value for r in quality.quality_report(spark, hand).collect()}
    assert flags[("q5", "dangling_reviews")] == 1.0
    assert flags[("q6", "dangling_related")] == 1.0
    with_zz = make_source(spark, products=HAND_PRODUCTS + [
        ("zz", None, None, None, None, None, None, None, None)])
    flags = {(r.question, r.item): r.value for r in quality.quality_report(spark, with_zz).collect()}
    assert flags[("q5", "dangling_reviews")] == 0.0
    assert flags[("q6", "dangling_related")] == 0.0
    assert quality.dangling_review_asins(spark, with_zz).count() == 0


def test_imputation(spark, hand):
    filled = _by(catalog.impute_product_fields(spark, hand), "asin")
    assert math.isclose(filled["d"]["meanImputedPrice"], 40 / 3)
    assert filled["d"]["medianImputedPrice"] == 10.0  # lower median of 0, 10, 30
    assert filled["b"]["unknownImputedTitle"] == "unknown"
    assert filled["d"]["unknownImputedTitle"] == ""
    report = catalog.imputation_report(spark, hand).first()
    assert report.numUnknowns_unknownImputedTitle == 2  # b filled, c already 'unknown'
    assert report.numNulls_meanImputedPrice == 0


def test_membership_flags(spark, hand):
    got = _by(quality.product_membership_flags(spark, hand), "asin")
    assert got["a"]["has_reviews"] and got["a"]["is_related"]
    assert not got["c"]["has_reviews"] and got["c"]["is_related"]
    assert not got["d"]["has_reviews"] and got["d"]["is_related"]


def test_literal_audit_counts_undecodable(spark):
    # Made-up catalog rows; 'junk' is a deliberately malformed literal.
    rows = [("x", "junk", None, "[]", None, None, None, "{'also_viewed': ['a']}", None),
            ("y", "{}", None, "[[]]", None, None, None, None, None)]
    src = make_source(spark, products=rows)
    got = _by(catalog.literal_decode_audit(spark, src), "column_name")
    assert got["salesRank"] == {"column_name": "salesRank", "rows": 2, "nulls": 0, "empty": 1,
                                "undecodable": 1, "decoded": 1}
    assert got["categories"]["empty"] == 1 and got["categories"]["decoded"] == 2
    assert got["related"]["nulls"] == 1


def test_duplicate_products_nan_equals_nan(spark):
    nan = float("nan")
    row = ("p", None, None, None, "t", None, nan, None, None)
    other = ("q", None, None, None, "t", None, 1.0, None, None)
    changed = ("q", None, None, None, "T", None, 1.0, None, None)
    src = make_source(spark, products=[row, row, other, changed])
    got = _by(catalog.duplicate_products(spark, src), "asin")
    assert got["p"]["copies"] == 2 and got["p"]["identical"] is True
    assert got["q"]["identical"] is False


def test_duplicate_review_counts(spark):
    r = ("u", "a", None, "[0, 0]", "t", 5.0, "s", 10, "01 1, 1970")
    variant = ("u", "a", None, "[0, 0]", "t!", 5.0, "s", 10, "01 1, 1970")
    src = make_source(spark, reviews=[r, r, r, variant])
    got = reviewers.duplicate_review_counts(spark, src).first().asDict()
    assert got == {"rows": 4, "distinct_rows": 2, "repeated_groups": 1, "extra_copies": 2,
                   "same_key_different": 1}


def test_empty_tables(spark):
    src = make_source(spark, reviews=[], products=[])
    assert reviewers.reviewer_profiles(spark, src).count() == 0
    assert catalog.catalog_overview(spark, src).first().asDict() == {
        "count_total": 0, "mean_price": None}
    r = ratings.rating_report(spark, src).first()
    assert r.count_total == 0 and r.variance_meanRating is None


def test_ingest_products_decodes_and_quarantines(spark):
    # A made-up catalog row with two deliberately malformed literals.
    bad = ("x", "{'A': 'one'}", None, "[['Books']]", "t", None, float("nan"), "not a literal", None)
    src = make_source(spark, products=HAND_PRODUCTS + [bad, HAND_PRODUCTS[0]])
    typed = _by(catalog.ingest_products(spark, src), "asin")
    assert len(typed) == 5  # the repeated row of 'a' collapses
    assert typed["x"]["decode_errors"] == 2 and typed["x"]["salesRank"] is None
    assert typed["x"]["categories"] == [["Books"]] and typed["x"]["price"] is None
    assert typed["d"]["salesRank"] == {"Toys": 9, "Art": 2}
    assert typed["a"]["related"] == {"also_viewed": ["b", "b", "c", "d", "zz"]}
    assert typed["a"]["decode_errors"] == 0
    from revscope.workspace import job_dir

    quarantine = spark.read.parquet(job_dir(spark, "ingest_products", src) + "/quarantine")
    rows = quarantine.collect()
    assert [(r.asin, r.salesRank, r.related) for r in rows] == [
        ("x", "{'A': 'one'}", "not a literal")]


def test_single_operator_steps_on_hand_rows(spark, hand):
    from revscope.plans import steps

    flat = _by(steps.flatten_map_values(spark, hand), "asin")
    assert flat["a"]["related_ids"] == ["b", "b", "c", "d", "zz"]
    assert flat["b"]["related_ids"] == [] and flat["d"]["related_ids"] is None
    means = _by(steps.neighbor_mean(spark, hand), "asin")
    assert math.isclose(means["a"]["meanPriceAlsoViewed"], 20.0)
    assert all(means[k]["meanPriceAlsoViewed"] is None for k in "bcd")
    counts = _by(steps.related_count(spark, hand), "asin")
    assert (counts["a"]["also_viewed"], counts["b"]["also_viewed"], counts["c"]["also_viewed"]) == (
        5, 0, None)
    approx = _by(steps.describe_approx(spark, hand), "measure")
    assert approx["price"]["count"] == 3 and approx["price"]["p50"] == 10.0
