"""Approximate results stay within their stated error."""

import math
import os

import numpy as np
import pandas as pd

from revscope.plans import catalog, reviewers


def _within_rank(values, got, p, n):
    """``got`` is a value whose 1-based rank lies within 0.001 n of ceil(p n)."""
    target = math.ceil(p * n)
    lo = np.searchsorted(values, got, side="left") + 1
    hi = np.searchsorted(values, got, side="right")
    assert lo <= hi, got  # the value occurs in the data
    slack = 0.001 * n + 1e-9
    assert lo - slack <= target <= hi + slack, (got, p, lo, hi, target)


def test_reviewer_summary_quartiles(spark, sf01):
    profiles = reviewers.reviewer_profile_table(
        spark.read.parquet(os.path.join(sf01, "reviews.parquet"))).toPandas()
    rows = {r.measure: r for r in reviewers.reviewer_summary_approx(spark, sf01).collect()}
    for measure, r in rows.items():
        values = np.sort(profiles[measure].dropna().to_numpy(dtype=float))
        assert r["count"] == len(values)
        assert math.isclose(r["mean"], values.mean(), rel_tol=1e-9)
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            _within_rank(values, r[col], p, len(values))


def test_price_quantiles_and_median(spark, sf01):
    prices = pd.read_parquet(os.path.join(sf01, "products.parquet"))["price"]
    present = np.sort(prices.dropna().to_numpy())
    got = catalog.price_quantiles_approx(spark, sf01).collect()
    assert [r.fraction for r in got] == list(catalog.PRICE_FRACTIONS)
    for r in got:
        _within_rank(present, r.price, r.fraction, len(present))
    assert [r.price for r in got] == sorted(r.price for r in got)
    m = catalog.median_price_approx(spark, sf01).first()
    _within_rank(present, m.median_price, 0.5, len(present))
    assert m.filled_rows == len(prices) - len(present)
    want = (present.sum() + m.median_price * m.filled_rows) / len(prices)
    assert math.isclose(m.mean_filled_price, want, rel_tol=1e-9)


def test_approx_distinct_within_five_percent(spark, sf01):
    reviews = pd.read_parquet(os.path.join(sf01, "reviews.parquet"))
    products = pd.read_parquet(os.path.join(sf01, "products.parquet"))
    exact = {
        "reviewers": reviews["reviewerID"].nunique(),
        "reviewed_products": reviews["asin"].nunique(),
        "catalog_products": products["asin"].nunique(),
        "brands": products["brand"].nunique(),
    }
    got = {r.measure: r.approx_distinct for r in catalog.approx_distinct_counts(spark, sf01).collect()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_distinct_of_empty_tables_is_zero(spark):
    from conftest import make_source

    src = make_source(spark, reviews=[], products=[])
    got = {r.measure: r.approx_distinct for r in catalog.approx_distinct_counts(spark, src).collect()}
    assert got == {"reviewers": 0, "reviewed_products": 0, "catalog_products": 0, "brands": 0}


def test_category_rank_quantiles(spark, sf01):
    import ast

    products = pd.read_parquet(os.path.join(sf01, "products.parquet")).drop_duplicates("asin")
    ranks = {}
    for text in products["salesRank"].dropna():
        # Test-side decoding of the literal text; the job itself never evaluates data.
        for cat, rank in ast.literal_eval(text).items():
            ranks.setdefault(cat, []).append(rank)
    got = {r.category: r for r in catalog.category_rank_quantiles(spark, sf01).collect()}
    assert set(got) == set(ranks)
    for cat, values in ranks.items():
        values = np.sort(np.array(values, dtype=float))
        r = got[cat]
        assert r.products == len(values)
        assert (r.min_rank, r.max_rank) == (values[0], values[-1])
        for p, col in [(0.25, "p25_rank"), (0.5, "p50_rank"), (0.75, "p75_rank")]:
            _within_rank(values, r[col], p, len(values))
