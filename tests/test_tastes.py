"""The dense core, fair ratings and learned praise against brute force and their own laws."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from revscope.plans import tastes
from revscope.sources.tables import read_reviews


def _made_up_reviews(spark, seed, reviewers, products, n):
    """Random ratings, some reviewers more lenient than others; a third name one product."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        r, p = rng.randrange(reviewers), rng.choice([0, rng.randrange(products), rng.randrange(products)])
        rows.append((f"r{r}", f"p{p}", float(min(5, max(1, r % 3 + p % 3 + rng.randint(0, 2))))))
    return rows, spark.createDataFrame(rows, "reviewerID string, asin string, overall double")


@pytest.mark.parametrize("n", [60, 400, 0])
def test_dense_core(spark, n):
    rows, df = _made_up_reviews(spark, n, 30, 25, n)
    left, size = rows, -1
    while len(left) != size:
        size = len(left)
        pairs = {(r, p) for r, p, _ in left}
        of_reviewer = {r: sum(a == r for a, _ in pairs) for r, _ in pairs}
        of_product = {p: sum(b == p for _, b in pairs) for _, p in pairs}
        left = [x for x in left if of_reviewer[x[0]] >= 5 and of_product[x[1]] >= 5]
    assert bool(left) == (n == 400)
    assert sorted(map(tuple, tastes.dense_core(df).collect())) == sorted(left)


def test_fair_ratings_solve_the_equations(spark):
    rows, df = _made_up_reviews(spark, 1, 40, 30, 600)
    reviewers, products = (sorted({x[k] for x in rows}) for k in (0, 1))
    design = np.zeros((len(rows), len(reviewers) + len(products)))
    for row, (r, p, _) in zip(design, rows):
        row[[reviewers.index(r), len(reviewers) + products.index(p)]] = 1
    stars = np.array([x[2] for x in rows])
    normal = design.T @ design + 5 * np.eye(design.shape[1])
    offsets = np.linalg.solve(normal, design.T @ (stars - stars.mean()))[len(reviewers) :]
    got = {r.asin: r for r in tastes.lenience_free_ratings(df).collect()}
    assert sorted(got) == products and sum(r.reviews for r in got.values()) == len(rows)
    for asin, offset in zip(products, offsets):
        assert got[asin].fair_rating == pytest.approx(stars.mean() + offset, abs=2e-4)
        assert got[asin].mean_rating == pytest.approx(np.mean([x[2] for x in rows if x[1] == asin]))


def test_fair_ratings_of_no_reviews(spark):
    assert tastes.lenience_free_ratings(_made_up_reviews(spark, 1, 1, 1, 0)[1]).collect() == []


def test_equal_ratings_shift_on_the_second_day(spark):
    rows = [("a", 86400 * d, 4.0) for d in (3, 1, 2, 2)] + [("b", 5, 1.0), ("b", 6, 5.0)]
    df = spark.createDataFrame(rows, "asin string, unixReviewTime long, overall double")
    [got] = tastes.greatest_shifts(df).collect()
    assert (got.asin, str(got.shift_day), got.reviews_before, got.reviews_after) == ("a", "1970-01-03", 1, 3)


def test_praise_is_learned_from_earlier_words(spark):
    # Made-up reviews: one word tells the stars.
    rng = random.Random(2)
    rows = []
    for at in range(400):
        good = rng.random() < 0.6
        text = f"{'Lovely' if good else 'awful'} thing {rng.choice('abcdef')}"
        rows.append(("r", "p", at, text if at % 50 else None, 5.0 if good else 1.0))
    df = spark.createDataFrame(
        rows, "reviewerID string, asin string, unixReviewTime long, reviewText string, overall double"
    )
    scores = tastes.learn_praise(df, tempfile.mkdtemp(prefix="revscope-test-") + "/model")
    got = scores.collect()
    assert len(got) == 100 and all(0 <= r.favourable <= 1 for r in got)
    assert all((r.favourable > 0.5) == (r.overall > 3) for r in got if r.reviewText)
    [errors] = tastes.praise_errors(df, scores).collect()
    assert errors.test_error < errors.share_error / 4
    assert tastes.learn_praise(df.where(F.lit(False)), "unused").collect() == []


def test_praise_of_real_tables(spark, sf01):
    reviews = read_reviews(spark, sf01)
    scores = tastes.learn_praise(reviews, tempfile.mkdtemp(prefix="revscope-test-") + "/model")
    assert scores.where("favourable IS NULL OR isnan(favourable)").count() == 0
