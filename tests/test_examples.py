"""Exact places in a sorted order, examples without knowledge of the future, and the model on them."""

import math
import random
import tempfile

import numpy as np
import pytest
from conftest import make_source
from pyspark.sql import functions as F

from revscope.operators import profile
from revscope.plans import examples
from revscope.sources.tables import read_products, read_reviews


@pytest.mark.parametrize("ranges", [4096, 3])
def test_exact_quantiles(spark, monkeypatch, ranges):
    monkeypatch.setattr(profile, "_RANGES", ranges)
    rng = random.Random(4)
    columns = {
        "skewed": [math.floor(rng.paretovariate(0.3)) * 1.0 for _ in range(501)],
        "tied": [rng.choice([1.0, 5.0, 5.0, 5.0]) for _ in range(501)],
        "close": [1 + rng.randint(0, 40) * 2**-50 for _ in range(501)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(501)],
        "single": [None] * 500 + [-7.5],
        "missing": [None] * 501,
    }
    schema = ", ".join(f"{c} double" for c in columns)
    df = spark.createDataFrame(list(zip(*columns.values())), schema).repartition(4)
    fractions = [0.0, 0.25, 0.5, 0.999, 1.0]
    found = profile.exact_quantiles(df, list(columns), fractions)
    for (name, values), got in zip(columns.items(), found):
        present = [v for v in values if v is not None]
        want = np.quantile(present, fractions).tolist() if present else [None] * len(fractions)
        assert got == (pytest.approx(want, rel=1e-12) if present else want), name


def test_not_a_number_is_the_greatest_value(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "x double")
    [(n, found)] = profile.values_at(df, ["x"], lambda n: range(n))
    assert n == 3 and found[0] == 1.0 and found[1] == 3.0 and math.isnan(found[2])


def _changed(reviews, after):
    """The same reviews with other ratings from a time on."""
    other = F.when(F.col("unixReviewTime") >= after, 6 - F.col("overall")).otherwise(F.col("overall"))
    return reviews.withColumn("overall", other)


def test_later_ratings_change_no_example(spark, sf01):
    reviews, products = read_reviews(spark, sf01), read_products(spark, sf01)
    moment = 1_350_000_000
    own = ["reviewerID", "asin", "unixReviewTime", "features"]
    old, new = (
        examples.rating_example_table(r, products).where(F.col("unixReviewTime") <= moment).select(own)
        for r in (reviews, _changed(reviews, moment))
    )
    assert old.exceptAll(new).count() == 0 and old.count() == new.count() > 0


def test_model_predicts_the_newest_reviews(spark, sf01):
    reviews, products = read_reviews(spark, sf01), read_products(spark, sf01)
    table = examples.rating_example_table(reviews, products)
    out = tempfile.mkdtemp(prefix="run-model-")
    found = examples.predict_newest(table, f"{out}/model").cache()
    times = sorted(r[0] for r in reviews.select("unixReviewTime").collect())
    cutoff = times[math.ceil(0.75 * len(times)) - 1]
    assert examples.time_cutoff(table) == cutoff
    assert found.count() == sum(t > cutoff for t in times)
    low, high = found.agg(F.min("prediction"), F.max("prediction")).first()
    assert 1.0 <= low <= high <= 5.0
    errors = examples.prediction_errors(table, found).first()
    assert errors.test_rows == found.count() and errors.test_rmse < 1.05 * errors.mean_rmse

    latest = max(times)
    changed = examples.rating_example_table(_changed(reviews, latest), products)
    again = examples.predict_newest(changed, f"{out}/other").drop("overall")
    assert found.drop("overall").exceptAll(again).count() == 0


def test_no_later_reviews_no_predictions(spark):
    rows = [("u", "a", None, "[0, 0]", "x", 4.0, "s", 1378166400, "09 3, 2013")] * 3
    folder = make_source(spark, reviews=rows)
    assert examples.rating_model_from_raw(spark, folder).collect() == []
