"""Split, forest and selection laws."""

import math

from pyspark.sql import functions as F

from revscope.operators import models as model_ops
from revscope.plans import models


def test_split_is_a_partition_and_layout_free(spark, sf01):
    folds = models.train_valid_split(spark, sf01)
    n = folds.count()
    assert folds.select("example_id").distinct().count() == n
    train = folds.where(F.col("fold") == "train").count()
    assert abs(train / n - 0.75) <= 4 * math.sqrt(0.1875 / n)
    one = {r.example_id: r.fold for r in folds.collect()}
    examples = spark.read.parquet(f"{sf01}/features_train.parquet").repartition(7)
    again = model_ops.keyed_split(examples, "example_id", 0.75, 102).collect()
    assert {r.example_id: r.fold for r in again} == one


def test_forest_beats_the_mean_and_repeats(spark, sf01):
    base = models.baseline_rmse(spark, sf01).first()
    first = models.rating_model_report(spark, sf01).first().test_rmse
    second = models.rating_model_report(spark, sf01).first().test_rmse
    assert 0 <= first < base.test_rmse
    assert first == second


def test_predictions_laws(spark, sf01):
    preds = models.rating_forest_predictions(spark, sf01)
    stats = preds.agg(F.min("prediction"), F.max("prediction"), F.count("*")).first()
    assert 1.0 <= stats[0] and stats[1] <= 5.0
    assert stats[2] == spark.read.parquet(f"{sf01}/features_test.parquet").count()


def test_selection_picks_least_validation_error(spark, sf01):
    r = models.model_selection_report(spark, sf01).first().asDict()
    valid = {d: r[f"valid_rmse_depth_{d}"] for d in models.DEPTHS}
    assert all(v >= 0 for v in valid.values())
    examples = model_ops.keyed_split(
        model_ops.with_vectors(spark.read.parquet(f"{sf01}/features_train.parquet")),
        "example_id", 0.75, 102)
    train = examples.where(F.col("fold") == "train")
    valid_df = examples.where(F.col("fold") == "valid")
    mean = train.agg(F.avg("overall")).first()[0]
    mean_rmse = valid_df.agg(F.sqrt(F.avg(F.pow(F.col("overall") - mean, 2)))).first()[0]
    assert all(v < mean_rmse for v in valid.values())
    best = min(models.DEPTHS, key=lambda d: (valid[d], d))
    model = model_ops.forest(max_depth=best).fit(train)
    test = model_ops.with_vectors(spark.read.parquet(f"{sf01}/features_test.parquet"))
    assert math.isclose(model_ops.score_rmse(model, test), r["test_rmse"], rel_tol=1e-9)
