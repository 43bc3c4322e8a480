"""Rating-prediction jobs over the prepared feature tables."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.operators import models
from revscope.operators.profile import element_stats
from revscope.sources.sinks import write_table
from revscope.sources.tables import read_features
from revscope.workspace import ensure_checkpoint_dir, job_dir

DEPTHS = (5, 7, 9, 12)
SEED = 102
N_FEATURES = 8


def _prepared(examples: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(examples.sparkSession)  # forest training checkpoints its node-id cache
    return models.with_vectors(examples)


def _examples(spark: SparkSession, source_dir: str, split: str) -> DataFrame:
    return _prepared(read_features(spark, source_dir, split))


def rating_model_summary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test RMSE of a depth-5, 20-tree forest trained on all training examples.

    Both tables have (example_id, features, overall).
    """
    model = models.forest(max_depth=5, seed=SEED).fit(_prepared(train))
    return model.transform(_prepared(test)).agg(models.rmse().alias("test_rmse"))


def rating_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`rating_model_summary` of the stored examples."""
    return rating_model_summary(*(read_features(spark, source_dir, s) for s in ("train", "test")))


def rating_forest_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save a depth-5 forest and write its prediction for every test example, keyed by id."""
    out = job_dir(spark, "rating_forest_predictions", source_dir)
    train = _examples(spark, source_dir, "train")
    test = _examples(spark, source_dir, "test")
    model = models.forest(max_depth=5, seed=SEED).fit(train)
    model.write().overwrite().save(f"{out}/model")
    saved = RandomForestRegressionModel.load(f"{out}/model")
    predictions = saved.transform(test).select("example_id", "overall", "prediction")
    return write_table(predictions, f"{out}/predictions", sort_within=["example_id"])


def train_valid_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """(example_id, fold): each training example to 'train' (75%) or 'valid' (25%), seed 102."""
    examples = read_features(spark, source_dir, "train")
    return models.keyed_split(examples, "example_id", 0.75, SEED).select("example_id", "fold")


def model_selection_summary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Validation RMSE per depth, and the test RMSE of the depth with the least of them.

    The split train and validation parts are persisted while the four forests are fitted and
    scored, then released. Both tables have (example_id, features, overall).
    """
    examples = models.keyed_split(_prepared(train), "example_id", 0.75, SEED)
    fitted = examples.where(F.col("fold") == "train").persist()
    valid = examples.where(F.col("fold") == "valid").persist()
    try:
        scores, _, best_model = models.select_depth(fitted, valid, DEPTHS, SEED)
    finally:
        fitted.unpersist()
        valid.unpersist()
    test_rmse = models.score_rmse(best_model, _prepared(test))
    row = [scores[d] for d in DEPTHS] + [test_rmse]
    cols = ", ".join(f"valid_rmse_depth_{d} double" for d in DEPTHS) + ", test_rmse double"
    return train.sparkSession.createDataFrame([tuple(row)], cols)


def model_selection_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`model_selection_summary` of the stored examples."""
    return model_selection_summary(
        *(read_features(spark, source_dir, s) for s in ("train", "test"))
    )


def baseline_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of predicting the training mean, from one aggregation over both tables.

    RMSE^2 = E[y^2] - 2 m E[y] + m^2 over test labels y, with m the training mean, so both
    tables are tagged, unioned and summed in a single pass -- no join of the two.
    """
    train = read_features(spark, source_dir, "train").select(F.lit(True).alias("is_train"), "overall")
    test = read_features(spark, source_dir, "test").select(F.lit(False).alias("is_train"), "overall")
    y = F.col("overall")
    sums = train.unionByName(test).agg(
        F.count_if(F.col("is_train")).alias("train_rows"),
        F.count_if(~F.col("is_train")).alias("test_rows"),
        F.sum(F.when(F.col("is_train"), y)).alias("train_sum"),
        F.sum(F.when(~F.col("is_train"), y)).alias("test_sum"),
        F.sum(F.when(~F.col("is_train"), y * y)).alias("test_sq"),
    )
    m = F.try_divide(F.col("train_sum"), F.col("train_rows"))
    n = F.col("test_rows")
    mse = F.try_divide(F.col("test_sq") - F.lit(2.0) * m * F.col("test_sum"), n) + m * m
    return sums.select(
        "train_rows",
        "test_rows",
        m.alias("train_mean"),
        F.sqrt(F.greatest(mse, F.lit(0.0))).alias("test_rmse"),
    )


BASELINE_RMSE_SQL = """
WITH m AS (SELECT avg(overall) AS mu, count(*) AS n FROM features_train)
SELECT (SELECT n FROM m) AS train_rows, count(*) AS test_rows, (SELECT mu FROM m) AS train_mean,
       sqrt(avg((overall - (SELECT mu FROM m)) ^ 2)) AS test_rmse
FROM features_test
"""


def feature_vector_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and feature position: mean, sample variance, min and max."""
    parts = []
    for split in ("train", "test"):
        stats = element_stats(read_features(spark, source_dir, split), "features", N_FEATURES)
        parts.append(stats.select(F.lit(f"features_{split}").alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


FEATURE_VECTOR_MEANS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {i} AS position, avg(features[{i + 1}]) AS mean,
       var_samp(features[{i + 1}]) AS variance, min(features[{i + 1}]) AS min,
       max(features[{i + 1}]) AS max FROM {t}"""
    for t in ("features_train", "features_test")
    for i in range(N_FEATURES)
)
