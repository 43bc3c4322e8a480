"""Rating prediction: keyed train/validation split, random forests, RMSE and depth selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_SPACE = 2**53


def with_vectors(examples: DataFrame, features: str = "features") -> DataFrame:
    """Add ``vec``, the ``features`` array as an ML vector."""
    return examples.withColumn("vec", array_to_vector(F.col(features)))


def split_fraction(key: str, seed: int) -> Column:
    """A uniform number in [0, 1) drawn from a 64-bit hash of the seed and the row's key.

    Unlike ``randomSplit``, the draw depends only on the key, so the split does not change
    with file layout, partitioning or the number of executors.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.pmod(h, F.lit(_HASH_SPACE)).cast("double") / F.lit(float(_HASH_SPACE))


def keyed_split(
    examples: DataFrame, key: str, train_weight: float = 0.75, seed: int = 102
) -> DataFrame:
    """Add ``fold``: 'train' with probability ``train_weight``, else 'valid'."""
    u = split_fraction(key, seed)
    return examples.withColumn("fold", F.when(u < F.lit(train_weight), "train").otherwise("valid"))


def forest(max_depth: int = 5, seed: int = 102, num_trees: int = 20) -> RandomForestRegressor:
    """Random forest regressor: 32 bins, a third of the features per split, bootstrap rows.

    Node ids are cached per row (cheaper than shipping the growing trees to executors at every
    level of a deep forest), with the cache checkpointed every 10 iterations.
    """
    return RandomForestRegressor(
        featuresCol="vec",
        labelCol="overall",
        predictionCol="prediction",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=32,
        featureSubsetStrategy="onethird",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=10,
    )


def rmse(label: str = "overall", prediction: str = "prediction") -> Column:
    """Root mean squared error of ``prediction`` against ``label``, as an aggregate."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def score_rmse(model: RandomForestRegressionModel, examples: DataFrame) -> float:
    """RMSE of ``model`` on vectorised examples (one aggregation, one number back)."""
    return model.transform(examples).agg(rmse().alias("r")).first()["r"]


def select_depth(
    train: DataFrame,
    valid: DataFrame,
    depths: Sequence[int] = (5, 7, 9, 12),
    seed: int = 102,
    parallelism: int | None = None,
) -> tuple[dict[int, float], int, RandomForestRegressionModel]:
    """Fit one forest per depth on ``train``; the least validation RMSE wins (smaller depth on
    ties). The winner is not refitted. Returns (rmse per depth, best depth, best model).

    The fits are independent Spark jobs, submitted from ``parallelism`` driver threads (all at
    once by default) so the scheduler can overlap them; each fit is seeded, so the result does
    not depend on the order in which they finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    def fit_and_score(depth: int) -> tuple[int, float, RandomForestRegressionModel]:
        model = forest(max_depth=depth, seed=seed).fit(train)
        return depth, score_rmse(model, valid), model

    with ThreadPoolExecutor(max_workers=parallelism or len(depths)) as pool:
        results = list(pool.map(fit_and_score, depths))
    scores = {d: r for d, r, _ in results}
    models = {d: m for d, _, m in results}
    best = min(depths, key=lambda d: (scores[d], d))
    return scores, best, models[best]
