"""Group embedding vectors around centroids, exactly and alike on any cluster.

Vectors are turned into integers, so that sums don't depend on their order. Ptolemy's inequality
saves distances: for two pivots p and s, a vector v and a centroid c,
``|v - c| >= | |v - p| |c - s| - |v - s| |c - p| | / |p - s|``. The distances from vectors to
pivots are computed once and kept; those from the few centroids are renewed each round. Only
centroids whose bound, rounded down, is within the best distance so far are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.workspace import cut_lineage, table_path

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Larger components count as this, so that squared distances of 64 components fit into 64 bits.
LARGEST = 1 << 27
#: Pairs of pivots; each pivot is in two of them.
PIVOTS = 8
_ROUNDING = 16 * np.finfo(float).eps
_LARGEST_LONG = (1 << 63) - 1


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.square(vectors - point).sum(axis=1)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances from every vector (row) to every point (column)."""
    return np.sqrt(np.stack([_squared(vectors, p) for p in points], axis=1).astype(float))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A distance that each vector (row) is at least away from each centroid (column)."""
    from_pivots = distances(centroids, pivots)
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for one in range(len(pivots)):
        other = one - 1
        apart = np.sqrt(float(np.square(pivots[one] - pivots[other]).sum()))
        if apart:
            left = to_pivots[:, one, None] * from_pivots[None, :, other]
            right = to_pivots[:, other, None] * from_pivots[None, :, one]
            bound = (np.abs(left - right) - _ROUNDING * (left + right)) / apart
            np.maximum(bounds, bound, out=bounds)
    return bounds * (1 - _ROUNDING)


def nearest(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each vector's nearest centroid; of equals the first."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    chosen = bounds.argmin(axis=1)
    least = np.square(vectors - centroids[chosen]).sum(axis=1)
    for number, centroid in enumerate(centroids):
        reach = np.sqrt(least.astype(float)) * (1 + _ROUNDING)
        rows = np.flatnonzero((bounds[:, number] <= reach) & (chosen != number))
        squared = _squared(vectors[rows], centroid)
        closer = (squared < least[rows]) | ((squared == least[rows]) & (number < chosen[rows]))
        least[rows[closer]] = squared[closer]
        chosen[rows[closer]] = number
    return chosen, least


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector) with integer components, of the vectors that are complete and finite."""
    infinity = float("inf")
    usable = (F.size("vector") == dimensions) & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < infinity, F.lit(False))
    )

    def whole(x):
        return F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST))

    return vectors.where(usable).select("vec_id", F.transform("vector", whole).alias("vector"))


def _with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds ``to_pivots``, each vector's distances to the pivots."""
    schema = T.StructType(
        [*vectors.schema.fields, T.StructField("to_pivots", T.ArrayType(T.DoubleType()))]
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(_matrix(batch["vector"]), pivots) if len(batch) else np.zeros((0, 1))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(pivots)
            lists = pa.ListArray.from_arrays(offsets, found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], schema.fieldNames())

    return vectors.mapInArrow(measure, schema)


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The mean of every centroid's vectors, rounded down; without vectors it stays.

    Each task returns one row of exact sums for each centroid.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            held = _matrix(batch["vector"])
            chosen, _ = nearest(held, _matrix(batch["to_pivots"]), centroids, pivots)
            counts += np.bincount(chosen, minlength=len(centroids))
            for number in np.unique(chosen):
                sums[number] += held[chosen == number].sum(axis=0)
        columns = [np.arange(len(centroids)), counts, *sums.T.copy()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["cluster", "n", *[f"x{k}" for k in range(centroids.shape[1])]]
    sums = vectors.mapInArrow(add_up, ", ".join(f"{name} long" for name in names))
    totals = sums.groupBy("cluster").agg(
        *[F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in names[1:]]
    )
    moved = centroids.copy()
    for row in totals.where("n > 0").collect():
        moved[row["cluster"]] = [int(total) // int(row["n"]) for total in row[2:]]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = 2,
) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia and centroid.

    Vectors with another number of components, or with one that is NULL or not finite, are left
    out. The first centroids are the vectors whose ids have the smallest hashes; with fewer
    vectors than ``clusters`` there are fewer centroids. Each of ``rounds`` rounds moves every
    centroid to the mean of its nearest vectors. ``distance`` is squared; ``cluster_inertia`` and
    ``inertia`` are its sums over the cluster and over all vectors, at most the largest 64-bit
    integer. Repeated rows count each time. Vectors without an id can't start a cluster unless
    too few have one.
    """
    given = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    whole = _whole_vectors(given, dimensions, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = whole.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    schema = T.StructType(
        [
            whole.schema["vec_id"],
            T.StructField("cluster", T.IntegerType()),
            T.StructField("distance", T.LongType()),
        ]
    )
    centroids = np.array([row["vector"] for row in starts], np.int64).reshape(-1, dimensions)
    pivots = centroids[:PIVOTS]
    measured = cut_lineage(_with_pivots(whole, pivots))
    for _ in range(rounds if starts else 0):
        centroids = _moved(measured, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = nearest(_matrix(batch["vector"]), _matrix(batch["to_pivots"]), centroids, pivots)
                columns = [batch["vec_id"], pa.array(found[0].astype(np.int32)), pa.array(found[1])]
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    assigned = cut_lineage(measured.mapInArrow(assign, schema))
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d"))
    inertia = {row["cluster"]: int(row["d"]) for row in sums.collect()}
    total = min(sum(inertia.values()), _LARGEST_LONG)
    rows = [
        (number, min(inertia.get(number, 0), _LARGEST_LONG), total, centroid.tolist())
        for number, centroid in enumerate(centroids)
    ]
    facts = vectors.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    )
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its cluster, its distance and a digest of the cluster's centroid."""
    embeddings = spark.read.parquet(table_path(source_dir, "embeddings"))
    return cluster_vectors(embeddings).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
