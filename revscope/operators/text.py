"""Title words: token counts, vocabulary, Word2Vec vectors and nearest-word search.

Counting is a plain aggregation over exploded tokens. Word2Vec training and the fitted
vocabulary live where ``pyspark.ml`` keeps them (the vocabulary on the driver), so their size
grows with the number of distinct frequent words, not with rows. Nearest-word search scores
blocks of query words against blocks of the vocabulary, each pair of blocks in a task of its own;
every block keeps its nearest words only, and those are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.columns import title_tokens

VECTOR_SIZE = 16
# Titles that one task trains on; small catalogs are still split over MIN_TRAINING_TASKS.
TITLES_PER_TASK = 1_000_000
MIN_TRAINING_TASKS = 4
# Words in a block of nearest-word search.
BLOCK_WORDS = 5_000


def tokenized(products: DataFrame) -> DataFrame:
    """(asin, tokens) per product row; tokens as in :func:`title_tokens`."""
    return products.select("asin", title_tokens("title").alias("tokens"))


def token_counts(products: DataFrame) -> DataFrame:
    """(token, occurrences, products): total uses, and product rows using the token at all.

    Each row contributes its tokens (weight 1, 0) and its distinct tokens (weight 0, 1) to one
    exploded stream, so a single aggregation with partial combining yields both counts.
    """
    tokens = title_tokens("title")
    weighted = F.concat(
        F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(1).alias("o"), F.lit(0).alias("p"))),
        F.transform(
            F.array_distinct(tokens),
            lambda t: F.struct(t.alias("token"), F.lit(0).alias("o"), F.lit(1).alias("p")),
        ),
    )
    return (
        products.select(F.inline(weighted))
        .groupBy("token")
        .agg(F.sum("o").cast("bigint").alias("occurrences"), F.sum("p").cast("bigint").alias("products"))
    )


def vocabulary(products: DataFrame, min_count: int = 100) -> DataFrame:
    """(word, count) for every token occurring at least ``min_count`` times."""
    counts = (
        products.select(F.explode(title_tokens("title")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.where(F.col("count") >= min_count)


def fit_word2vec(
    products: DataFrame,
    vector_size: int = VECTOR_SIZE,
    window: int = 5,
    min_count: int = 100,
    seed: int = 102,
    partitions: int | None = None,
) -> Word2VecModel | None:
    """Skip-gram Word2Vec on title tokens; ``None`` when no token reaches ``min_count``.

    Unless ``partitions`` is given, the number of training tasks grows with the catalog.
    """
    if vocabulary(products, min_count).limit(1).count() == 0:
        return None
    if partitions is None:
        partitions = max(MIN_TRAINING_TASKS, -(-products.count() // TITLES_PER_TASK))
    w2v = Word2Vec(
        vectorSize=vector_size,
        windowSize=window,
        minCount=min_count,
        seed=seed,
        numPartitions=partitions,
        inputCol="tokens",
        outputCol="title_vector",
    )
    return w2v.fit(tokenized(products))


def word_vectors(model: Word2VecModel | None, spark) -> DataFrame:
    """(word, vector array<double>) of a fitted model; empty for ``None``."""
    if model is None:
        schema = "word string, vector array<double>"
        return spark.createDataFrame([], schema)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def embed_titles(model: Word2VecModel | None, products: DataFrame) -> DataFrame:
    """(asin, title_vector): sum of known token vectors divided by the number of all tokens."""
    rows = tokenized(products)
    if model is None:
        zeros = F.array_repeat(F.lit(0.0), VECTOR_SIZE)
        return rows.select("asin", zeros.alias("title_vector"))
    out = model.setInputCol("tokens").setOutputCol("v").transform(rows)
    return out.select("asin", vector_to_array("v").alias("title_vector"))


def _score_blocks(k: int):
    """The ``k`` nearest words in one vocabulary block for each query word of one block."""

    def unit_vectors(rows: pd.DataFrame) -> np.ndarray:
        matrix = np.array(rows["vector"].tolist(), np.float64)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)

    def score(queries: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(words):
            words = words.sort_values("word", ignore_index=True)
            names, vectors = words["word"].to_numpy(), unit_vectors(words).T.copy()
            for query, vector in zip(queries["query"], unit_vectors(queries)):
                # Summed in a fixed order, so equal vectors tie in whatever blocks they are.
                similarity = np.zeros(len(names))
                for weight, values in zip(vector, vectors):
                    similarity += weight * values
                similarity[names == query] = -np.inf
                n = min(k, len(names))
                least = np.partition(similarity, len(names) - n)[len(names) - n]
                near = np.flatnonzero((similarity >= least) & (similarity > -np.inf))
                near = near[np.argsort(-similarity[near], kind="stable")][:k]
                found += [(query, names[j], similarity[j]) for j in near]
        return pd.DataFrame(found, columns=["query", "word", "similarity"])

    return score


def nearest_words(
    vectors: DataFrame, queries: DataFrame, k: int = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """(query, rank, word, similarity): the k vocabulary words most similar to each query word.

    Similarity is the cosine of the two vectors; ties are broken by word in code-point order;
    the query word itself is excluded. Queries are lower-cased and de-duplicated; a query not
    in the vocabulary yields no rows.
    """
    vocabulary_rows = vectors.select("word", "vector")
    asked = queries.select(F.lower("query").alias("word")).distinct().join(vocabulary_rows, "word")

    def blocks_of(rows: DataFrame) -> int:
        return max(1, -(-rows.count() // block_words))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("word"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    n_asked, n_words = blocks_of(asked), blocks_of(vocabulary_rows)
    pair = ["query_block", "word_block"]
    left = asked.select(
        F.col("word").alias("query"),
        F.col("vector").alias("vector"),
        block(n_asked).alias("query_block"),
        every(n_words).alias("word_block"),
    )
    right = vocabulary_rows.withColumn("word_block", block(n_words)).withColumn(
        "query_block", every(n_asked)
    )
    near = (
        left.groupBy(*pair)
        .cogroup(right.groupBy(*pair))
        .applyInPandas(_score_blocks(k), "query string, word string, similarity double")
    )
    order = Window.partitionBy("query").orderBy(F.desc("similarity"), "word")
    return (
        near.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query", "rank", "word", "similarity")
    )
