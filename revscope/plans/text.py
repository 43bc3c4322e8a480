"""Text jobs: prepared (title, category) table, word counts, vocabulary, Word2Vec model, title
vectors, nearest words, the embedding report, and the ratings that go with review words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import tokenize
from revscope.operators import text
from revscope.operators.encoding import prepared_categories
from revscope.plans import sql_fragments as q
from revscope.sources.sinks import write_table
from revscope.sources.tables import read_products, read_reviews
from revscope.workspace import job_dir, path_exists

QUERY_WORDS = ("kettle", "guitar", "charger")
MIN_COUNT = 100


def product_processed_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the (asin, title, category) table read by the embedding and encoding jobs."""
    prepared = prepared_categories(read_products(spark, source_dir))
    return write_table(prepared, job_dir(spark, "product_processed_table", source_dir))


PRODUCT_PROCESSED_TABLE_SQL = f"""
SELECT asin, coalesce(title, 'unknown') AS title, {q.first_category_or_unknown()} AS category
FROM products
"""


def title_word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of every title token, and the number of product rows using it."""
    return text.token_counts(read_products(spark, source_dir))


_TOKENS_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid,
                  string_split(lower(coalesce(title, 'unknown')), ' ') AS tokens FROM products),
u AS (SELECT rid, unnest(tokens) AS token FROM t)
"""

TITLE_WORD_COUNTS_SQL = (
    _TOKENS_SQL
    + "SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS products FROM u GROUP BY token"
)


def title_vocabulary(spark: SparkSession, source_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Tokens occurring at least ``min_count`` times, with their counts."""
    return text.vocabulary(read_products(spark, source_dir), min_count)


TITLE_VOCABULARY_SQL = (
    _TOKENS_SQL
    + f"SELECT token AS word, count(*) AS count FROM u GROUP BY token HAVING count(*) >= {MIN_COUNT}"
)


def _model_path(spark: SparkSession, source_dir: str) -> str:
    return job_dir(spark, "title_word2vec_fit", source_dir) + "/model"


def fit_and_save_title_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train title word vectors, save the model, and write (word, count, vector)."""
    out = job_dir(spark, "title_word2vec_fit", source_dir)
    products = read_products(spark, source_dir)
    model = text.fit_word2vec(products, min_count=MIN_COUNT)
    if model is not None:
        model.write().overwrite().save(f"{out}/model")
    vectors = text.word_vectors(model, spark)
    counts = text.vocabulary(products, MIN_COUNT)
    table = counts.join(vectors, "word", "inner").select("word", "count", "vector")
    return write_table(table, f"{out}/vocabulary")


def title_word2vec_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, save and list the title word vectors (word, count, vector)."""
    return fit_and_save_title_model(spark, source_dir)


def load_title_model(spark: SparkSession, source_dir: str) -> Word2VecModel | None:
    """The saved title model, training and saving it first if none exists.

    ``None`` when the titles hold no token frequent enough to learn a vector.
    """
    out = job_dir(spark, "title_word2vec_fit", source_dir)
    if not path_exists(spark, f"{out}/vocabulary"):
        fit_and_save_title_model(spark, source_dir)
    # A later fit that learned no words leaves an older model beside its empty vocabulary.
    learned = spark.read.parquet(f"{out}/vocabulary").limit(1).count()
    if not learned or not path_exists(spark, f"{out}/model"):
        return None
    return Word2VecModel.load(f"{out}/model")


def title_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product row's title as the mean of its tokens' saved vectors."""
    model = load_title_model(spark, source_dir)
    return text.embed_titles(model, read_products(spark, source_dir))


def _saved_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    load_title_model(spark, source_dir)
    path = job_dir(spark, "title_word2vec_fit", source_dir) + "/vocabulary"
    return spark.read.parquet(path).select("word", "vector")


def title_synonyms(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Ten nearest words of every vocabulary word, from the saved vectors.

    The query words are the whole saved vocabulary, so the job covers every learned word.
    """
    vectors = _saved_vectors(spark, source_dir)
    queries = vectors.select(F.col("word").alias("query"))
    return text.nearest_words(vectors, queries, k)


def synonyms_for(spark: SparkSession, source_dir: str, words: list[str], k: int = 10) -> DataFrame:
    """Nearest words of the given query words, from the saved vectors."""
    vectors = _saved_vectors(spark, source_dir)
    queries = spark.createDataFrame([(w,) for w in words], "query string")
    return text.nearest_words(vectors, queries, k)


def title_embedding_summary(
    products: DataFrame, words: Sequence[str] = QUERY_WORDS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Vocabulary size and the ten nearest words of each query word, from a fresh fit."""
    spark = products.sparkSession
    model = text.fit_word2vec(products, min_count=min_count)
    vectors = text.word_vectors(model, spark)
    queries = spark.createDataFrame([(w,) for w in words], "query string")
    found = text.nearest_words(vectors, queries, 10).collect()  # at most 10 rows per query
    count_total = products.count()
    size_vocabulary = text.vocabulary(products, min_count).count()
    lists = []
    for w in words:
        rows = sorted((r for r in found if r["query"] == w), key=lambda r: r["rank"])
        lists.append([(r["word"], float(r["similarity"])) for r in rows])
    schema = (
        "count_total bigint, size_vocabulary bigint, "
        + ", ".join(
            f"word_{i}_synonyms array<struct<word:string,similarity:double>>" for i in range(len(words))
        )
    )
    return spark.createDataFrame([(count_total, size_vocabulary, *lists)], schema)


def title_embedding_report(
    spark: SparkSession, source_dir: str, words: Sequence[str] = QUERY_WORDS
) -> DataFrame:
    """:func:`title_embedding_summary` of the stored catalog."""
    return title_embedding_summary(read_products(spark, source_dir), words)


def word_ratings(reviews: DataFrame) -> DataFrame:
    """(word, reviews, mean_rating) for every word of the review texts.

    Words are split at single spaces in lower case, so punctuation stays with them. A review counts
    once for each of its words. Counts are added up in each task before words meet.
    """
    words = F.array_distinct(tokenize("reviewText"))
    return (
        reviews.select("overall", F.explode(words).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("mean_rating"))
    )


def review_word_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every word of the review texts, the reviews that use it and their mean rating."""
    return word_ratings(read_reviews(spark, source_dir))


REVIEW_WORD_RATINGS_SQL = """
SELECT word, count(*) AS reviews, avg(overall) AS mean_rating
FROM (SELECT overall, unnest(list_distinct(string_split(lower(reviewText), ' '))) AS word
      FROM reviews)
WHERE word <> '' GROUP BY word
"""
