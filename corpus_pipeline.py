"""Prepare a document corpus for language-model training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, source_dir)``, works on all that
the step before kept and returns a DataFrame; all but the last return the documents' columns.
:func:`run` writes every step's result as Parquet and reads it back for the next one, so a lost
executor costs at most a part of one step.

Documents are told apart by ``doc_id``. Of rows that repeat an id and its text, exact
de-duplication keeps one. Rows without an id can't be told apart: what drops one drops them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import decontamination, exact_dedup, jaccard_join, language, packing
from revscope.workspace import job_dir, remove_folder, table_path


def _only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose id is (or with ``left_anti`` isn't) among ``ids``."""
    chosen = ids.select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_chosen"]), how)


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text is of no known language.

    The languages are those of the column ``lang``. If no document names one, there is nothing to
    tell languages by, and all documents stay.
    """
    if not docs.where("lang IS NOT NULL AND text IS NOT NULL").limit(1).count():
        return docs
    found = language.document_languages(docs)
    return _only(docs, found.where(F.col("lang") == language.UNKNOWN), "left_anti")


def exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group with the same text up to white space."""
    kept = _only(docs, exact_dedup.deduplicate(docs).where("kept"))
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    return kept.dropDuplicates(["doc_id", "text"]) if repeated.limit(1).count() else kept


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = jaccard_join.similar_documents(docs)
    return _only(docs, found.where(F.col("doc_id") != F.col("group_id")), "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(table_path(source_dir, "benchmark"))
    return _only(docs, decontamination.benchmark_hits(docs, benchmark), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language identification", known_language),
    ("exact de-duplication", exact_copies),
    ("near-duplicate removal", near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``; returns the packed pieces.

    A stage's documents are removed as soon as the next one has written its own.
    """
    folder = f"{job_dir(spark, 'corpus_pipeline', source_dir)}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
