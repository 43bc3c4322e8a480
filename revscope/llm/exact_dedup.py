"""Exact de-duplication by merging sorted runs of digests in a tree.

Every input task turns its documents into a run: one row per digest of the normalised text with
the smallest document id and the number of copies. Runs are then merged ``FAN_IN`` at a time in
rounds until one is left. A digest has at most ``FAN_IN`` rows in any merge, however many copies
the corpus holds, so no task ever meets a hot group. The winners travel back down the same tree,
again at most ``FAN_IN`` rows per key. Texts are compared by SHA-256 together with their length
and a second, independent hash; only the digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.workspace import cut_lineage, table_path

FAN_IN = 16
_TEXT_KEY = ["digest", "n_bytes", "check"]


def normalized_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_runs(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, digest, n_bytes, check, run) per document, each task's rows sorted by digest."""
    texts = documents.select(
        F.col(id_column).alias("doc_id"), normalized_text(F.col(text_column)).alias("text")
    )
    return texts.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("check"),
        F.spark_partition_id().alias("run"),
    ).sortWithinPartitions("digest")


def deduplicate(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the smallest id among documents with the same normalised text. NULL texts are
    empty texts. A row repeated with its id counts in ``group_size`` each time, and each of its
    rows is returned. NULL ids lose to any other; a group of NULL ids alone has a NULL
    ``keep_id`` and is kept.
    """
    runs = cut_lineage(digest_runs(documents, id_column, text_column))
    levels = [
        runs.groupBy("run", *_TEXT_KEY).agg(
            F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
    ]
    n_runs = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while n_runs > 1:
        levels[-1] = cut_lineage(levels[-1])
        levels.append(
            levels[-1]
            .groupBy(F.floor(F.col("run") / FAN_IN).cast("int").alias("run"), *_TEXT_KEY)
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
        n_runs = -(-n_runs // FAN_IN)
    winners = levels.pop()
    for level in reversed(levels):
        below = level.select("run", *_TEXT_KEY).withColumn(
            "parent", F.floor(F.col("run") / FAN_IN).cast("int")
        )
        winners = below.join(
            winners.withColumnRenamed("run", "parent"), ["parent", *_TEXT_KEY]
        ).drop("parent")
    return runs.join(winners, ["run", *_TEXT_KEY]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of its exact copies."""
    return deduplicate(spark.read.parquet(table_path(source_dir, "documents")))
