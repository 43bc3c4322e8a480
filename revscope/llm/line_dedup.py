"""Remove passages of several lines that repeat across documents, with DataFrame functions alone.

Texts are cut into lines, at line breaks and after sentences. A rolling hash over the hashes of
two neighbouring lines decides which pairs of lines are anchors, and a chunk reaches from one
anchor to the first line of the next. So a repeated passage has the same chunks wherever it
stands, and they cover it but for a line at either end at times. Chunks whose digest repeats anywhere are
compared byte by byte, and all but the first copy are removed, if they and the repeated chunks
that adjoin them have enough characters together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.workspace import cut_lineage, table_path, work_root

#: One pair of lines in this many is no anchor.
ANCHOR_GAP = 16
#: Characters that adjoining repeated chunks must have together to be removed.
LEAST_CHARS = 40
#: So many repeated digests are sent to every task; more are joined by a shuffle.
BROADCAST_DIGESTS = 1_000_000
#: Splitting here keeps every character, so a text's lines joined together are the text again.
_LINE_END = r"(?<=[\n\x20])(?:(?<=\n)|(?<=[.!?]\x20))"
#: Marks the ends of lines in texts that don't hold this character themselves.
_MARK = "\x01"


def _broken_text() -> Column:
    """``text`` with a line break at each place of ``_LINE_END``, and no white space before it.

    White space at the ends of lines may differ between copies. Plain replacements and a split at
    a single character take a small part of the time of splitting by a pattern.
    """
    text = F.rtrim("text", F.lit(" \t\r"))
    for mark in ".!?":
        text = F.replace(text, F.lit(mark + " "), F.lit(mark + "\n"))
    padded = text.contains(" \n") | text.contains("\t\n") | text.contains("\r\n")
    return F.when(padded, F.regexp_replace(text, r"[\x20\t\r]+\n", "\n")).otherwise(text)


def _lines() -> Column:
    """The lines of ``text``, which joined together are the text again."""
    marked = F.replace("text", F.lit("\n"), F.lit("\n" + _MARK))
    for mark in ".!?":
        marked = F.replace(marked, F.lit(mark + " "), F.lit(mark + " " + _MARK))
    by_pattern = F.split("text", _LINE_END, -1)
    return F.when(F.contains("text", F.lit(_MARK)), by_pattern).otherwise(F.split(marked, _MARK, -1))


def line_chunks(documents: DataFrame) -> DataFrame:
    """(doc_id, first, n_lines, n_chars, last_chars, content) for every chunk.

    ``documents`` has (doc_id, text). ``content`` is the chunk's lines without the white space at
    their ends; ``last_chars`` is the length of its last line. Chunks have two lines or more and
    overlap by the line that they share; a document's start and end count as anchors.
    """
    lines = documents.select("doc_id", F.split(_broken_text(), "\n", -1).alias("lines"))
    hashed = lines.select(
        "doc_id", "lines", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes")
    )

    def is_anchor(at: Column) -> Column:
        rolling = F.xxhash64(F.get("hashes", at), F.get("hashes", at + 1))
        return (at == 0) | (F.pmod(rolling, F.lit(ANCHOR_GAP)) != 0)

    pairs = F.when(F.size("lines") > 1, F.sequence(F.lit(0), F.size("lines") - 2))
    cut = hashed.select("doc_id", "lines", F.filter(pairs, is_anchor).alias("anchors"))
    # Chunks are made after the explode, where Spark compiles the functions on them. The plain
    # explode would add a filter on the number of anchors, which splits every text twice.
    end = F.coalesce(F.get("anchors", F.col("number") + 1) + 1, F.size("lines"))
    return (
        cut.select("*", F.posexplode_outer("anchors").alias("number", "first"))
        .where(F.col("first").isNotNull())
        .withColumn("end", end)
        .select(
            "doc_id",
            "first",
            (F.col("end") - F.col("first")).alias("n_lines"),
            F.length(F.get("lines", F.col("end") - 1)).alias("last_chars"),
            F.array_join(
                F.slice("lines", F.col("first") + 1, F.col("end") - F.col("first")), "\n"
            ).alias("content"),
        )
        .withColumn("n_chars", F.length("content"))
    )


def _written(table: DataFrame) -> DataFrame:
    """The table, written to the shared folder as Parquet, which is far smaller than a checkpoint."""
    path = f"{work_root(table.sparkSession)}/revscope/line_chunks/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """(doc_id, first, n_lines, n_chars, last_chars) of every chunk that an earlier one equals.

    The first copy is the one in the document with the smallest id, and there the first. As
    chunks overlap, a line of a first copy may go with another chunk, whose first copy holds it.
    """
    chunks = line_chunks(documents).withColumn("digest", F.xxhash64("content"))
    places = _written(chunks.drop("content"))
    often = cut_lineage(
        places.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    )
    if often.count() <= BROADCAST_DIGESTS:
        often = F.broadcast(often)
    # Grouping by the content itself is the byte comparison.
    stays = (
        chunks.join(often, "digest")
        .groupBy("digest", "content")
        .agg(F.min(F.struct("doc_id", "first")).alias("stays"))
    )
    return (
        places.join(often, "digest")
        .join(stays.select("stays.*"), ["doc_id", "first"], "left_anti")
        .select("doc_id", "first", "n_lines", "n_chars", "last_chars")
        .distinct()
    )


def long_runs(chunks: DataFrame) -> DataFrame:
    """The chunks that have ``LEAST_CHARS`` characters together with those that adjoin them."""
    before = Window.partitionBy("doc_id").orderBy("first", "n_lines")
    end = F.col("first") + F.col("n_lines")
    reached = F.max(end).over(before.rowsBetween(Window.unboundedPreceding, -1))
    # A line that two chunks share counts once.
    shared = F.when(F.col("first") < F.col("reached"), F.lag("last_chars").over(before)).otherwise(0)
    begins = F.coalesce(F.col("first") > F.col("reached"), F.lit(True)).cast("int")
    run = chunks.withColumn("reached", reached).select(
        "doc_id",
        "first",
        "n_lines",
        (F.col("n_chars") - F.coalesce(shared, F.lit(0))).alias("fresh"),
        F.sum(begins).over(before.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    total = F.sum("fresh").over(Window.partitionBy("doc_id", "run"))
    return run.withColumn("total", total).where(F.col("total") >= LEAST_CHARS)


def remove_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: doc_id, text without repeated passages, and n_removed lines.

    NULL texts become empty. Rows that repeat an id are one document, so they keep the same
    lines. Rows without an id are returned as they are.
    """
    texts = documents.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    removed = (
        long_runs(repeated_chunks(texts.where(F.col("doc_id").isNotNull())))
        .select("doc_id", F.explode(F.sequence("first", F.expr("first + n_lines - 1"))).alias("at"))
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias("removed"))
    )
    kept = F.filter(_lines(), lambda line, at: ~F.array_contains("removed", at))
    changed = F.col("removed").isNotNull()
    return texts.join(removed, "doc_id", "left").select(
        "doc_id",
        F.when(changed, F.array_join(kept, "")).otherwise(F.col("text")).alias("text"),
        F.when(changed, F.size("removed")).otherwise(0).alias("n_removed"),
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return remove_repeated_lines(spark.read.parquet(table_path(source_dir, "documents")))
