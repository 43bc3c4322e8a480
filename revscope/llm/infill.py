"""Rearrange documents so that a language model learns to fill in the middle of a text.

A text is cut at two random ranks between its units (words with the white space before them) into
prefix, middle and suffix, and the middle is moved to the end behind markers. The ranks are found
in an indexable skip list over the units: each link of its lanes knows how many units and how many
characters it passes, so adding up widths on the way down leads to a rank and its place in the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.llm.words import mix
from revscope.workspace import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = "<[PSM]>"


def unit_bounds(text: str) -> np.ndarray:
    """Where each unit begins, in characters, and the text's length at the end.

    A unit is a run of other characters with the ASCII white space before it; white space at the
    end of the text is a unit of its own.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.concatenate([[0], ends, [len(codes)] if len(codes) else []]).astype(np.int64)


class SkipList:
    """Finds the place of any rank among ``bounds``, the places of rank 0, 1 and so on."""

    def __init__(self, bounds: np.ndarray):
        # A quarter of a lane's nodes, drawn by hashes of their ranks, is in the next lane too.
        draws = mix(np.arange(len(bounds), dtype=np.uint64))
        nodes, below = np.arange(len(bounds)), None
        self.lanes = []
        while True:
            self.lanes.append((np.diff(nodes).tolist(), np.diff(bounds[nodes]).tolist(), below))
            if len(nodes) < 8 or len(self.lanes) == 32:
                break
            draw = draws[nodes] >> np.uint64(2 * len(self.lanes) - 2)
            raised = (draw & np.uint64(3)) == 0
            raised[0] = True
            below = np.flatnonzero(raised).tolist()
            nodes = nodes[raised]

    def place(self, rank: int) -> int:
        """The number of characters before the cut ``rank``."""
        node = units = characters = 0
        for unit_widths, character_widths, below in reversed(self.lanes):
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += unit_widths[node]
                characters += character_widths[node]
                node += 1
            if below is not None:
                node = below[node]
        return characters


def rearrange(text: str, key: str, infill_percent: int, spm_percent: int) -> tuple:
    """(text, n_units, form, prefix_chars, middle_chars) of one text; ``key`` decides the draws."""
    bounds = unit_bounds(text)
    n_units = len(bounds) - 1
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, other, infill, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    marked = any(m in text for m in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or infill % 100 >= infill_percent:
        return text, n_units, "plain", None, None
    ranks = SkipList(bounds)
    begin, end = sorted(ranks.place(draw % (n_units + 1)) for draw in (one, other))
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if order % 100 < spm_percent:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return "".join(parts), n_units, form, begin, end - begin


def restored_text(text: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(text, _MARKER, -1)
    prefix = F.when(form == "spm", F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1)))
    suffix = F.when(form == "spm", F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2)))
    whole = F.concat(prefix, F.get(parts, F.lit(3)), suffix)
    return F.when(form == "plain", text).otherwise(whole)


def fill_in_middle(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 42,
    infill_percent: int = 50,
    spm_percent: int = 80,
) -> DataFrame:
    """One row per document: doc_id, text, n, form, prefix_chars and middle_chars.

    ``form`` is ``plain`` (the text as it was), ``psm`` (prefix, suffix, middle) or ``spm`` (suffix
    first). ``n`` counts the text's units. Empty texts, NULL among them, and texts that hold a
    marker stay plain, whose character counts are NULL. Seed and id alone decide the cuts, so
    repeated rows get the same ones, and all rows without an id get the same draws.
    """
    texts = documents.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).alias("key"),
    )
    schema = T.StructType(
        [
            texts.schema["doc_id"],
            T.StructField("text", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("form", T.StringType()),
            T.StructField("prefix_chars", T.LongType()),
            T.StructField("middle_chars", T.LongType()),
        ]
    )
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["text"], batch["key"])
            rows = [
                rearrange(t.as_py(), k.as_py(), infill_percent, spm_percent) for t, k in pairs
            ]
            columns = zip(*rows) if rows else [()] * len(types)
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], schema.fieldNames())

    return texts.mapInArrow(transform, schema)


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every rearranged document and of the text rebuilt from it."""
    return fill_in_middle(spark.read.parquet(table_path(source_dir, "documents"))).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
