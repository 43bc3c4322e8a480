"""Similarity join of documents on the Jaccard similarity of their word n-gram sets.

MinHash banding: documents that agree on all hashes of a band share a bucket. The number of bands
and rows is chosen so that a pair at the threshold shares a bucket with the wanted probability.
Documents with equal n-gram sets are one text from there on, so copies are never compared. Each
bucket's texts are compared on their full n-gram sets inside one task, a bucket of more than
``BLOCK_TEXTS`` texts block against block in many tasks. A task returns counts and a spanning
forest of the links that it finds, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.words import SHINGLE_WORDS, mix, shingle_hashes, text_slices, word_hashes
from revscope.operators.graph import connected_components
from revscope.workspace import cut_lineage, table_path

SIMILARITY = 0.8
RECALL = 0.998
MOST_BANDS = 12
BLOCK_TEXTS = 1000
BATCH_ROWS = 2000

_SIGNATURE = "doc_id long, set_a long, set_b long, bands array<long>"
_FOUND = "text_id long, links long, root long"


def band_plan(similarity: float, recall: float, most_bands: int = MOST_BANDS) -> tuple[int, int]:
    """(bands, rows): the most selective banding of at most ``most_bands`` bands in which a pair
    at ``similarity`` shares a bucket with a probability of ``recall`` or more."""
    if similarity >= 1:
        return 1, 1
    plan = None
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands <= most_bands:
            plan = bands, rows
    if plan is None:
        raise ValueError(f"{most_bands} bands can't reach a recall of {recall}")
    return plan


def distinct_by_row(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of shingles as sorted 32-bit hashes, and where each row's begin."""
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((row << np.uint64(32)) | (hashes >> np.uint64(32)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    starts = np.arange(len(bounds), dtype=np.uint64) << np.uint64(32)
    return keys.astype(np.uint32), np.searchsorted(keys, starts)


def band_hashes(hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band for each row's shingles; ``bounds`` may hold no empty row."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).reshape(-1, 2)
    out = np.empty((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        value = np.full(len(out), band + 1, np.uint64)
        for multiply, add in seeds[band * rows : (band + 1) * rows]:
            least = np.minimum.reduceat(hashes * (multiply | np.uint64(1)) + add, bounds[:-1])
            value = mix(value + least)
        out[:, band] = value
    return out


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, ...]]:
    for first, data, offsets in text_slices(texts):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), width)
        yield first, hashes, bounds, *distinct_by_row(hashes, bounds)


def _signatures(bands: int, rows: int, width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            digest = np.zeros((2, n), np.uint64)
            filled, values = np.zeros(n, bool), []
            for first, hashes, bounds, members, ends in _sets(batch.column(1), width):
                some = np.flatnonzero(np.diff(bounds))
                if not len(some):
                    continue
                filled[first + some] = True
                values.append(band_hashes(hashes, np.append(bounds[some], len(hashes)), bands, rows))
                for k in range(2):
                    spread = mix(members + np.uint64((k + 1) << 32))
                    digest[k, first + some] = np.add.reduceat(spread, ends[some])
            flat = np.concatenate([v.ravel() for v in values]) if values else np.zeros(0, np.uint64)
            lists = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(digest[0].view(np.int64)),
                    pa.array(digest[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(flat.view(np.int64))),
                ],
                names=["doc_id", "set_a", "set_b", "bands"],
            )

    return sign


def _with_sets(width: int):
    """Replace the text in the last column by its n-gram set, as 32-bit hashes in bytes."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                grams = []
                for _, _, _, members, ends in _sets(part.column(part.num_columns - 1), width):
                    grams += [members[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                columns = [*part.columns[:-1], pa.array(grams, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-1], "grams"])

    return convert


def _compare(similarity: float):
    """Links among the texts of one bucket, or between two blocks of a large bucket."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("text_id").to_numpy()
        copies = table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        band = table.column("band")[0].as_py()
        across = table.column("left")[0].as_py() != table.column("right")[0].as_py()
        bands = np.array(table.column("bands").to_pylist(), np.int64)[:, :band]
        grams = [np.frombuffer(g, np.uint32) for g in table.column("grams").to_pylist()]
        sizes = np.array([len(g) for g in grams])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        values, codes = np.unique(np.concatenate(grams), return_inverse=True)
        mine = np.zeros(len(values), bool)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i in range(len(ids) - 1):
            # A pair is compared only in the first band that it shares.
            new = ~(bands[i + 1 :] == bands[i]).any(axis=1)
            if across:
                new &= block[i + 1 :] != block[i]
            smaller = np.minimum(sizes[i + 1 :], sizes[i])
            new &= smaller >= similarity * np.maximum(sizes[i + 1 :], sizes[i])
            others = np.flatnonzero(new) + i + 1
            if not len(others):
                continue
            mine[codes[starts[i] : starts[i + 1]]] = True
            if 4 * len(others) > len(ids) - i:
                hits = mine[codes[starts[i + 1] :]].astype(np.int32)
                shared = np.add.reduceat(hits, starts[i + 1 : -1] - starts[i + 1])[others - i - 1]
            else:
                shared = np.array(
                    [np.count_nonzero(mine[codes[starts[j] : starts[j + 1]]]) for j in others]
                )
            mine[codes[starts[i] : starts[i + 1]]] = False
            linked = others[shared >= similarity * (sizes[i] + sizes[others] - shared)]
            if len(linked):
                links[i] += copies[linked].sum()
                links[linked] += copies[i]
                met = np.unique(root[np.append(linked, i)])
                if len(met) > 1:
                    root[np.isin(root, met)] = met[0]
        found = links > 0
        return pa.table(
            {"text_id": ids[found], "links": links[found], "root": ids[root[found]]},
            schema=pa.schema([(c, pa.int64()) for c in ("text_id", "links", "root")]),
        )

    return compare


def similar_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document: doc_id, text_id, links and group_id.

    ``links`` counts the other documents whose sets of ``width``-word n-grams have a Jaccard
    similarity of ``similarity`` or more. ``text_id`` is the smallest id among documents with the
    same set, ``group_id`` the smallest id that links lead to. A text of fewer words has one
    n-gram of all its words. A NULL text or one without words links to nothing and is its own
    group. A repeated row counts as one more document. Rows without an id are returned with
    NULLs and compared with none.
    """
    bands, rows = band_plan(similarity, recall)
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.lower(F.col(text_column)).alias("text")
    )
    signed = cut_lineage(texts.mapInArrow(_signatures(bands, rows, width), _SIGNATURE))
    sets = cut_lineage(
        signed.where((F.size("bands") > 0) & F.col("doc_id").isNotNull())
        .groupBy("set_a", "set_b")
        .agg(
            F.min("doc_id").alias("text_id"),
            F.count(F.lit(1)).alias("copies"),
            F.any_value("bands").alias("bands"),
        )
    )
    buckets = sets.select("text_id", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    compared = (
        buckets.join(shared, "bucket")
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("band", "bucket", "n")).alias("places"))
    )
    grams = (
        compared.join(sets.select("text_id", "copies", "bands"), "text_id")
        .join(
            texts.where(F.col("doc_id").isNotNull())
            .groupBy(F.col("doc_id").alias("text_id"))
            .agg(F.any_value("text").alias("text"))
            if _repeats(signed)
            else texts.withColumnRenamed("doc_id", "text_id"),
            "text_id",
        )
        .select("text_id", "copies", "bands", "places", "text")
        .mapInArrow(
            _with_sets(width),
            "text_id long, copies long, bands array<long>, "
            "places array<struct<band: int, bucket: long, n: long>>, grams binary",
        )
    )
    blocks = F.ceil(F.col("place.n") / BLOCK_TEXTS)
    units = (
        grams.withColumn("place", F.explode("places"))
        .withColumn("block", F.pmod(F.xxhash64("text_id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(
            "text_id",
            "copies",
            "bands",
            "grams",
            "block",
            F.col("place.band").alias("band"),
            F.col("place.bucket").alias("bucket"),
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
        )
    )
    found = cut_lineage(
        units.groupBy("bucket", "left", "right").applyInArrow(_compare(similarity), _FOUND)
    )
    groups = connected_components(
        found.select(F.col("text_id").alias("id")).distinct(),
        found.select(F.col("text_id").alias("src"), F.col("root").alias("dst")),
    )
    linked = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    by_set = (
        sets.select("set_a", "set_b", "text_id", "copies")
        .join(linked, "text_id", "left")
        .join(groups.withColumnRenamed("id", "text_id"), "text_id", "left")
    )
    return signed.join(by_set, ["set_a", "set_b"], "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("text_id", "doc_id")).alias("text_id"),
        F.when(
            F.col("doc_id").isNotNull(),
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0)),
        ).alias("links"),
        F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component", "text_id", "doc_id")
        ).alias("group_id"),
    )


def _repeats(signed: DataFrame) -> bool:
    """Whether any document id occurs twice."""
    ids = signed.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    return bool(ids.where("count > 1").limit(1).count())


def joined_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of similar documents and its group of near copies."""
    return similar_documents(spark.read.parquet(table_path(source_dir, "documents")))
