"""Deal documents into shards of equal size by sampled splitters.

Documents are ordered by a key that keeps equal texts together and scatters different ones. A
sample of the keys, drawn in proportion to size, gives splitters at its quantiles, and records
are range-partitioned between them. Ranges that turn out overfull are divided again by a sample of
their own; a range full of copies of one text is then cut between copies. From the exact sizes
of the ranges every record knows how many bytes lie before it, and that decides its shard.

Documents over a hundredth of a shard would make the cuts uneven. There can't be more than a
hundred of them for each shard, so they are dealt first, largest to the emptiest shard, and the
ranges then fill every shard up to the same size. No task holds more than a range, and the driver
only sees those documents' sizes and one row per range.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.workspace import cut_lineage, table_path

SHARDS = 40
RECORD_BYTES = 16
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 50
OVERFULL = 2.0
#: Documents over this part of a shard are dealt one by one; smaller copies of one text stay
#: together up to this part.
LARGE = 0.01
#: Copies of one large text stay together up to this part of a shard.
LARGE_GROUP = 0.25
_COPY_BITS = 20


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, size, text_crc32, key): the key's high bits depend on the text alone."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    tie = F.shiftrightunsigned(F.xxhash64(id_column), 64 - _COPY_BITS)
    return documents.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.shiftleft(F.shiftright(F.xxhash64(text), _COPY_BITS), _COPY_BITS)
        .bitwiseOR(tie)
        .alias("key"),
    )


def _sample(keyed: DataFrame, wanted: int, total: int, seed: int) -> np.ndarray:
    """About ``wanted`` keys, a record's chance being in proportion to its size; sorted."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "key", F.lit(seed)), 11) / float(1 << 53)
    rows = keyed.where(draw * total < F.col("size") * wanted).select("key").toPandas()
    return np.sort(rows["key"].to_numpy(np.int64))


def _quantiles(sample: np.ndarray, parts: int, within_groups: bool = False) -> np.ndarray:
    """The keys that cut a sorted sample into ``parts``; between texts only, unless asked."""
    at = (np.arange(1, parts) * len(sample)) // parts
    cuts = sample[at] if len(sample) else np.zeros(0, np.int64)
    return np.unique(cuts if within_groups else (cuts >> _COPY_BITS) << _COPY_BITS)


def _in_ranges(keyed: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add the number of the range between ``splitters`` that holds each record's key."""
    shared = keyed.sparkSession.sparkContext.broadcast(splitters)

    @F.pandas_udf("int")
    def range_of(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in keys:
            yield pd.Series(np.searchsorted(shared.value, series.to_numpy(), "right"))

    range_of = range_of.asNondeterministic()  # evaluated once, not again in each later filter
    return keyed.withColumn("range", range_of("key"))


def _splitters(keyed: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Splitters that leave no range over ``OVERFULL`` times the even size, if keys allow."""
    splitters = _quantiles(_sample(keyed, ranges * SAMPLES_PER_RANGE, total, 0), ranges)
    even = total / ranges
    for seed in (1, 2, 3):
        sizes = _in_ranges(keyed, splitters).groupBy("range").agg(F.sum("size").alias("bytes"))
        overfull = sizes.where(F.col("bytes") > OVERFULL * even).toPandas()
        if not len(overfull):
            break
        ends = np.concatenate([[np.iinfo(np.int64).min], splitters, [np.iinfo(np.int64).max]])
        more = [splitters]
        crowded = _in_ranges(keyed, splitters).where(F.col("range").isin(overfull["range"].tolist()))
        sample = _sample(crowded, ranges * SAMPLES_PER_RANGE, total, seed)
        for number, size in zip(overfull["range"], overfull["bytes"]):
            own = sample[(sample >= ends[number]) & (sample < ends[number + 1])]
            more.append(_quantiles(own, 1 + int(size / even), within_groups=True))
        splitters = np.unique(np.concatenate(more))
    return splitters


def _deal_large(large: pd.DataFrame, shards: int, even: float) -> tuple[np.ndarray, np.ndarray]:
    """Each large document's shard, and the bytes that every shard then holds.

    The largest go first, each to the shard that holds least; copies of a text go together
    unless they fill over ``LARGE_GROUP`` of a shard.
    """
    text = large["key"].to_numpy(np.int64) >> _COPY_BITS
    together = large.groupby(text)["size"].transform("sum") <= LARGE_GROUP * even
    alone = np.where(together, -1, np.arange(len(large)))
    unit = large.groupby([text, alone]).ngroup().to_numpy(np.int64)
    sizes = np.bincount(unit, large["size"]) if len(large) else np.zeros(0)
    held = [(0.0, k) for k in range(shards)]
    chosen = np.zeros(len(sizes), np.int64)
    for number in np.argsort(-sizes, kind="stable"):
        filled, chosen[number] = held[0]
        heapq.heapreplace(held, (filled + sizes[number], int(chosen[number])))
    filled = np.array([size for size, _ in sorted(held, key=lambda x: x[1])])
    return chosen[unit], filled


def _room(filled: np.ndarray, rest: float) -> np.ndarray:
    """How ``rest`` bytes spread over the shards so that the emptiest are filled up evenly."""
    rising = np.sort(filled)
    used = np.arange(1, len(filled) + 1)
    levels = (np.cumsum(rising) + rest) / used  # if the k emptiest shards share the rest
    level = levels[np.flatnonzero(levels >= rising)[-1]]
    return np.maximum(level - filled, 0)


def shard(
    documents: DataFrame,
    shards: int = SHARDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 bytes plus 16, and the law is ``bytes``: the shards' sizes differ
    by about a hundredth, or by one document where that is larger. Copies of a text share a shard
    unless they fill too much of it or a boundary falls among many of them. ``slot`` numbers a
    shard's documents from 0. ``grown_shard`` is NULL, as adding a shard moves documents between
    all of them. NULL texts count as empty; repeated rows and NULL ids are dealt like any others.
    """
    spark = documents.sparkSession
    keyed = cut_lineage(_keyed(documents, id_column, text_column))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    even = max(total, 1) / shards
    is_large = F.col("size") > LARGE * even
    large_rows = keyed.where(is_large).collect()  # at most shards / LARGE of them
    large = pd.DataFrame(
        {c: np.array([r[c] for r in large_rows], np.int64) for c in ("key", "size")}
    )
    large["shard"], filled = _deal_large(large, shards, even)

    small = keyed.where(~is_large)
    rest = total - int(large["size"].sum())
    ranges = shards * RANGES_PER_SHARD
    ranged = cut_lineage(_in_ranges(small, _splitters(small, max(rest, 1), ranges)))
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    sizes = sizes.toPandas().sort_values("range")
    before = spark.createDataFrame(
        list(
            zip(
                sizes["range"].tolist(),
                (sizes["bytes"].cumsum() - sizes["bytes"]).tolist(),
                (sizes["n"].cumsum() - sizes["n"]).tolist(),
            )
        ),
        "range int, bytes_before long, rows_before long",
    )
    in_order = Window.partitionBy("range").orderBy("key", "doc_id", "size")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copies = Window.partitionBy("range", "text")
    whole = F.col("group_size") <= F.lit(LARGE * even)
    middle = F.col("bytes_before") + F.when(
        whole, F.col("group_end") - F.col("group_size") / 2
    ).otherwise(F.col("end") - F.col("size") / 2)
    ends = np.cumsum(_room(filled, rest))[:-1].tolist()
    placed = cut_lineage(
        ranged.withColumn("text", F.shiftright("key", _COPY_BITS))
        .withColumn("end", F.sum("size").over(upto))
        .withColumn("row", F.row_number().over(in_order) - 1)
        .withColumn("group_size", F.sum("size").over(copies))
        .withColumn("group_end", F.max("end").over(copies))
        .join(F.broadcast(before), "range")  # one row per range: a few for each shard
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.size(F.filter(F.array(*map(F.lit, ends)).cast("array<double>"), lambda e: e <= middle))
            .alias("shard"),
            (F.col("rows_before") + F.col("row")).alias("row"),
        )
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    firsts = {r["shard"]: (r["first"], r["n"]) for r in firsts.collect()}
    first = F.array(*[F.lit(firsts.get(k, (0, 0))[0]).cast("long") for k in range(shards)])
    slots = large.groupby("shard").cumcount()
    kept = ["doc_id", "size", "text_crc32", "shard", "slot"]
    types = dict(keyed.dtypes) | {"shard": "int", "slot": "long"}
    dealt = spark.createDataFrame(
        [
            (r["doc_id"], r["size"], r["text_crc32"], shard, slot + firsts.get(shard, (0, 0))[1])
            for r, shard, slot in zip(large_rows, large["shard"].tolist(), slots.tolist())
        ],
        ", ".join(f"{c} {types[c]}" for c in kept),
    )
    rows = placed.withColumn("slot", F.col("row") - first[F.col("shard")]).select(*kept)
    return rows.unionByName(dealt).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of nearly equal bytes."""
    return shard(spark.read.parquet(table_path(source_dir, "documents")))
