"""Judge web addresses by rules and by a block list kept in a Bloom filter cascade.

The first filter of the cascade holds the listed hosts. Some other hosts of the corpus pass it by
chance; the second filter holds those, the third the listed hosts that pass the second, and so
on until none is left. As the cascade is built over every host in the corpus, the level at which
a host first fails tells exactly whether it is listed, at about two bytes a listed host. No page
is joined with the list: only the few hosts that pass the first filter are compared with it, once.
Large lists are split by a hash of the host into parts, so that no task needs more than
``PART_BYTES`` of filters at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.workspace import cut_lineage, table_path

FIRST_BITS = 8
LATER_BITS = 3
PART_BYTES = 256 << 20
#: So many neighbouring bits of a filter are packed by one task.
PACKED_BITS = 1 << 20
#: Without a list, site names with one of these words are listed: gambling, adult and spam sites.
LISTED_WORDS = ("adult", "bets", "casino", "poker", "porn", "spam", "xxx")
#: (host and subdomains, start of the path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case (A-Z only)."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a NULL or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a (rule, verdict) struct, or NULL."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        named = F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def _bits(key: Column, level: int, size: int, hashes: int) -> Column:
    """The positions that a key sets in a level's filter of ``size`` bits."""
    return F.array(
        *[F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(size)) for k in range(hashes)]
    )


@dataclass
class Cascade:
    """The filters of one part of the list: (bits as bytes, number of hashes) for each level."""

    levels: list[tuple[np.ndarray, int]]


def _filter_bits(keys: DataFrame, level: int, size: int, hashes: int) -> np.ndarray:
    """The filter of ``size`` bits that holds the keys, packed into bytes by the executors."""

    def pack(block: tuple[int], bits: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(min(PACKED_BITS, size - int(block[0]) * PACKED_BITS), np.uint8)
        held[bits["bit"].to_numpy() % PACKED_BITS] = 1
        packed = np.packbits(held, bitorder="little").tobytes()
        return pd.DataFrame({"block": [block[0]], "packed": [packed]})

    blocks = (
        keys.select(F.explode(_bits(F.col("key"), level, size, hashes)).alias("bit"))
        .groupBy(F.floor(F.col("bit") / PACKED_BITS).alias("block"))
        .applyInPandas(pack, "block long, packed binary")
    )
    out = np.zeros(size // 8, np.uint8)
    for block, packed in blocks.toLocalIterator():
        first = block * PACKED_BITS // 8
        out[first : first + len(packed)] = np.frombuffer(packed, np.uint8)
    return out


def _passes(keys: DataFrame, level: int, bits: np.ndarray, hashes: int) -> DataFrame:
    """The keys that a filter lets through."""
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(1).flatten().to_numpy().reshape(-1, hashes)
            held = (shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1
            yield batch.filter(pa.array(held.all(axis=1)))

    placed = keys.select("key", _bits(F.col("key"), level, 8 * len(bits), hashes).alias("at"))
    return placed.mapInArrow(test, "key string, at array<long>").drop("at")


def build_cascade(listed: DataFrame, corpus: DataFrame) -> Cascade:
    """The cascade that tells for each key of the corpus whether it is listed.

    Both tables have one column ``key`` of distinct values. Either may hold keys that the other
    lacks.
    """
    levels: list[tuple[np.ndarray, int]] = []
    inside, rest = listed, corpus
    while n := inside.count():
        # Levels take turns between listed keys and others, each smaller than the last.
        hashes, per_key = (5, FIRST_BITS) if not levels else (2, LATER_BITS)
        size = 8 * max(8, -(-n * per_key // 8))
        bits = _filter_bits(inside, len(levels), size, hashes)
        passing = _passes(rest, len(levels), bits, hashes)
        if not levels:
            passing = passing.join(listed, "key", "left_anti")
        levels.append((bits, hashes))
        inside, rest = cut_lineage(passing), inside
    return Cascade(levels)


def _cascade_test(shared: Broadcast, level_hashes: list[int]):
    """A UDF that tells from a key's positions in all levels whether the cascade lists it."""

    @F.pandas_udf("boolean")
    def is_listed(places: pd.Series) -> pd.Series:
        at = np.array(places.tolist(), np.int64).reshape(len(places), -1)
        answer, alive, first = np.zeros(len(at), bool), np.ones(len(at), bool), 0
        for level, (bits, hashes) in enumerate(zip(shared.value, level_hashes)):
            own = at[:, first : first + hashes]
            alive &= ((bits[own >> 3] >> (own & 7).astype(np.uint8)) & 1).all(axis=1)
            answer[alive] = level % 2 == 0  # the last level that a key passes holds it
            first += hashes
        return pd.Series(answer)

    return is_listed


def flag_listed(table: DataFrame, key_column: str, listed: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's key is in the first column of ``listed``.

    The list may be of any size, name keys that the table lacks and repeat keys. A NULL key isn't
    listed.
    """
    spark = table.sparkSession

    def keys_of(rows: DataFrame, column: str) -> DataFrame:
        keys = rows.select(F.col(column).cast("string").alias("key"))
        return cut_lineage(keys.where(F.col("key").isNotNull()).distinct())

    known, corpus = keys_of(listed, listed.columns[0]), keys_of(table, key_column)
    parts = 1 + known.count() * 2 * FIRST_BITS // (8 * PART_BYTES)
    part_of = F.pmod(F.xxhash64(F.lit("part"), F.col("key")), F.lit(parts))
    out = None
    for part in range(parts):
        cascade = build_cascade(known.where(part_of == part), corpus.where(part_of == part))
        shared = spark.sparkContext.broadcast([bits for bits, _ in cascade.levels])
        is_listed = _cascade_test(shared, [hashes for _, hashes in cascade.levels])
        own = table
        if parts > 1:
            own_part = F.pmod(F.xxhash64(F.lit("part"), F.col(key_column)), F.lit(parts))
            own = table.where(F.coalesce(own_part, F.lit(0)) == part)
        places = [
            _bits(F.col(key_column), level, 8 * len(bits), hashes)
            for level, (bits, hashes) in enumerate(cascade.levels)
        ]
        found = is_listed(F.concat(*places)) if places else F.lit(False)
        judged = own.withColumn(flag, F.col(key_column).isNotNull() & found)
        out = judged if out is None else out.unionByName(judged)
    return out


def hosts_with_words(hosts: DataFrame, words: Sequence[str] = LISTED_WORDS) -> DataFrame:
    """The distinct values of ``host`` of which a part between dots and hyphens is a listed word."""
    parts = F.split("host", r"[.\-]")
    known = F.array(*map(F.lit, words)).cast("array<string>")
    return hosts.select("host").distinct().where(F.arrays_overlap(parts, known))


def judge_urls(
    pages: DataFrame,
    listed: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    rules: Sequence[tuple[str, str, str]] = RULES,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and listed.

    The longest rule that fits decides; without one, hosts of the block list are blocked and all
    others allowed. The list is the first column of ``listed``, with hosts in lower case; without
    a table, it is made of the pages' own hosts by :func:`hosts_with_words`. A NULL address or
    one without ``://`` has an empty host and path, which no rule fits. Repeated rows are judged
    each time.
    """
    parsed = pages.select(
        F.col(id_column).alias("page_id"),
        url_host(F.col(url_column)).alias("host"),
        url_path(F.col(url_column)).alias("path"),
    )
    if listed is None:
        listed = hosts_with_words(parsed)
    flagged = flag_listed(parsed, "host", listed, "listed")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return flagged.withColumn("_found", rule).select(
        "page_id",
        "host",
        "path",
        F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", by_list).alias("verdict"),
        "listed",
    )


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every web page's address with its verdict."""
    return judge_urls(spark.read.parquet(table_path(source_dir, "pages")))
