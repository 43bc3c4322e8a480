"""Remove every long byte string that an earlier text, or the same text earlier on, has too.

Sorting each suffix of a large corpus would move every byte a hundred times. Three steps sort only
what can repeat:

1. Neighbouring windows of ``length`` bytes form a run if they share their anchor, the short gram
   with the least hash. Equal windows have equal anchors at the same place in them. The runs, a
   fortieth of the bytes in number, are sorted over the whole cluster. Runs with the text of an
   earlier run are removed; runs with an anchor of their own are done.
2. Runs that share an anchor but not their whole text fetch that text. Tasks take them in the
   order of the corpus, batch by batch. Each batch gets an array of its suffixes, sorted by their
   bytes, which is scanned against the arrays of earlier batches for strings seen before. Arrays
   of about the same size are merged, so there are logarithmically many.
3. The removed spans return to their documents.

No step gathers the copies of a text in one task: equal runs are split over tasks by their place
in the sorted order, and anchors with very many different runs are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.llm.words import mix, text_slices
from revscope.workspace import cut_lineage, table_path

#: Bytes of the shortest repeated string that is removed.
LENGTH = 100
#: Bytes of the grams whose least hash is a window's anchor.
GRAM = 24
#: An anchor with more different runs than this is compared window by window.
HOT_RUNS = 5_000
#: Suffixes that one task holds in its arrays, and those that it sorts at once.
TASK_SUFFIXES = 1_000_000
BATCH_SUFFIXES = 1 << 17
#: Longer texts are cut into runs piece by piece.
PIECE_BYTES = 1 << 23

_BASE = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class _Hashes:
    """64-bit hashes of any substrings of a byte array, from one pass over it."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            factors = np.full(len(data) + 1, base, np.uint64)
            factors[0] = 1
            return np.cumprod(factors)

        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers(_BASE)[:-1], out=self.total[1:])
        self.scale = powers(pow(_BASE, -1, 1 << 64))

    def of(self, begin, end) -> np.ndarray:
        """Hashes of the substrings from ``begin`` to ``end`` (arrays or slices of places)."""
        return mix((self.total[end] - self.total[begin]) * self.scale[begin])


def window_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, end, anchor's hash, digest) of every run of windows with the same anchor.

    ``offsets`` are the borders of the texts in ``data``; no window crosses one. A run's digest
    covers all bytes of its windows. As an anchor is one place in the text, no run has the same
    window twice.
    """
    n_windows = len(data) - length + 1
    if n_windows < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = _Hashes(data)
    grams = hashes.of(slice(0, len(data) - gram + 1), slice(gram, None))
    # The lower bits hold the gram's place, so that the first of equal grams is the least.
    bits = np.uint64(len(grams).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width, reach = length - gram + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    anchors = np.minimum(least[:n_windows], least[width - reach :][:n_windows])

    whole = np.diff(offsets) >= length
    starts, ends = offsets[:-1][whole], offsets[1:][whole] - length + 1
    steps = np.zeros(n_windows + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1  # the next text's first window comes later, as texts are no shorter
    inside = np.cumsum(steps[:-1]) > 0
    begins = np.ones(n_windows, bool)
    begins[1:] = anchors[1:] != anchors[:-1]
    begins[starts] = True
    last = np.ones(n_windows, bool)
    last[:-1] = begins[1:] | ~inside[1:]
    first, end = np.flatnonzero(begins & inside), np.flatnonzero(last & inside) + 1
    places = (anchors[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return first, end, grams[places], hashes.of(first, end + length - 1)


class SuffixLevels:
    """Sorted arrays of suffixes, cut to ``length`` bytes, each larger than the next one."""

    def __init__(self, length: int):
        self.length = length
        self.levels: list[np.ndarray] = []

    def add(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Take in the suffixes of ``text`` at ``starts``; tells which of them were there before."""
        windows = np.lib.stride_tricks.sliding_window_view(text, self.length)[starts]
        suffixes = np.ascontiguousarray(windows).view(f"S{self.length}").ravel()
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        again = np.zeros(len(ranked), bool)
        again[1:] = ranked[1:] == ranked[:-1]
        batch = ranked[~again]
        known = np.zeros(len(batch), bool)
        for level in self.levels:
            place = np.minimum(np.searchsorted(level, batch), len(level) - 1)
            known |= level[place] == batch
        seen = np.empty(len(ranked), bool)
        seen[order] = again | known[np.cumsum(~again) - 1]

        fresh = batch[~known]
        while self.levels and len(self.levels[-1]) <= len(fresh):
            # A stable sort of two sorted arrays merges them.
            fresh = np.sort(np.concatenate([self.levels.pop(), fresh]), kind="stable")
        if len(fresh):
            self.levels.append(fresh)
        return seen


def _pieces(row: int, data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple]:
    """(row, place, bytes, offsets, borders) of pieces that hold each window of a slice once."""
    for at in range(0, len(data), PIECE_BYTES):
        stop = min(at + PIECE_BYTES + length - 1, len(data))
        yield row, at, data[at:stop], offsets, np.unique(np.clip(offsets, at, stop)) - at


def _record_batch(schema: T.StructType, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema.fieldNames())


def _sorted_runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """(anchor, digest, doc_id, place, n) of every run, sorted over all partitions.

    ``place`` is the run's first byte, with the text's checksum in the upper half.
    """
    schema = T.StructType(
        [
            T.StructField("anchor", T.LongType()),
            T.StructField("digest", T.LongType()),
            docs.schema["doc_id"],
            T.StructField("place", T.LongType()),
            T.StructField("n", T.IntegerType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch["copy"].to_numpy(zero_copy_only=False)
            pieces = (p for s in text_slices(batch["text"]) for p in _pieces(*s, length))
            for row, at, data, offsets, borders in pieces:
                first, end, anchor, digest = window_runs(data, borders, length, gram)
                first, end = first + at, end + at
                text = np.searchsorted(offsets, first, "right") - 1
                place = (copies[row + text] << 32) + first - offsets[text]
                yield _record_batch(
                    schema,
                    [
                        anchor.view(np.int64),
                        digest.view(np.int64),
                        batch["doc_id"].take(pa.array(row + text)),
                        place,
                        (end - first).astype(np.int32),
                    ],
                )

    order = ["anchor", "digest", "doc_id", "place"]
    runs = docs.mapInArrow(cut, schema)
    return runs.repartitionByRange(*order).sortWithinPartitions(*order)


def _shared_runs(runs: DataFrame) -> DataFrame:
    """(doc_id, place, n, anchor) of the runs that may repeat; ``anchor`` is NULL if it is certain.

    A run is certain to repeat if its partition has an earlier one with the same digest. Of the
    others, those whose anchor occurs with other digests are returned too, and the first and the
    last of each partition, as the partitions beside it may go on with them.
    """
    schema = T.StructType([runs.schema[c] for c in ("doc_id", "place", "n", "anchor")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, joined = None, True  # the first of the last digest's runs, and whether it is shared
        for batch in batches:
            table = pa.Table.from_batches([b for b in (held, batch) if b is not None])
            anchor, digest = (table[c].to_numpy() for c in ("anchor", "digest"))
            n = len(anchor)
            if not n:
                continue
            same_anchor = np.zeros(n + 1, bool)
            same_anchor[1:-1] = anchor[1:] == anchor[:-1]
            first = np.ones(n, bool)
            first[1:] = ~same_anchor[1:-1] | (digest[1:] != digest[:-1])
            firsts = np.flatnonzero(first)
            # Does the digest before or after have the same anchor?
            beside = same_anchor[firsts]
            beside[0] = joined
            shared = beside.copy()
            shared[:-1] |= same_anchor[firsts[1:]]
            leader = firsts[np.cumsum(first) - 1]
            rows = table.select(schema.fieldNames()).combine_chunks()
            own = pc.equal(rows["place"], rows["place"].take(pa.array(leader)))
            later = ~first & ~(own.to_numpy() & _same(rows["doc_id"], leader))
            maybe = np.zeros(n, bool)
            maybe[firsts[:-1][shared[:-1]]] = True
            held, joined = _one_row(table, firsts[-1]), bool(beside[-1])
            chosen = np.flatnonzero(later | maybe)
            found = rows.take(pa.array(chosen))
            known = pa.array(anchor[chosen], mask=later[chosen])
            yield from found.set_column(3, "anchor", known).combine_chunks().to_batches()
        if held is not None:
            yield from pa.Table.from_batches([held]).select(schema.fieldNames()).to_batches()

    return runs.mapInArrow(scan, schema)


def _same(column: pa.ChunkedArray, other_rows: np.ndarray) -> np.ndarray:
    """Whether each value equals the one in another row; NULLs are equal."""
    codes = column.combine_chunks().dictionary_encode(null_encoding="encode")
    codes = codes.chunk(0) if isinstance(codes, pa.ChunkedArray) else codes
    numbers = codes.indices.to_numpy(zero_copy_only=False)
    return numbers == numbers[other_rows]


def _one_row(table: pa.Table, row: int) -> pa.RecordBatch:
    return table.slice(row, 1).combine_chunks().to_batches()[0]


def _with_lists(docs: DataFrame, rows: DataFrame, columns: list[str], how: str) -> DataFrame:
    """The documents with a list ``found`` of their rows' ``columns``."""
    lists = rows.groupBy(
        F.col("doc_id").alias("_id"), F.shiftrightunsigned("place", 32).alias("_copy")
    ).agg(F.collect_set(F.struct(*columns)).alias("found"))
    same = docs["doc_id"].eqNullSafe(lists["_id"]) & (docs["copy"] == lists["_copy"])
    return docs.join(lists, same, how).select("doc_id", "copy", "text", "found")


def _fragments(docs: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """(anchor, hot, doc_id, place, fragment): the bytes of all windows of each shared run."""
    schema = T.StructType(
        [
            T.StructField("anchor", T.LongType()),
            T.StructField("hot", T.BooleanType()),
            docs.schema["doc_id"],
            T.StructField("place", T.LongType()),
            T.StructField("fragment", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["found"]
            runs = found.flatten()
            rows = pc.list_parent_indices(found)
            texts = batch["text"].cast(pa.binary())
            place = runs.field("place").to_numpy()
            first = place & 0xFFFFFFFF
            last = first + runs.field("n").to_numpy() + length - 1
            cuts = zip(rows.to_pylist(), first.tolist(), last.tolist())
            held, held_row = b"", -1
            fragments = []
            for row, begin, end in cuts:
                if row != held_row:
                    held, held_row = texts[row].as_py(), row
                fragments.append(held[begin:end])
            yield _record_batch(
                schema,
                [
                    runs.field("anchor"),
                    runs.field("hot"),
                    batch["doc_id"].take(rows),
                    place,
                    pa.array(fragments, pa.binary()),
                ],
            )

    columns = ["place", "n", "anchor", "hot"]
    return _with_lists(docs, shared, columns, "inner").mapInArrow(cut, schema)


def _seen_spans(fragments: DataFrame, length: int, n_tasks: int) -> DataFrame:
    """(doc_id, place, n) of the windows that an earlier fragment of the same anchor has."""
    schema = T.StructType(
        [
            fragments.schema["doc_id"],
            T.StructField("place", T.LongType()),
            T.StructField("n", T.IntegerType()),
        ]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = SuffixLevels(length)
        before = None
        for batch in batches:
            # Rows that repeat a document repeat its fragments, which come one after the other.
            places = list(zip(batch["doc_id"].to_pylist(), batch["place"].to_pylist()))
            batch = batch.filter(pa.array([p != q for p, q in zip(places, [before, *places])]))
            before = places[-1] if places else before
            texts = batch["fragment"].cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
            text = np.frombuffer(texts.buffers()[2], np.uint8)
            counts = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(texts)), counts)
            within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = offsets[row] + within
            seen = np.concatenate(
                [
                    levels.add(text, starts[at : at + BATCH_SUFFIXES])
                    for at in range(0, len(starts), BATCH_SUFFIXES)
                ]
                or [np.zeros(0, bool)]
            )
            # Windows seen next to each other make one span.
            begins, goes_on = seen.copy(), seen.copy()
            same_row = row[1:] == row[:-1]
            begins[1:] &= ~(seen[:-1] & same_row)
            goes_on[:-1] &= ~(seen[1:] & same_row)
            first, last = np.flatnonzero(begins), np.flatnonzero(goes_on)
            place = batch["place"].to_numpy()[row[first]] + within[first]
            ids = batch["doc_id"].take(pa.array(row[first]))
            yield _record_batch(schema, [ids, place, (last - first + 1).astype(np.int32)])

    in_order = fragments.repartition(n_tasks, "anchor").sortWithinPartitions("doc_id", "place")
    return in_order.mapInArrow(scan, schema)


def _seen_windows(fragments: DataFrame, length: int) -> DataFrame:
    """As :func:`_seen_spans`, by one row for each window, whatever the number of fragments."""
    offset = F.explode(F.expr(f"sequence(0, octet_length(fragment) - {length})")).alias("offset")
    windows = fragments.select("doc_id", "place", "fragment", offset).select(
        "doc_id",
        (F.col("place") + F.col("offset")).alias("place"),
        F.sha2(F.expr(f"substring(fragment, offset + 1, {length})"), 256).alias("window"),
    )
    own = F.struct("doc_id", "place")
    firsts = windows.groupBy("window").agg(F.min(own).alias("earliest"))
    later = windows.join(firsts, "window").where(own > F.col("earliest"))
    return later.select("doc_id", "place", F.lit(1).alias("n"))


def _without_spans(docs: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every document."""
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("kept", T.BinaryType()),
            *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
        ]
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["found"]
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(found).fill_null(0))])
            runs = found.flatten()
            first = runs.field("place").to_numpy() & 0xFFFFFFFF
            end = first + runs.field("n").to_numpy() + length - 1
            kept, counts = [], []
            for row, text in enumerate(batch["text"].cast(pa.binary())):
                text = text.as_py()
                own = slice(bounds[row], bounds[row + 1])
                parts, at, n_spans = [], 0, 0
                order = np.argsort(first[own])
                for begin, stop in zip(first[own][order].tolist(), end[own][order].tolist()):
                    if begin > at or not n_spans:
                        parts.append(text[at:begin])
                        n_spans += 1
                    at = max(at, stop)
                parts.append(text[at:])
                kept.append(b"".join(parts))
                counts.append((len(text), len(text) - len(kept[-1]), n_spans))
            numbers = np.array(counts, np.int64).reshape(-1, 3)
            yield _record_batch(
                schema, [batch["doc_id"], pa.array(kept, pa.binary()), *numbers.T.copy()]
            )

    return _with_lists(docs, spans, ["place", "n"], "left").mapInArrow(remove, schema)


def remove_repeated_strings(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = LENGTH,
    gram: int = GRAM,
    hot_runs: int = HOT_RUNS,
) -> DataFrame:
    """One row per document: doc_id, kept (bytes), n_bytes, n_removed and n_spans.

    A byte is removed if a string of ``length`` bytes covers it that also starts earlier: in a
    document with a smaller id, or further ahead in the same one. Strings are judged on the input,
    not on what is left of it. ``n_spans`` counts the removed stretches.

    NULL texts are empty. Rows that repeat both id and text are one document and lose the same
    bytes; rows that repeat an id with other texts are documents of their own, in a fixed order.
    Documents without an id come before all others. Bytes are removed wherever they match, so
    ``kept`` may begin or end within a character.
    """
    docs = documents.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).select("doc_id", F.crc32("text").alias("copy"), "text")
    found = cut_lineage(_shared_runs(_sorted_runs(docs, length, gram)))
    certain = found.where("anchor IS NULL").select("doc_id", "place", "n")
    shared = found.where("anchor IS NOT NULL")

    hot = shared.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs")).where(F.col("runs") > hot_runs)
    hot = cut_lineage(hot.select("anchor", F.lit(True).alias("hot")))
    shared = shared.join(hot, "anchor", "left").withColumn("hot", F.coalesce("hot", F.lit(False)))
    fragments = _fragments(docs, shared, length)

    suffixes = found.where("anchor IS NOT NULL").agg(F.sum("n")).first()[0] or 0
    n_tasks = 1 + suffixes // TASK_SUFFIXES
    spans = certain.unionByName(_seen_spans(fragments.where("NOT hot"), length, n_tasks))
    if hot.limit(1).count():
        spans = spans.unionByName(_seen_windows(fragments.where("hot"), length))
    return _without_spans(docs, spans, length)


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier too."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    return remove_repeated_strings(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
