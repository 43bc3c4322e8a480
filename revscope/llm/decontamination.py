"""Find documents that hold the items of a benchmark.

Every document is read in short windows, one at each word. A window has a SimHash fingerprint of
its words; prefix sums of the packed bit counts give all of them in a few passes over the document.
Each item is probed by windows spread over its whole length, so close together that a copy similar
enough to count holds at least one of them unchanged (see :func:`intact_words`). The probes'
fingerprints lie in a multi-index of 16-bit blocks: a window within ``RADIUS`` bits of a probe
differs by at most ``RADIUS // 4`` bits in some block, so looking up those blocks misses none.
Where a probe is found, every stretch as long as the item that holds it is compared exactly, on
weighted shingles. Items of fewer than five words are found by the hash of all their words.

The benchmark is read in blocks of about ``ITEM_BLOCK`` items, each small enough to send to
every task; each block costs one pass over the documents, and nothing is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.words import SHINGLE_WORDS, shingle_hashes, text_slices, word_hashes
from revscope.workspace import table_path

SIMILARITY = 0.8
RADIUS = 7
ITEM_BLOCK = 2000
LONGEST_WINDOW = 20
WINDOW_STEP = 1.15
#: Punctuation and spaces outside of ASCII, or (as group 1) a character of a script that puts no
#: spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = (
    r"[\x{80}-\x{10FFFF}&&[\p{P}\p{Z}]]|([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF"
    r"\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}])"
)
_BLOCKS = 4
_ONES = np.uint64(0x0101010101010101)

_HITS = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
     ("similarity", pa.float64())]
)


def spaced_words(text: Column) -> Column:
    """The text in lower case, with spaces around each character that is to count as a word."""
    return F.regexp_replace(F.lower(text), _UNSPACED, " $1 ")


def window_sizes() -> list[int]:
    """Window lengths in words, each ``WINDOW_STEP`` times the one before."""
    sizes = [SHINGLE_WORDS]
    while sizes[-1] < LONGEST_WINDOW:
        sizes.append(min(LONGEST_WINDOW, max(sizes[-1] + 1, int(sizes[-1] * WINDOW_STEP))))
    return sizes


def intact_words(n_words: int, similarity: float) -> int:
    """Length of the longest run of an item's words that every copy of ``similarity`` keeps.

    Of an item with s shingles, a copy in k + 1 pieces lacks four shingles at each of the k joins and
    has four others there. So k is at most s (1 - similarity) / (4 (1 + similarity)), and the
    shingles that both have, at least similarity * (s + 4 k), lie in k + 1 runs.
    """
    shingles = n_words - SHINGLE_WORDS + 1
    joins = int(shingles * (1 - similarity) / (4 * (1 + similarity)) + 1e-9)
    run = math.ceil(similarity * (shingles + 4 * joins) / (joins + 1) - 1e-9)
    return max(run, 1) + SHINGLE_WORDS - 1


def probe_places(n_words: int, similarity: float) -> tuple[int, list[int]]:
    """Size and first words of the windows that probe an item: any intact run holds one whole."""
    intact = intact_words(n_words, similarity)
    size = max(s for s in window_sizes() if s <= max(SHINGLE_WORDS, intact * 2 // 3))
    return size, [*range(0, n_words - size, intact - size + 1), n_words - size]


class WindowPrints:
    """SimHash fingerprints of all windows of a run of words, for any window length up to 250.

    Bit k + 8j of the words' hashes is counted in byte j of the k-th sum, so one subtraction
    counts eight bits of a window at once; no count passes 250, so bytes never overflow.
    """

    def __init__(self, words: np.ndarray):
        self._sums = np.zeros((8, len(words) + 1), np.uint64)
        for k in range(8):
            np.cumsum((words >> np.uint64(k)) & _ONES, out=self._sums[k, 1:])

    def of(self, size: int) -> np.ndarray:
        """The fingerprint of the window of ``size`` words at each word that has one."""
        n = self._sums.shape[1] - size
        prints = np.zeros(max(n, 0), np.uint64)
        if n <= 0:
            return prints
        majority = _ONES * np.uint64(127 - size // 2)  # sets a byte's top bit if most words do
        counts = np.empty(n, np.uint64)
        for k in range(8):
            np.subtract(self._sums[k, size:], self._sums[k, :n], out=counts)
            counts += majority
            counts >>= np.uint64(7 - k)
            counts &= _ONES << np.uint64(k)
            prints |= counts
        return prints


class HammingIndex:
    """Finds which fingerprints lie within ``radius`` bits of given ones, missing none."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        near = [0]
        for _ in range(radius // _BLOCKS):
            near = sorted({a ^ (1 << b) for a in near for b in range(16)} | set(near))
        self._lists = []
        for block in range(_BLOCKS):
            part = self._part(prints, block)
            values = (part[:, None] ^ np.array(near, np.int64)).ravel()
            owners = np.repeat(np.arange(len(prints)), len(near))
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange((1 << 16) + 1))
            self._lists.append((starts, owners[order], np.diff(starts) > 0))

    @staticmethod
    def _part(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``prints``, positions in the index) of all pairs within the radius."""
        found = []
        for block, (starts, owners, used) in enumerate(self._lists):
            part = self._part(prints, block)
            at = np.flatnonzero(used[part])
            part = part[at]
            counts = starts[part + 1] - starts[part]
            first = np.repeat(starts[part] - np.cumsum(counts) + counts, counts)
            owner = owners[first + np.arange(len(first))]
            at = np.repeat(at, counts)
            near = np.bitwise_count(prints[at] ^ self.prints[owner]) <= self.radius
            found.append(at[near] * len(self.prints) + owner[near])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.prints), pairs % len(self.prints)


@dataclass
class Item:
    """A benchmark item: its length in words and its shingles with how often each occurs."""

    item_id: int
    n_words: int
    shingles: Counter

    def similarity(self, shingles: np.ndarray) -> float:
        """Weighted Jaccard similarity of the item's shingles and the given ones."""
        theirs = Counter(shingles.tolist())
        both = (self.shingles & theirs).total()
        return both / (self.shingles.total() + theirs.total() - both)

    def best_match(
        self, words: np.ndarray, starts: np.ndarray, similarity: float
    ) -> tuple[float, int] | None:
        """(similarity, first word) of the stretch most like the item, if it is similar enough.

        Stretches are as long as the item and begin at ``starts``; what lies outside of ``words``
        is cut off.
        """
        first = np.maximum(starts, 0)
        last = np.minimum(starts + self.n_words, len(words)) - SHINGLE_WORDS + 1
        first, last = first[last > first], last[last > first]
        if not len(first):
            return None
        low = int(first.min())
        part = words[low : int(last.max()) + SHINGLE_WORDS - 1]
        shingles = shingle_hashes(part, np.array([0, len(part)]))[0]
        own = np.fromiter(self.shingles, np.uint64, len(self.shingles))
        held = np.concatenate([[0], np.cumsum(np.isin(shingles, own))])
        # Counting a repeated shingle each time gives an upper bound, which rules out most stretches.
        total = self.shingles.total()
        both = np.minimum(held[last - low] - held[first - low], total)
        bound = both / (total + last - first - both)
        best = None
        for k in np.argsort(-bound, kind="stable").tolist():
            if bound[k] < similarity or best and bound[k] <= best[0]:
                break
            score = self.similarity(shingles[first[k] - low : last[k] - low])
            if score >= similarity and (not best or score > best[0]):
                best = score, int(first[k])
        return best


class Benchmark:
    """A block of items, indexed by the fingerprints of their probes.

    Items of fewer than five words have no whole shingle; they are indexed by their only one, which
    is made of all their words.
    """

    def __init__(self, rows: list[tuple[int, str]], similarity: float = SIMILARITY):
        self.similarity = similarity
        self.items: list[Item] = []
        probes: dict[int, list[tuple[int, int]]] = {}
        self.short: dict[int, dict[int, list[int]]] = {}
        for item_id, text in rows:
            for _, data, offsets in text_slices(pa.array([text], pa.string())):
                words, bounds = word_hashes(data, offsets)
                if not len(words):
                    continue
                shingles = Counter(shingle_hashes(words, bounds)[0].tolist())
                if len(words) < SHINGLE_WORDS:
                    same_length = self.short.setdefault(len(words), {})
                    same_length.setdefault(next(iter(shingles)), []).append(len(self.items))
                else:
                    size, places = probe_places(len(words), similarity)
                    prints = WindowPrints(words).of(size)
                    probes.setdefault(size, []).extend(
                        (len(self.items), value) for value in prints[places].tolist()
                    )
                self.items.append(Item(item_id, len(words), shingles))
        self.windows = {
            size: (
                np.array([item for item, _ in found]),
                HammingIndex(np.array([value for _, value in found], np.uint64)),
            )
            for size, found in probes.items()
        }

    def short_hits(self, words: np.ndarray, bounds: np.ndarray, row_of: np.ndarray) -> dict:
        """(row, item) -> (1.0, first word) of the first copy of each item of under five words."""
        found = {}
        for n_words, items in self.short.items():
            if len(words) < n_words:
                continue
            runs = shingle_hashes(words, np.array([0, len(words)]), n_words)[0]
            values = np.array(sorted(items), np.uint64)
            at = np.flatnonzero(np.isin(runs, values))
            at = at[at + n_words <= bounds[row_of[at] + 1]]
            pairs = row_of[at] * len(values) + np.searchsorted(values, runs[at])
            for k in at[np.unique(pairs, return_index=True)[1]].tolist():
                row = int(row_of[k])
                for number in items[int(runs[k])]:
                    found[row, number] = 1.0, k - int(bounds[row])
        return found

    def hits(self, words: np.ndarray, bounds: np.ndarray) -> dict:
        """(row, item) -> (similarity, first word) of the best match in each row of words."""
        row_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        prints, places = WindowPrints(words), {}
        for size, (owners, index) in self.windows.items():
            at, probe = index.search(prints.of(size))
            whole = at + size <= bounds[row_of[at] + 1]
            at, number = at[whole], owners[probe[whole]]
            for row, item, word in zip(row_of[at].tolist(), number.tolist(), at.tolist()):
                places.setdefault((row, item), (size, set()))[1].add(word - int(bounds[row]))
        best = self.short_hits(words, bounds, row_of)
        for (row, number), (size, found) in places.items():
            item = self.items[number]
            before = np.arange(size - item.n_words, 1)
            starts = np.unique(np.array(sorted(found))[:, None] + before)
            own = words[bounds[row] : bounds[row + 1]]
            # Stretches far apart are compared on their own, so that what lies between isn't read.
            for group in np.split(starts, np.flatnonzero(np.diff(starts) > item.n_words) + 1):
                match = item.best_match(own, group, self.similarity)
                if match and match[0] > best.get((row, number), (0,))[0]:
                    best[row, number] = match
        return best


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = SIMILARITY,
    item_block: int = ITEM_BLOCK,
) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, the word where the
    best match begins and its similarity (weighted Jaccard of five-word shingles).

    Items of fewer than five words must occur word for word. In scripts without spaces between words
    each character is a word. NULL texts and those without words match nothing, on either side.
    Repeated documents are reported as often as they occur, repeated items once.
    """
    spark = documents.sparkSession
    items = (
        benchmark.select(
            F.col(item_id_column).cast("long").alias("item_id"),
            spaced_words(F.col(item_text_column)).alias("text"),
        )
        .where(F.col("text").isNotNull())
        .distinct()
    )
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        spaced_words(F.col(text_column)).alias("text"),
    )
    blocks = max(1, -(-items.count() // item_block))
    found = None
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(
            Benchmark([(r["item_id"], r["text"]) for r in chosen.collect()], similarity)
        )

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = []
                for first, data, offsets in text_slices(batch.column(1)):
                    hits = index.hits(*word_hashes(data, offsets))
                    for (row, item), (score, word) in hits.items():
                        doc_id = batch.column(0)[first + row].as_py()
                        rows.append((doc_id, index.items[item].item_id, word, score))
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, _HITS)], schema=_HITS
                )

        part = texts.mapInArrow(
            search, "doc_id long, item_id long, first_word long, similarity double"
        )
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    documents, benchmark = (
        spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "benchmark")
    )
    return benchmark_hits(documents, benchmark)
