"""Find licence texts and notices in documents.

Each document is read in overlapping windows as long as a notice, one at every word. A window
whose MinHash agrees with a notice's in any band retrieves it; there are enough bands that a
window with four fifths of a notice's shingles is almost never missed. Retrieved notices are then
verified by the exact share of their shingles that the window contains.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.jaccard_join import band_plan
from revscope.llm.license_texts import NOTICES
from revscope.llm.words import SHINGLE_WORDS, mix, shingle_hashes, text_slices, word_hashes
from revscope.workspace import table_path

CONTAINMENT = 0.8
RECALL = 0.998
MOST_BANDS = 6
_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("license", pa.string()), ("first_word", pa.int64()),
     ("n_words", pa.int64()), ("containment", pa.float64())]
)


def window_minima(values: np.ndarray, sizes: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the rising ``sizes``, the least of every run of so many values.

    The length of runs doubles step by step, and sizes in between take the lesser of two runs.
    """
    n, span = len(values), 1
    for size in sizes:
        if size > n:
            return
        while 2 * span <= size:
            values = np.minimum(values[:-span], values[span:])
            span *= 2
        yield size, np.minimum(values[: n - size + 1], values[size - span :])


@dataclass
class Notice:
    """A notice to look for: its words, shingle width and distinct shingles."""

    license: str
    n_words: int
    width: int
    shingles: np.ndarray


class NoticeIndex:
    """Notices by shingle width, length in shingles, and their MinHash in each band.

    A notice of fewer than five words has one shingle, of all its words. A window that contains a
    share c of the shingles of a notice as long as itself is similar to it by c / (2 - c), for
    which the bands are planned.
    """

    def __init__(self, notices: Sequence[tuple[str, str]], containment: float = CONTAINMENT):
        self.containment = containment
        bands, self.rows = band_plan(containment / (2 - containment), RECALL, MOST_BANDS)
        seeds = mix(np.arange(1, 2 * bands * self.rows + 1, dtype=np.uint64))
        self.seeds = seeds.reshape(bands, self.rows, 2)
        #: By shingle width and then size: for each band, the notices with a hash.
        self.classes: dict[int, dict[int, list[dict[int, list[Notice]]]]] = {}
        for name, text in notices:
            for _, data, offsets in text_slices(pa.array([text.lower()])):
                words, bounds = word_hashes(data, offsets)
                if len(words):
                    width = min(SHINGLE_WORDS, len(words))
                    hashes = shingle_hashes(words, bounds, width)[0]
                    notice = Notice(name, len(words), width, np.unique(hashes))
                    sizes = self.classes.setdefault(width, {})
                    known = sizes.setdefault(len(hashes), [{} for _ in self.seeds])
                    for band, _, own in self._bands(hashes, [len(hashes)]):
                        known[band].setdefault(int(own[0]), []).append(notice)
        # Most windows are ruled out by the last 16 bits of their hash.
        self.marks = {
            (width, size, band): self._marks(by_hash)
            for width, sizes in self.classes.items()
            for size, known in sizes.items()
            for band, by_hash in enumerate(known)
        }

    @staticmethod
    def _marks(hashes: dict[int, list[Notice]]) -> np.ndarray:
        marks = np.zeros(1 << 16, bool)
        marks[[value & 0xFFFF for value in hashes]] = True
        return marks

    def _bands(self, shingles: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
        """(band, size, hash of every window of so many shingles) for all bands and sizes."""
        for band, seeds in enumerate(self.seeds):
            minima = [
                window_minima(shingles * (multiply | np.uint64(1)) + add, sizes)
                for multiply, add in seeds
            ]
            for same_size in zip(*minima):
                value = same_size[0][1]
                for _, other in same_size[1:]:
                    value = mix(value) + other
                yield band, same_size[0][0], value

    def find(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, Notice, int, float]]:
        """(row, notice, first word, containment) of the notices in each row of words.

        Where windows overlap, the best one counts, the first of equals.
        """
        row_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        matches = []
        for width, sizes in self.classes.items():
            if len(words) < width:
                continue
            # Shingles across two rows are hashed too; windows that hold one are left out below.
            shingles = shingle_hashes(words, np.array([0, len(words)]), width)[0]
            seen = set()
            for band, size, values in self._bands(shingles, sorted(sizes)):
                marked = self.marks[width, size, band][values.astype(np.uint16)]
                for at in np.flatnonzero(marked).tolist():
                    for notice in sizes[size][band].get(int(values[at]), ()):
                        if (at, id(notice)) in seen:
                            continue
                        seen.add((at, id(notice)))
                        if row_of[at] == row_of[at + notice.n_words - 1]:
                            inside = np.isin(notice.shingles, shingles[at : at + size]).mean()
                            if inside >= self.containment:
                                matches.append((int(row_of[at]), notice, at, float(inside)))
        return self._best(matches, bounds)

    @staticmethod
    def _best(matches: list, bounds: np.ndarray) -> list[tuple[int, Notice, int, float]]:
        """Of matches that overlap, the one with the largest share, then the longest, then first."""
        taken: list[tuple[int, int]] = []
        best = []
        for row, notice, at, share in sorted(matches, key=lambda m: (-m[3], -m[1].n_words, m[2])):
            end = at + notice.n_words
            after = bisect(taken, (at, end))
            if (after == 0 or taken[after - 1][1] <= at) and (
                after == len(taken) or end <= taken[after][0]
            ):
                insort(taken, (at, end))
                best.append((row, notice, at - int(bounds[row]), share))
        return sorted(best, key=lambda m: (m[0], m[2]))


def find_licenses(
    documents: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per notice found: doc_id, license, first_word, n_words and containment.

    Words are counted from 0. NULL and empty texts hold none; repeated rows are searched each
    time, and a NULL id is kept.
    """
    index = NoticeIndex(notices, containment)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, data, offsets in text_slices(batch.column(1)):
                for row, notice, at, share in index.find(*word_hashes(data, offsets)):
                    doc_id = batch.column(0)[first + row].as_py()
                    rows.append((doc_id, notice.license, at, notice.n_words, share))
            columns = list(zip(*rows)) or [[]] * len(_FOUND)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND
            )

    return documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.lower(F.col(text_column)).alias("text")
    ).mapInArrow(
        search, "doc_id long, license string, first_word long, n_words long, containment double"
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(spark.read.parquet(table_path(source_dir, "documents")))
