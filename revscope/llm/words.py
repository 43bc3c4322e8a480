"""Hashes of words and word shingles, taken with NumPy from the UTF-8 bytes of Arrow columns.

A word is a run of ASCII letters and digits and of non-ASCII characters, in lower case for
ASCII letters (lower-case a column with ``F.lower`` first to fold all letters); everything else
separates words. A word's hash depends on its bytes alone, so hashes agree between tasks,
machines and runs. No Python string is made: a prefix sum over the bytes gives every word's
polynomial hash at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    byte = np.arange(256)
    upper = (byte >= 65) & (byte <= 90)
    lower = np.where(upper, byte + 32, byte)
    is_word = ((lower >= 97) & (lower <= 122)) | ((byte >= 48) & (byte <= 57)) | (byte >= 128)
    return is_word, mix(lower.astype(np.uint64) + np.uint64(1))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_IS_WORD, _BYTE_CODE = _byte_tables()
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept for later calls up to slice size."""
    have = _POWERS[kind]
    if len(have) < n:
        factors = np.full(max(n, SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        have = np.cumprod(factors)
        if n <= 4 * SLICE_BYTES:
            _POWERS[kind] = have
    return have[:n]


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, row offsets) of about a megabyte of text each.

    A longer text gets a slice of its own; NULLs count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (
            first,
            content[offsets[first] : offsets[last]],
            offsets[first : last + 1] - offsets[first],
        )
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word's 64-bit hash, and per row where its words begin (one entry more than rows)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # a word never runs on into the next row
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers("up", _BASE, n), out=total[1:])
    hashes = mix((total[end] - total[begin]) * _powers("down", _INVERSE, n)[begin])
    return hashes, np.searchsorted(begin, offsets)


def shingle_hashes(
    words: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words of each row, in order, and where each row's begin.

    A row with fewer words has one shingle of all its words; a row without words has none.
    """
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < width))
    n = len(words) - width + 1
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(out_bounds[-1], np.uint64)
    if n > 0:
        runs = words[:n].copy()
        for k in range(1, width):
            runs *= _BASE
            runs += words[k : n + k]
        row_end = np.repeat(bounds[1:], counts)[:n]
        whole = np.arange(n) + width <= row_end
        keep = np.ones(len(out), bool)
        keep[out_bounds[short]] = False
        out[keep] = mix(runs[whole])
    for row in short:
        value = 0
        for w in words[bounds[row] : bounds[row + 1]]:
            value = (value * int(_BASE) + int(w)) & 0xFFFFFFFFFFFFFFFF
        out[out_bounds[row]] = mix(np.array([value], np.uint64))[0]
    return out, out_bounds
