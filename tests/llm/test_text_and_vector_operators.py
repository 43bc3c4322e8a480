"""Repeated strings, clustering and infilling against brute-force versions.

All rows are made up for the tests. They hold NULLs, empty and periodic texts, repeated rows and
ids, ties, and extra columns whose names clash with those that the operators use.
"""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from revscope.llm import clustering, infill, suffix_dedup


@pytest.fixture(scope="module")
def strings():
    rng = random.Random(3)
    stock = ["".join(rng.choice("abcd ") for _ in range(60)) for _ in range(5)]

    def piece():
        copied = rng.choice(stock)[rng.randint(0, 30) :][: rng.randint(5, 40)]
        return rng.choice([copied, "".join(rng.choice("abcdefgh é") for _ in range(15))])

    rows = [(i, "".join(piece() for _ in range(rng.randint(0, 12)))) for i in range(60)]
    rows += [(60, None), (61, "x" * 500), (62, "ab" * 200), (63, rows[5][1]), (64, "a\0" * 30)]
    # A repeated row, a row without an id, and an id that has two texts.
    return [*rows, rows[3], (None, rows[7][1]), (9, "other " + rows[12][1])]


def without_repeats(rows, length):
    """(id, checksum) -> (kept, n_bytes, n_removed, n_spans) by looking at each window in order."""
    data = {(i, zlib.crc32((t or "").encode())): (t or "").encode() for i, t in rows}
    seen, out = set(), {}
    for key in sorted(data, key=lambda k: (k[0] is not None, k[0] or 0, k[1])):
        text, covered = data[key], bytearray(len(data[key]))
        for at in range(len(text) - length + 1):
            if text[at : at + length] in seen:
                covered[at : at + length] = b"\1" * length
            seen.add(text[at : at + length])
        kept = bytes(b for b, gone in zip(text, covered) if not gone)
        spans = len(re.findall(b"\1+", bytes(covered)))
        out[key] = (kept, len(text), sum(covered), spans)
    return out


@pytest.mark.parametrize("hot_runs", [5000, 3])
def test_repeated_strings(spark, strings, hot_runs):
    docs = spark.createDataFrame(strings, "doc_id long, text string").withColumn("place", F.lit(1))
    rows = suffix_dedup.remove_repeated_strings(
        docs.repartition(5), length=12, gram=4, hot_runs=hot_runs
    ).collect()
    expected = without_repeats(strings, 12)
    assert collections.Counter((r[0], bytes(r[1]), *r[2:]) for r in rows) == collections.Counter(
        (i, *expected[i, zlib.crc32((t or "").encode())]) for i, t in strings
    )


def test_repeated_strings_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_strings(docs).collect() == []


def test_suffix_levels_tell_what_was_there_before():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 3000).astype(np.uint8)
    levels, seen = suffix_dedup.SuffixLevels(10), set()
    for at in range(0, 2900, 100):
        found = levels.add(text, np.arange(at, at + 100))
        for start, known in zip(range(at, at + 100), found):
            assert known == (text[start : start + 10].tobytes() in seen)
            seen.add(text[start : start + 10].tobytes())
    sizes = [len(level) for level in levels.levels]
    assert sum(sizes) == len(seen) and sizes == sorted(sizes, reverse=True)


def test_long_texts_are_cut_into_pieces(monkeypatch):
    text = np.frombuffer(b"short" + bytes(range(97, 123)) * 9 + b"tail of it", np.uint8)
    offsets = np.array([0, 5, len(text)])
    monkeypatch.setattr(suffix_dedup, "PIECE_BYTES", 40)
    windows = []
    for _, at, data, _, borders in suffix_dedup._pieces(0, text, offsets, 12):
        first, end, _, _ = suffix_dedup.window_runs(data, borders, 12, 4)
        windows += [at + w for b, e in zip(first, end) for w in range(b, e)]
    assert windows == list(range(5, len(text) - 11))


def cluster_by_hand(rows, clusters, rounds, dimensions):
    kept = [
        (i, [int(np.floor(256 * x)) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    for turn in range(rounds + 1):
        found = [
            min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
            for _, v in kept
        ]
        if turn == rounds:
            return [(i, k, d) for (i, _), (d, k) in zip(kept, found)], centroids
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]


def test_clusters(spark):
    rng = random.Random(8)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25]) + rng.random() / 50 for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, [0.25 * (i % 3), 0.0, 0.0, 0.0, 0.0, 0.5]) for i in range(30)]  # many ties
    rows += [rows[4], (400, None), (401, []), (402, [1.0] * 5), (403, [1.0, None, 1.0, 1.0, 1.0, 1.0])]
    rows += [(404, [float("nan")] * 6), (405, [float("-inf")] + [0.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = clustering.cluster_vectors(
        vectors.withColumn("cluster", F.lit("x")).repartition(4), clusters=12, rounds=3, dimensions=6
    ).collect()
    expected, centroids = cluster_by_hand(rows, 12, 3, 6)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == sorted(expected)
    own = collections.Counter()
    for _, k, d in expected:
        own[k] += d
    for r in found:
        assert r.cluster_inertia == own[r.cluster] and r.inertia == sum(own.values())
        assert r.centroid == centroids[r.cluster]


def test_clusters_of_few_and_of_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert clustering.cluster_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = spark.createDataFrame([(1, [1e300] * 64), (2, [-1e300] * 64), (3, [0.0] * 64)], schema)
    found = clustering.cluster_vectors(rows).collect()
    assert sorted(r.cluster for r in found) == [0, 1, 2] and {r.distance for r in found} == {0}


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-300, 300, (200, 16))
    centroids, pivots = vectors[:20], vectors[5:13]
    bounds = clustering.lower_bounds(clustering.distances(vectors, pivots), centroids, pivots)
    exact = clustering.distances(vectors, centroids)
    assert (bounds <= exact).all()
    assert bounds.max() > 0.5 * exact.max()


UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def infilled_by_hand(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return text, len(units), "plain", None, None
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return f"<S>{s}<P>{p}<M>{m}", len(units), "spm", len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", len(units), "psm", len(p), len(m)


def test_infilling(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice("ab é𝄞<\t\n  ") for _ in range(rng.randint(0, 400)))) for i in range(150)]
    rows += [(150, None), (151, ""), (152, "   "), (153, "a <P> b"), (None, "no id here"), (7, rows[7][1])]
    rows += [(200 + i, " ".join("word" for _ in range(20_000))) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(0))
    found = infill.fill_in_middle(docs.repartition(3))
    restored = infill.restored_text(F.col("text"), F.col("form"))
    got = collections.Counter(tuple(r) for r in found.select("*", restored).collect())
    assert got == collections.Counter((i, *infilled_by_hand(i, t), t or "") for i, t in rows)
    assert {"plain", "psm", "spm"} == {r[3] for r in got}


def test_skip_list_finds_every_rank():
    for n in (1, 2, 9, 3000):
        bounds = np.concatenate([[0], np.cumsum(np.arange(n) % 7 + 1)])
        ranks = infill.SkipList(bounds)
        assert [ranks.place(r) for r in range(n + 1)] == bounds.tolist()
