"""Token counts, vocabulary, word vectors and nearest words against brute force."""

import collections
import os

import numpy as np
import pandas as pd
import pytest

from revscope.operators import text as text_ops
from revscope.plans import text


def _tokens(title):
    return ("unknown" if title is None else title).lower().split(" ")


def test_token_counts_brute_force(spark, sf01):
    titles = pd.read_parquet(os.path.join(sf01, "products.parquet"))["title"]
    occ, rows = collections.Counter(), collections.Counter()
    for t in titles:
        toks = _tokens(t)
        occ.update(toks)
        rows.update(set(toks))
    got = {r.token: (r.occurrences, r.products) for r in text.title_word_counts(spark, sf01).collect()}
    assert got == {k: (occ[k], rows[k]) for k in occ}


def test_vocabulary_threshold_is_monotone(spark, sf01):
    small = {r.word for r in text.title_vocabulary(spark, sf01, 50).collect()}
    large = {r.word for r in text.title_vocabulary(spark, sf01, 100).collect()}
    assert large <= small


def test_word2vec_fit_laws_and_saved_model_reuse(spark, sf01):
    fitted = text.title_word2vec_fit(spark, sf01).collect()
    vocab = {r.word: r["count"] for r in text.title_vocabulary(spark, sf01).collect()}
    assert {r.word: r["count"] for r in fitted} == vocab
    for r in fitted:
        assert len(r.vector) == 16 and all(np.isfinite(r.vector))
        assert r.word == r.word.lower()
    vectors = {r.word: np.array(r.vector) for r in fitted}
    titles = pd.read_parquet(os.path.join(sf01, "products.parquet"))[["asin", "title"]]
    got = text.title_vectors(spark, sf01).collect()
    assert len(got) == len(titles)
    by_title = dict(zip(titles["asin"], titles["title"]))
    for r in got[:200]:
        toks = _tokens(by_title[r.asin])
        want = sum((vectors[t] for t in toks if t in vectors), np.zeros(16)) / len(toks)
        assert np.allclose(r.title_vector, want, atol=1e-6)


@pytest.mark.parametrize("block_words", [5000, 7, 1])
def test_nearest_words_brute_force(spark, block_words):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(30)] + ["tie_a", "tie_b"]
    vecs = rng.normal(size=(30, 4)).tolist() + [[1.0, 0.0, 0.0, 0.0], [2.0, 0.0, 0.0, 0.0]]
    vectors = spark.createDataFrame(list(zip(words, vecs)), "word string, vector array<double>")
    queries = spark.createDataFrame([("W3",), ("tie_a",), ("nope",), ("w3",)], "query string")
    got = text_ops.nearest_words(vectors, queries, 10, block_words).collect()
    m = np.array(vecs)
    unit = m / np.linalg.norm(m, axis=1)[:, None]
    for q in ("w3", "tie_a"):
        i = words.index(q)
        sims = unit @ unit[i]
        want = sorted(((-sims[j], words[j]) for j in range(len(words)) if j != i))[:10]
        rows = sorted((r for r in got if r.query == q), key=lambda r: r.rank)
        assert [r.word for r in rows] == [w for _, w in want]
        assert np.allclose([r.similarity for r in rows], [-s for s, _ in want])
    assert not [r for r in got if r.query == "nope"]
    tie_rows = [r.word for r in got if r.query == "tie_a"]
    assert tie_rows[0] == "tie_b"


def test_embedding_report_laws(spark, sf01):
    r = text.title_embedding_report(spark, sf01).first()
    vocab = {x.word for x in text.title_vocabulary(spark, sf01).collect()}
    assert r.size_vocabulary == len(vocab)
    for i, q in enumerate(text.QUERY_WORDS):
        syn = r[f"word_{i}_synonyms"]
        if q not in vocab:
            assert syn == []
            continue
        assert len(syn) == min(10, len(vocab) - 1)
        sims = [s.similarity for s in syn]
        assert all(-1 - 1e-9 <= s <= 1 + 1e-9 for s in sims)
        assert sims == sorted(sims, reverse=True)
        assert {s.word for s in syn} <= vocab - {q}
