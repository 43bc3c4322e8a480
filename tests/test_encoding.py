"""Category index, one-hot and PCA invariants."""

import numpy as np
import pytest
from conftest import make_source

from revscope.plans import encoding


def test_index_order_and_one_hot_means(spark, sf01):
    index = encoding.category_index(spark, sf01).collect()
    ordered = sorted(index, key=lambda r: r.category_index)
    assert [r.category_index for r in ordered] == list(range(len(index)))
    keys = [(-r.rows, r.category.encode("utf-16-be")) for r in ordered]
    assert keys == sorted(keys)
    onehot = encoding.category_one_hot(spark, sf01).collect()
    mat = np.array([r.one_hot for r in onehot])
    assert mat.shape[1] == len(index)
    shares = np.array([r.rows for r in ordered]) / len(onehot)
    assert np.allclose(mat.mean(axis=0), shares)


def test_pca_matches_numpy(spark, sf01):
    onehot = np.array([r.one_hot for r in encoding.category_one_hot(spark, sf01).collect()])
    cov = np.cov(onehot, rowvar=False)
    evals, evecs = np.linalg.eigh(cov)
    order = np.argsort(evals)[::-1]
    evals, evecs = evals[order], evecs[:, order]
    shares = [r.explained_variance for r in encoding.category_pca_variance(spark, sf01).collect()]
    assert np.allclose(shares, evals[:15] / evals.sum(), atol=1e-9)
    proj = encoding.category_pca_projection(spark, sf01).collect()
    distinct = evals[:16]
    for r in proj[:100]:
        for j in range(15):
            if min(abs(distinct[j] - distinct[j - 1]) if j else 1, abs(distinct[j] - distinct[j + 1])) > 1e-9:
                assert abs(abs(r.category_pca[j]) - abs(evecs[r.category_index, j])) < 1e-6
    report = encoding.category_encoding_report(spark, sf01).first()
    assert report.count_total == len(onehot)
    assert np.allclose(report.meanVector_categoryOneHot, onehot.mean(axis=0))


def test_too_few_categories_fail_clearly(spark):
    src = make_source(spark)
    with pytest.raises(ValueError, match="at least 15 categories"):
        encoding.category_encoding_report(spark, src)
