"""Whitened vectors agree with a full eigendecomposition of the covariance matrix. All vectors are made up for the tests."""

import numpy as np
import pytest

from weekwise.llm.whitening import fit, identity_error, leading_eigenvectors, of_one_length, whiten


def spread(n, size, seed=1):
    """Whole numbers around a million whose directions vary by very different amounts."""
    rng = np.random.default_rng(seed)
    turned = np.linalg.qr(rng.standard_normal((size, size)))[0]
    return np.floor(rng.standard_normal((n, size)) * np.geomspace(3000, 3, size) @ turned).astype(np.int64) + 1_000_000


def table(spark, x):
    return spark.createDataFrame([(i, row.tolist(), "old") for i, row in enumerate(x)], "id long, vector array<long>, whitened string").repartition(5)


def test_eigenvectors_reach_double_precision_in_wide_matrices():
    rng = np.random.default_rng(2)
    turned = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    for values in (np.sort(rng.random(300))[::-1], 1 / np.arange(1, 301) ** 2, np.repeat([5.0, 1.0], 150), np.repeat([5.0, 0.0], [7, 293])):
        matrix = (turned * values) @ turned.T
        found, vectors = leading_eigenvectors(lambda q: matrix @ q, 300, 12)
        assert np.allclose(found, values[:12], atol=1e-12)
        assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-13
        assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12


@pytest.mark.parametrize("size, components", [(40, 6), (9, 32)])
def test_matches_a_full_decomposition(spark, size, components):
    x = spread(700, size)
    vectors = of_one_length(table(spark, x)).cache()
    model = fit(vectors, components)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    k = min(size, components)
    assert model.n == len(x) and model.sums == x.sum(axis=0).tolist()
    assert np.allclose(model.eigenvalues, values[::-1][:k], rtol=1e-9) and np.isclose(model.trace, values.sum(), rtol=1e-12)
    whitened = whiten(vectors, model)
    assert identity_error(whitened, k) < 1e-8
    expected = centred @ directions[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
    found = {r.id: np.array(r.whitened) for r in whitened.collect()}
    sign = np.sign(found[0] * expected[0])
    assert np.allclose([found[i] * sign for i in range(len(x))], expected, atol=1e-7)


def test_odd_vectors(spark):
    rows = [(1, [1, 2]), (2, [3, 2]), (2, [3, 2]), (3, None), (4, []), (5, [1, None]), (6, [1, 2, 3]), (None, [8, 2])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    kept = of_one_length(df).cache()
    model = fit(kept, 5)
    assert model.n == 4 and model.sums == [15, 8] and len(model.eigenvalues) == 1  # the second component never varies
    assert sorted((r.id or 0, len(r.whitened)) for r in whiten(kept, model).collect()) == [(0, 1), (1, 1), (2, 1), (2, 1)]
    for same in (df.where("id = 1"), df.limit(0)):
        model = fit(of_one_length(same), 5)
        whitened = whiten(of_one_length(same), model)
        assert len(model.eigenvalues) == 0 and all(r.whitened == [] for r in whitened.collect()) and identity_error(whitened, 0) == 0
