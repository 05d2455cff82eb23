"""Whitening against exact sums in Python and the eigenvectors of numpy."""

from math import floor, isfinite

import numpy as np
import pytest

from terrastat.llm import whitening


def test_equals_exact_sums(spark):
    """Made-up vectors: correlated, repeated, two lengths, one constant direction, and some that can't be used."""
    random = np.random.default_rng(2)
    long = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) + 40).round(3)
    long[:, 5] = 7.25
    short = random.normal(size=(50, 3)).round(3)
    vectors = [*long.tolist(), *long[:40].tolist(), *short.tolist(), None, [], [1.0, None, 2.0], [float("nan")] * 6, [1.0, float("-inf"), 0.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, n string")
    found = whitening.whiten(rows, components=4).toPandas()
    assert set(found["vec_id"]) == set(range(390))
    for ids in (range(340), range(340, 390)):
        x = {i: [floor(64 * c) + 1_000_000 for c in vectors[i]] for i in ids}
        fit = sorted(set(map(tuple, x.values())))
        n, sums = len(fit), [sum(c) for c in zip(*fit)]
        centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in fit])
        covariance = centred.T @ centred / n
        values = np.linalg.eigvalsh(covariance)[::-1]
        own = found[found["vec_id"].isin(ids)]
        assert len(own) == len(ids) * min(4, len(sums)) and (own["n"] == n).all() and own["identity_error"].max() < 1e-10
        assert all(d == sum((n * c - s) ** 2 for c, s in zip(x[i], sums)) for i, d in zip(own["vec_id"], own["deviation"]))
        assert np.allclose(own["explained"], [values[k - 1] / values.sum() for k in own["component"]], rtol=1e-10)
        first = own[own["component"] == 1].set_index("vec_id")["whitened"]
        direction = np.linalg.eigh(covariance)[1][:, -1]
        by_hand = np.array([[c - s / n for c, s in zip(x[i], sums)] for i in first.index]) @ direction / np.sqrt(values[0])
        assert min(np.abs(first - by_hand).max(), np.abs(first + by_hand).max()) < 1e-8


def test_odd_tables(spark):
    kind = "vec_id bigint, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], kind)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], kind)).collect()
    assert len(same) == 4 and all(r.whitened is None and r.explained is None and r.deviation == 0 and r.n == 1 for r in same)
    far = whitening.whiten(spark.createDataFrame([(1, [3e38, 1.0]), (2, [0.0, 2.0]), (3, [-3e38, 5.0])], kind)).collect()
    assert len(far) == 6 and all(r.whitened is None or isfinite(r.whitened) for r in far)


@pytest.mark.parametrize("values", [np.linspace(1, 9, 30), np.r_[np.full(8, 5.0), np.arange(22) / 9], np.r_[3, 3 + 1e-10, 3 + 2e-10, np.ones(27)],
                                    np.r_[np.zeros(20), np.ones(10)], np.zeros(30), 10.0 ** np.arange(-15, 15)])
def test_eigenvectors_are_right_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(30, 30)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    size = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size
