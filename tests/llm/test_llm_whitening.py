"""Whitening against NumPy's eigenvectors of the covariance matrix, and on odd vectors."""

import math

import numpy as np
import pytest

from starmart.llm.whitening import principal_directions, whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


def _triangle(a):
    r = np.linalg.qr(a, mode="r")
    return np.vstack([r, np.zeros((a.shape[1] - len(r), a.shape[1]))])


@pytest.mark.parametrize(
    "a",
    [
        np.random.default_rng(1).normal(size=(300, 40)),
        np.random.default_rng(2).normal(size=(5, 12)),  # fewer rows than columns
        np.vstack([np.eye(6)] * 3),  # all singular values equal
        np.diag(10.0 ** -np.arange(15)),  # values over many magnitudes
        np.outer(np.arange(1.0, 9), np.arange(1.0, 5)),  # rank one
        np.zeros((3, 3)),
        np.array([[2.0]]),
    ],
)
def test_directions_are_eigenvectors(a):
    count = min(6, a.shape[1])
    values, directions = principal_directions(_triangle(a), count)
    expected = np.linalg.eigvalsh(a.T @ a)[::-1][:count]
    scale = max(expected[0], 1e-300)
    assert np.abs(values - expected).max() <= 1e-13 * scale
    assert np.abs(directions.T @ directions - np.eye(count)).max() < 1e-12
    assert np.abs(a.T @ (a @ directions) - directions * values).max() <= 1e-12 * scale


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(200, 8)) * np.arange(1, 9)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), 0) for i in range(300)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()

    x = np.floor(256 * vectors.astype(float)).astype(int)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * 500 and set(found.n) == {200}
    assert found.identity_error.max() < 1e-12
    for k in range(1, 5):
        mine = found[found.component == k].set_index("vec_id")
        expected = (x - x.mean(axis=0)) @ directions[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected[0] * mine.whitened[0])
        assert np.allclose(mine.whitened[range(200)], sign * expected, atol=1e-9)
        assert np.allclose(mine.whitened[range(1000, 1300)], sign * expected[0], atol=1e-9)
        assert np.allclose(mine.explained, values[-k] / values.sum())
        assert mine.deviation[7] == sum(int(d) ** 2 for d in 200 * x[7] - x.sum(axis=0))


def test_unusable_vectors_are_left_out(spark):
    nan, inf = math.nan, math.inf
    rows = [(1, [1.0, 2.0], 0), (None, [3.0, 1.0], 0), (3, [0.0, -5.0], 0), (4, None, 0), (5, [], 0), (6, [1.0, None], 0)]
    rows += [(7, [nan, 1.0], 0), (8, [1.0, -inf], 0), (9, [1.0], 0), (10, [1e30, 0.0], 0)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component, r.n) for r in found) == [(i, c, 3) for i in (0, 1, 3) for c in (1, 2)]
    assert whiten(spark.createDataFrame(rows[3:6], SCHEMA)).collect() == []


def test_without_variance_there_is_no_whitened_entry(spark):
    found = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in found] == [(1, 0, None, None, None)] * 4
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [2.0, 2.0], 0)], SCHEMA)).collect()
    assert sorted((r.component, None if r.whitened is None else round(abs(r.whitened), 9)) for r in line if r.vec_id == 1) == [(1, 1.0), (2, None)]
