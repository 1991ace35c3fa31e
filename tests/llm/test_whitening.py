"""Whitening against a plain eigendecomposition, and its solver against LAPACK."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillcast.llm.singular import bidiagonal, leading_directions, squared_values
from tillcast.llm.whitening import whiten


def matrices():
    random = np.random.default_rng(0)
    turn = np.linalg.qr(random.standard_normal((40, 40)))[0]
    yield random.standard_normal((40, 40))
    yield np.linalg.qr(random.standard_normal((500, 40)), mode="r")
    yield np.diag([5.0] * 6 + [1.0] * 34) @ turn  # equal values
    yield np.diag([5 + 1e-9 * i for i in range(10)] + [1.0] * 30) @ turn  # nearly equal ones
    yield turn @ np.diag(10.0 ** (-np.arange(40) / 4)) @ turn.T
    yield random.standard_normal((40, 2)) @ random.standard_normal((2, 40))
    yield np.eye(7)
    yield np.zeros((5, 5))
    yield np.array([[3.0]])


@pytest.mark.parametrize("matrix", list(matrices()))
def test_solver(matrix):
    want = np.linalg.svd(matrix, compute_uv=False)
    top = max(want[0], 1e-300)
    assert np.abs(np.sqrt(squared_values(*bidiagonal(matrix)[:2])) - want).max() < 1e-13 * top
    values, vectors = leading_directions(matrix, 8)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max() < 1e-11 * top ** 2 + 1e-300


def test_matches_eigendecomposition(spark):
    random = np.random.default_rng(4)
    wide = random.standard_normal((700, 12)) @ random.standard_normal((12, 12)) + 40
    rows = [(i, v.tolist()) for i, v in enumerate(wide)] + [(9000, [0.0] * 12)] * 200
    odd = [(1000, None), (1001, [math.nan] + [1.0] * 11), (1002, [None] + [1.0] * 11), (1003, [math.inf] * 12), (1004, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(40)
    got = whiten(df).toPandas()

    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows])
    n, total = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((x - total / n).T, bias=True))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    places = (x - total / n) @ vectors / np.sqrt(values)
    deviation = {i: int(sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, total))) for (i, _), row in zip(rows, x)}
    assert len(got) == 8 * n and set(got.n) == {n}
    assert got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9
    assert all(deviation[i] == d for i, d in zip(got.vec_id, got.deviation))
    for part in range(8):
        mine = got[got.component == part + 1].drop_duplicates("vec_id").set_index("vec_id").whitened
        mine = mine.loc[[i for i, _ in rows]].to_numpy()
        assert min(np.abs(mine - places[:, part]).max(), np.abs(mine + places[:, part]).max()) < 1e-8
        assert abs(got[got.component == part + 1].explained.iloc[0] - values[part] / np.trace(np.cov(x.T, bias=True))) < 1e-9


def test_odd_tables(spark):
    shape = "vec_id long, embedding array<float>, n int, component string"
    assert whiten(spark.createDataFrame([], shape)).count() == 0
    same = whiten(spark.createDataFrame([(None, [1.0, 2.0], 1, "a"), (7, [1.0, 2.0], 1, "a")], shape)).collect()
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == \
        [(i, c, 2, 0, None, 0.0, None) for i in (None, 7) for c in (1, 2)]
    mixed = [(1, [1.0, 0.0], 1, ""), (2, [3.0, 0.0], 1, ""), (3, [1e30], 1, ""), (4, [-1e30], 1, "")]
    got = {(r.vec_id, r.component): (r.n, r.whitened and abs(round(r.whitened, 9)), r.explained)
           for r in whiten(spark.createDataFrame(mixed, shape)).collect()}
    assert got == {(1, 1): (2, 1.0, 1.0), (2, 1): (2, 1.0, 1.0), (1, 2): (2, None, 0.0), (2, 2): (2, None, 0.0),
                   (3, 1): (2, 1.0, 1.0), (4, 1): (2, 1.0, 1.0)}
