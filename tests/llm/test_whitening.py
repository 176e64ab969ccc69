"""Whitening against the eigenvectors of the covariance, exact distances, and odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.llm import whitening


def _table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").withColumn("w", F.lit(1))


def _whitened(df, model):
    used = df.where(whitening.usable(F.col("embedding"), len(model.sums)))
    rows = used.select("vec_id", whitening.whiten(F.col("embedding"), model).alias("v")).orderBy("vec_id").collect()
    return np.array([r.v.whitened for r in rows]), [r.v.deviation for r in rows]


def test_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    raw = (rng.standard_normal((700, 40)) * np.linspace(3, 0.2, 40)).astype(np.float32)
    df = _table(spark, raw.tolist())
    model = whitening.fit(df)
    got, deviation = _whitened(df, model)
    x = np.floor(1024 * raw.astype(float)).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(np.cov(got.T, bias=True), np.eye(8), atol=1e-9) and model.identity_error < 1e-9
    assert model.total_variance == pytest.approx(values.sum())
    exact = lambda row: sum((700 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0)))
    assert deviation == [exact(row) for row in x]


def test_a_few_strong_directions_do_not_drown_the_others():
    scale = np.r_[1e8, 1e6, np.linspace(3, 1, 58)]
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((60, 60)))[0]
    found, values, _ = whitening._leading(lambda block: turn @ (scale[:, None] * (turn.T @ block)), 60, 8)
    assert np.allclose(values, scale[:8], rtol=1e-6)
    assert np.allclose(np.abs((found * turn[:, :8]).sum(axis=0)), 1)


def test_odd_vectors(spark):
    good = [[1.0, 0.0, 2.0], [0.0, 1.0, 2.0], [0.0, 1.0, 2.0], [3.0, 3.0, 2.0]]
    odd = [None, [], [1.0], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1e30, 1.0, 1.0]]
    df = _table(spark, odd + good)
    model = whitening.fit(df)
    assert model.n == 4 and len(model.variances) == 2  # the third entry never changes
    got, _ = _whitened(df, model)
    assert got.shape == (4, 2) and (got[1] == got[2]).all()


def test_no_or_equal_vectors(spark):
    assert whitening.fit(_table(spark, [])) is None
    assert whitening.fit(_table(spark, [None, []])) is None
    df = _table(spark, [[1.0, 2.0]] * 3)
    model = whitening.fit(df)
    assert (model.n, len(model.variances), model.total_variance) == (3, 0, 0)
    assert _whitened(df, model)[1] == [0, 0, 0]
