"""Whitened vectors against covariances computed directly."""

import numpy as np

from catalogflow.llm import whitening


def _usable(rows):
    return [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all()]


def _check(rows, found, components):
    n = len(rows)
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for _, v in rows], object)
    apart = n * x - x.sum(0)
    covariance = (apart.T @ apart / n**3).astype(float)
    variances = np.sort(np.linalg.eigvalsh(covariance))[::-1][:components]
    own = found[found.n == n].sort_values(["vec_id", "component"])
    white = own.whitened.to_numpy().reshape(n, -1)
    assert own[own.component == 1].deviation.tolist() == (apart**2).sum(1).tolist()
    assert np.allclose(own.explained[: len(variances)], variances / np.trace(covariance))
    assert np.abs(np.cov(white.T, bias=True) - np.eye(white.shape[1])).max() < 1e-6 and own.identity_error.max() < 1e-6
    # whitened values give back each vector's own part along the components
    directions = np.linalg.eigh(covariance)[1][:, ::-1][:, :components]
    assert np.allclose(np.abs((apart / n).astype(float) @ directions), np.abs(white) * np.sqrt(variances), atol=1e-6)


def test_vectors_of_every_length_are_whitened(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)))]
    rows += [(1000 + i, (1e4 * v).tolist()) for i, v in enumerate(rng.normal(size=(41, 3)))]
    rows += [(2000, None), (2001, []), (2002, [None] * 6), (2003, [float("nan")] * 6), (2004, [float("inf")] + [0.0] * 5)]
    found = whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 4).toPandas()
    assert len(found) == 300 * 4 + 41 * 3
    _check(_usable(rows)[:300], found, 4)
    _check(_usable(rows)[300:], found, 3)


def test_odd_vectors(spark):
    # repeated rows, a clashing column, one dimension without variance, one vector alone in its length, huge entries
    rows = [(i % 5, [float(i % 5), 2.0], "x") for i in range(10)] + [(None, [1.0, 2.0, 3.0], "x")] + [(7, [1e300, -1e300, 0.0, 1.0], "x"), (8, [0.0] * 4, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    found = whitening.whiten_vectors(frame).toPandas()
    assert len(found) == 10 * 2 + 3 + 2 * 4 and found.identity_error.max() < 1e-6
    assert found[(found.n == 10) & (found.component == 2)].whitened.isna().all() and found[found.n == 1].whitened.isna().all()
    assert found[(found.n == 10) & (found.component == 1)].whitened.notna().all() and found[found.n == 1].deviation.eq(0).all()
    assert whitening.whiten_vectors(frame.where("false")).count() == 0
