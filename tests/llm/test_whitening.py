"""Whitened vectors against plain NumPy, and odd vectors."""

from __future__ import annotations

import numpy as np

from sensorwatch.llm.whitening import whitened_vectors


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    made = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6))
    made[1000:2000] = made[0]           # a third of all rows are copies
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(made)]
    rows += [(-1, None, "x"), (-2, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (-3, [float("nan")] * 6, "x"),
             (-4, [float("inf")] * 6, "x"), (-5, [1e300] * 6, "x"), (-6, [], "x"), (7, rows[7][1], "x"), (-7, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, index string")
    got = whitened_vectors(table, components=4).toPandas()

    x = np.floor(64 * made).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == 4 * 3001 and set(got.n) == {n}
    assert got.identity_error.max() < 1e-9
    assert (got.vec_id == 7).sum() == 8
    once = got.drop_duplicates(["vec_id", "component"])
    for k in range(4):
        part = once[once.component == k + 1].sort_values("vec_id")
        assert np.allclose(part.explained, values[k] / values.sum(), rtol=1e-9)
        assert np.allclose(part.deviation, ((n * x - sums) ** 2).sum(axis=1), rtol=0, atol=0)
        sign = np.sign(part.whitened.iloc[0] * want[0, k])
        assert np.allclose(part.whitened * sign, want[:, k], atol=1e-7)


def test_no_variance_and_no_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitened_vectors(one).count() == 0
    assert whitened_vectors(one.limit(0)).count() == 0
