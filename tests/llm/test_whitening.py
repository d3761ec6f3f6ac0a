import numpy as np
import pytest

from rowsmith.llm.whitening import minres, whiten


def table(spark, rows):
    return spark.createDataFrame([(i, x, "own") for i, x in rows], "vec_id long, x array<long>, whitened string").repartition(3)


def clustered(n, width, seed):
    """Vectors whose variances fall slowly, so that components lie close together."""
    rng = np.random.default_rng(seed)
    scales = np.linspace(40, 30, width)
    return np.floor(rng.standard_normal((n, width)) * scales + rng.integers(-50, 50, width)).astype(int)


@pytest.mark.parametrize("n, width", [(500, 80), (300, 3), (6, 80)])
def test_equals_dense_eigenvectors(spark, n, width):
    fit = np.unique(clustered(n, width, n), axis=0)
    rows = [(i, x.tolist()) for i, x in enumerate(fit)] + [(9_000 + i, fit[0].tolist()) for i in range(200)] + [(None, fit[1].tolist()), (8_000, None), (8_001, [None] * width)]
    found = whiten(table(spark, rows)).toPandas()
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(4, width, len(fit) - 1)
    assert len(found) == (len(rows) - 2) * count
    assert set(found["n"]) == {len(fit)}
    assert found["identity_error"].max() < 1e-9
    by_id = dict(rows)
    for k, part in found.groupby("component"):
        assert part["explained"].iloc[0] == pytest.approx(values[k - 1] / values.sum(), rel=1e-10)
        x = np.array([by_id[None if np.isnan(i) else int(i)] for i in part["vec_id"]])
        expected = (x - fit.mean(axis=0)) @ vectors[:, k - 1] / np.sqrt(values[k - 1])
        got = part["whitened"].to_numpy()
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-7
        exact = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
        assert part["deviation"].tolist() == exact


def test_deviation_beyond_64_bits_is_null(spark):
    found = whiten(table(spark, [(1, [1 << 40, 0]), (2, [0, 1]), (3, [5, 9])]))
    assert found.where("component = 1 and deviation is null").count() == found.where("component = 1").count()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3, 4]), (2, [3, 4])]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whiten(table(spark, rows)).count() == 0


def test_minres_solves_an_indefinite_system():
    rng = np.random.default_rng(1)
    a = rng.standard_normal((12, 12))
    a, right = a + a.T, rng.standard_normal(12)
    solver = minres(right, steps=40, reduction=1e-10)
    asked = next(solver)
    try:
        while True:
            asked = solver.send(a @ asked)
    except StopIteration as end:
        assert np.allclose(a @ end.value, right, atol=1e-6)
