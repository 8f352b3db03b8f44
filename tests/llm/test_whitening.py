"""Whitening against NumPy's eigenvectors and exact sums in Python integers."""

import numpy as np
import pytest

from qalens.llm import jobs, whitening

VECTORS = "vec_id long, embedding array<double>"


def test_factor_and_rotation_give_the_eigenvectors():
    rng = np.random.default_rng(2)
    for size, rank in ((1, 1), (5, 5), (8, 3), (33, 33), (40, 12)):
        data = rng.normal(size=(200, rank)) @ rng.normal(size=(rank, size)) * 10.0 ** rng.integers(-2, 3, size)
        scatter = np.cov(data.T, bias=True).reshape(size, size)
        factor = whitening.cholesky_factor(scatter)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, scatter, rtol=1e-9, atol=1e-12 * scatter.max())
        variances, directions = whitening.components_of(scatter, 4)
        values, vectors = np.linalg.eigh(scatter)
        assert np.allclose(variances, values[::-1][: len(variances)], rtol=1e-9)
        assert np.allclose(np.abs((directions * vectors[:, ::-1][:, : len(variances)]).sum(axis=0)), 1)


@pytest.fixture(scope="module")
def odd_vectors():
    """Made-up vectors: repeated ones, far ones, a shorter one, and some that take no part."""
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=6) * [9, 5, 3, 2, 1, 1] + 1000).tolist()) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(30)]
    return [*rows, (None, rows[1][1]), (7, rows[2][1]), (200, [1e4, -1e4, 0.0, 0.0, 1.0]), (201, None), (202, [1.0, None]),
            (203, [float("nan")] * 6), (204, [float("inf")] * 6), (205, [])]


def test_registered_columns_equal_a_plain_model(spark, scratch, odd_vectors):
    spark.createDataFrame(odd_vectors, VECTORS).write.parquet(f"{scratch}/embeddings.parquet")
    got = jobs.whitened_vectors(spark, scratch).collect()
    used = [(i, [int(np.floor(256 * c)) for c in v] + [0] * (6 - len(v))) for i, v in odd_vectors
            if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    fit = sorted({tuple(v) for _, v in used})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in fit])
    scatter = centred.T @ centred / n
    values, vectors = np.linalg.eigh(scatter)
    assert len(got) == 4 * len(used)
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-6
    assert sorted((str(r.vec_id), r.deviation) for r in got) == sorted(
        (str(i), sum((n * c - s) ** 2 for c, s in zip(v, sums))) for i, v in used for _ in range(4))
    for component in range(1, 5):
        rows = [r for r in got if r.component == component]
        assert rows[0].explained == pytest.approx(values[-component] / np.trace(scatter), rel=1e-9)
        want = [(i, abs(float((np.array(v) - np.array(sums) / n) @ vectors[:, -component])) / values[-component] ** 0.5) for i, v in used]
        assert np.allclose(sorted(abs(r.whitened) for r in rows), sorted(w for _, w in want), atol=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]])
def test_nothing_to_whiten(spark, scratch, rows):
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{scratch}/embeddings.parquet")
    assert jobs.whitened_vectors(spark, scratch).collect() == []


def test_fewer_dimensions_than_components(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 3.0]) for i in range(5)], VECTORS)
    model, error = whitening.fit(line)
    assert model.explained == pytest.approx([1.0]) and error < 1e-12


def test_large_vectors_are_exact(spark):
    far = [(1, [3e12, 1.0]), (2, [-3e12, 5.0]), (3, [1e30, 0.0])]
    frame = spark.createDataFrame(far, VECTORS)
    model, _ = whitening.fit(frame)
    assert model.sums.tolist() == [int(1e30 * 256), 6 * 256]
    assert [r[0] for r in frame.select(whitening.whitened(frame.embedding, model, spark)["deviation"]).collect()] == [None] * 3
