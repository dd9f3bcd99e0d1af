"""Whitening against a direct decomposition, on small made-up vectors."""

import math

import numpy as np
import pytest

from farebox.llm import whitening
from farebox.llm.spectral import leading


@pytest.mark.parametrize("values", [[9, 5, 3, 2, 1], [4, 4, 4, 1, 0], [3, 2, 1], [7, 0, 0], [2, 2], [1e6, 1, 1e-3, 5], [5]])
def test_leading_components(values):
    chosen = np.random.default_rng(3)
    basis = np.linalg.qr(chosen.standard_normal((len(values), len(values))))[0]
    a = basis @ np.diag(np.array(values, float)) @ basis.T
    found, vectors = leading((a + a.T) / 2, len(values))
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-12 * max(values))
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-13)
    assert a @ vectors == pytest.approx(vectors * found, abs=1e-12 * max(values))


def test_large_matrix_agrees_with_direct_decomposition():
    x = np.random.default_rng(4).standard_normal((500, 64)) * np.linspace(1, 3, 64)
    a = np.cov(x.T)
    found, vectors = leading(a, 4)
    values, direct = np.linalg.eigh(a)
    assert found == pytest.approx(values[::-1][:4], rel=1e-13)
    assert np.abs(vectors.T @ direct[:, ::-1][:, :4]) == pytest.approx(np.eye(4), abs=1e-11)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, n int, whitened int")


def test_whitening_agrees_with_direct_decomposition(spark):
    chosen = np.random.default_rng(5)
    rows = [(i, [float(v) for v in chosen.standard_normal(6) * [3, 2, 1, 1, 0.5, 0.1]]) for i in range(200)]
    rows += [(i + 200, rows[0][1]) for i in range(300)]  # copies don't count
    bad = [(900, None), (901, [1.0, None] + [1.0] * 4), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, []), (905, [1.0])]
    steps = whitening.whole_steps(vectors(spark, [(*r, "own", None, 7) for r in rows + bad]).repartition(5), "vec_id", "embedding")
    model = whitening.fit(steps)
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256)
    distinct = np.unique(x, axis=0)
    values, direct = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert (model.n, model.sums) == (len(distinct), list(distinct.sum(axis=0)))
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-12)
    found = {r.vec_id: r for r in whitening.apply(steps, model).collect()}
    assert sorted(found) == [i for i, _ in rows]
    expected = (x - distinct.mean(axis=0)) @ direct[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs([found[i].whitened for i, _ in rows]) == pytest.approx(np.abs(expected), abs=1e-9)
    far = ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert [found[i].deviation for i, _ in rows] == [int(d) for d in far]
    cov = np.cov(np.unique([found[i].whitened for i, _ in rows], axis=0).T, bias=True)
    assert np.abs(cov - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9


def test_few_vectors(spark):
    one = whitening.whole_steps(vectors(spark, [(1, [0.5, -0.001], None, None, None)] * 2), "vec_id", "embedding")
    model = whitening.fit(one)
    assert (model.n, model.sums, model.identity_error) == (1, [128, -1], None)
    assert [tuple(r) for r in whitening.apply(one, model).collect()] == [(1, 0, [None, None])] * 2
    large = whitening.whole_steps(vectors(spark, [(1, [3e15], None, None, None), (2, [0.0], None, None, None)]), "vec_id", "embedding")
    found = {r.vec_id: r for r in whitening.apply(large, whitening.fit(large)).collect()}
    assert found[1].deviation is None and abs(found[1].whitened[0]) == pytest.approx(1)
    assert whitening.fit(whitening.whole_steps(vectors(spark, []), "vec_id", "embedding")) is None


def test_run_on_tables(spark, odd, tmp_path):
    rows = whitening.run_whiten(spark, odd).collect()
    assert len(rows) == 492 * 4 and {r.component for r in rows} == {1, 2, 3, 4}
    vectors(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    empty = whitening.run_whiten(spark, str(tmp_path))
    assert empty.count() == 0 and empty.dtypes == whitening.run_whiten(spark, odd).dtypes
