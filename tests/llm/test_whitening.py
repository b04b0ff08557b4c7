"""Whitened vectors against numpy on the same rows, and rows that cannot be used."""

from __future__ import annotations

import numpy as np
import pytest

from inspectra.llm import whitening as w

SCHEMA = "vec_id long, embedding array<float>, n string"


def expected(vectors: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    x = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64) + 100_000
    apart = len(x) * x - x.sum(axis=0)
    centred = apart / len(x)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-variance)[:count]
    return (apart**2).sum(axis=1), centred @ axes[:, order] / np.sqrt(variance[order]), variance[order] / variance.sum()


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(w, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(333, 12)) * np.linspace(1, 0.1, 12) + 0.3).astype(np.float32)
    rows = [(7 * k, v.tolist(), None) for k, v in enumerate(vectors)]
    odd = [(1, None, "x"), (2, [], None), (3, [float("nan")] * 12, None), (4, [float("-inf")] * 12, None), (5, [0.0] * 11 + [None], None)]
    got = w.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).toPandas().sort_values(["vec_id", "component"])
    deviation, whitened, explained = expected(vectors, 8)
    assert got.vec_id.tolist() == np.repeat(np.arange(333) * 7, 8).tolist() and got.component.tolist() == [*range(1, 9)] * 333
    assert (got.n == 333).all() and got.deviation.tolist() == np.repeat(deviation, 8).tolist()
    found = got.whitened.to_numpy().reshape(333, 8)
    assert np.allclose(found * np.sign(found[0]), whitened * np.sign(whitened[0]), atol=1e-9)
    assert np.allclose(got.explained.to_numpy().reshape(333, 8), explained) and got.identity_error.nunique() == 1
    assert got.identity_error.iloc[0] < 1e-9


def test_rows_without_variance(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert w.whiten(frame([])).count() == 0
    assert w.whiten(frame([(1, [0.5, 0.1], None)] * 3)).count() == 0
    line = w.whiten(frame([(None, [0.25, 0.25], None), (1, [0.5, 0.5], None), (1, [0.5, 0.5], None)])).collect()
    assert [r.component for r in line] == [1, 1, 1] and {r.vec_id for r in line} == {None, 1}
    with pytest.raises(ValueError, match="2 to 3 entries"):
        w.whiten(frame([(1, [0.5, 0.1], None), (2, [0.5, 0.1, 0.2], None)]))


def test_delivered_vectors(spark, small):
    got = w.whitened_embeddings(spark, small).toPandas()
    assert len(got) == 8 * got.n.iloc[0] and got.identity_error.iloc[0] <= 1e-4
