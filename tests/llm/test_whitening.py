"""Whitened vectors against numpy over the whole table, and eigenvectors against known ones."""

import numpy as np
import pytest
from marketpulse.llm import queries, whitening
from marketpulse.llm.tables import staged

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def vectors(n=300, size=20):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) * 0.3
    return mixed.astype(np.float32)


def rows_of(embeddings):
    return [(i, [float(c) for c in v], 0, "x") for i, v in enumerate(embeddings)]


def test_rows_match_numpy(spark, tmp_path):
    rows = rows_of(vectors())
    rows += [(900, rows[0][1], 0, "x"), (901, None, 0, "x"), (902, [None] + rows[1][1][1:], 0, "x"), (0, rows[0][1], 1, None),
             (903, [float("nan")] + rows[1][1][1:], 0, "x"), (904, [float("inf")] * 20, 0, "x"), (905, [1.0], 0, "x"), (906, [], 0, "x")]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()

    usable = {(i, tuple(v)): v for i, v, *_ in rows if v and len(v) == 20 and None not in v and np.isfinite(v).all()}
    x = np.floor(64 * np.unique(np.array(list(usable.values())), axis=0)) + 1000000
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    assert len(got) == 16 * 302 and {r.vec_id for r in got} == {*range(300), 900}
    signs = {}
    for r in got:
        own = np.floor(64 * np.array(rows[r.vec_id % 900][1])) + 1000000
        want = (own - x.mean(axis=0)) @ basis[:, r.component - 1] / np.sqrt(values[r.component - 1])
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-8)
        assert (r.n, r.deviation) == (len(x), sum((len(x) * int(a) - int(s))**2 for a, s in zip(own, x.sum(axis=0))))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum())
        assert 0 <= r.identity_error < 1e-10


@pytest.mark.parametrize("gap", [1.0, 1e-3, 1e-7, 1e-11, 0.0])
def test_eigenvectors_of_close_eigenvalues(gap):
    """Pairs of eigenvalues, ``gap`` apart, whose vectors are known: each pair turned in a plane of its own."""
    size, turn = 12, 0.3
    matrix, known = np.zeros((size, size)), np.zeros((size, size))
    plane = np.array([[np.cos(turn), -np.sin(turn)], [np.sin(turn), np.cos(turn)]])
    for i in range(0, size, 2):
        own = slice(i, i + 2)
        matrix[own, own] = plane @ np.diag([20.0 - 3 * i + gap, 20.0 - 3 * i]) @ plane.T
        known[own, own] = plane
    matrix = (matrix + matrix.T) / 2
    values, x = whitening.eigenvectors(matrix)
    assert np.all(np.diff(values) <= 0)
    assert np.abs(x.T @ x - np.eye(size)).max() < 1e-15
    assert np.abs(matrix @ x - x * values).max() < 1e-13
    if gap:
        assert np.abs(np.abs((x * known).sum(axis=0)) - 1).max() < max(1e-15, (1e-14 / gap)**2)


def test_vectors_without_variance(spark, tmp_path):
    same = spark.createDataFrame([(i, [0.5, 0.25], 0, "") for i in range(5)], SCHEMA)
    same.write.parquet(f"{tmp_path}/same/embeddings.parquet")
    assert queries.whitened_embeddings(spark, f"{tmp_path}/same").count() == 0
    line = spark.createDataFrame([(i, [i / 64, 2 * i / 64], 0, "") for i in range(5)], SCHEMA)
    model = whitening.fit(staged(whitening.on_grid(line), "grid"))
    assert len(model.values) == 1 and model.values[0] == pytest.approx(10)


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 0, "")], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 0
