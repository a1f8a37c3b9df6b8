"""Fits over hundreds of columns against direct computation with NumPy."""

import numpy as np
import pytest
from blockfit.operators import stats
from blockfit.operators.stats import gram_statistics
from blockfit.plans.fits import collect_total_blocks

SCHEMA = "block string, features array<double>, label double"


@pytest.fixture(scope="module")
def made():
    rnd = np.random.default_rng(7)
    return {f"b{i}" if i else None: (rnd.standard_normal((30 + 5 * i, 60)), rnd.standard_normal(30 + 5 * i)) for i in range(6)}


def frame(spark, made):
    rows = [(name, a.tolist(), float(y)) for name, (A, b) in made.items() for a, y in zip(A, b)]
    np.random.default_rng(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("held", [256 << 20, 40_000])
def test_wide_statistics_equal_direct_products(spark, made, monkeypatch, held):
    # the smaller bound makes tasks pass matrices on before they have all their rows
    monkeypatch.setattr(stats, "HELD_BYTES", held)
    found = gram_statistics(frame(spark, made), ["block"])
    rows = {r["block"]: r for r in found.collect()}
    assert rows.keys() == made.keys()
    for name, (A, b) in made.items():
        r = rows[name]
        assert (r["n_rows"], r["n_cols"]) == A.shape
        np.testing.assert_allclose(np.array(r["gram"]).reshape(60, 60), A.T @ A, atol=1e-10)
        np.testing.assert_allclose(r["atb"], A.T @ b, atol=1e-10)
        assert r["btb"] == pytest.approx(b @ b)
    blocks, m, G, c, btb = collect_total_blocks(found, None)
    A, b = (np.concatenate(x) for x in zip(*made.values()))
    assert (blocks, m) == (6, len(b)) and btb == pytest.approx(b @ b)
    np.testing.assert_allclose(G, A.T @ A, atol=1e-9)
    np.testing.assert_allclose(c, A.T @ b, atol=1e-9)


def test_groups_of_different_width_and_no_rows(spark):
    rows = [("a", [1.0, 2.0], 3.0), ("b", [4.0], 5.0), ("a", [0.0, 1.0], 1.0)]
    found = {r["block"]: r for r in gram_statistics(spark.createDataFrame(rows, SCHEMA), ["block"]).collect()}
    assert found["a"]["gram"] == [1.0, 2.0, 2.0, 5.0] and found["a"]["atb"] == [3.0, 7.0] and found["a"]["btb"] == 10.0
    assert found["b"]["gram"] == [16.0] and found["b"]["n_rows"] == 1
    none = gram_statistics(spark.createDataFrame([], SCHEMA), ["block"])
    assert none.collect() == [] and collect_total_blocks(none, None)[:2] == (0, 0)
    assert "label" not in none.columns and "atb" not in gram_statistics(spark.createDataFrame(rows, SCHEMA), [], label=None).columns


def direct_rounds(blocks, lam, rho, rounds):
    """Consensus lasso rounds written out plainly, with square solves."""
    n = blocks[0][0].shape[1]
    x, u, z = np.zeros((len(blocks), n)), np.zeros((len(blocks), n)), np.zeros(n)
    for _ in range(rounds):
        u = u + x - z
        x = np.array([np.linalg.solve(A.T @ A + rho * np.eye(n), A.T @ b + rho * (z - v)) for (A, b), v in zip(blocks, u)])
        w = (x + u).mean(axis=0)
        z = np.sign(w) * np.maximum(np.abs(w) - lam / (len(blocks) * rho), 0)
    return z, x
