"""Known optima of the small exact solver and the proximal maps."""

import numpy as np
import pytest

from blockfit.functions.penalties import ElasticNet, L1, LowerBound, NoPenalty
from blockfit.plans.exact import kkt_violation, solve_quadratic


def cosine_design():
    i = np.arange(1, 26)[:, None]
    j = np.arange(1, 6)[None, :]
    A = np.cos(i * j)
    b = A @ np.sin(np.arange(1, 6))
    return A, b


def objective(A, b, x, lam=0.0, gamma=0.0):
    r = A @ x - b
    return 0.5 * r @ r + lam * np.abs(x).sum() + 0.5 * gamma * x @ x


CASES = [
    ("ols", dict(), [0.84147098, 0.90929743, 0.14112001, -0.75680250, -0.95892427], 0.0),
    ("lasso 0.1", dict(lam=0.1), [0.83245236, 0.90094476, 0.13452835, -0.74791593, -0.95041989], 0.35869382),
    ("lasso 1", dict(lam=1.0), [0.75128472, 0.82577071, 0.07520347, -0.66793685, -0.87388041], 3.40084567),
    ("enet", dict(lam=1.0, gamma=2.0), [0.63499693, 0.70887290, 0.07383646, -0.56104089, -0.74603356], 5.49551240),
    ("ridge", dict(gamma=2.0), [0.71145478, 0.78038140, 0.13228252, -0.63642625, -0.81859321], 2.59355294),
    ("x>=0", dict(lower=0.0), [0.74118508, 0.89062272, 0.20542509, 0, 0], 8.89213464),
    ("x>=0.5", dict(lower=0.5), [0.68831421, 0.86950848, 0.5, 0.5, 0.5], 22.52054904),
]


@pytest.mark.parametrize("name,kw,expect,obj", CASES, ids=[c[0] for c in CASES])
def test_cosine_design_optima(name, kw, expect, obj):
    A, b = cosine_design()
    x = solve_quadratic(A.T @ A, A.T @ b, **kw)
    np.testing.assert_allclose(x, expect, atol=1e-6)
    lam, gamma = kw.get("lam", 0.0), kw.get("gamma", 0.0)
    assert objective(A, b, x, lam, gamma) == pytest.approx(obj, abs=1e-6)
    if "lower" in kw:
        held = np.isclose(np.asarray(expect), kw["lower"])
        assert np.all(x[held] == kw["lower"])


def test_lasso_all_zero_beyond_threshold():
    A, b = cosine_design()
    G, c = A.T @ A, A.T @ b
    assert np.abs(c).max() == pytest.approx(11.310125, abs=1e-6)
    assert np.any(solve_quadratic(G, c, lam=11.30) != 0)
    x = solve_quadratic(G, c, lam=11.32)
    assert np.all(x == 0)


def test_lasso_error_at_lambda_one():
    A, b = cosine_design()
    x = solve_quadratic(A.T @ A, A.T @ b, lam=1.0)
    r = A @ x - b
    assert r @ r == pytest.approx(0.41353903, abs=1e-6)


def test_all_ones_rank_one():
    A = np.ones((25, 5))
    b = np.ones(25)
    x = solve_quadratic(A.T @ A, A.T @ b, lam=0.1)
    assert np.all(x >= 0)
    assert x.sum() == pytest.approx(0.996, abs=1e-9)
    assert objective(A, b, x, 0.1) == pytest.approx(0.0998, abs=1e-9)


def test_exact_zeros_and_kkt():
    rng = np.random.default_rng(3)
    A = rng.normal(size=(200, 8)) * np.array([1, 10, 100, 0.1, 1, 1, 5, 50])
    b = A[:, 0] - 0.01 * A[:, 2] + rng.standard_t(3, size=200)
    G, c = A.T @ A, A.T @ b
    for lam in [0.0, 1.0, 50.0, 500.0]:
        x = solve_quadratic(G, c, lam=lam)
        assert kkt_violation(G, c, x, lam) <= 1e-7 * max(1.0, np.abs(c).max())


V = np.array([-2.0, -0.25, 0.0, 0.5, 3.0])


def test_prox_maps_hand_worked():
    np.testing.assert_allclose(L1(1.0).prox(V, 2.0), [-1.5, 0, 0, 0, 2.5])
    assert L1(1.0).value(V) == pytest.approx(5.75)
    out = L1(0.0).prox(V, 2.0)
    assert not np.isnan(out).any()
    np.testing.assert_allclose(out, V)
    np.testing.assert_allclose(ElasticNet(1.0, 2.0).prox(V, 2.0), [-0.75, 0, 0, 0, 1.25])
    assert ElasticNet(1.0, 2.0).value(V) == pytest.approx(19.0625)
    np.testing.assert_allclose(LowerBound(0.5).prox(V, 2.0), [0.5, 0.5, 0.5, 0.5, 3])
    assert LowerBound(0.5).value(V) == float("inf")
    np.testing.assert_allclose(NoPenalty().prox(V, 2.0), V)
    assert NoPenalty().value(V) == 0.0


def test_prox_columns_match_numpy(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(V.tolist(), 2.0)], "x array<double>, rho double")
    got = df.select(
        L1(1.0).prox_column("x", F.col("rho")).alias("l1"),
        ElasticNet(1.0, 2.0).prox_column("x", F.col("rho")).alias("en"),
        LowerBound(0.5).prox_column("x").alias("lb"),
        L1(1.0).value_column("x").alias("l1v"),
        ElasticNet(1.0, 2.0).value_column("x").alias("env"),
    ).first()
    np.testing.assert_allclose(got["l1"], L1(1.0).prox(V, 2.0))
    np.testing.assert_allclose(got["en"], ElasticNet(1.0, 2.0).prox(V, 2.0))
    np.testing.assert_allclose(got["lb"], LowerBound(0.5).prox(V, 2.0))
    assert got["l1v"] == pytest.approx(5.75)
    assert got["env"] == pytest.approx(19.0625)
