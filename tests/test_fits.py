"""Design-row fits against optimality conditions computed independently from the rows."""

import numpy as np
import pytest

from blockfit.jobs import design_jobs, lineitem_jobs, model_jobs, selection_jobs
from blockfit.plans.orthogonal import fit_orthogonal
from helpers import design_arrays, lasso_kkt


def coef_vector(df, col="coef"):
    rows = sorted(df.collect(), key=lambda r: r["feature_idx"])
    return np.array([r[col] for r in rows])


@pytest.fixture(scope="module")
def design(duck):
    return design_arrays(duck)


def test_fit_lasso_is_optimal(spark, sf, design):
    _, A, b = design
    x = coef_vector(design_jobs.fit_lasso(spark, sf))
    m = len(b)
    scale = np.abs(A.T @ b).max()
    assert lasso_kkt(A, b, x, float(m)) <= 1e-8 * scale
    assert np.any(x == 0)


def test_fit_elastic_net_is_optimal(spark, sf, design):
    _, A, b = design
    m = float(len(b))
    x = coef_vector(design_jobs.fit_elastic_net(spark, sf))
    assert lasso_kkt(A, b, x, m, gamma=m) <= 1e-8 * np.abs(A.T @ b).max()


def test_ridge_and_least_squares(spark, sf, design):
    _, A, b = design
    m = float(len(b))
    ridge = coef_vector(design_jobs.fit_ridge(spark, sf))
    np.testing.assert_allclose(ridge, np.linalg.solve(A.T @ A + m * np.eye(12), A.T @ b), rtol=1e-8, atol=1e-10)
    ols = coef_vector(design_jobs.fit_least_squares(spark, sf))
    np.testing.assert_allclose(ols, np.linalg.lstsq(A, b, rcond=None)[0], rtol=1e-6, atol=1e-9)


@pytest.mark.parametrize("job,bound", [("fit_bounded", 0.5), ("fit_nonnegative", 0.0)])
def test_bounded_fits_meet_kkt(spark, sf, design, job, bound):
    _, A, b = design
    x = coef_vector(getattr(design_jobs, job)(spark, sf))
    assert np.all(x >= bound)
    d = A.T @ (A @ x - b)
    scale = np.abs(A.T @ b).max()
    held = x == bound
    assert held.any()
    assert np.all(d[held] >= -1e-8 * scale)
    assert np.all(np.abs(d[~held]) <= 1e-8 * scale)


def test_flagship_matches_known_optimum(spark, sf):
    got = {r["feature"]: r["coef"] for r in lineitem_jobs.lineitem_charge_lasso(spark, sf).collect()}
    assert got["price"] == pytest.approx(0.98550985, abs=1e-7)
    assert got["discount"] == pytest.approx(-0.03481864, abs=1e-7)
    assert got["tax"] == pytest.approx(0.04308415, abs=1e-7)
    assert got["quantity"] == 0.0


def test_lambda_max_zeroes_the_lasso(spark, sf, design):
    _, A, b = design
    r = design_jobs.lambda_max(spark, sf).first()
    c = A.T @ b
    assert r["lambda_max"] == pytest.approx(np.abs(c).max(), rel=1e-10)
    assert r["feature_idx"] == int(np.argmax(np.abs(c)))


def test_lasso_path_points_are_optima(spark, sf, design):
    _, A, b = design
    rows = selection_jobs.lasso_path(spark, sf).collect()
    by_k = {}
    for r in rows:
        by_k.setdefault(r["k"], {})[r["feature_idx"]] = (r["lambda"], r["coef"])
    assert sorted(by_k) == list(range(10))
    assert all(v[1] == 0.0 for v in by_k[0].values())
    for k, pts in by_k.items():
        lam = pts[0][0]
        x = np.array([pts[j][1] for j in range(12)])
        assert lasso_kkt(A, b, x, lam) <= 1e-7 * np.abs(A.T @ b).max()


def test_per_source_lasso_is_optimal_per_file(spark, sf, design):
    df, A, b = design
    got = selection_jobs.per_source_lasso(spark, sf).collect()
    coefs = {}
    for r in got:
        coefs.setdefault(r["source"], np.zeros(12))[r["feature_idx"]] = r["coef"]
    assert set(coefs) == set(df.source)
    for s, x in coefs.items():
        mask = (df.source == s).to_numpy()
        As, bs = A[mask], b[mask]
        assert lasso_kkt(As, bs, x, float(mask.sum())) <= 1e-7 * max(1.0, np.abs(As.T @ bs).max())


def test_planted_model_is_recovered(spark, sf):
    rows = model_jobs.planted_recovery(spark, sf).collect()
    assert max(r["abs_error"] for r in rows) < 1e-8


def test_fit_until_converged_objective(spark, sf, design):
    _, A, b = design
    m = float(len(b))
    rows = sorted(design_jobs.fit_until_converged(spark, sf).collect(), key=lambda r: r["feature_idx"])
    best = coef_vector(design_jobs.fit_lasso(spark, sf))
    obj = lambda x: 0.5 * np.sum((A @ x - b) ** 2) + m * np.abs(x).sum()
    if rows[0]["converged"]:
        assert obj(np.array([r["coef"] for r in rows])) <= 1.001 * obj(best)
    assert rows[0]["rounds"] > 1


def test_least_squares_of_nearly_dependent_columns(spark):
    rnd = np.random.default_rng(8)
    left, _ = np.linalg.qr(rnd.standard_normal((600, 5)))
    right, _ = np.linalg.qr(rnd.standard_normal((5, 5)))
    rows = left * np.logspace(0, -9, 5) @ right
    model = np.array([1.0, -2.0, 3.0, 0.5, -1.5])
    table = spark.createDataFrame([(a.tolist(), float(a @ model)) for a in rows], "features array<double>, label double").repartition(6)
    np.testing.assert_allclose(fit_orthogonal(table, 5), model, atol=1e-5)
    # the products of the columns have lost the smallest directions
    from_products = np.linalg.lstsq(rows.T @ rows, rows.T @ (rows @ model), rcond=None)[0]
    assert np.abs(from_products - model).max() > 1e-2
    doubled = table.selectExpr("array(features[0], features[0]) AS features", "4 * features[0] AS label")
    np.testing.assert_allclose(fit_orthogonal(doubled, 2), [2.0, 2.0], atol=1e-9)
    assert fit_orthogonal(table.limit(0), 5).tolist() == [0.0] * 5
