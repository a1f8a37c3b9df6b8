"""Model selection, predictions for unlabeled rows, the CSV export and round histories, recomputed with NumPy."""

import numpy as np
import pytest

from blockfit.jobs import csv_jobs, design_jobs, model_jobs, selection_jobs, svm_jobs
from blockfit.plans.exact import solve_quadratic
from helpers import design_arrays


@pytest.fixture(scope="module")
def design(duck):
    return design_arrays(duck)


def lasso(A, b, weight=1.0):
    return solve_quadratic(A.T @ A, A.T @ b, lam=weight * len(b))


def test_cross_validation(spark, sf, design):
    df, A, b = design
    fold = df.row_id.to_numpy() % 5
    got = {r["c"]: r for r in selection_jobs.cross_validated_lambda(spark, sf).collect()}
    want = {}
    for c in (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0):
        fits = [lasso(A[fold != f], b[fold != f], c) for f in range(5)]
        want[c] = np.mean([np.mean((A[fold == f] @ x - b[fold == f]) ** 2) for f, x in enumerate(fits)])
    assert set(got) == set(want)
    np.testing.assert_allclose([got[c]["mse"] for c in want], list(want.values()), rtol=1e-7)
    assert [c for c, r in got.items() if r["best"]] == [min(want, key=lambda c: (want[c], -c))]


def test_holdout_error(spark, sf, duck, design):
    df, A, b = design
    seen = duck.sql("SELECT row_id, any_value(observed_at) AS t FROM design_rows GROUP BY row_id").df().set_index("row_id").t
    when = seen.loc[df.row_id].reset_index(drop=True)
    late = (when >= "2026-10-01").to_numpy()
    errors = (A @ lasso(A[~late], b[~late]) - b) ** 2
    got = {r["month"].month: r for r in selection_jobs.holdout_error_by_time(spark, sf).collect()}
    assert set(got) == set(when[late].dt.month)
    for month, r in got.items():
        rows = late & (when.dt.month == month).to_numpy()
        assert r["n_rows"] == rows.sum() and np.isclose(r["mse"], errors[rows].mean(), rtol=1e-7)


def test_predictions_of_unlabeled_rows(spark, sf, duck, design):
    x = lasso(*design[1:])
    df, A, b = design_arrays(duck, labeled=False)
    open_rows = np.isnan(b)
    got = model_jobs.score_unlabeled_rows(spark, sf).toPandas().sort_values("row_id")
    assert list(got.row_id) == list(df.row_id[open_rows])
    np.testing.assert_allclose(got.prediction, A[open_rows] @ x, rtol=1e-7, atol=1e-9)


def test_classes_of_unlabeled_examples(spark, sf, duck):
    model = svm_jobs.fit_svm(spark, sf).toPandas().sort_values("feature_idx")
    ex = duck.sql("""SELECT example_id, features FROM class_rows WHERE label IS NULL AND len(features) = 8
        AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v))) ORDER BY 1""").df()
    score = np.stack(ex.features.to_numpy()) @ model.coef.to_numpy() + model.intercept.iloc[0]
    got = svm_jobs.classify_unlabeled_examples(spark, sf).toPandas().sort_values("example_id")
    assert list(got.example_id) == list(ex.example_id)
    np.testing.assert_allclose(got.score, score, rtol=1e-6, atol=1e-8)
    assert (got.predicted == np.where(got.score >= 0, 1.0, -1.0)).all()


def test_exported_lines_read_back(spark, sf, design):
    df, A, b = design
    got = csv_jobs.write_matrix_csv(spark, sf).toPandas().sort_values("row_id")
    assert list(got.row_id) == list(df.row_id)
    assert np.array_equal([[float(v) for v in t.split(",")] for t in got.text], np.c_[A, b])


def test_history_residuals(spark, sf, design):
    df, A, b = design
    blocks = [(A[rows], b[rows]) for rows in df.groupby("source").indices.values()]
    n, rho = len(blocks), 1000.0
    x, u, z = np.zeros((n, 12)), np.zeros((n, 12)), np.zeros(12)
    got = sorted(design_jobs.fit_history(spark, sf).collect(), key=lambda r: r["iteration"])
    assert len(got) == 10
    for r in got:
        u += x - z
        x = np.array([np.linalg.solve(a.T @ a + rho * np.eye(12), a.T @ y + rho * (z - v)) for (a, y), v in zip(blocks, u)])
        before, mean = z, (x + u).mean(axis=0)
        z = np.sign(mean) * np.maximum(np.abs(mean) - len(b) / (n * rho), 0)
        assert np.isclose(r["primal_residual"], np.sqrt(((x - z) ** 2).sum()), rtol=1e-6)
        assert np.isclose(r["dual_residual"], rho * np.sqrt(n) * np.linalg.norm(z - before), rtol=1e-6, atol=1e-6)
        assert np.isclose(r["objective"], 0.5 * np.sum((A @ z - b) ** 2) + len(b) * np.abs(z).sum(), rtol=1e-8)
