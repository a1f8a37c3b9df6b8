"""Row influence, coefficient spread, brand prices and class probabilities against direct recomputation."""

import numpy as np

from blockfit.jobs import influence_jobs, lineitem_jobs, svm_jobs
from blockfit.plans.exact import solve_quadratic
from helpers import design_arrays


def test_row_influence_direct(spark, sf, duck):
    df, A, b = design_arrays(duck)
    got = influence_jobs.row_influence(spark, sf).toPandas().sort_values("row_id")
    assert list(got.row_id) == list(df.row_id) and list(got.source) == list(df.source)
    coef = np.linalg.lstsq(A, b, rcond=None)[0]
    residual = b - A @ coef
    leverage = (np.linalg.qr(A)[0] ** 2).sum(axis=1)
    np.testing.assert_allclose(got.residual, residual, atol=1e-7)
    np.testing.assert_allclose(got.leverage, leverage, rtol=1e-7)
    assert np.isclose(got.leverage.sum(), 12)
    s2 = residual @ residual / (len(b) - 12)
    np.testing.assert_allclose(got.cooks_distance, residual**2 * leverage / (12 * s2 * (1 - leverage) ** 2), rtol=1e-5, atol=1e-12)


def test_coefficient_uncertainty_direct(spark, sf, duck):
    df, A, b = design_arrays(duck)
    refits = []
    for s in df.source.unique():
        keep = (df.source != s).to_numpy()
        refits.append(solve_quadratic(A[keep].T @ A[keep], A[keep].T @ b[keep], lam=float(keep.sum())))
    n = len(refits)
    want = np.sqrt((n - 1) / n * ((refits - np.mean(refits, axis=0)) ** 2).sum(axis=0))
    got = influence_jobs.coefficient_uncertainty(spark, sf).toPandas().sort_values("feature_idx")
    np.testing.assert_allclose(got.std_error, want, rtol=1e-6, atol=1e-12)
    np.testing.assert_allclose(got.coef, solve_quadratic(A.T @ A, A.T @ b, lam=float(len(b))), rtol=1e-8, atol=1e-12)


def test_brand_prices_are_optimal(spark, sf, duck):
    got = {r["p_brand"]: r for r in lineitem_jobs.brand_unit_prices(spark, sf).collect()}
    q = duck.sql(f"""SELECT l_orderkey, p_brand, any_value(o_totalprice) AS total, sum(l_quantity) AS q
        FROM lineitem JOIN '{sf}/orders.parquet' ON l_orderkey = o_orderkey JOIN '{sf}/part.parquet' ON l_partkey = p_partkey
        WHERE isfinite(l_quantity) AND isfinite(o_totalprice) AND p_brand IS NOT NULL GROUP BY ALL""").df()
    assert {k: r["n_orders"] for k, r in got.items()} == q.groupby("p_brand").size().to_dict()
    A = q.pivot(index="l_orderkey", columns="p_brand", values="q").fillna(0.0)
    b = q.groupby("l_orderkey").total.first().loc[A.index].to_numpy(float)
    x = np.array([got[k]["unit_price"] for k in A.columns])
    slope = A.to_numpy().T @ (A.to_numpy() @ x - b)
    scale = np.abs(A.to_numpy().T @ b).max()
    assert (x >= 0).all() and (slope[x == 0] >= -1e-9 * scale).all() and (np.abs(slope[x > 0]) <= 1e-9 * scale).all()


def test_class_probabilities_are_optimal(spark, sf, duck):
    got = svm_jobs.class_probabilities(spark, sf).toPandas().set_index("example_id").probability
    ex = duck.sql("""SELECT example_id, features, label FROM class_rows WHERE len(features) = 8
        AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))""").df()
    assert set(got.index) == set(ex.example_id) and got.between(0, 1).all()
    ex = ex[ex.label.isin([1.0, -1.0])]
    A, p, y = np.stack(ex.features.to_numpy()), got.loc[ex.example_id].to_numpy(), (ex.label == 1).to_numpy()
    assert np.isclose(p.sum(), y.sum(), rtol=1e-9)
    # the model behind the probabilities, read back from their log odds
    w = np.linalg.lstsq(np.c_[A, np.ones(len(A))], np.log(p / (1 - p)), rcond=None)[0][:-1]
    slope = A.T @ (p - y)
    used = np.abs(w) > 1e-9
    assert np.allclose(slope[used], -0.5 * np.sign(w[used]), atol=1e-5) and (np.abs(slope[~used]) <= 0.5 + 1e-5).all()
