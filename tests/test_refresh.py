"""The refreshed model and the spend forecast, recomputed with DuckDB and NumPy."""

import duckdb
import numpy as np

from blockfit.jobs import refresh_jobs, spend_jobs
from blockfit.plans.exact import solve_quadratic
from helpers import design_arrays, lasso_kkt


def lasso(A, b):
    return solve_quadratic(A.T @ A, A.T @ b, lam=float(len(b)))


def candidates(duck):
    """Rows, labels, which rows are late, and every candidate as (model_id, coefficients, intercept)."""
    df, A, b = design_arrays(duck, labeled=False)
    seen = duck.sql("SELECT row_id, any_value(observed_at) AS t FROM design_rows GROUP BY row_id").df().set_index("row_id").t
    late = (seen.loc[df.row_id] >= "2026-12-01").to_numpy()
    known = ~np.isnan(b)
    saved = duck.sql("""SELECT model_id, coefficients, coalesce(intercept, 0) FROM models WHERE n_features = 12 AND len(coefficients) = 12
        AND list_bool_and(list_transform(coefficients, lambda v: v IS NOT NULL AND isfinite(v))) AND trained_at < '2026-12-01' ORDER BY 1""").fetchall()
    return df, A, b, late, known, [(None, lasso(A[known & ~late], b[known & ~late]), 0.0), *saved]


def check(spark, folder, duck):
    df, A, b, late, known, models = candidates(duck)
    test = known & late
    errors = [np.mean((A[test] @ np.array(w) + c - b[test]) ** 2) for _, w, c in models]
    model_id, w, c = models[int(np.argmin(errors))]
    if model_id is None:
        w = lasso(A[known], b[known])
    got = sorted(refresh_jobs.model_refresh(spark, folder).collect(), key=lambda r: r["row_id"])
    assert [r["row_id"] for r in got] == list(df.row_id[~known]) and {r["model_id"] for r in got} == {model_id}
    np.testing.assert_allclose([r["prediction"] for r in got], A[~known] @ np.array(w) + c, rtol=1e-7, atol=1e-8)
    return model_id


def test_best_model_scores_the_open_rows(spark, sf, duck, tmp_path):
    assert check(spark, sf, duck) is None
    # made up for the test: labels that a saved model predicts exactly, so that it wins
    model_id, w, c = candidates(duck)[-1][3]
    con = duckdb.connect()
    score = " + ".join(f"features[{j}] * {v}::DOUBLE" for j, v in enumerate(w, 1))
    con.sql(f"""COPY (SELECT * REPLACE (CASE WHEN label IS NOT NULL THEN {score} + {c} END AS label)
        FROM '{sf}/design_rows.parquet') TO '{tmp_path}/design_rows.parquet'""")
    con.sql(f"COPY (FROM '{sf}/models.parquet') TO '{tmp_path}/models.parquet'")
    for name in ("design_rows", "models"):
        con.sql(f"CREATE VIEW {name} AS FROM '{tmp_path}/{name}.parquet'")
    assert check(spark, str(tmp_path), con) == model_id


def test_spend_forecast_is_optimal(spark, sf, duck):
    got = spend_jobs.customer_spend_forecast(spark, sf).toPandas().sort_values("c_custkey")
    customers = duck.sql(f"SELECT c_custkey FROM '{sf}/customer.parquet' ORDER BY 1").df().c_custkey
    assert list(got.c_custkey) == list(customers)
    lines = duck.sql(f"""SELECT o_custkey, p_brand, year(o_orderdate) * 12 + month(o_orderdate) - 24013 AS month, l_extendedprice AS price
        FROM lineitem JOIN '{sf}/orders.parquet' ON l_orderkey = o_orderkey JOIN '{sf}/part.parquet' ON l_partkey = p_partkey
        WHERE isfinite(l_extendedprice) AND p_brand IS NOT NULL""").df()

    def features(at):
        past = lines[lines.month.between(at - 12, at - 1)]
        wide = past.assign(ago=at - past.month).pivot_table(index="o_custkey", columns=["p_brand", "ago"], values="price", aggfunc="sum")
        return wide.reindex(customers).fillna(0.0)

    past, now = features(0), features(6)
    label = lines[lines.month.between(0, 5)].groupby("o_custkey").price.sum().reindex(customers).fillna(0.0).to_numpy()
    A, b = past.to_numpy() - past.to_numpy().mean(axis=0), label - label.mean()
    weight = np.abs(A.T @ b).max() / 10
    x = solve_quadratic(A.T @ A, A.T @ b, lam=weight)
    assert lasso_kkt(A, b, x, weight) <= 1e-6 * weight and (x != 0).sum() > 5
    want = now.reindex(columns=past.columns).fillna(0.0).to_numpy() @ x + label.mean() - past.to_numpy().mean(axis=0) @ x
    np.testing.assert_allclose(got.forecast, want, rtol=1e-6, atol=1e-3)
