"""Quantile fits against all fits through rows, and balancing weights against their optimality conditions."""

from itertools import combinations

import numpy as np

from blockfit.jobs import influence_jobs
from blockfit.plans.balancing import balancing_weights
from blockfit.plans.quantiles import fit_quantiles
from helpers import design_arrays


def table(spark, A, b):
    return spark.createDataFrame([(a.tolist(), float(y)) for a, y in zip(A, b)], "features array<double>, label double")


def loss(q, r):
    return np.maximum(q * r, (q - 1) * r).sum()


def test_quantile_fits_reach_the_best_loss(spark):
    rng = np.random.default_rng(3)
    A = rng.normal(size=(50, 2)) * [1, 100] + [5, 0]
    b = A @ [2, -0.1] + rng.standard_t(2, size=50)
    b[:5] = b[5:10]
    levels = (0.05, 0.5, 0.95)
    Z = np.c_[A, np.ones(50)]
    # a best function goes through as many rows as it has coefficients
    through = [np.linalg.solve(Z[list(i)], b[list(i)]) for i in combinations(range(50), 3)]
    for q, (coef, intercept) in zip(levels, fit_quantiles(table(spark, A, b), levels, 2)):
        best = min(loss(q, b - Z @ x) for x in through)
        assert best * (1 - 1e-9) <= loss(q, b - A @ coef - intercept) <= best * 1.0001


def test_quantile_fits_of_odd_rows(spark):
    assert fit_quantiles(table(spark, [], []), (0.5,), 2) is None
    A = np.array([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0], [3.0, 6.0]])
    for b in (A @ [1.0, 1.0] + 2, np.zeros(4)):
        for coef, intercept in fit_quantiles(table(spark, A, b), (0.05, 0.95), 2):
            np.testing.assert_allclose(A @ coef + intercept, b, atol=1e-6)


def test_intervals_hold_nine_of_ten(spark, sf, duck):
    df, A, b = design_arrays(duck, labeled=False)
    got = influence_jobs.prediction_intervals(spark, sf).toPandas().sort_values("row_id")
    assert list(got.row_id) == list(df.row_id)
    known, Z = ~np.isnan(b), np.c_[A, np.ones(len(A))]
    for q, end in ((0.05, got.lower.to_numpy()), (0.95, got.upper.to_numpy())):
        np.testing.assert_allclose(Z @ np.linalg.lstsq(Z, end, rcond=None)[0], end, atol=1e-7)
        assert abs((b[known] < end[known]).mean() - q) <= 14 / known.sum()


def test_weights_match_the_means(spark, sf, duck):
    df, A, b = design_arrays(duck, labeled=False)
    got = influence_jobs.scoring_shift_weights(spark, sf).toPandas().sort_values("row_id")
    known = ~np.isnan(b)
    v, A, target = got.weight.to_numpy(), A[known], A[~known].mean(axis=0)
    assert list(got.row_id) == list(df.row_id[known]) and np.isclose(v.mean(), 1, rtol=1e-9)
    np.testing.assert_allclose(v @ A / len(v), target, atol=1e-8 * np.abs(A).max())
    # the least change of equal weights has logarithms linear in the features
    some = v > 1e-9
    Z = np.c_[A, np.ones(len(A))][some]
    np.testing.assert_allclose(Z @ np.linalg.lstsq(Z, np.log(v[some]), rcond=None)[0], np.log(v[some]), atol=1e-6)


def test_weights_of_odd_targets(spark):
    square = np.array([[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]])
    rows = table(spark, square, np.zeros(4))

    def weights(target, rows=rows, A=square):
        found = balancing_weights(rows, np.array(target))
        return None if found is None else np.exp((A - target) @ found[0] - found[1])

    np.testing.assert_allclose(weights([0.5, 0.5]), [0.25] * 4, atol=1e-12)
    np.testing.assert_allclose(weights([0.3, 0.8]), [0.14, 0.56, 0.06, 0.24], atol=1e-10)
    np.testing.assert_allclose(weights([0.0, 0.25]), [0.75, 0.25, 0, 0], atol=1e-9)  # on an edge
    assert weights([1.1, 0.5]) is None and weights([-3.0, 7.0]) is None
    assert balancing_weights(rows.limit(0), np.array([0.5, 0.5])) is None
    line = np.array([[1.0, 5.0], [3.0, 5.0]])
    flat = table(spark, line, np.zeros(2))
    np.testing.assert_allclose(weights([1.5, 5.0], flat, line), [0.75, 0.25], atol=1e-10)
    assert weights([1.5, 5.1], flat, line) is None
