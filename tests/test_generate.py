import numpy as np
import pytest

from blockfit.functions.penalties import L1
from blockfit.jobs.benchmark_jobs import fit_generated
from blockfit.operators.generate import matrix_block, model_vector, plant_labels, random_matrix, random_vector
from blockfit.plans.consensus import GroupSpec


def test_random_matrix_is_reproducible_and_uniform(spark):
    a = {r["row_id"]: r["features"] for r in random_matrix(spark, 300, 7, seed=11, partitions=3).collect()}
    b = {r["row_id"]: r["features"] for r in random_matrix(spark, 300, 7, seed=11, partitions=7).collect()}
    assert a == b
    vals = np.array(list(a.values()))
    assert vals.shape == (300, 7)
    assert vals.min() >= 0.0 and vals.max() < 1.0
    assert abs(vals.mean() - 0.5) < 0.05
    c = random_matrix(spark, 5, 7, seed=12).first()["features"]
    assert c != a[0]


def test_planted_labels_recover_the_model(spark):
    from blockfit.functions.penalties import NoPenalty
    from blockfit.operators.stats import gram_statistics
    from blockfit.plans.exact import solve_penalty
    from blockfit.plans.fits import collect_total

    w = random_vector(spark, 6, seed=5)
    rows = plant_labels(random_matrix(spark, 400, 6, seed=5), w)
    _, G, c, _ = collect_total(gram_statistics(rows, [], width=6), 6)
    np.testing.assert_allclose(solve_penalty(G, c, NoPenalty()), w, rtol=1e-8, atol=1e-10)


@pytest.mark.parametrize("seed", [3, -5, 4046913042665365505])
def test_blocks_made_in_a_task_equal_the_table(spark, seed):
    rows = random_matrix(spark, 9, 5, seed).where("row_id >= 4").orderBy("row_id").collect()
    np.testing.assert_array_equal(matrix_block(seed, 4, 5, 5), [r["features"] for r in rows])
    np.testing.assert_array_equal(model_vector(seed, 5), random_vector(spark, 5, seed))


def test_fit_over_generated_blocks_finds_the_planted_model(spark):
    spec = GroupSpec(L1(0.001), rho=0.5, abs_tol=1e-6, rel_tol=1e-5, max_iter=2000)
    result, model, _ = fit_generated(spark, spec, n_blocks=12, height=40, width=60, seed=9)
    assert result.converged
    np.testing.assert_allclose(result.z, model, atol=1e-3)
    assert result.history[-1]["objective"] == pytest.approx(0.001 * np.abs(model).sum(), rel=1e-2)
