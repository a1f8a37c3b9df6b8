"""Consensus rounds: many rounds per job against a direct re-computation."""

import numpy as np
import pytest

from blockfit.functions.penalties import L1
from blockfit.jobs import design_jobs
from blockfit.plans.consensus import ConsensusSquaredLoss, GroupSpec, solve_consensus
from helpers import design_arrays


def direct_rounds(blocks, lam, rhos, x0=None, u0=None, z0=None):
    """The round recurrence written out plainly, one block at a time."""
    n = blocks[0][0].shape[1]
    N = len(blocks)
    x = [np.zeros(n) if x0 is None else x0[i].copy() for i in range(N)]
    u = [np.zeros(n) if u0 is None else u0[i].copy() for i in range(N)]
    z = np.zeros(n) if z0 is None else z0.copy()
    prev = rhos[0]
    for rho in rhos:
        if rho != prev:
            u = [ui * prev / rho for ui in u]
        u = [u[i] + x[i] - z for i in range(N)]
        x = [np.linalg.solve(A.T @ A + rho * np.eye(n), A.T @ b + rho * (z - u[i])) for i, (A, b) in enumerate(blocks)]
        v = np.mean([x[i] + u[i] for i in range(N)], axis=0)
        t = lam / (N * rho)
        z = np.sign(v) * np.maximum(np.abs(v) - t, 0)
        prev = rho
    return z, x, u


@pytest.fixture(scope="module")
def blocks(duck):
    df, A, b = design_arrays(duck)
    out = []
    for s in sorted(set(df.source)):
        m = (df.source == s).to_numpy()
        out.append((A[m], b[m]))
    return out


def test_consensus_rounds_match_direct(spark, sf, blocks):
    m = sum(len(b) for _, b in blocks)
    z_ref, _, _ = direct_rounds(blocks, float(m), [1000.0] * 10)
    got = sorted(design_jobs.consensus_rounds(spark, sf).collect(), key=lambda r: r["feature_idx"])
    np.testing.assert_allclose([r["z"] for r in got], z_ref, rtol=1e-7, atol=1e-9)


def test_rho_schedule_matches_direct(spark, sf, blocks):
    m = sum(len(b) for _, b in blocks)
    rhos = [design_jobs.rho_schedule(k) for k in range(1, 13)]
    z_ref, _, _ = direct_rounds(blocks, float(m), rhos)
    got = sorted(design_jobs.fit_rho_schedule(spark, sf).collect(), key=lambda r: r["feature_idx"])
    np.testing.assert_allclose([r["z"] for r in got], z_ref, rtol=1e-7, atol=1e-9)


def test_single_round_blocks(spark, sf, blocks):
    m = sum(len(b) for _, b in blocks)
    z_ref, x_ref, _ = direct_rounds(blocks, float(m), [1000.0])
    rows = sorted(design_jobs.fit_single_round(spark, sf).collect(), key=lambda r: r["source"])
    assert len(rows) == len(blocks)
    for r, x in zip(rows, x_ref):
        np.testing.assert_allclose(r["x"], x, rtol=1e-8, atol=1e-10)
        np.testing.assert_allclose(r["z"], z_ref, rtol=1e-8, atol=1e-10)


def frame(spark, blocks):
    """Statistics of (rows, labels) blocks."""
    rows = [(f"b{i}", len(b), (A.T @ A).ravel().tolist(), (A.T @ b).tolist()) for i, (A, b) in enumerate(blocks)]
    return spark.createDataFrame(rows, "block_key string, n_rows long, gram array<double>, atb array<double>")


def test_all_ones_does_not_stop_after_round_one(spark):
    # round 1 leaves z = 0 (local solutions below the threshold); it must not count as converged
    spec = GroupSpec(L1(0.1), rho=0.1, abs_tol=1e-5, rel_tol=1e-5, max_iter=1000)
    r = solve_consensus(spark, frame(spark, [(np.ones((5, 5)), np.ones(5))] * 5), {0: spec})[0]
    assert r.history[0]["converged"] is False
    assert r.converged and 1 < r.rounds == len(r.history)
    assert np.all(r.z >= -1e-9)
    assert r.z.sum() == pytest.approx(0.996, abs=1e-3)


def test_long_stretches_match_direct_rounds(spark, blocks):
    # 230 rounds cross several stretches; one problem changes its step within them
    sub = blocks[:6]
    lam = float(sum(len(b) for _, b in sub))
    steps = {"even": lambda k: 300.0, "changing": lambda k: 300.0 if k <= 70 else 900.0}
    specs = {name: GroupSpec(L1(lam), rho=rho, max_iter=230, stop_on_convergence=False) for name, rho in steps.items()}
    got = solve_consensus(spark, frame(spark, sub), specs)
    for name, rho in steps.items():
        z, x, _ = direct_rounds(sub, lam, [rho(k) for k in range(1, 231)])
        np.testing.assert_allclose(got[name].z, z, rtol=1e-8, atol=1e-9)
        primal = np.sqrt(sum(((xi - z) ** 2).sum() for xi in x))
        assert got[name].history[-1]["primal_residual"] == pytest.approx(primal, rel=1e-5, abs=1e-8)


def test_resume_equals_one_long_run(spark, blocks):
    sub = blocks[:6]
    lam = float(sum(len(b) for _, b in sub))
    stats, saved = frame(spark, sub), []

    def spec(rounds, first=1):
        return {0: GroupSpec(L1(lam), rho=300.0, max_iter=rounds, stop_on_convergence=False, first_round=first)}

    long = solve_consensus(spark, stats, spec(9))[0]
    ConsensusSquaredLoss(spark, stats, spec(5)).run(lambda state, _: saved.extend(state.where("iteration = 5").collect()))
    rest = solve_consensus(spark, stats, spec(4, first=6), start=spark.createDataFrame(saved))[0]
    assert rest.rounds == 9
    np.testing.assert_allclose(rest.z, long.z, rtol=1e-10, atol=1e-12)


def test_history_columns(spark, sf):
    h = design_jobs.fit_history(spark, sf)
    assert h.columns == ["iteration", "rho", "primal_residual", "primal_tolerance", "dual_residual",
                         "dual_tolerance", "converged", "objective", "iter_seconds"]
    rows = sorted(h.collect(), key=lambda r: r["iteration"])
    assert [r["iteration"] for r in rows] == list(range(1, 11))
    assert all(r["objective"] is not None for r in rows)
