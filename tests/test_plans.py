"""Physical plan shapes that the design relies on."""

import numpy as np

from blockfit.functions.penalties import L1
from blockfit.jobs import design_jobs
from blockfit.plans.consensus import ConsensusSquaredLoss, GroupSpec, Stretch
from helpers import plan_of


def test_consensus_rounds_carry_and_move_only_local_models(spark, sf):
    stats = design_jobs.design_statistics(spark, sf).persist()
    engine = ConsensusSquaredLoss(spark, stats, {0: GroupSpec(L1(1.0), rho=10.0, max_iter=1)})
    step = engine._advance(engine.state, {0: Stretch(1, 1, 10.0, 10.0, [np.zeros(12)])})
    assert step.columns == ["group", "block_key", "iteration", "x", "u"]
    # the factors are read from the cache where they lie: neither dealt nor sorted again
    join, blocks = plan_of(step).split("InMemoryRelation")[0].split("Join", 1)
    assert "Exchange" not in blocks and "Sort" not in blocks and "MapInArrow" in join
    engine.release()
    stats.unpersist()


def test_statistics_aggregate_partially_and_prune_columns(spark, sf):
    p = plan_of(design_jobs.design_statistics(spark, sf))
    assert "partial_sum" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "observed_at" not in scan and "loaded_at" not in scan and "line_no" not in scan
    assert "PushedFilters: [IsNotNull(label)" in scan
