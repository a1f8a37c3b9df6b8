"""Saved per-block solver state (checkpoints of consensus runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_saves(state: DataFrame) -> DataFrame:
    """One save per (run, block, round): a repeated save keeps the earliest ``state_id``.

    Repeats are identical in every value but their id and save time, so any one
    of them serves; the earliest is kept for determinism.
    """
    return (
        state.groupBy("run_id", "block_key", "iteration")
        .agg(F.min_by(F.struct("state_id", "rho", "x", "u", "saved_at"), F.col("state_id")).alias("s"))
        .select("run_id", "block_key", "iteration", "s.*")
    )
