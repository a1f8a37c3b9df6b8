"""Operators over saved per-block solver state (one local model and dual per row).

They apply a penalty's proximal map or value to every stored vector, summarise
each saved round across blocks, and report what an interrupted save left
behind.  All are plain SQL expressions over the state table; the summaries are
keyed aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfit.functions.penalties import ElasticNet, L1, LowerBound
from blockfit.sources.state import distinct_saves


def soft_threshold(state: DataFrame, lam: float) -> DataFrame:
    """L1 proximal map of every saved ``x`` at the row's own ``rho``."""
    return state.select("state_id", L1(lam).prox_column("x", F.col("rho")).alias("shrunk"))


def elastic_net_shrink(state: DataFrame, lam: float, gamma: float) -> DataFrame:
    """Elastic-net proximal map of every saved ``x`` at the row's own ``rho``."""
    return state.select("state_id", ElasticNet(lam, gamma).prox_column("x", F.col("rho")).alias("shrunk"))


def lower_bound_clip(state: DataFrame, bound: float) -> DataFrame:
    """Projection of every saved ``x`` onto ``x_j >= bound``, flagging infeasible inputs."""
    p = LowerBound(bound)
    return state.select(
        "state_id", p.prox_column("x").alias("clipped"), F.coalesce(p.feasible_column("x"), F.lit(False)).alias("feasible")
    )


def penalty_scores(state: DataFrame, lam: float, gamma: float, bound: float) -> DataFrame:
    """L1 and elastic-net values and lower-bound feasibility of every saved ``x``."""
    return state.select(
        "state_id",
        L1(lam).value_column("x").alias("l1"),
        ElasticNet(lam, gamma).value_column("x").alias("elastic_net"),
        F.coalesce(LowerBound(bound).feasible_column("x"), F.lit(False)).alias("geq_feasible"),
    )


def round_means(state: DataFrame, width: int) -> DataFrame:
    """Per (run, round): blocks saved and element-wise means of ``x`` and ``u``; repeats count once."""
    s = distinct_saves(state)
    return s.groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).cast("int").alias("n_blocks"),
        F.array(*[F.avg(F.col("x")[j]) for j in range(width)]).alias("x_mean"),
        F.array(*[F.avg(F.col("u")[j]) for j in range(width)]).alias("u_mean"),
    )


def weighted_round_means(state: DataFrame, block_rows: DataFrame, width: int) -> DataFrame:
    """Per (run, round): mean of ``x`` weighted by each block's rows, beside the plain mean.

    ``block_rows`` has ``block_key`` and ``n_rows``; other blocks weigh 0.  The
    weighted mean is null where all weights are 0.
    """
    s = distinct_saves(state).select("run_id", "iteration", "block_key", "x").join(block_rows, "block_key", "left")
    weight = F.coalesce("n_rows", F.lit(0))
    sums = s.groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).cast("int").alias("n_blocks"), F.sum(weight).alias("n_rows"),
        F.array(*[F.sum(weight * F.col("x")[j]) for j in range(width)]).alias("total"),
        F.array(*[F.avg(F.col("x")[j]) for j in range(width)]).alias("x_mean"),
    )
    weighted = F.when(F.col("n_rows") > 0, F.transform("total", lambda v: F.try_divide(v, F.col("n_rows"))))
    return sums.select("run_id", "iteration", "n_blocks", "n_rows", weighted.alias("x_weighted"), "x_mean")


def round_spread(state: DataFrame, width: int) -> DataFrame:
    """Per (run, round): ``sqrt(sum_i |x_i - mean x|^2)`` from stable population variances."""
    s = distinct_saves(state)
    agg = s.groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("n"), *[F.var_pop(F.col("x")[j]).alias(f"v{j}") for j in range(width)]
    )
    total = sum((F.col(f"v{j}") for j in range(width)), F.lit(0.0))
    return agg.select(
        "run_id", "iteration", F.col("n").cast("int").alias("n_blocks"), F.sqrt(F.col("n") * total).alias("spread")
    )


def checkpoint_status(state: DataFrame) -> DataFrame:
    """Per run: blocks, last saved round, last complete round, blocks missing and repeated saves."""
    per_round = state.groupBy("run_id", "iteration").agg(
        F.countDistinct("block_key").alias("nb"), F.count(F.lit(1)).alias("saves")
    )
    per_run = state.groupBy("run_id").agg(
        F.countDistinct("block_key").alias("n_blocks"), F.max("iteration").alias("last_saved")
    )
    j = per_round.join(per_run, "run_id")
    return j.groupBy("run_id").agg(
        F.first("n_blocks").cast("int").alias("n_blocks"),
        F.first("last_saved").cast("int").alias("last_saved"),
        F.max(F.when(F.col("nb") == F.col("n_blocks"), F.col("iteration"))).cast("int").alias("last_complete"),
        F.max(F.when(F.col("iteration") == F.col("last_saved"), F.col("n_blocks") - F.col("nb")))
        .cast("int")
        .alias("missing_blocks"),
        F.sum(F.col("saves") - F.col("nb")).cast("int").alias("repeated_saves"),
    )
