"""Jobs over the landed design rows: cleaning, statistics and model fits.

All fits use the clean labeled rows: well-formed rows, one per ``row_id``,
with a label.  The loss is ``1/2 sum (a.x - b)^2`` summed over rows, with no
intercept and features in their raw units.  Blocks are the landing files.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockfit.functions.penalties import L1, ElasticNet, LowerBound
from blockfit.jobs.common import design, labeled_rows, write_and_read
from blockfit.operators.stats import gram_statistics, total_statistics
from blockfit.plans.consensus import ConsensusSquaredLoss, GroupSpec, history_frame, solve_consensus, suggest_rho
from blockfit.plans.exact import solve_penalty
from blockfit.plans.fits import block_statistics, coefficient_frame, collect_total, fit_squared_loss
from blockfit.plans.orthogonal import fit_orthogonal
from blockfit.session import new_output_dir
from blockfit.sources.design import DESIGN_WIDTH, design_row_quarantine as quarantine_rows

log = logging.getLogger(__name__)
N = DESIGN_WIDTH

# Settings of the fixed-round consensus lasso runs: step parameter and rounds.
CONSENSUS_RHO = 1000.0
CONSENSUS_ROUNDS = 10


# --------------------------------------------------------------- cleaning
def clean_design_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate design rows; write the clean table and the quarantine."""
    rows = design(spark, data_dir)
    out = new_output_dir(spark, "clean_design_rows")
    quarantine_rows(rows).write.parquet(f"{out}/quarantine")
    from blockfit.sources.design import clean_design_rows as clean

    clean(rows).write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def design_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected row identity with its first failed rule and number of copies."""
    return quarantine_rows(design(spark, data_dir))


# ------------------------------------------------------------- statistics
def design_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_statistics(labeled_rows(spark, data_dir), "source", N)


def sufficient_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: row count, Gram matrix (row-major), A'b and b'b of the clean labeled rows."""
    s = gram_statistics(labeled_rows(spark, data_dir), ["source"], width=N)
    return s.select("source", "n_rows", "gram", "atb", "btb")


def lambda_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest L1 weight with an all-zero lasso solution, and the feature reaching it."""
    tot = total_statistics(design_statistics(spark, data_dir), [], width=N)
    e = tot.select("n_rows", F.posexplode("atb").alias("feature_idx", "v"))
    return (
        e.select("n_rows", F.abs("v").alias("lambda_max"), F.col("feature_idx").cast("int"))
        .orderBy(F.desc("lambda_max"), F.asc("feature_idx"))
        .limit(1)
    )


# ------------------------------------------------------------------- fits
def _fit_exact(spark, data_dir, penalty_of_m) -> tuple[np.ndarray, int]:
    stats = design_statistics(spark, data_dir)
    m, G, c, _ = collect_total(stats, N)
    return solve_penalty(G, c, penalty_of_m(m)), m


def _fit_with_history(spark, data_dir, job, penalty_of_m) -> DataFrame:
    stats = design_statistics(spark, data_dir).persist()
    m = stats.agg(F.sum("n_rows")).first()[0] or 0
    res = fit_squared_loss(spark, None, penalty_of_m(float(m)), width=N, solver="consensus", stats=stats)
    stats.unpersist()
    out = new_output_dir(spark, job)
    history_frame(spark, res.history).write.parquet(f"{out}/history")
    coefficient_frame(spark, res.coef).write.parquet(f"{out}/coefficients")
    return spark.read.parquet(f"{out}/coefficients")


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso with lambda = number of clean labeled rows; writes coefficients and round history."""
    return _fit_with_history(spark, data_dir, "fit_lasso", lambda m: L1(m))


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net with lambda = gamma = number of rows; writes coefficients and round history."""
    return _fit_with_history(spark, data_dir, "fit_elastic_net", lambda m: ElasticNet(m, m))


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression with gamma = number of rows: ``(A'A + gamma I)^-1 A'b``."""
    coef, _ = _fit_exact(spark, data_dir, lambda m: ElasticNet(0.0, float(m)))
    return coefficient_frame(spark, coef)


# Default lower bound of the bounded least-squares fit.
DEFAULT_BOUND = 0.5


def fit_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with every coefficient at least 0.5; writes the coefficient table."""
    coef, _ = _fit_exact(spark, data_dir, lambda m: LowerBound(DEFAULT_BOUND))
    df = coefficient_frame(spark, coef).withColumn("feasible", F.lit(bool(np.all(coef >= DEFAULT_BOUND))))
    return write_and_read(spark, df, "fit_bounded", "coefficients")


def fit_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative least squares."""
    coef, _ = _fit_exact(spark, data_dir, lambda m: LowerBound(0.0))
    return coefficient_frame(spark, coef)


def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares, from the rows themselves: nearly dependent features keep their digits."""
    return coefficient_frame(spark, fit_orthogonal(labeled_rows(spark, data_dir), N))


# ------------------------------------------------------- consensus rounds
def _consensus(spark, data_dir, spec_of_m):
    """Run one consensus lasso over the landing-file blocks; returns its result."""
    stats = design_statistics(spark, data_dir).persist()
    m, *totals = collect_total(stats, N)
    res = solve_consensus(spark, stats, {0: spec_of_m(float(m))}, totals=tuple(totals))[0]
    stats.unpersist()
    return res


def _z_frame(spark, z) -> DataFrame:
    schema = T.StructType([T.StructField("feature_idx", T.IntegerType()), T.StructField("z", T.DoubleType())])
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(z)], schema)


def consensus_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten consensus lasso rounds (rho 1,000, lambda = rows) from zero; the shared model."""
    res = _consensus(
        spark,
        data_dir,
        lambda m: GroupSpec(L1(m), rho=CONSENSUS_RHO, max_iter=CONSENSUS_ROUNDS, stop_on_convergence=False),
    )
    return _z_frame(spark, res.z)


def fit_single_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consensus lasso round from zero: every block's local model and the shared model."""
    stats = design_statistics(spark, data_dir).persist()
    m = float(stats.agg(F.sum("n_rows")).first()[0] or 0)
    path = f"{new_output_dir(spark, 'fit_single_round')}/state"
    engine = ConsensusSquaredLoss(spark, stats, {0: GroupSpec(L1(m), rho=CONSENSUS_RHO, max_iter=1, stop_on_convergence=False)})
    z = engine.run(lambda state, _: state.write.parquet(path))[0].z
    engine.release()
    out = spark.read.parquet(path).join(stats.select("block_key", "n_rows"), "block_key").select(
        F.col("block_key").alias("source"), "n_rows", "x", F.lit([float(v) for v in z]).cast("array<double>").alias("z"))
    out = write_and_read(spark, out, "fit_single_round", "blocks")
    stats.unpersist()
    return out


def rho_schedule(k: int) -> float:
    """Step parameter of round k: 250 doubled every three rounds."""
    return 250.0 * 2 ** ((k - 1) // 3)


def fit_rho_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve consensus lasso rounds with a doubling step parameter, duals rescaled at each change."""
    res = _consensus(
        spark, data_dir, lambda m: GroupSpec(L1(m), rho=rho_schedule, max_iter=12, stop_on_convergence=False)
    )
    return _z_frame(spark, res.z)


def fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-round history of the ten-round consensus lasso, also exported as CSV with a header."""
    res = _consensus(
        spark,
        data_dir,
        lambda m: GroupSpec(L1(m), rho=CONSENSUS_RHO, max_iter=CONSENSUS_ROUNDS, stop_on_convergence=False),
    )
    hist = history_frame(spark, res.history)
    out = new_output_dir(spark, "fit_history")
    hist.coalesce(1).write.option("header", True).csv(f"{out}/history_csv")
    return hist


def fit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus lasso rounds until both residuals meet their tolerances (at most 300)."""
    stats = design_statistics(spark, data_dir).persist()
    m, G, _, _ = collect_total(stats, N)
    n_blocks = stats.count()
    spec = GroupSpec(L1(float(m)), rho=suggest_rho(G, n_blocks), abs_tol=1e-3, rel_tol=1e-3, max_iter=300,
                     adaptive=True)
    res = solve_consensus(spark, stats, {0: spec})[0]
    stats.unpersist()
    if not res.converged:
        log.warning("fit_until_converged: round limit reached without converging")
    schema = T.StructType(
        [
            T.StructField("feature_idx", T.IntegerType()),
            T.StructField("coef", T.DoubleType()),
            T.StructField("rounds", T.IntegerType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(
        [(j, float(v), int(res.rounds), bool(res.converged)) for j, v in enumerate(res.z)], schema
    )


_DESIGN_REASON = """
CASE WHEN features IS NULL THEN 'null_features'
     WHEN len(features) <> 12 THEN 'wrong_width'
     WHEN NOT list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v))) THEN 'bad_value'
     WHEN label IS NOT NULL AND NOT isfinite(label) THEN 'bad_label'
END
"""

CLEAN_DESIGN_ROWS_SQL = f"""
SELECT DISTINCT row_id, source, line_no, features, label, observed_at, loaded_at
FROM design_rows WHERE ({_DESIGN_REASON}) IS NULL
"""

DESIGN_ROW_QUARANTINE_SQL = f"""
SELECT row_id, min(source) AS source, count(*)::INT AS copies, min({_DESIGN_REASON}) AS reason
FROM design_rows WHERE ({_DESIGN_REASON}) IS NOT NULL
GROUP BY row_id
"""

LAMBDA_MAX_SQL = f"""
WITH r AS (SELECT DISTINCT row_id, features, label FROM design_rows
           WHERE ({_DESIGN_REASON}) IS NULL AND label IS NOT NULL),
c AS (SELECT j, sum(features[j + 1] * label) AS v FROM r, range(12) t(j) GROUP BY j)
SELECT (SELECT count(*) FROM r) AS n_rows, abs(v) AS lambda_max, j::INT AS feature_idx
FROM c ORDER BY abs(v) DESC, j LIMIT 1
"""
