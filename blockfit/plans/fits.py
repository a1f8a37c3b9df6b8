"""Fitting squared-loss models on DataFrames.

Two solvers share one preparation pass, the per-block sufficient statistics:

* ``solver="exact"`` sums the block statistics into one ``n x n`` system and
  solves it exactly (coordinate descent plus a KKT-checked polish).  This is one
  distributed aggregate and the cheapest plan at any row count.
* ``solver="consensus"`` runs consensus ADMM rounds over the blocks
  (:mod:`blockfit.plans.consensus`), recording the per-round history, and then
  polishes the shared model with the same exact step, so the coefficients are
  the exact optimum whether or not the rounds were stopped early.

Coefficients are returned as ``(feature_idx, coef)`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from blockfit.functions.penalties import Penalty
from blockfit.operators.stats import MATRIX_ROW, SQL_MAX_WIDTH, collect_matrix, gram_statistics, matrix_rows
from blockfit.plans.consensus import GroupSpec, history_frame, solve_consensus, suggest_rho
from blockfit.plans.exact import solve_penalty

COEF_SCHEMA = T.StructType(
    [T.StructField("feature_idx", T.IntegerType()), T.StructField("coef", T.DoubleType())]
)


@dataclass
class FitResult:
    coef: np.ndarray
    n_rows: int
    history: list
    converged: bool
    rounds: int
    admm_z: np.ndarray | None = None

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return coefficient_frame(spark, self.coef)


def coefficient_frame(spark: SparkSession, coef) -> DataFrame:
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(coef)], COEF_SCHEMA)


def block_statistics(rows: DataFrame, block_col: str, width: int | None) -> DataFrame:
    """Per-block statistics with the block column renamed ``block_key`` (a string)."""
    s = gram_statistics(rows, [block_col], width=width)
    return s.withColumn("block_key", F.col(block_col).cast("string"))


def collect_total(stats: DataFrame, width: int | None):
    """(n_rows, G, c, btb) of all blocks together."""
    return collect_total_blocks(stats, width)[1:]


def wide_total(stats: DataFrame):
    """As :func:`collect_total_blocks`, for any width: tasks add their blocks up, then whole matrix rows move."""

    def add(batches):
        total, count, blocks = None, 0, 0
        for batch in batches:
            for i in range(batch.num_rows):
                atb = batch.column("atb")[i].values.to_numpy()
                whole = np.empty((len(atb) + 1,) * 2)
                whole[:-1, :-1] = batch.column("gram")[i].values.to_numpy().reshape(len(atb), -1)
                whole[-1, :-1] = whole[:-1, -1] = atb
                whole[-1, -1] = batch.column("btb")[i].as_py()
                total = whole if total is None else total + whole
            blocks += batch.num_rows
            count += pc.sum(batch.column("n_rows")).as_py() or 0
        if blocks:
            # the count of blocks travels as one more column
            yield matrix_rows((), count, np.pad(total, (0, 1)) + np.diag([0.0] * len(total) + [blocks]), arrow_schema)

    schema = T.StructType(MATRIX_ROW)
    arrow_schema = to_arrow_schema(schema)
    m, total = collect_matrix(stats.select("n_rows", "gram", "atb", "btb").mapInArrow(add, schema))
    if not len(total):
        return 0, 0, np.zeros((0, 0)), np.zeros(0), 0.0
    return int(round(total[-1, -1])), m, total[:-2, :-2], total[:-2, -2], float(total[-2, -2])


def collect_total_blocks(stats: DataFrame, width: int | None):
    """(n_blocks, n_rows, G, c, btb) of all blocks together; ``n^2 + n + 4`` numbers reach the driver.

    The per-block vectors are summed position by position (one small shuffle),
    which keeps the plan small; vectors wider than the SQL plan's take :func:`wide_total`.
    """
    if width is None or width > SQL_MAX_WIDTH:
        return wide_total(stats)
    packed = stats.select(
        F.concat(
            F.col("gram"), F.col("atb"),
            F.array(F.col("btb"), F.col("n_rows").cast("double"), F.lit(1.0), F.size("atb").cast("double")),
        ).alias("v")
    )
    rows = packed.select(F.posexplode("v").alias("pos", "x")).groupBy("pos").agg(
        F.sum("x").alias("x"), F.max("x").alias("hi")
    ).collect()
    if not rows:
        n = width
        return 0, 0, np.zeros((n, n)), np.zeros(n), 0.0
    size = max(r["pos"] for r in rows) + 1
    v = np.zeros(size)
    hi = np.zeros(size)
    for r in rows:
        v[r["pos"]] = r["x"]
        hi[r["pos"]] = r["hi"]
    n = int(round(hi[-1]))
    G = v[: n * n].reshape(n, n)
    c = v[n * n : n * n + n]
    return int(round(v[n * n + n + 2])), int(round(v[n * n + n + 1])), G, c, float(v[n * n + n])


def fit_squared_loss(
    spark: SparkSession,
    rows: DataFrame,
    penalty: Penalty,
    block_col: str = "source",
    width: int | None = None,
    solver: str = "exact",
    rho: float | None = None,
    abs_tol: float = 1e-3,
    rel_tol: float = 1e-3,
    max_iter: int = 300,
    stats: DataFrame | None = None,
) -> FitResult:
    """Fit ``1/2 |Ax - b|^2 + g(x)`` over validated rows (``features``, ``label``)."""
    if stats is None:
        stats = block_statistics(rows, block_col, width)
    if solver == "exact":
        m, G, c, _ = collect_total(stats, width)
        return FitResult(solve_penalty(G, c, penalty), m, [], True, 0)
    stats = stats.persist()
    n_blocks, m, G, c, btb = collect_total_blocks(stats, width)
    adaptive = rho is None
    if rho is None:
        rho = suggest_rho(G, n_blocks)
    spec = GroupSpec(penalty=penalty, rho=rho, abs_tol=abs_tol, rel_tol=rel_tol, max_iter=max_iter,
                     adaptive=adaptive)
    res = solve_consensus(spark, stats, {0: spec}, totals=(G, c, btb))[0]
    stats.unpersist()
    coef = solve_penalty(G, c, penalty)
    return FitResult(coef, m, res.history, res.converged, res.rounds, admm_z=res.z)


__all__ = ["FitResult", "fit_squared_loss", "coefficient_frame", "block_statistics", "collect_total",
           "history_frame", "COEF_SCHEMA"]
