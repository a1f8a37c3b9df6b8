"""Model selection over the design rows: per-file fits, the lasso path,
cross-validation and a time-based hold-out.

Every candidate fit is an exact solve on summed statistics, so a grid of
weights or folds costs one pass over the rows for the statistics plus small
solves on the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockfit.functions.penalties import L1
from blockfit.jobs.common import labeled_rows
from blockfit.operators.scoring import LocalModel, score
from blockfit.operators.stats import gram_statistics
from blockfit.plans.exact import solve_penalty, solve_quadratic
from blockfit.plans.fits import collect_total
from blockfit.plans.grouped import solve_groups
from blockfit.sources.design import DESIGN_WIDTH

N = DESIGN_WIDTH
# Lasso path: number of weights and their spacing (three per decade).
PATH_POINTS = 10
PATH_PER_DECADE = 3
# Cross-validation folds and the grid of per-row lasso weights.
CV_FOLDS = 5
CV_GRID = [0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]
# Hold-out cutoff on the observation time.
HOLDOUT_CUTOFF = "2026-10-01 00:00:00"


def per_source_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lasso per landing file, each with lambda = that file's row count."""
    stats = gram_statistics(labeled_rows(spark, data_dir), ["source"], width=N)
    return solve_groups(stats, ["source"], lambda r: (float(r["n_rows"]), 0.0, None))


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients at ten weights from the all-zero threshold down by a factor 1,000."""
    stats = gram_statistics(labeled_rows(spark, data_dir), [], width=N)
    grid = stats.select(
        "n_rows", "gram", "atb", "btb",
        F.array_max(F.transform("atb", lambda v: F.abs(v))).alias("lambda_max"),
        F.explode(F.sequence(F.lit(0), F.lit(PATH_POINTS - 1))).alias("k"),
    ).withColumn("lambda", F.col("lambda_max") * F.pow(F.lit(10.0), -F.col("k") / F.lit(float(PATH_PER_DECADE))))
    out = solve_groups(grid, ["k"], lambda r: (float(r["lambda"]), 0.0, None), extra=["lambda"], carry=["lambda"])
    return out.select(F.col("k").cast("int"), "feature_idx", "lambda", "coef")


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation (fold = row_id mod 5) of the per-row lasso weight."""
    rows = labeled_rows(spark, data_dir).withColumn("fold", F.pmod(F.col("row_id"), F.lit(CV_FOLDS)))
    folds = gram_statistics(rows, ["fold"], width=N)
    grid = folds.withColumn("c", F.explode(F.array(*[F.lit(float(c)) for c in CV_GRID])))
    schema = T.StructType([T.StructField("c", T.DoubleType()), T.StructField("mse", T.DoubleType())])

    def evaluate(pdf: pd.DataFrame) -> pd.DataFrame:
        c = float(pdf["c"].iloc[0])
        parts = []
        for rec in pdf.to_dict("records"):
            cv = np.asarray(rec["atb"], dtype=float)
            n = len(cv)
            parts.append((int(rec["n_rows"]), np.asarray(rec["gram"], dtype=float).reshape(n, n), cv, float(rec["btb"])))
        tot_n = sum(p[0] for p in parts)
        tot_G = sum(p[1] for p in parts)
        tot_c = sum(p[2] for p in parts)
        errs = []
        for n_f, G_f, c_f, b_f in parts:
            m_f = tot_n - n_f
            x = solve_quadratic(tot_G - G_f, tot_c - c_f, lam=c * m_f)
            errs.append(float(x @ G_f @ x - 2 * c_f @ x + b_f) / n_f)
        return pd.DataFrame({"c": [c], "mse": [float(np.mean(errs))]})

    scores = grid.groupBy("c").applyInPandas(evaluate, schema)
    best = Window.orderBy(F.asc("mse"), F.desc("c"))
    return scores.withColumn("best", F.row_number().over(best) == 1)


def holdout_error_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso fitted on rows observed before the cutoff; its error on later rows by month."""
    rows = labeled_rows(spark, data_dir)
    cutoff = F.lit(HOLDOUT_CUTOFF).cast("timestamp_ntz")
    train = rows.where(F.col("observed_at") < cutoff)
    m, G, c, _ = collect_total(gram_statistics(train, [], width=N), N)
    coef = solve_penalty(G, c, L1(float(m)))
    model = LocalModel(-1, tuple(float(v) for v in coef), 0.0)
    r = score("features", model, intercept=False) - F.col("label")
    test = rows.where(F.col("observed_at") >= cutoff)
    return test.groupBy(F.date_trunc("month", "observed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), (F.sum(r * r) / F.count(F.lit(1))).alias("mse")
    )
