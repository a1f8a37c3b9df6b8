"""Renewing the model in use: a fresh fit competes with the saved models on the latest rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfit.functions.penalties import L1
from blockfit.jobs.common import clean_rows, design, labeled_rows, write_and_read
from blockfit.operators.scoring import LocalModel, local_models, score, squared_errors
from blockfit.plans.exact import solve_penalty
from blockfit.plans.fits import block_statistics, collect_total
from blockfit.sources.design import DESIGN_WIDTH, design_row_quarantine
from blockfit.sources.tables import read_table

N = DESIGN_WIDTH
# Rows observed from here on judge the candidates, which know only what came before.
REFRESH_CUTOFF = "2026-12-01 00:00:00"


def fresh_lasso(rows: DataFrame) -> tuple[float, ...]:
    """Lasso coefficients with the row count as weight; all zero without rows."""
    m, G, c, _ = collect_total(block_statistics(rows, "source", N), N)
    return tuple(float(v) for v in solve_penalty(G, c, L1(float(m))))


def model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the unlabeled rows by whichever model errs least on the latest rows.

    The candidates are the saved models trained before the cutoff and a lasso of
    the rows before it (``model_id`` null), which wins ties and is fitted again
    to all rows if it wins.  Rejected rows, every candidate's error, the winner's
    coefficients and the predictions are written.
    """
    write_and_read(spark, design_row_quarantine(design(spark, data_dir)), "model_refresh", "rejected")
    cutoff = F.lit(REFRESH_CUTOFF).cast("timestamp_ntz")
    rows = labeled_rows(spark, data_dir)
    saved = local_models(read_table(spark, data_dir, "models").where(F.col("trained_at") < cutoff), N)
    fresh = fresh_lasso(rows.where(F.col("observed_at") < cutoff))
    # candidates go by their place, in the order that settles ties
    candidates = [LocalModel(0, fresh, 0.0), *(LocalModel(i, m.weights, m.intercept) for i, m in enumerate(saved, 1))]
    ids = [None, *(m.model_id for m in saved)]
    found = squared_errors(rows.where(F.col("observed_at") >= cutoff), candidates).collect()
    errors = {r["model_id"]: r["sse"] / r["n_rows"] for r in found}
    table = [(ids[i], errors.get(i)) for i in range(len(ids))]
    write_and_read(spark, spark.createDataFrame(table, "model_id bigint, mse double"), "model_refresh", "errors")
    best = min(errors, key=lambda i: (errors[i], i), default=0)
    winner = candidates[best] if best else LocalModel(0, fresh_lasso(rows), 0.0)
    model_id = F.lit(ids[best]).cast("bigint").alias("model_id")
    table = spark.createDataFrame([(ids[best], list(winner.weights), winner.intercept)],
                                  "model_id bigint, coefficients array<double>, intercept double")
    write_and_read(spark, table, "model_refresh", "winner")
    scored = clean_rows(spark, data_dir).where("label IS NULL").select("row_id", model_id, score("features", winner).alias("prediction"))
    return write_and_read(spark, scored, "model_refresh", "predictions")
