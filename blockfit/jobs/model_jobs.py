"""Jobs that score the clean design rows with saved models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockfit.functions.penalties import L1, NoPenalty
from blockfit.jobs.common import clean_rows, labeled_rows, write_and_read
from blockfit.operators.scoring import (
    LocalModel,
    gradients,
    local_models,
    score,
    score_matrix,
    squared_errors,
)
from blockfit.operators.stats import gram_statistics
from blockfit.plans.exact import solve_penalty
from blockfit.plans.fits import collect_total
from blockfit.sources.design import DESIGN_WIDTH
from blockfit.sources.models import first_valid_model_id
from blockfit.sources.tables import read_table

N = DESIGN_WIDTH
# L1 weight of the logged objective of saved models.
OBJECTIVE_LAMBDA = 0.5


def _models(spark, data_dir):
    return read_table(spark, data_dir, "models")


def design_models(spark, data_dir) -> list[LocalModel]:
    return local_models(_models(spark, data_dir), N)


def default_design_model(spark, data_dir) -> int | None:
    """The model scored when none is named: the valid design model with the smallest id."""
    return first_valid_model_id(_models(spark, data_dir), N)


def squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total squared error of every valid saved design model over the clean labeled rows."""
    return squared_errors(labeled_rows(spark, data_dir), design_models(spark, data_dir))


def objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso objective (lambda 0.5) of every valid saved design model, halved and unhalved."""
    models = design_models(spark, data_dir)
    l1 = {m.model_id: OBJECTIVE_LAMBDA * float(np.abs(m.weights).sum()) for m in models}
    pen = F.create_map(*[x for k, v in l1.items() for x in (F.lit(k), F.lit(v))]).cast("map<bigint,double>")
    se = squared_errors(labeled_rows(spark, data_dir), models)
    return se.select(
        "model_id",
        "sse",
        pen[F.col("model_id")].alias("penalty"),
    ).select(
        "model_id",
        "sse",
        "penalty",
        (F.col("sse") / 2 + F.col("penalty")).alias("objective"),
        (F.col("sse") + F.col("penalty")).alias("reference_objective"),
    )


def kkt_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every valid saved design model from the lasso optimum (lambda = rows)."""
    rows = labeled_rows(spark, data_dir).select("features", "label").persist()
    m = float(rows.count())
    models = design_models(spark, data_dir)
    if not models:
        return spark.createDataFrame([], "model_id bigint, gradient array<double>, max_violation double")
    g = gradients(rows, models, N)
    w = F.create_map(*[x for mm in models for x in (F.lit(mm.model_id), F.lit(list(mm.weights)))])
    lam = F.lit(m)
    viol = F.zip_with(
        "gradient",
        w[F.col("model_id")],
        lambda d, x: F.when(x != 0, F.abs(d + lam * F.signum(x))).otherwise(F.greatest(F.abs(d) - lam, F.lit(0.0))),
    )
    return g.select("model_id", "gradient", F.array_max(viol).alias("max_violation"))


def predict_with(rows: DataFrame, model: LocalModel) -> DataFrame:
    p = score("features", model)
    return rows.select("row_id", p.alias("prediction"), (F.col("label") - p).alias("residual"))


def predict(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Every clean design row scored by one saved model, with its residual where labeled."""
    if model_id is None:
        model_id = default_design_model(spark, data_dir)
    models = [m for m in design_models(spark, data_dir) if m.model_id == model_id]
    if not models:
        schema = "row_id bigint, prediction double, residual double"
        return spark.createDataFrame([], schema)
    return predict_with(clean_rows(spark, data_dir), models[0])


def matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row's score under every valid saved design model (the matrix product A B)."""
    return score_matrix(clean_rows(spark, data_dir), "row_id", design_models(spark, data_dir), N)


def model_error_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of every valid saved design model on every landing file, ranked per file."""
    errors = squared_errors(labeled_rows(spark, data_dir), design_models(spark, data_dir), by="source")
    out = errors.withColumn("mse", F.col("sse") / F.col("n_rows"))
    w = Window.partitionBy("source").orderBy("mse")
    return out.select("model_id", "source", "n_rows", "mse", F.rank().over(w).cast("int").alias("rank"))


def planted_recovery(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Plant labels from a saved model on all clean rows and recover it by least squares; empty without a valid model."""
    if model_id is None:
        model_id = default_design_model(spark, data_dir)
    model = next((m for m in design_models(spark, data_dir) if m.model_id == model_id), None)
    if model is None:
        return spark.createDataFrame([], "feature_idx int, planted double, recovered double, abs_error double")
    rows = clean_rows(spark, data_dir).select("features", score("features", model, intercept=False).alias("label"))
    _, G, c, _ = collect_total(gram_statistics(rows, [], width=N), N)
    rec = solve_penalty(G, c, NoPenalty())
    schema = T.StructType(
        [T.StructField(n, t) for n, t in [("feature_idx", T.IntegerType()), ("planted", T.DoubleType()),
                                           ("recovered", T.DoubleType()), ("abs_error", T.DoubleType())]]
    )
    return spark.createDataFrame(
        [(j, float(p), float(r), float(abs(r - p))) for j, (p, r) in enumerate(zip(model.weights, rec))], schema
    )


def score_unlabeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the design lasso (lambda = labeled rows) and predict every clean unlabeled row."""
    clean = clean_rows(spark, data_dir)
    m, G, c, _ = collect_total(gram_statistics(clean.where(F.col("label").isNotNull()), [], width=N), N)
    coef = solve_penalty(G, c, L1(float(m)))
    model = LocalModel(-1, tuple(float(v) for v in coef), 0.0)
    out = clean.where(F.col("label").isNull()).select(
        "row_id", "source", score("features", model, intercept=False).alias("prediction")
    )
    return write_and_read(spark, out, "score_unlabeled_rows", "predictions")


_CLEAN = """
(SELECT row_id, any_value(source) AS source, any_value(features) AS features, any_value(label) AS label
 FROM design_rows
 WHERE features IS NOT NULL AND len(features) = 12
   AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))
   AND (label IS NULL OR isfinite(label))
 GROUP BY row_id)
"""

_VALID_DESIGN_MODELS = """
(SELECT model_id, coefficients AS w, coalesce(intercept, 0) AS c0 FROM models
 WHERE n_features = 12 AND coefficients IS NOT NULL AND len(coefficients) = 12
   AND list_bool_and(list_transform(coefficients, lambda v: v IS NOT NULL AND isfinite(v))))
"""

SQUARED_ERROR_SQL = f"""
WITH r AS (SELECT * FROM {_CLEAN} WHERE label IS NOT NULL), m AS {_VALID_DESIGN_MODELS}
SELECT m.model_id, count(*) AS n_rows,
       sum(pow(list_dot_product(r.features, m.w) + m.c0 - r.label, 2)) AS sse
FROM m, r GROUP BY m.model_id
"""

OBJECTIVE_SQL = f"""
WITH r AS (SELECT * FROM {_CLEAN} WHERE label IS NOT NULL), m AS {_VALID_DESIGN_MODELS},
s AS (SELECT m.model_id, any_value(m.w) AS w,
             sum(pow(list_dot_product(r.features, m.w) + m.c0 - r.label, 2)) AS sse
      FROM m, r GROUP BY m.model_id)
SELECT model_id, sse, 0.5 * list_sum(list_transform(w, lambda v: abs(v))) AS penalty,
       sse / 2 + 0.5 * list_sum(list_transform(w, lambda v: abs(v))) AS objective,
       sse + 0.5 * list_sum(list_transform(w, lambda v: abs(v))) AS reference_objective
FROM s
"""

PREDICT_SQL = f"""
WITH r AS {_CLEAN}, m AS (SELECT * FROM {_VALID_DESIGN_MODELS} ORDER BY model_id LIMIT 1)
SELECT r.row_id, list_dot_product(r.features, m.w) + m.c0 AS prediction,
       r.label - (list_dot_product(r.features, m.w) + m.c0) AS residual
FROM r, m
"""

MATMUL_SQL = f"""
WITH r AS {_CLEAN}, m AS {_VALID_DESIGN_MODELS}
SELECT r.row_id, list(m.model_id ORDER BY m.model_id) AS model_ids,
       list(list_dot_product(r.features, m.w) ORDER BY m.model_id) AS scores
FROM r, m GROUP BY r.row_id
"""

MODEL_ERROR_BY_SOURCE_SQL = f"""
WITH r AS (SELECT * FROM {_CLEAN} WHERE label IS NOT NULL), m AS {_VALID_DESIGN_MODELS},
e AS (SELECT m.model_id, r.source, count(*) AS n_rows,
             sum(pow(list_dot_product(r.features, m.w) + m.c0 - r.label, 2)) / count(*) AS mse
      FROM m, r GROUP BY m.model_id, r.source)
SELECT model_id, source, n_rows, mse, (rank() OVER (PARTITION BY source ORDER BY mse))::INT AS rank FROM e
"""

KKT_CHECK_SQL = f"""
WITH r AS (SELECT * FROM {_CLEAN} WHERE label IS NOT NULL), m AS {_VALID_DESIGN_MODELS},
n AS (SELECT count(*)::DOUBLE AS lam FROM r),
g AS (SELECT m.model_id, j, any_value(m.w[j + 1]) AS wj,
             sum(r.features[j + 1] * (list_dot_product(r.features, m.w) - r.label)) AS d
      FROM m, r, range(12) t(j) GROUP BY m.model_id, j)
SELECT model_id, list(d ORDER BY j) AS gradient,
       max(CASE WHEN wj <> 0 THEN abs(d + lam * sign(wj)) ELSE greatest(abs(d) - lam, 0) END) AS max_violation
FROM g, n GROUP BY model_id
"""
