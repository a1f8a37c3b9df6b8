"""Streams over landed design rows.

Every stream validates rows as :mod:`blockfit.sources.design` does and drops
replayed copies with a streaming deduplication on ``row_id``.  Its state keeps
every identity seen, across batches and restarts, so a copy is dropped however
late it arrives and no row is dropped for lateness.  (For very large identity
sets, run the session with the RocksDB state store provider.)

Each job takes the folder for its output and progress, ``out``.  Called again
with the same folder, it reads only files that are new and adds to its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfit.functions.penalties import L1
from blockfit.operators.scoring import LocalModel, score
from blockfit.plans.exact import solve_penalty
from blockfit.sources.design import DESIGN_COLUMNS, DESIGN_WIDTH, design_reject_reason
from blockfit.streaming.common import StreamRun, read_stream

N = DESIGN_WIDTH
# A row is late when it was loaded more than this many hours after it was observed.
LATE_HOURS = 48


def clean_stream(rows: DataFrame) -> DataFrame:
    """Valid rows, each ``row_id`` once over the whole stream."""
    return rows.where(design_reject_reason(N).isNull()).dropDuplicates(["row_id"])


def streaming_design_clean(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean and deduplicate design rows as they land.

    Rejected copies are appended to the table ``rejects`` as they arrive, and
    ``quarantine`` has one row per rejected identity, with its copies so far.
    """
    run = StreamRun(spark, "streaming_design_clean", out)
    src = read_stream(spark, data_dir, "design_rows")
    run.to_files(clean_stream(src).select(*DESIGN_COLUMNS), "clean")
    rejects = src.select("row_id", "source", design_reject_reason(N).alias("reason")).where(F.col("reason").isNotNull())
    run.to_files(rejects, "rejects")
    seen = src.withColumn("reason", design_reject_reason(N)).where(F.col("reason").isNotNull()).groupBy("row_id").agg(
        F.min("source").alias("source"), F.count(F.lit(1)).cast("int").alias("copies"), F.min("reason").alias("reason")
    )
    run.each_batch(seen, "quarantine", lambda batch, i: run.write_batch(batch, "quarantine", i), mode="update")
    return run.read("clean")


def stream_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected identities of the cleaning stream with output folder ``out``, each with all its copies."""
    return StreamRun(spark, "streaming_design_clean", out).latest("quarantine", "row_id")


def _gram_aggs():
    f = F.col("features")
    b = F.col("label")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.sum(f[p] * f[q]).alias(f"g{p}_{q}") for p in range(N) for q in range(p, N)]
    aggs += [F.sum(f[p] * b).alias(f"c{p}") for p in range(N)]
    aggs.append(F.sum(b * b).alias("btb"))
    return aggs


def _assemble(df: DataFrame) -> DataFrame:
    gram = F.array(*[F.col(f"g{min(p, q)}_{max(p, q)}") for p in range(N) for q in range(N)])
    return df.select("source", "n_rows", gram.alias("gram"), F.array(*[F.col(f"c{p}") for p in range(N)]).alias("atb"),
                     "btb")


def _stats_stream(spark, data_dir):
    src = read_stream(spark, data_dir, "design_rows")
    return clean_stream(src).where(F.col("label").isNotNull()).groupBy("source").agg(*_gram_aggs())


def streaming_sufficient_stats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-source Gram matrix, A'b and b'b kept current as design rows stream in."""
    run = StreamRun(spark, "streaming_sufficient_stats", out)

    def publish(batch: DataFrame, batch_id: int):
        run.write_batch(_assemble(batch), "stats", batch_id)

    run.each_batch(_stats_stream(spark, data_dir), "stats", publish, mode="update")
    return run.latest("stats", "source")


COEF_VERSION_SCHEMA = "version long, feature_idx int, coef double"


def streaming_refit_lasso(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """After every batch, refit the design lasso over all clean labeled rows seen so far."""
    run = StreamRun(spark, "streaming_refit_lasso", out)

    def refit(batch: DataFrame, batch_id: int):
        tot = batch.agg(*[F.sum(c).alias(c) for c in batch.columns if c != "source"]).first()
        if tot is None or tot["n_rows"] is None:
            return
        import numpy as np

        G = np.zeros((N, N))
        for p in range(N):
            for q in range(p, N):
                G[p, q] = G[q, p] = tot[f"g{p}_{q}"]
        c = np.array([tot[f"c{p}"] for p in range(N)])
        coef = solve_penalty(G, c, L1(float(tot["n_rows"])))
        rows = [(int(batch_id), j, float(v)) for j, v in enumerate(coef)]
        run.write_batch(batch.sparkSession.createDataFrame(rows, COEF_VERSION_SCHEMA), "coefficients", batch_id)

    run.each_batch(_stats_stream(spark, data_dir), "coefficients", refit, mode="complete")
    return run.latest("coefficients", "feature_idx").select("feature_idx", "coef")


def _default_model(spark, data_dir):
    from blockfit.jobs.model_jobs import default_design_model, design_models

    mid = default_design_model(spark, data_dir)
    return next((m for m in design_models(spark, data_dir) if m.model_id == mid), None)


def streaming_scoring(spark: SparkSession, data_dir: str, model: LocalModel | None = None,
                      out: str | None = None) -> DataFrame:
    """Score each clean row identity once with a saved model as rows arrive; empty without a valid model."""
    model = model or _default_model(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], "row_id bigint, prediction double, residual double")
    run = StreamRun(spark, "streaming_scoring", out)
    p = score("features", model)
    scored = clean_stream(read_stream(spark, data_dir, "design_rows")).select(
        "row_id", p.alias("prediction"), (F.col("label") - p).alias("residual")
    )
    run.to_files(scored, "scores")
    return run.read("scores")


def streaming_hourly_error(rows: DataFrame, model: LocalModel) -> DataFrame:
    """Per event hour: on-time rows, late rows and the squared error of the on-time rows."""
    late = (F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(F.col("observed_at").cast("timestamp"))) > F.lit(
        LATE_HOURS * 3600 * 1_000_000
    )
    r = score("features", model) - F.col("label")
    return (
        rows.where(F.col("label").isNotNull())
        .select(F.date_trunc("hour", "observed_at").alias("window_start"), late.alias("late"), (r * r).alias("se"))
        .groupBy("window_start")
        .agg(
            F.sum(F.when(~F.col("late"), 1).otherwise(0)).cast("long").alias("n_rows"),
            F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("n_late"),
            F.coalesce(F.sum(F.when(~F.col("late"), F.col("se"))), F.lit(0.0)).alias("sse"),
        )
    )


def hourly_error_monitor(spark: SparkSession, data_dir: str, model: LocalModel | None = None,
                         out: str | None = None) -> DataFrame:
    """A saved model's squared error per event hour as rows stream in; late rows counted apart.  Empty without a valid model."""
    model = model or _default_model(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, n_rows bigint, n_late bigint, sse double, mse double")
    run = StreamRun(spark, "hourly_error_monitor", out)

    def publish(batch: DataFrame, batch_id: int):
        run.write_batch(batch, "hours", batch_id)

    agg = streaming_hourly_error(clean_stream(read_stream(spark, data_dir, "design_rows")), model)
    run.each_batch(agg, "hours", publish, mode="update")
    return run.latest("hours", "window_start").select(
        "window_start", "n_rows", "n_late", "sse",
        F.when(F.col("n_rows") > 0, F.col("sse") / F.col("n_rows")).alias("mse"),
    )


HOURLY_ERROR_MONITOR_SQL = """
WITH r AS (SELECT DISTINCT row_id, features, label, observed_at, loaded_at FROM design_rows
           WHERE features IS NOT NULL AND len(features) = 12
             AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))
             AND label IS NOT NULL AND isfinite(label)),
m AS (SELECT coefficients AS w, coalesce(intercept, 0) AS c0 FROM models
      WHERE n_features = 12 AND coefficients IS NOT NULL AND len(coefficients) = 12
        AND list_bool_and(list_transform(coefficients, lambda v: v IS NOT NULL AND isfinite(v)))
      ORDER BY model_id LIMIT 1),
s AS (SELECT date_trunc('hour', observed_at) AS window_start,
             epoch_us(loaded_at) - epoch_us(observed_at) > 172800000000::BIGINT AS late,
             pow(list_dot_product(features, m.w) + m.c0 - label, 2) AS se FROM r, m)
SELECT window_start, count(*) FILTER (WHERE NOT late) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       coalesce(sum(se) FILTER (WHERE NOT late), 0) AS sse,
       sum(se) FILTER (WHERE NOT late) / nullif(count(*) FILTER (WHERE NOT late), 0) AS mse
FROM s GROUP BY window_start
"""
