"""Lasso fits over generated data, to measure a cluster.

A request names the size of a random matrix, a seed, and how to fit.  Rows and labels
are made by the tasks that use them, from the seed and the row's number, so nothing is
read or stored but the factors of the blocks.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockfit.operators.generate import matrix_block, model_vector
from blockfit.plans.consensus import HISTORY_SCHEMA, GroupSpec, solve_consensus
from blockfit.plans.wide import block_totals, factor_blocks
from blockfit.session import new_output_dir
from blockfit.sources.requests import penalty_of, squared_requests
from blockfit.sources.tables import read_table

BENCHMARK_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), *HISTORY_SCHEMA, T.StructField("model_error", T.DoubleType()), T.StructField("total_seconds", T.DoubleType())])


def generated_blocks(spark: SparkSession, n_blocks: int, height: int, width: int, seed: int):
    """A table of block numbers, and the function that makes the blocks' rows with labels planted by a random model."""
    model = model_vector(seed, width)

    def rows_of(batch):
        for block in batch.column("block_key").to_pylist():
            rows = matrix_block(seed, block * height, height, width)
            yield rows, rows @ model

    return spark.range(n_blocks).withColumnRenamed("id", "block_key"), rows_of, model


def fit_generated(spark: SparkSession, spec: GroupSpec, n_blocks: int, height: int, width: int, seed: int):
    """Result of a fit over generated blocks, the planted model, and the seconds that factoring and rounds took."""
    blocks, rows_of, model = generated_blocks(spark, n_blocks, height, width, seed)
    totals = block_totals(blocks, rows_of)
    began = time.perf_counter()
    result = solve_consensus(spark, factor_blocks(blocks, rows_of), {0: spec}, totals=totals, sizes=(n_blocks, width, min(height, width)))[0]
    return result, model, time.perf_counter() - began


def generated_lasso_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso to the generated data of every valid request: one row per run and round, with times.

    ``model_error`` is the distance of the round's model from the planted one, relative to its length.
    ``total_seconds`` covers factoring and all rounds.  Requests are fitted one after the
    other, so that they do not slow each other down.  Rejected requests are written with their reason.
    """
    table = read_table(spark, data_dir, "fit_requests")
    sizes = table.select("run_id", "num_blocks", "num_cols", "seed")
    requests = squared_requests(table, "generated").join(sizes, "run_id")
    sized = F.coalesce((F.col("num_blocks") > 0) & (F.col("num_cols") > 0) & (F.col("block_height") > 0) & F.col("seed").isNotNull(), F.lit(False))
    requests = requests.withColumn("reason", F.when(F.col("reason").isNull() & ~sized, "invalid_parameter").otherwise(F.col("reason")))
    out = new_output_dir(spark, "generated_lasso_benchmark")
    requests.where("reason IS NOT NULL").select("run_id", "reason").write.parquet(f"{out}/rejected")
    rounds = []
    for r in requests.where("reason IS NULL").orderBy("run_id").collect():
        spec = GroupSpec(penalty_of(r), rho=r["rho"], abs_tol=r["abs_tol"], rel_tol=r["rel_tol"], max_iter=r["max_iter"])
        result, model, seconds = fit_generated(spark, spec, int(r["num_blocks"]), int(r["block_height"]), int(r["num_cols"]), int(r["seed"]))
        for h in result.history:
            error = float(np.linalg.norm(h["z"] - model) / np.linalg.norm(model))
            rounds.append((r["run_id"], *(h[name] for name in HISTORY_SCHEMA.names), error, seconds))
    spark.createDataFrame(rounds, BENCHMARK_SCHEMA).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")
