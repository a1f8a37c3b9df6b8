"""How far the design fits can be trusted: the pull of single rows, the spread over landing files, ranges for
the responses, and weights for rows that differ from those to be scored."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfit.functions.penalties import L1, NoPenalty
from blockfit.functions.vectors import dot_const
from blockfit.jobs.common import clean_rows, labeled_rows, write_and_read
from blockfit.operators.stats import gram_statistics
from blockfit.plans.balancing import balancing_weights
from blockfit.plans.exact import solve_penalty, whitening
from blockfit.plans.fits import block_statistics, collect_total, collect_total_blocks
from blockfit.plans.grouped import solve_groups
from blockfit.plans.quantiles import fit_quantiles
from blockfit.sources.design import DESIGN_WIDTH

N = DESIGN_WIDTH
# Shares of the responses below the lower and the upper end of a range.
INTERVAL_LEVELS = (0.05, 0.95)


def row_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual, leverage and Cook's distance of every clean labeled row in the least-squares fit."""
    rows = labeled_rows(spark, data_dir)
    m, G, c, _ = collect_total(block_statistics(rows, "source", N), N)
    coef = solve_penalty(G, c, NoPenalty())
    leverage = F.lit(0.0)
    for w in whitening(G).T:
        leverage += F.pow(dot_const("features", w), F.lit(2.0))
    pulls = rows.select("row_id", "source", (F.col("label") - dot_const("features", coef)).alias("residual"),
                        F.least(leverage, F.lit(1.0)).alias("leverage"))
    pulls = write_and_read(spark, pulls, "row_influence", "pulls")
    squares = pulls.agg(F.sum(F.col("residual") * F.col("residual"))).first()[0]
    variance = squares / (m - N) if m > N else None
    rest = 1 - F.col("leverage")
    distance = F.try_divide(F.pow("residual", F.lit(2.0)) * F.col("leverage"), N * F.lit(variance).cast("double") * rest * rest)
    return pulls.withColumn("cooks_distance", F.when(rest > 1e-12, distance))


def coefficient_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jackknife standard error of each design lasso coefficient, leaving out one landing file at a time.

    A refit needs no pass over rows: its statistics are the totals less those
    of the file left out.
    """
    stats = gram_statistics(labeled_rows(spark, data_dir), ["source"], width=N).persist()
    files, m, G, c, btb = collect_total_blocks(stats, N)
    coef = solve_penalty(G, c, L1(float(m)))

    def others(column, total):
        return F.zip_with(F.lit(total.ravel().tolist()).cast("array<double>"), column, lambda t, v: t - v).alias(column)

    rest = stats.select("source", (F.lit(m) - F.col("n_rows")).alias("n_rows"), others("gram", G), others("atb", c),
                        (F.lit(btb) - F.col("btb")).alias("btb"))
    refits = solve_groups(rest, ["source"], lambda row: (float(row["n_rows"]), 0.0, None))
    refits = write_and_read(spark, refits, "coefficient_uncertainty", "refits")
    stats.unpersist()
    spread = F.sqrt(F.lit(files - 1.0) * F.var_pop("coef")) if files > 1 else F.lit(None).cast("double")
    fitted = F.element_at(F.lit(coef.tolist()).cast("array<double>"), F.col("feature_idx") + 1)
    return refits.groupBy("feature_idx").agg(spread.alias("std_error")).select("feature_idx", fitted.alias("coef"), "std_error")


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A range for the response of every clean row that should hold nine of ten, from the 5% and 95% quantile fits.

    Both ends are null if no row has a label.
    """
    fits = fit_quantiles(labeled_rows(spark, data_dir), INTERVAL_LEVELS, N)
    table = [(q, coef.tolist(), c) for q, (coef, c) in zip(INTERVAL_LEVELS, fits or [])]
    write_and_read(spark, spark.createDataFrame(table, "level double, coefficients array<double>, intercept double"),
                   "prediction_intervals", "functions")
    ends = [dot_const("features", coef) + F.lit(c) for coef, c in fits] if fits else [F.lit(None).cast("double")] * 2
    return clean_rows(spark, data_dir).select("row_id", ends[0].alias("lower"), ends[1].alias("upper"))


def scoring_shift_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the clean labeled rows, averaging 1, that give them the feature means of the unlabeled rows.

    Of all such weights these differ least from equal ones.  The result is
    empty if there are none, or no unlabeled rows.
    """
    rows = labeled_rows(spark, data_dir)
    means = clean_rows(spark, data_dir).where("label IS NULL").agg(*[F.avg(F.col("features")[j]) for j in range(N)]).first()
    found = None if means[0] is None else balancing_weights(rows, np.array(means, dtype=float))
    if found is None:
        return spark.createDataFrame([], "row_id bigint, weight double")
    w, log_sum = found
    apart = F.transform("features", lambda a, j: a - F.get(F.lit(list(means)).cast("array<double>"), j))
    return rows.select("row_id", (F.exp(dot_const(apart, w) - log_sum) * F.lit(float(rows.count()))).alias("weight"))
