"""Jobs over saved solver state: shrinking, clipping, scoring and round summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfit.jobs.common import labeled_rows
from blockfit.operators import state_ops
from blockfit.sources.design import DESIGN_WIDTH
from blockfit.sources.tables import read_table

# Penalty settings used to score and shrink saved local models.
STATE_LAMBDA = 0.5
STATE_GAMMA = 1.0
STATE_BOUND = 0.5


def _state(spark, data_dir):
    return read_table(spark, data_dir, "fit_state")


def soft_threshold_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved local model shrunk by the L1 proximal map (lambda 0.5, the row's rho)."""
    return state_ops.soft_threshold(_state(spark, data_dir), STATE_LAMBDA)


def elastic_net_shrink_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved local model under the elastic-net proximal map (lambda 0.5, gamma 1)."""
    return state_ops.elastic_net_shrink(_state(spark, data_dir), STATE_LAMBDA, STATE_GAMMA)


def lower_bound_clip_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved local model projected onto coefficients >= 0.5, with feasibility."""
    return state_ops.lower_bound_clip(_state(spark, data_dir), STATE_BOUND)


def penalty_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1, elastic-net and lower-bound scores of every saved local model."""
    return state_ops.penalty_scores(_state(spark, data_dir), STATE_LAMBDA, STATE_GAMMA, STATE_BOUND)


def vector_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise mean of saved local models and duals per run and round."""
    return state_ops.round_means(_state(spark, data_dir), DESIGN_WIDTH)


def vector_mean_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of saved local models weighted by their landing files' clean labeled rows, beside the plain mean."""
    counts = labeled_rows(spark, data_dir).groupBy(F.col("source").alias("block_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    return state_ops.weighted_round_means(_state(spark, data_dir), counts, DESIGN_WIDTH)


def disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each saved round's local models lie from their mean."""
    return state_ops.round_spread(_state(spark, data_dir), DESIGN_WIDTH)


def checkpoint_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per checkpointed run: saved rounds, latest complete round and what a cut save left missing."""
    return state_ops.checkpoint_status(_state(spark, data_dir))


SOFT_THRESHOLD_STATE_SQL = """
SELECT state_id, list_transform(x, lambda v: v - greatest(least(v, 0.5 / rho), -0.5 / rho)) AS shrunk
FROM fit_state
"""

ELASTIC_NET_SHRINK_STATE_SQL = """
SELECT state_id,
       list_transform(x, lambda v: (v - greatest(least(v, 0.5 / rho), -0.5 / rho)) / (1 + 1.0 / rho)) AS shrunk
FROM fit_state
"""

LOWER_BOUND_CLIP_STATE_SQL = """
SELECT state_id, list_transform(x, lambda v: greatest(v, 0.5)) AS clipped,
       list_bool_and(list_transform(x, lambda v: v >= 0.5)) AS feasible
FROM fit_state
"""

PENALTY_VALUES_SQL = """
SELECT state_id,
       0.5 * list_sum(list_transform(x, lambda v: abs(v))) AS l1,
       0.5 * list_sum(list_transform(x, lambda v: abs(v))) + 0.5 * list_sum(list_transform(x, lambda v: v * v)) AS elastic_net,
       list_bool_and(list_transform(x, lambda v: v >= 0.5)) AS geq_feasible
FROM fit_state
"""

_DISTINCT_SAVES = """
(SELECT run_id, block_key, iteration, arg_min(x, state_id) AS x, arg_min(u, state_id) AS u
 FROM fit_state GROUP BY run_id, block_key, iteration)
"""

VECTOR_MEAN_SQL = f"""
WITH s AS {_DISTINCT_SAVES},
e AS (SELECT run_id, iteration, block_key, unnest(range(12)) AS j, unnest(x) AS xv, unnest(u) AS uv FROM s),
m AS (SELECT run_id, iteration, j, avg(xv) AS xm, avg(uv) AS um FROM e GROUP BY ALL),
n AS (SELECT run_id, iteration, count(*)::INT AS n_blocks FROM s GROUP BY ALL)
SELECT n.run_id, n.iteration, n.n_blocks,
       list(xm ORDER BY j) AS x_mean, list(um ORDER BY j) AS u_mean
FROM m JOIN n USING (run_id, iteration)
GROUP BY n.run_id, n.iteration, n.n_blocks
"""

VECTOR_MEAN_WEIGHTED_SQL = f"""
WITH s AS {_DISTINCT_SAVES},
r AS (SELECT source AS block_key, count(DISTINCT row_id) AS w FROM design_rows
      WHERE len(features) = 12 AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))
        AND isfinite(label) GROUP BY source),
e AS (SELECT run_id, iteration, coalesce(w, 0) AS w, unnest(range(12)) AS j, unnest(x) AS xv FROM s LEFT JOIN r USING (block_key)),
m AS (SELECT run_id, iteration, j, count(*)::INT AS n_blocks, sum(w)::BIGINT AS n_rows,
             sum(w * xv) / nullif(sum(w), 0) AS xw, avg(xv) AS xm FROM e GROUP BY ALL)
SELECT run_id, iteration, n_blocks, n_rows, CASE WHEN n_rows > 0 THEN list(xw ORDER BY j) END AS x_weighted,
       list(xm ORDER BY j) AS x_mean
FROM m GROUP BY run_id, iteration, n_blocks, n_rows
"""

DISAGREEMENT_SQL = f"""
WITH s AS {_DISTINCT_SAVES},
e AS (SELECT run_id, iteration, block_key, unnest(range(12)) AS j, unnest(x) AS xv FROM s),
m AS (SELECT run_id, iteration, j, avg(xv) AS xm FROM e GROUP BY ALL),
d AS (SELECT e.run_id, e.iteration, sum((xv - xm) * (xv - xm)) AS ss
      FROM e JOIN m USING (run_id, iteration, j) GROUP BY ALL),
n AS (SELECT run_id, iteration, count(*)::INT AS n_blocks FROM s GROUP BY ALL)
SELECT n.run_id, n.iteration, n.n_blocks, sqrt(greatest(d.ss, 0)) AS spread
FROM n JOIN d USING (run_id, iteration)
"""

CHECKPOINT_STATUS_SQL = """
WITH r AS (SELECT run_id, count(DISTINCT block_key) AS n_blocks, max(iteration) AS last_saved,
                  count(*) - count(DISTINCT (block_key, iteration)) AS repeated
           FROM fit_state GROUP BY run_id),
i AS (SELECT run_id, iteration, count(DISTINCT block_key) AS nb FROM fit_state GROUP BY ALL)
SELECT r.run_id, r.n_blocks::INT AS n_blocks, r.last_saved::INT AS last_saved,
       max(CASE WHEN i.nb = r.n_blocks THEN i.iteration END)::INT AS last_complete,
       max(CASE WHEN i.iteration = r.last_saved THEN r.n_blocks - i.nb END)::INT AS missing_blocks,
       r.repeated::INT AS repeated_saves
FROM r JOIN i USING (run_id)
GROUP BY r.run_id, r.n_blocks, r.last_saved, r.repeated
"""
