"""Weights that give one group of rows the feature means of another.

Of all weights with the wanted means, the ones nearest to equal weights (by
entropy) have the form ``exp(w . (a - target))``.  Newton steps find ``w``, each
from one pass that sums the weighted rows.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfit.operators.stats import list_matrix
from blockfit.plans.exact import whitening

log = logging.getLogger(__name__)

MAX_PASSES = 300
#: Exponents are summed relative to multiples of this, so that no sum overflows.
RANGE = 64.0


def _tilted(rows: DataFrame, target: np.ndarray, W: np.ndarray, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log of the summed weights ``exp(w . z)``, and the weighted mean and covariance of ``z = W'(a - target)``."""
    p = len(w)

    def part(batches):
        sums: dict = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            Z = (list_matrix(batch.column(0), len(target)) - target) @ W
            e = Z @ w
            level = int(np.ceil(e.max() / RANGE))
            v = np.exp(e - level * RANGE)
            sums[level] = sums.get(level, 0) + np.concatenate([[v.sum()], v @ Z, ((Z * v[:, None]).T @ Z).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array(sums.values(), pa.list_(pa.float64()))], ["level", "v"])

    parts = rows.mapInArrow(part, "level bigint, v array<double>").select("level", F.posexplode("v").alias("pos", "x"))
    found = parts.groupBy("level", "pos").agg(F.sum("x").alias("x")).collect()
    top, total = max(r["level"] for r in found), np.zeros(1 + p + p * p)
    for r in found:
        total[r["pos"]] += r["x"] * np.exp((r["level"] - top) * RANGE)
    mean = total[1:p + 1] / total[0]
    return top * RANGE + float(np.log(total[0])), mean, total[p + 1:].reshape(p, p) / total[0] - np.outer(mean, mean)


def balancing_weights(rows: DataFrame, target: np.ndarray) -> tuple[np.ndarray, float] | None:
    """``(w, s)`` so that the weights ``exp(w . (a - target) - s)`` sum to 1 and give ``features`` the mean ``target``.

    None if no weights do, since the target lies outside of what the rows span, or if there are no rows.
    """
    n = len(target)
    rows = rows.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.isEmpty():
            return None
        _, shift, spread = _tilted(rows, target, np.eye(n), np.zeros(n))
        W = whitening(spread)
        # features that do not vary, alone or together, must have the wanted mean already
        fixed = shift - spread @ (W @ (W.T @ shift))
        if (np.abs(fixed) > 1e-9 * np.maximum(np.sqrt(np.abs(np.diag(spread))), np.abs(target))).any():
            return None
        w = np.zeros(W.shape[1])
        f, g, H = _tilted(rows, target, W, w)
        for _ in range(MAX_PASSES):
            if f < -1e-6:
                return None  # all rows lie on one side of the target
            if np.abs(g).max(initial=0.0) <= 1e-12:
                break
            step = -np.linalg.solve(H + 1e-3 * (g @ g) * np.eye(len(g)), g)
            size = 1.0
            new = _tilted(rows, target, W, w + step)
            while new[0] > f + 1e-4 * size * (g @ step) + 1e-14 * abs(f) and size > 1e-6:
                size /= 2
                new = _tilted(rows, target, W, w + size * step)
            if np.abs(g).max() < 1e-9 and np.abs(new[1]).max() >= np.abs(g).max():
                break  # as near as rounding allows
            w, (f, g, H) = w + size * step, new
        else:
            log.warning("balancing weights stopped after %d steps with means off by %g", MAX_PASSES, np.abs(g).max())
        return W @ w, f
    finally:
        rows.unpersist()
