"""Linear quantile fits: the function that a given share of the labels lies below.

Problem, for a level ``q`` and the residuals ``r = label - (a . x + c)``::

    minimize over (x, c)   sum max(q r, (q - 1) r)

The loss has a kink at every row.  A log barrier of weight ``mu`` on each row's
multiplier smooths it; Newton steps follow the minimizer while ``mu`` is halved.
The multipliers also bound how far the fit is from the best one, so it ends at a
proven accuracy.  A step is one pass over the rows for all levels together, and
its sums do not grow with the number of rows.
"""

from __future__ import annotations

import logging
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfit.operators.stats import gram_statistics, list_matrix, sum_partial_vectors
from blockfit.plans.exact import whitening
from blockfit.plans.fits import collect_total

log = logging.getLogger(__name__)

MAX_PASSES = 500


def barrier_sums(Z: np.ndarray, b: np.ndarray, x: np.ndarray, mu: float, q: float) -> np.ndarray:
    """Smoothed loss, loss, distance from the best loss, gradient, the gradient's change with ``-log mu``, and Hessian."""
    s = Z @ x - b
    root = np.hypot(s / mu, 2)
    small = (1 + 2 / (root + np.abs(s / mu))) / (root + 2)  # the multiplier's distance from its nearer bound, 0 or 1
    u = np.where(s > 0, 1 - small, small)
    smooth = u * s + mu * (np.log(small) + np.log1p(-small)) - q * s
    hinge = np.maximum(s, 0)
    bend = 1 / (mu * (1 / small**2 + 1 / (1 - small) ** 2))
    return np.concatenate([[smooth.sum(), (hinge - q * s).sum(), (hinge - u * s).sum()], (u - q) @ Z, (bend * s) @ Z,
                           ((Z * bend[:, None]).T @ Z).ravel()])


def _follow(x: np.ndarray, mu: float, least: float, accuracy: float):
    """Yield the points ``(x, mu)`` whose sums are needed and receive them; return the fit."""
    p = len(x)

    def parts(v):
        return v[0], v[1], v[2], v[3:3 + p], v[3 + p:3 + 2 * p], v[3 + 2 * p:].reshape(p, p)

    f, loss, gap, g, drift, H = parts((yield x, mu))
    while True:
        step = -np.linalg.lstsq(H, g, rcond=None)[0]
        left = -(g @ step) / mu
        if left < 1e-2 and gap <= accuracy * loss or mu <= least:
            return x
        if left < 0.3:
            # the minimizer moves on along its path as mu is halved
            x, mu = x + step - np.linalg.lstsq(H, drift, rcond=None)[0] / 2, mu / 2
            f, loss, gap, g, drift, H = parts((yield x, mu))
            continue
        size = 1.0
        while True:
            new = parts((yield x + size * step, mu))
            if new[0] <= f + 1e-4 * size * (g @ step) or size < 1e-9:
                break
            size /= 2
        x, (f, loss, gap, g, drift, H) = x + size * step, new


def fit_quantiles(rows: DataFrame, levels: Sequence[float], width: int, accuracy: float = 4e-5) -> list[tuple[np.ndarray, float]] | None:
    """``(coefficients, intercept)`` for each level, from validated ``features`` and ``label``; None without rows.

    Each fit's loss exceeds the smallest possible one by at most the share ``accuracy``.
    """
    rows = rows.select(F.concat("features", F.array(F.lit(1.0))).alias("features"), "label").persist(StorageLevel.MEMORY_AND_DISK)
    m, G, c, btb = collect_total(gram_statistics(rows.withColumn("all", F.lit(0)), ["all"], width=width + 1), width + 1)
    if not m:
        rows.unpersist()
        return None
    W = whitening(G) * np.sqrt(m)
    p = W.shape[1]
    start = W.T @ c / m
    size = np.sqrt(btb / m)
    least = 1e-12 * size
    spread = max(np.sqrt(max(btb / m - start @ start, 0.0)), 2 * least)
    fits = [np.zeros(p)] * len(levels)
    paths = {i: _follow(start, spread, least, accuracy) for i in range(len(levels))} if size else {}
    asked = {i: next(path) for i, path in paths.items()}
    length = 3 + 2 * p + p * p
    for _ in range(MAX_PASSES):
        if not asked:
            break
        points = [(levels[i], *at) for i, at in asked.items()]

        def part(batches):
            total = np.zeros((len(points), length))
            for batch in batches:
                Z, b = list_matrix(batch.column(0), width + 1) @ W, batch.column(1).to_numpy(zero_copy_only=False)
                for k, (q, x, mu) in enumerate(points):
                    total[k] += barrier_sums(Z, b, x, mu, q)
            yield pa.RecordBatch.from_pydict({"v": [total.ravel()]}, pa.schema([("v", pa.list_(pa.float64()))]))

        sums = sum_partial_vectors(rows.mapInArrow(part, "v array<double>"), len(points) * length).reshape(len(points), length)
        for i, v in zip(list(asked), sums):
            fits[i] = asked[i][0]
            try:
                asked[i] = paths[i].send(v)
            except StopIteration as done:
                fits[i] = done.value
                del asked[i]
    else:
        log.warning("quantile fits stopped after %d passes", MAX_PASSES)
    rows.unpersist()
    return [((W @ x)[:-1], float((W @ x)[-1])) for x in fits]
