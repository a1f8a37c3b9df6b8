"""L1-penalized logistic regression with an unpenalized intercept.

Problem::

    minimize over (w, c)   sum_i log(1 + exp(-y_i (a_i . w + c))) + lam |w|_1

Each step is one pass over the margin rows ``m_i = -y_i [a_i, 1]``: tasks sum
their rows' loss, gradient and Hessian with NumPy and Spark adds these partial
sums.  The next model is the exact minimizer of the penalized quadratic model
of the loss, so weights that do not help become exactly 0; a step that does not
lower the objective is halved.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from blockfit.operators.stats import list_matrix, sum_partial_vectors
from blockfit.plans.exact import solve_quadratic

log = logging.getLogger(__name__)

MAX_PASSES = 200


def _loss(margins: DataFrame, x: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and Hessian at ``x``, summed over all margin rows."""
    p = len(x)

    def part(batches):
        f, g, H = 0.0, np.zeros(p), np.zeros((p, p))
        for batch in batches:
            M = list_matrix(batch.column(0), p)
            t = M @ x
            f += float(np.logaddexp(0.0, t).sum())
            s = np.exp(-np.logaddexp(0.0, -t))
            g += M.T @ s
            H += (M * (s * (1 - s))[:, None]).T @ M
        yield pa.RecordBatch.from_pydict({"v": [np.concatenate([[f], g, H.ravel()])]}, pa.schema([("v", pa.list_(pa.float64()))]))

    v = sum_partial_vectors(margins.mapInArrow(part, "v array<double>"), 1 + p + p * p)
    return float(v[0]), v[1:p + 1], v[p + 1:].reshape(p, p)


def _quadratic_step(x, g, H, lam):
    """Minimizer of the quadratic model at ``x`` plus the penalty; the free intercept is eliminated first."""
    r = H @ x - g
    if H[-1, -1] <= 0:
        return x
    share = H[:-1, -1] / H[-1, -1]
    w = solve_quadratic(H[:-1, :-1] - np.outer(share, H[-1, :-1]), r[:-1] - share * r[-1], lam=lam)
    return np.append(w, (r[-1] - H[-1, :-1] @ w) / H[-1, -1])


def fit_logistic(margins: DataFrame, lam: float, width: int) -> tuple[np.ndarray, float]:
    """(w, c) for rows ``margin = -label * [features, 1]``; both classes must occur."""
    rows = margins.select("margin").persist(StorageLevel.MEMORY_AND_DISK)
    x = np.zeros(width + 1)
    f, g, H = _loss(rows, x)
    total = f
    target = _quadratic_step(x, g, H, lam)
    for _ in range(MAX_PASSES):
        if np.abs(target - x).max() <= 1e-12 * max(1.0, np.abs(x).max()):
            break
        f, g, H = _loss(rows, target)
        new = f + lam * np.abs(target[:-1]).sum()
        if new > total + 1e-12 * abs(total):
            target = (x + target) / 2
            continue
        x, total = target, new
        target = _quadratic_step(x, g, H, lam)
    else:
        log.warning("logistic regression stopped after %d passes", MAX_PASSES)
    rows.unpersist()
    return x[:-1], float(x[-1])
