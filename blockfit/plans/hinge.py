"""Linear support vector machines with an unpenalized intercept.

Problem::

    minimize over (w, c)   sum_i max(0, 1 - y_i (a_i . w + c)) + (gamma/2) |w|^2

Each example is folded into a margin row ``m_i = -y_i [a_i, 1]`` so the loss is
``max(0, 1 + m_i . x)`` with ``x = [w, c]``.

Plan.  The hinge is replaced by a smooth piecewise-quadratic loss of width
``delta`` and minimised by Newton's method.  Each Newton iteration is one
distributed pass: every task sums its rows' gradient and Hessian
contributions with NumPy, and Spark sums the ``(n+1)^2`` partial values per
position with map-side partial aggregation.  A second pass scores a few step
lengths at once for the line search.  ``delta`` shrinks by ten each stage, with
warm starts.  Rows inside the final quadratic zone identify the support
vectors on the margin; the exact optimum then solves a small KKT system
(``n + 1 + |margin|`` unknowns), which is verified by one more pass.  Rows
never leave their partitions; only ``O((n+1)^2)`` numbers reach the Spark driver.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockfit.plans.hinge_step import hinge_minimum

log = logging.getLogger(__name__)

# Most different margin rows the exact polish gathers on the Spark driver; it waits for a narrower band beyond.
MAX_MARGIN_ROWS = 20_000
STEP_CANDIDATES = [1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.015625, 0.0078125]


def margin_rows(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """``margin = -label * [features, 1]`` so that hinge loss is ``max(0, 1 + margin . [w, c])``."""
    y = F.col(label)
    return df.select(
        "example_id",
        F.transform(F.concat(F.col(features), F.array(F.lit(1.0))), lambda v: -y * v).alias("margin"),
    )


def _arrays(batch, col):
    arr = batch.column(col)
    lengths = np.asarray(arr.value_lengths())
    n = int(lengths[0]) if len(lengths) else 0
    flat = np.asarray(arr.values.to_numpy(zero_copy_only=False), dtype=float)
    start = arr.offsets[0].as_py()
    return flat[start : start + n * len(arr)].reshape(len(arr), n)


def _smooth(t, delta):
    """Smoothed hinge of ``t = 1 + m.x``: value, first and second derivative."""
    val = np.where(t >= delta, t - delta / 2, np.where(t > 0, t * t / (2 * delta), 0.0))
    d1 = np.where(t >= delta, 1.0, np.where(t > 0, t / delta, 0.0))
    d2 = np.where((t > 0) & (t < delta), 1.0 / delta, 0.0)
    return val, d1, d2


def _sum_partials(parts: DataFrame) -> np.ndarray:
    """Element-wise sum of the per-task partial vectors ``v`` (one shuffle of positions)."""
    rows = (
        parts.select(F.posexplode("v").alias("pos", "x"))
        .groupBy("pos")
        .agg(F.sum("x").alias("x"))
        .collect()
    )
    out = np.zeros(len(rows))
    for r in rows:
        out[r["pos"]] = r["x"]
    return out


class HingeProblem:
    """Margin rows (``margin array<double>``, width ``n+1``) persisted once for many passes."""

    def __init__(self, margins: DataFrame, gamma: float, width: int):
        self.gamma = float(gamma)
        self.p = width + 1
        self.rows = margins.select("margin").persist(StorageLevel.MEMORY_AND_DISK)
        self.count = self.rows.count()

    def release(self):
        self.rows.unpersist()

    # one pass: gradient and Hessian of the smoothed loss at x
    def _newton_pass(self, x, delta):
        p = self.p
        schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.ArrayType(T.DoubleType()))])

        def part(batches):
            g = np.zeros(p)
            H = np.zeros((p, p))
            f = 0.0
            zone = 0
            for b in batches:
                if b.num_rows == 0:
                    continue
                M = _arrays(b, "margin")
                t = 1.0 + M @ x
                val, d1, d2 = _smooth(t, delta)
                f += float(val.sum())
                g += M.T @ d1
                nz = d2 > 0
                zone += int(nz.sum())
                if nz.any():
                    Mz = M[nz]
                    H += (Mz * d2[nz, None]).T @ Mz
            yield pa.RecordBatch.from_pydict(
                {"k": [0], "v": [np.concatenate([[f, zone], g, H.ravel()]).tolist()]},
                schema=pa.schema([("k", pa.int32()), ("v", pa.list_(pa.float64()))]),
            )

        s = _sum_partials(self.rows.mapInArrow(part, schema))
        self.zone = int(round(s[1]))
        return s[0], s[2 : 2 + p], s[2 + p :].reshape(p, p)

    def _objective_pass(self, points, delta):
        """Smoothed objective at several points in one pass (``delta = 0`` is the exact hinge)."""
        P = np.asarray(points)
        k = len(P)
        schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.ArrayType(T.DoubleType()))])

        def part(batches):
            tot = np.zeros(k)
            for b in batches:
                if b.num_rows == 0:
                    continue
                M = _arrays(b, "margin")
                T_ = 1.0 + M @ P.T
                if delta > 0:
                    tot += _smooth(T_, delta)[0].sum(axis=0)
                else:
                    tot += np.maximum(T_, 0.0).sum(axis=0)
            yield pa.RecordBatch.from_pydict(
                {"k": [0], "v": [tot.tolist()]}, schema=pa.schema([("k", pa.int32()), ("v", pa.list_(pa.float64()))])
            )

        s = _sum_partials(self.rows.mapInArrow(part, schema))
        w = P[:, :-1]
        return s + 0.5 * self.gamma * (w * w).sum(axis=1)

    def _reg(self):
        r = np.full(self.p, self.gamma)
        r[-1] = 0.0
        return r

    def _step_pass(self, x, d, delta):
        """One pass: smoothed objective at every candidate step along ``d``, and
        value, gradient and Hessian at the full step ``x + d``."""
        p = self.p
        P = np.asarray([x + s_ * d for s_ in STEP_CANDIDATES])
        k = len(P)
        xf = x + d
        schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.ArrayType(T.DoubleType()))])

        def part(batches):
            tot = np.zeros(k)
            g = np.zeros(p)
            H = np.zeros((p, p))
            zone = 0
            for b in batches:
                if b.num_rows == 0:
                    continue
                M = _arrays(b, "margin")
                tot += _smooth(1.0 + M @ P.T, delta)[0].sum(axis=0)
                t = 1.0 + M @ xf
                _, d1, d2 = _smooth(t, delta)
                g += M.T @ d1
                nz = d2 > 0
                zone += int(nz.sum())
                if nz.any():
                    Mz = M[nz]
                    H += (Mz * d2[nz, None]).T @ Mz
            yield pa.RecordBatch.from_pydict(
                {"k": [0], "v": [np.concatenate([tot, [zone], g, H.ravel()]).tolist()]},
                schema=pa.schema([("k", pa.int32()), ("v", pa.list_(pa.float64()))]),
            )

        s_ = _sum_partials(self.rows.mapInArrow(part, schema))
        vals = s_[:k] + 0.5 * self.gamma * (P[:, :-1] ** 2).sum(axis=1)
        zone = int(round(s_[k]))
        g = s_[k + 1 : k + 1 + p]
        H = s_[k + 1 + p :].reshape(p, p)
        return vals, P, vals[0] - 0.5 * self.gamma * float(xf[:-1] @ xf[:-1]), zone, g, H

    def newton(self, x, delta, max_iter=60, tol=1e-9):
        """Damped Newton on the smoothed objective.

        Each iteration is one pass: the line search's candidate values and the
        derivatives at the full step come together; a shorter accepted step
        costs one more pass for its derivatives.
        """
        reg = self._reg()
        mu = 0.0
        f, g, H = self._newton_pass(x, delta)
        for _ in range(max_iter):
            gt = g + reg * x
            Ht = H + np.diag(reg)
            scale = max(1.0, float(np.abs(Ht).max()))
            f0 = f + 0.5 * float(x[:-1] @ (self.gamma * x[:-1]))
            moved = False
            for _ in range(12):
                A_ = Ht + (mu + 1e-12 * scale) * np.eye(self.p)
                try:
                    d = -np.linalg.solve(A_, gt)
                except np.linalg.LinAlgError:
                    d = -np.linalg.lstsq(A_, gt, rcond=None)[0]
                dec = float(-gt @ d)
                if dec <= tol * max(1.0, abs(f0)):
                    return x
                vals, cands, f_full, zone, g_full, H_full = self._step_pass(x, d, delta)
                ok = [i for i, v in enumerate(vals) if v <= f0 - 1e-4 * STEP_CANDIDATES[i] * dec]
                if ok:
                    i = ok[0]
                    x = cands[i]
                    if i == 0:
                        f, g, H = f_full, g_full, H_full
                        self.zone = zone
                        mu = mu / 10
                    else:
                        f, g, H = self._newton_pass(x, delta)
                    moved = True
                    break
                mu = max(mu * 100, 1e-6 * scale)
            if not moved:
                return x
        return x

    def _t(self, x):
        return F.lit(1.0) + F.aggregate(
            F.zip_with("margin", F.array(*[F.lit(float(e)) for e in x]), lambda a, b: a * b), F.lit(0.0),
            lambda s_, e: s_ + e,
        )

    def exact_polish(self, x, delta):
        """Exact optimum near ``x``, from the rows close to the margin.

        Rows with ``|1 + m.x| < band`` are gathered, equal ones as one row with a weight;
        the band narrows with ``delta``.  Rows beyond it keep their side (full or zero dual
        weight) and enter as one summed vector.  A pass then checks that none of them
        changed side.  Returns None when that check fails, or while more different rows
        lie in the band than the Spark driver should hold.
        """
        p = self.p
        band = min(1e-2, 20 * delta)
        tagged = self.rows.select("margin", self._t(x).alias("t"))
        near = tagged.where(F.abs(F.col("t")) < band).groupBy("margin").count().limit(MAX_MARGIN_ROWS + 1).collect()
        if len(near) > MAX_MARGIN_ROWS:
            return None
        rows = np.array([r["margin"] for r in near], dtype=float).reshape(-1, p)
        agg = tagged.where(F.col("t") >= band).agg(*[F.sum(F.col("margin")[j]).alias(f"s{j}") for j in range(p)]).first()
        settled = np.array([agg[f"s{j}"] or 0.0 for j in range(p)])
        weights = np.array([r["count"] for r in near], dtype=float)
        found, exact = hinge_minimum(rows, weights, settled, self._reg(), np.zeros(p), x, delta)
        if not exact:
            return None
        bad = self.rows.select(self._t(x).alias("t0"), self._t(found).alias("t1")).where(
            ((F.col("t0") >= band) & (F.col("t1") < 0)) | ((F.col("t0") <= -band) & (F.col("t1") > 0))
        )
        return found if bad.limit(1).count() == 0 else None

    def objective(self, x) -> float:
        return float(self._objective_pass([x], 0.0)[0])

    def solve(self) -> tuple[np.ndarray, float, bool]:
        """The optimum, its objective, and whether the exact solution passed its check."""
        x = np.zeros(self.p)
        delta = 1.0
        while delta >= 1e-8:
            x = self.newton(x, delta)
            # few different rows sit on the margin at the optimum, but any of them may repeat often
            cand = self.exact_polish(x, delta) if self.zone <= 4 * self.p or delta <= 1e-3 else None
            if cand is not None:
                return cand, self.objective(cand), True
            delta /= 10.0
        return x, self.objective(x), False


def fit_hinge(margins: DataFrame, gamma: float, width: int) -> tuple[np.ndarray, float, float]:
    """(w, c, objective) of the linear SVM over margin rows."""
    return fit_hinge_many(margins, [gamma], width)[0][:3]


def fit_hinge_many(margins: DataFrame, gammas, width: int) -> list[tuple[np.ndarray, float, float, bool]]:
    """(w, c, objective, exact) for each L2 weight over the same margin rows, persisted once."""
    prob = HingeProblem(margins, gammas[0] if gammas else 1.0, width)
    out = []
    try:
        for g in gammas:
            prob.gamma = float(g)
            x, f, exact = prob.solve()
            out.append((x[:-1], float(x[-1]), f, exact))
    finally:
        prob.release()
    return out
