"""Penalties and constraints: their values and proximal maps.

``prox(v, rho)`` is ``argmin_x g(x) + (rho/2)|x - v|^2``, so ``rho`` acts as a
weight and the L1 threshold is ``lambda / rho``.  Each penalty offers the map on
NumPy arrays (used inside fitting tasks and on the small shared model) and as a
Spark column expression (used by the table operators that shrink, clip or
score stored vectors).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from blockfit.functions.vectors import _col


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


class Penalty:
    """A convex penalty ``g`` with a value and a proximal map."""

    name = "penalty"

    def value(self, x: np.ndarray) -> float:
        raise NotImplementedError

    def prox(self, v: np.ndarray, rho: float) -> np.ndarray:
        raise NotImplementedError

    def prox_column(self, v, rho) -> Column:
        raise NotImplementedError

    def value_column(self, v) -> Column:
        raise NotImplementedError

    # Settings the exact small solver understands: (lam, gamma, lower bound).
    def exact_terms(self):
        return None


@dataclass(frozen=True)
class L1(Penalty):
    """``lam * |x|_1``; prox is soft thresholding at ``lam / rho``."""

    lam: float
    name = "l1"

    def value(self, x):
        return float(self.lam * np.abs(x).sum())

    def prox(self, v, rho):
        t = self.lam / rho
        return v - np.clip(v, -t, t)

    def prox_column(self, v, rho) -> Column:
        t = _as_col(self.lam) / _as_col(rho)
        return F.transform(_col(v), lambda e: e - F.greatest(F.least(e, t), -t))

    def value_column(self, v) -> Column:
        return F.lit(float(self.lam)) * F.aggregate(_col(v), F.lit(0.0), lambda s, e: s + F.abs(e))

    def exact_terms(self):
        return (self.lam, 0.0, None)


@dataclass(frozen=True)
class RidgeFreeIntercept(Penalty):
    """``(gamma/2) |w|^2`` of a model ``[w, c]`` whose last entry, the intercept, is free."""

    gamma: float
    name = "l2"

    def value(self, x):
        return 0.5 * self.gamma * float(x[:-1] @ x[:-1])

    def prox(self, v, rho):
        return np.append(v[:-1] / (1 + self.gamma / rho), v[-1])


@dataclass(frozen=True)
class ElasticNet(Penalty):
    """``lam * |x|_1 + (gamma/2) |x|^2``; prox is soft thresholding over ``1 + gamma/rho``."""

    lam: float
    gamma: float
    name = "elastic_net"

    def value(self, x):
        return float(self.lam * np.abs(x).sum() + 0.5 * self.gamma * np.dot(x, x))

    def prox(self, v, rho):
        t = self.lam / rho
        return (v - np.clip(v, -t, t)) / (1.0 + self.gamma / rho)

    def prox_column(self, v, rho) -> Column:
        rho = _as_col(rho)
        t = _as_col(self.lam) / rho
        d = F.lit(1.0) + _as_col(self.gamma) / rho
        return F.transform(_col(v), lambda e: (e - F.greatest(F.least(e, t), -t)) / d)

    def value_column(self, v) -> Column:
        return F.aggregate(
            _col(v),
            F.lit(0.0),
            lambda s, e: s + F.lit(float(self.lam)) * F.abs(e) + F.lit(0.5 * self.gamma) * e * e,
        )

    def exact_terms(self):
        return (self.lam, self.gamma, None)


@dataclass(frozen=True)
class LowerBound(Penalty):
    """Indicator of ``x_j >= bound`` for every j; prox clips from below (rho is irrelevant)."""

    bound: float
    name = "geq"

    def value(self, x):
        return 0.0 if bool(np.all(x >= self.bound)) else float("inf")

    def prox(self, v, rho):
        return np.maximum(v, self.bound)

    def prox_column(self, v, rho=None) -> Column:
        return F.transform(_col(v), lambda e: F.greatest(e, F.lit(float(self.bound))))

    def feasible_column(self, v) -> Column:
        return F.forall(_col(v), lambda e: e >= F.lit(float(self.bound)))

    def value_column(self, v) -> Column:
        return F.when(self.feasible_column(v), F.lit(0.0)).otherwise(F.lit(float("inf")))

    def exact_terms(self):
        return (0.0, 0.0, self.bound)


@dataclass(frozen=True)
class NoPenalty(Penalty):
    """No penalty: the model is free and the prox is the identity."""

    name = "zero"

    def value(self, x):
        return 0.0

    def prox(self, v, rho):
        return np.array(v, dtype=float, copy=True)

    def prox_column(self, v, rho=None) -> Column:
        return _col(v)

    def value_column(self, v) -> Column:
        return F.lit(0.0)

    def exact_terms(self):
        return (0.0, 0.0, None)


@dataclass(frozen=True)
class Ridge(Penalty):
    """``(gamma/2) |x|^2`` over all positions but the ``free`` ones (an intercept)."""

    gamma: float
    free: tuple = field(default_factory=tuple)
    name = "l2"

    def _mask(self, n):
        m = np.ones(n)
        for j in self.free:
            m[j] = 0.0
        return m

    def value(self, x):
        m = self._mask(len(x))
        return float(0.5 * self.gamma * np.dot(m * x, x))

    def prox(self, v, rho):
        m = self._mask(len(v))
        return v / (1.0 + m * self.gamma / rho)


@dataclass(frozen=True)
class CustomPenalty(Penalty):
    """A user penalty given by its value and proximal map on NumPy vectors."""

    value_fn: Callable[[np.ndarray], float]
    prox_fn: Callable[[np.ndarray, float], np.ndarray]
    name = "custom"

    def value(self, x):
        return float(self.value_fn(np.asarray(x, dtype=float)))

    def prox(self, v, rho):
        return np.asarray(self.prox_fn(np.asarray(v, dtype=float), float(rho)), dtype=float)


def penalty_from_name(name: str | None, lam=None, gamma=None, bound=None) -> Penalty | None:
    """Build a penalty from a request's name and parameters; None for unknown names."""
    if name is None:
        return None
    key = name.strip().lower()
    if key == "l1":
        return L1(float(lam))
    if key == "elastic_net":
        return ElasticNet(float(lam), float(gamma))
    if key == "geq":
        return LowerBound(float(bound))
    if key == "zero":
        return NoPenalty()
    return None
