"""Exact solves of small quadratic problems from aggregated statistics.

Every squared-loss fit in this package reduces, after one distributed pass, to

    minimize  1/2 x'Hx - c'x + lam |x|_1      subject to  x >= lower (optional)

with ``H = A'A + gamma I`` and ``c = A'b`` of size ``n x n`` and ``n``.  These
helpers run where that small problem lives (a task for a group, or the Spark
driver for one model) and never see rows.

The solver runs coordinate descent and then *polishes*: it takes the support
and signs the descent found, solves the reduced linear system exactly and keeps
the result only if it passes the optimality (KKT) conditions.  Coefficients
that are zero at the optimum come out exactly 0, and coefficients held at a
bound come out exactly equal to it.
"""

from __future__ import annotations

import math

import numpy as np


def _lstsq(M: np.ndarray, r: np.ndarray) -> np.ndarray:
    if M.size == 0:
        return np.zeros(0)
    try:
        return np.linalg.solve(M, r)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(M, r, rcond=None)[0]


def kkt_violation(H, c, x, lam=0.0, lower=None) -> float:
    """Largest violation of the optimality conditions at ``x`` (0 at the optimum)."""
    g = H @ x - c
    if lower is None:
        nz = x != 0
        v = np.where(nz, np.abs(g + lam * np.sign(x)), np.maximum(np.abs(g) - lam, 0.0))
    else:
        at = x <= lower
        # free coordinates need g + lam*sign(x) = 0; held ones need g + lam*sign(lower) >= 0
        sub = g + lam * np.sign(x)
        v = np.where(at, np.maximum(-sub, 0.0), np.abs(sub))
        v = np.where(x < lower, np.inf, v)
    return float(v.max()) if v.size else 0.0


def _scale(H, c, lam) -> float:
    return float(max(np.abs(c).max(initial=0.0), np.abs(H).max(initial=0.0), lam, 1e-300))


def _polish(H, c, x, lam, lower):
    n = len(c)
    if lower is None:
        s = np.sign(x)
        free = s != 0
        y = np.zeros(n)
        if free.any():
            idx = np.flatnonzero(free)
            y[idx] = _lstsq(H[np.ix_(idx, idx)], c[idx] - lam * s[idx])
            if np.any(np.sign(y[idx]) != s[idx]):
                return None
        return y
    free = x > lower
    y = np.full(n, float(lower))
    if free.any():
        idx = np.flatnonzero(free)
        held = np.flatnonzero(~free)
        rhs = c[idx] - lam * np.sign(x[idx]) - H[np.ix_(idx, held)] @ y[held]
        y[idx] = _lstsq(H[np.ix_(idx, idx)], rhs)
        if np.any(y[idx] <= lower):
            return None
    return y


def solve_quadratic(
    G,
    c,
    lam: float = 0.0,
    gamma: float = 0.0,
    lower: float | None = None,
    x0=None,
    tol: float = 1e-12,
    max_sweeps: int = 200_000,
) -> np.ndarray:
    """Exact minimizer of ``1/2 x'(G + gamma I)x - c'x + lam|x|_1`` subject to ``x >= lower``."""
    G = np.asarray(G, dtype=float)
    c = np.asarray(c, dtype=float)
    n = len(c)
    H = G + gamma * np.eye(n) if gamma else G.copy()
    if n == 0:
        return np.zeros(0)
    if lam == 0 and lower is None:
        return _lstsq(H, c)
    x = np.zeros(n) if x0 is None else np.array(x0, dtype=float)
    if lower is not None:
        x = np.maximum(x, lower)
    diag = np.diag(H).copy()
    grad = H @ x - c
    scale = _scale(H, c, lam)
    kkt_tol = 1e-9 * scale * max(1.0, float(np.abs(x).max(initial=0.0)))
    for sweep in range(1, max_sweeps + 1):
        biggest = 0.0
        for j in range(n):
            hjj = diag[j]
            if hjj <= 0:
                continue
            r = hjj * x[j] - grad[j]
            new = (r - min(max(r, -lam), lam)) / hjj
            if lower is not None and new < lower:
                new = lower
            d = new - x[j]
            if d != 0.0:
                grad += H[:, j] * d
                x[j] = new
                biggest = max(biggest, abs(d) * math.sqrt(hjj))
        if sweep % 5 == 0 or biggest <= tol * math.sqrt(scale):
            y = _polish(H, c, x, lam, lower)
            if y is not None:
                kkt_tol = 1e-9 * scale * max(1.0, float(np.abs(y).max(initial=0.0)))
                if kkt_violation(H, c, y, lam, lower) <= kkt_tol:
                    return y
            if biggest <= tol * math.sqrt(scale) * 1e-3:
                break
    return x


def whitening(G: np.ndarray) -> np.ndarray:
    """Columns ``W`` with ``W W' = G^-1`` (the pseudo-inverse if ``G`` is singular), so that a row's leverage is ``|W'a|^2``."""
    scale = np.sqrt(np.where(np.diag(G) > 0, np.diag(G), 1.0))
    values, vectors = np.linalg.eigh(G / np.outer(scale, scale))
    kept = values > 1e-13 * values.max(initial=0.0)
    return vectors[:, kept] / np.sqrt(values[kept]) / scale[:, None]


def solve_penalty(G, c, penalty) -> np.ndarray:
    """Exact solve for a penalty from :mod:`blockfit.functions.penalties`."""
    terms = penalty.exact_terms() if penalty is not None else (0.0, 0.0, None)
    if terms is None:
        raise ValueError(f"no exact solve for penalty {penalty!r}")
    lam, gamma, lower = terms
    return solve_quadratic(G, c, lam=lam, gamma=gamma, lower=lower)


def is_optimal(G, c, penalty, x) -> bool:
    """Whether ``x`` meets the optimality conditions of a penalty's problem, up to rounding."""
    lam, gamma, lower = penalty.exact_terms()
    H = np.asarray(G, dtype=float) + gamma * np.eye(len(c))
    size = max(1.0, float(np.abs(x).max(initial=0.0)))
    return bool(kkt_violation(H, c, x, lam, lower) <= 1e-8 * size * _scale(H, c, lam))


def squared_loss_value(G, c, btb, x) -> float:
    """``|Ax - b|^2`` from ``G = A'A``, ``c = A'b`` and ``btb = b'b`` (not halved)."""
    x = np.asarray(x, dtype=float)
    return float(x @ G @ x - 2.0 * c @ x + btb)
