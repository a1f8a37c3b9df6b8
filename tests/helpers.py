import math

import numpy as np


def plan_of(df) -> str:
    """The physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(digits - mag, digits)) if mag < 6 else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return v


def close_rows(a, b, rel=1e-7, abs_=1e-7):
    """Compare two lists of row tuples after sorting, with float tolerance."""
    assert len(a) == len(b), (len(a), len(b))
    key = lambda r: repr(tuple(x if not isinstance(x, float) else round(x, 3) for x in r[:1]))
    a = sorted(a, key=lambda r: repr(r[:1]))
    b = sorted(b, key=lambda r: repr(r[:1]))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            _close(x, y, rel, abs_)


def _close(x, y, rel, abs_):
    if isinstance(x, (list, tuple, np.ndarray)):
        assert len(x) == len(y), (x, y)
        for p, q in zip(x, y):
            _close(p, q, rel, abs_)
    elif isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            assert x is None and y is None, (x, y)
        else:
            assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (x, y)
    else:
        assert x == y, (x, y)


def design_arrays(duck, labeled=True):
    """Clean design rows as NumPy arrays, computed independently in DuckDB."""
    lab = "AND label IS NOT NULL" if labeled else ""
    df = duck.sql(f"""
        SELECT DISTINCT row_id, source, features, label FROM design_rows
        WHERE features IS NOT NULL AND len(features) = 12
          AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))
          AND (label IS NULL OR isfinite(label)) {lab}
        ORDER BY row_id""").df()
    A = np.stack(df.features.to_numpy()) if len(df) else np.zeros((0, 12))
    return df, A, df.label.to_numpy(dtype=float)


def lasso_kkt(A, b, x, lam, gamma=0.0):
    """Largest violation of the lasso / elastic-net optimality conditions, computed from rows."""
    d = A.T @ (A @ x - b) + gamma * x
    v = np.where(x != 0, np.abs(d + lam * np.sign(x)), np.maximum(np.abs(d) - lam, 0))
    return float(v.max())
