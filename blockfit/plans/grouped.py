"""Many small exact fits at once: one per group of rows.

The per-group statistics (one row per group, ``n^2`` values) are solved in a
grouped Arrow function on the executors, so thousands of per-file or per-fold
models never pass through the Spark driver.  Each group's task holds only its
own statistics row, whose size is bounded by its width, not by its rows.
"""

from __future__ import annotations

from typing import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blockfit.plans.exact import solve_quadratic


def solve_groups(
    stats: DataFrame,
    keys: Sequence[str],
    terms: Callable[[dict], tuple],
    extra: Sequence[str] = (),
    with_sse: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Exact coefficients per group as ``(keys..., feature_idx, coef[, sse])`` rows.

    ``terms(row)`` maps a group's statistics row (a dict, including the
    ``extra`` columns) to ``(lam, gamma, lower)`` of that group's problem.
    """
    keys = list(keys)
    carry = list(carry)
    fields = [stats.schema[k] for k in keys] + [stats.schema[c] for c in carry] + [
        T.StructField("feature_idx", T.IntegerType()),
        T.StructField("coef", T.DoubleType()),
    ]
    if with_sse:
        fields.append(T.StructField("sse", T.DoubleType()))
    schema = T.StructType(fields)
    cols = list(dict.fromkeys(keys + ["n_rows", "gram", "atb", "btb"] + list(extra) + carry))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for rec in pdf.to_dict("records"):
            c = np.asarray(rec["atb"], dtype=float)
            n = len(c)
            G = np.asarray(rec["gram"], dtype=float).reshape(n, n)
            lam, gamma, lower = terms(rec)
            x = solve_quadratic(G, c, lam=lam, gamma=gamma, lower=lower)
            sse = float(x @ G @ x - 2 * c @ x + rec["btb"]) if with_sse else None
            for j, v in enumerate(x):
                row = [rec[k] for k in keys] + [rec[k] for k in carry] + [j, float(v)]
                if with_sse:
                    row.append(sse)
                out.append(row)
        return pd.DataFrame(out, columns=schema.names)

    return stats.select(*cols).groupBy(*keys).applyInPandas(solve, schema)
