"""Least squares by a tree of QR factorisations.

``A'A`` squares the condition number of ``A``, so columns that are nearly dependent lose all
their digits in it.  Here every task reduces its rows ``[A b]`` to a triangle of the same
length, and triangles are stacked and reduced again until one is left.  Rows never move.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfit.operators.stats import list_matrix
from blockfit.session import default_parallelism

#: Rows that are reduced at once.
ROWS_AT_ONCE = 4096


def triangle(rows: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The triangle of earlier rows after more of them."""
    for i in range(0, len(rows), ROWS_AT_ONCE):
        above = np.linalg.qr(np.vstack([above, rows[i:i + ROWS_AT_ONCE]]), mode="r")
    return above


def fit_orthogonal(rows: DataFrame, width: int, features: str = "features", label: str = "label") -> np.ndarray:
    """Coefficients of least squares over validated rows; the shortest solution where columns are dependent, zeros without rows."""
    size = width + 1

    def packed(total):
        return pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["r"])

    def reduce_rows(batches):
        total = np.zeros((0, size))
        for batch in batches:
            if batch.num_rows:
                total = triangle(np.column_stack([list_matrix(batch.column(0), width), batch.column(1).to_numpy(zero_copy_only=False)]), total)
        if len(total):
            yield packed(total)

    def reduce_triangles(batches):
        total = np.zeros((0, size))
        for batch in batches:
            for r in batch.column(0):
                total = triangle(r.values.to_numpy().reshape(-1, size), total)
        if len(total):
            yield packed(total)

    parts = rows.select(F.col(features), F.col(label).cast("double")).mapInArrow(reduce_rows, "r array<double>")
    # as many tasks as each then leaves to the driver
    parts = parts.repartition(math.isqrt(default_parallelism(rows.sparkSession)) or 1).mapInArrow(reduce_triangles, "r array<double>")
    total = np.zeros((0, size))
    for r in parts.collect():
        total = triangle(np.array(r["r"]).reshape(-1, size), total)
    if not len(total):
        return np.zeros(width)
    # columns of one length make "nearly dependent" independent of their units
    scale = np.linalg.norm(total[:, :width], axis=0)
    scale[scale == 0] = 1.0
    return np.linalg.lstsq(total[:, :width] / scale, total[:, width], rcond=width * np.finfo(float).eps)[0] / scale
