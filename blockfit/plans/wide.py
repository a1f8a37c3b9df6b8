"""Consensus fits over blocks with more columns than rows, or with rows that are never stored.

A block comes to its task as a record, and ``rows_of`` gives its rows there: it reads
them from the record, or makes them anew.  Only the block's factors are kept, and of a
block of ``h`` rows no more than ``h`` eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockfit.operators.stats import MATRIX_ROW, collect_matrix, matrix_rows
from blockfit.plans.consensus import _arrow_schema, factor_schema

#: Rows and labels of every block of an Arrow batch.
RowsOf = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]


def eigenvectors(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal eigenvectors of ``rows' rows`` (in columns), as many as its rank allows, and their eigenvalues."""
    height, width = rows.shape
    if height < width:
        _, values, vectors = np.linalg.svd(rows, full_matrices=False)
        return vectors.T, values**2
    values, vectors = np.linalg.eigh(rows.T @ rows)
    return vectors, np.maximum(values, 0.0)


def factor_blocks(blocks: DataFrame, rows_of: RowsOf, block_col: str = "block_key") -> DataFrame:
    """The factors of every block that :class:`~blockfit.plans.consensus.ConsensusSquaredLoss` reads."""
    schema = factor_schema(block_col)
    arrow_schema = _arrow_schema(schema)

    def factor(batches):
        for batch in batches:
            for i, (rows, labels) in enumerate(rows_of(batch)):
                vectors, values = eigenvectors(rows)
                lists = [pa.array([v], pa.list_(pa.float64())) for v in (vectors.ravel(), values, rows.T @ labels)]
                yield pa.RecordBatch.from_arrays([batch.column(block_col).slice(i, 1).cast(pa.string()), *lists], schema=arrow_schema)

    return blocks.mapInArrow(factor, schema)


def block_totals(blocks: DataFrame, rows_of: RowsOf) -> tuple[np.ndarray, np.ndarray, float]:
    """``A'A``, ``A'b`` and ``b'b`` over all blocks."""
    schema = T.StructType(MATRIX_ROW)
    arrow_schema = _arrow_schema(schema)

    def add(batches):
        total, count = 0.0, 0
        for batch in batches:
            for rows, labels in rows_of(batch):
                both = np.column_stack([rows, labels])
                total += both.T @ both
                count += len(both)
        if count:
            yield matrix_rows((), count, total, arrow_schema)

    _, total = collect_matrix(blocks.mapInArrow(add, schema))
    return total[:-1, :-1], total[:-1, -1], float(total[-1, -1])


def zero_start(blocks: DataFrame, group_col: str, width: int, block_col: str = "block_key") -> DataFrame:
    """State at zero for problems that each have blocks of their own."""
    zeros = F.array_repeat(F.lit(0.0), width)
    return blocks.select(group_col, F.col(block_col).cast("string").alias(block_col), zeros.alias("x"), zeros.alias("u"))
