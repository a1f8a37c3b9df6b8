"""Reproducible random matrices generated on the executors.

Each value is a hash of ``(seed, row, column)`` mapped to ``[0, 1)``, so a
matrix does not depend on partitioning or on which task computes it, and any
row can be regenerated alone.  Planted labels ``b = A w`` come from a model
drawn the same way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# 2^-53: maps the top 53 bits of a 64-bit hash to a double in [0, 1).
_UNIT = 1.0 / 9007199254740992.0


def uniform(seed: int, row: Column, col: Column) -> Column:
    h = F.xxhash64(F.lit(int(seed)), row, col)
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(_UNIT)


def random_matrix(spark: SparkSession, n_rows: int, n_cols: int, seed: int, partitions: int | None = None) -> DataFrame:
    """``(row_id, features)`` with ``n_rows`` rows of ``n_cols`` uniform [0, 1) values."""
    rows = spark.range(0, n_rows, 1, partitions) if partitions else spark.range(n_rows)
    feats = F.transform(F.sequence(F.lit(0), F.lit(n_cols - 1)), lambda j: uniform(seed, F.col("id"), j))
    return rows.select(F.col("id").alias("row_id"), feats.alias("features"))


def random_vector(spark: SparkSession, n: int, seed: int) -> list[float]:
    """A planted model: ``n`` uniform values drawn from the same hash (row -1)."""
    rows = spark.range(n).select(F.col("id"), uniform(seed, F.lit(-1).cast("long"), F.col("id")).alias("v"))
    return [r["v"] for r in rows.orderBy("id").collect()]


def plant_labels(matrix: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``label = features . weights`` (noiseless)."""
    from blockfit.functions.vectors import dot_const

    return matrix.withColumn("label", dot_const("features", weights))


# Constants of the public XXH64 hash, which Spark's xxhash64 applies value by value.
PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _finished(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(33)) * PRIMES[1]
    h = (h ^ h >> np.uint64(29)) * PRIMES[2]
    return h ^ h >> np.uint64(32)


def _with_long(h: np.ndarray, value: np.ndarray) -> np.ndarray:
    h = h + PRIMES[4] + np.uint64(8) ^ _turned(value * PRIMES[1], 31) * PRIMES[0]
    return _finished(_turned(h, 27) * PRIMES[0] + PRIMES[3])


def _with_int(h: np.ndarray, value: np.ndarray) -> np.ndarray:
    h = h + PRIMES[4] + np.uint64(4) ^ value * PRIMES[0]
    return _finished(_turned(h, 23) * PRIMES[1] + PRIMES[2])


def _of_seed(seed: int) -> np.ndarray:
    """Hash of the seed, which Spark takes as an int where it fits one."""
    start = np.array([42], np.uint64)
    if -(1 << 31) <= seed < 1 << 31:
        return _with_int(start, np.array([seed & 0xFFFFFFFF], np.uint64))
    return _with_long(start, np.array([seed], np.int64).view(np.uint64))


def matrix_block(seed: int, first: int, n_rows: int, n_cols: int) -> np.ndarray:
    """Rows ``first`` to ``first + n_rows`` of :func:`random_matrix`, made where they are used."""
    h = _with_long(_of_seed(seed), np.arange(first, first + n_rows, dtype=np.int64).view(np.uint64))
    return (_with_int(h[:, None], np.arange(n_cols, dtype=np.uint64)) >> np.uint64(11)).astype(np.float64) * _UNIT


def model_vector(seed: int, n: int) -> np.ndarray:
    """The same values as :func:`random_vector`, without a job."""
    h = _with_long(_of_seed(seed), np.array([-1], np.int64).view(np.uint64))
    return (_with_long(h, np.arange(n, dtype=np.uint64)) >> np.uint64(11)).astype(np.float64) * _UNIT
