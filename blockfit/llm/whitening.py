"""Principal components and whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

Each step multiplies the centred rows ``X`` by a right vector, takes the result's parts
along all earlier left vectors out, and multiplies the transpose by what is left.  Rows
stay where they are: a left vector is ``X w`` with a known short ``w``, so every task
computes its own part of it, and a step adds up one short vector over all rows.  The
singular values and right vectors of the small bidiagonal matrix give those of ``X``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfit.operators.stats import list_matrix, sum_partial_vectors

#: Part of the largest singular value below which a length counts as zero.
TINY = 1e-14


@dataclass
class Whitening:
    """``count`` rows with per-dimension ``sums``; unit ``components`` in rows with their ``variances``, falling, all positive."""

    count: int
    sums: np.ndarray
    total_variance: float
    components: np.ndarray
    variances: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less their mean; whole numbers lose nothing before the division."""
        return (self.count * rows - self.sums) / self.count

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Uncorrelated coordinates of variance one."""
        return self.centred(rows) @ self.components.T / np.sqrt(self.variances)


def finite(vector: str) -> Column:
    """Whether a vector has components, and all of them are numbers."""
    inf = float("inf")
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < inf), F.lit(False)))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with finite vectors of the most frequent length (the greater of equally frequent ones)."""
    good = rows.where(finite(vector))
    width = good.groupBy(F.size(vector).alias("w")).count().orderBy(F.desc("count"), F.desc("w")).first()
    return good.where(F.size(vector) == (width["w"] if width else 0))


def _add_up(vectors: DataFrame, size: int, part) -> np.ndarray:
    """Sum of ``part(rows)``, a vector of ``size``, over all rows of a one-column table of vectors."""

    def partial(batches):
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                column = batch.column(0)
                total += part(list_matrix(column, len(column.values) // len(column)))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["v"])

    return sum_partial_vectors(vectors.mapInArrow(partial, "v array<double>"), size)


def fit_whitening(rows: DataFrame, vector: str, components: int = 8, seed: int = 42) -> Whitening:
    """The leading principal components of a column of vectors, to the precision of doubles.

    All vectors must be finite and of one length (see :func:`usable`).  Directions without
    variance are no components, so there may be fewer than asked for; none for an empty table.
    """
    vectors = rows.select(F.col(vector).cast("array<double>").alias("x")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
        model = Whitening(n, _add_up(vectors, width, lambda x: x.sum(axis=0)), 0.0, np.zeros((0, width)), np.zeros(0))
        if n:
            square = _add_up(vectors, 1, lambda x: np.square(model.centred(x)).sum(keepdims=True).ravel())
            model.total_variance = float(square[0]) / n
            _bidiagonalise(vectors, model, components, np.random.default_rng(seed))
        return model
    finally:
        vectors.unpersist()


def _bidiagonalise(vectors: DataFrame, model: Whitening, wanted: int, rng) -> None:
    width = len(model.sums)
    largest = np.sqrt(model.total_variance * model.count)
    right = np.zeros((0, width))  # right vectors v
    short = np.zeros((0, width))  # w of every left vector u = X w
    back = np.zeros((0, width))  # X'u of every left vector
    diagonal, above = [], []

    def without(v, basis):
        for _ in range(2):
            v = v - basis.T @ (basis @ v)
        return v

    def fresh():
        v = without(rng.standard_normal(width), right)
        return v / np.linalg.norm(v)

    v, beta, restarted = fresh(), 0.0, True
    while largest > 0:
        aim = v - beta * short[-1] if beta else v
        known = len(short)

        def products(x, aim=aim, short=short):
            x = model.centred(x)
            u = x @ aim
            return np.concatenate([x.T @ u, (x @ short.T).T @ u, [u @ u]])

        sums = _add_up(vectors, width + known + 1, products)
        along = sums[width:-1]
        alpha = np.sqrt(max(sums[-1] - along @ along, 0.0))
        if alpha <= TINY * largest:
            if restarted:
                break  # a random new direction has no variance, so none is left
            alpha, u_short, u_back = 0.0, np.zeros(width), np.zeros(width)
        else:
            u_short, u_back = (aim - along @ short) / alpha, (sums[:width] - along @ back) / alpha
        right, short, back = np.vstack([right, v]), np.vstack([short, u_short]), np.vstack([back, u_back])
        diagonal.append(alpha)
        if len(diagonal) == width:
            break
        rest = without(u_back, right)
        beta = np.linalg.norm(rest)
        restarted = beta <= TINY * largest
        if not restarted and len(diagonal) >= wanted:
            left, values, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
            if np.all(beta * np.abs(left[-1, :wanted]) <= TINY * values[0]):
                break
        v, beta = (fresh(), 0.0) if restarted else (rest / beta, beta)
        above.append(beta)
    if diagonal:
        _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[: len(diagonal) - 1], 1))
        keep = np.flatnonzero(values[:wanted] > 1e-12 * values[0])
        found = turned[keep] @ right
        # the entry of greatest size is positive, so that equal tables give equal signs
        found *= np.sign(found[np.arange(len(keep)), np.abs(found).argmax(axis=1)])[:, None]
        model.components, model.variances = found, values[keep] ** 2 / model.count


def whiten(rows: DataFrame, vector: str, model: Whitening, output: str = "whitened") -> DataFrame:
    """``rows`` with their whitened vectors, one entry per component, in a column of their own."""

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.list_(pa.float64()))
        return pa.array(list(model.project(list_matrix(column, len(model.sums)))), pa.list_(pa.float64()))

    return rows.withColumn(output, project(F.col(vector).cast("array<double>")))


def identity_error(whitened: DataFrame, column: str = "whitened", components: int = 8) -> float:
    """Greatest difference between the covariance of whitened vectors and the identity; 0 without vectors."""
    k = components
    sums = _add_up(whitened.select(column), 1 + k + k * k, lambda w: np.concatenate([[len(w)], w.sum(axis=0), (w.T @ w).ravel()]))
    if not k or not sums[0]:
        return 0.0
    mean = sums[1: k + 1] / sums[0]
    return float(np.abs(sums[k + 1:].reshape(k, k) / sums[0] - np.outer(mean, mean) - np.eye(k)).max())
