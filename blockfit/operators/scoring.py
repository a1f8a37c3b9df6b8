"""Scoring rows with saved models: matrix products and error aggregates.

The saved models form a small local matrix ``B`` (``n x k``).  It is read once
to the Spark driver and travels with the tasks: no join and no shuffle of rows.
The scores of one model are an expression in the scan's stage; products and error
sums multiply each batch by the whole matrix, so one pass serves any number of models.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfit.functions.vectors import dot_const
from blockfit.operators.stats import list_matrix, sum_partial_vectors
from blockfit.sources.models import valid_models

# Most models in one array expression (each adds n literals).
MAX_LOCAL_MODELS = 512
# Most scores of one Arrow batch.
SCORES_AT_ONCE = 4_000_000


@dataclass(frozen=True)
class LocalModel:
    model_id: int
    weights: tuple
    intercept: float


def local_models(models: DataFrame, width: int) -> list[LocalModel]:
    """Valid models of a width, ordered by id, as local vectors."""
    v = valid_models(models, width).select("model_id", "coefficients", "intercept0")
    rows = v.orderBy("model_id").collect()
    return [LocalModel(int(r["model_id"]), tuple(float(x) for x in r["coefficients"]), float(r["intercept0"])) for r in rows]


def chunks(models: Sequence[LocalModel], size: int = MAX_LOCAL_MODELS) -> Iterable[Sequence[LocalModel]]:
    for i in range(0, len(models), size):
        yield models[i : i + size]


def score(features: str | Column, model: LocalModel, intercept: bool = True) -> Column:
    s = dot_const(features, model.weights)
    return s + F.lit(model.intercept) if intercept else s


def score_matrix(rows: DataFrame, row_id: str, models: Sequence[LocalModel], width: int, features: str = "features") -> DataFrame:
    """``features . w`` of every row for every model (intercepts ignored): the row's id, ``model_ids`` and ``scores``.

    The matrix of the models travels with the tasks, so the plan does not grow with it.
    """
    ids = np.array([m.model_id for m in models], dtype=np.int64)
    weights = np.array([m.weights for m in models], dtype=float).reshape(len(models), width).T
    at_once = max(1, SCORES_AT_ONCE // max(1, len(ids)))

    def lists(values: np.ndarray, n: int) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(ids)), pa.array(values.ravel()))

    def multiply(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, at_once):
                part = batch.slice(i, at_once)
                scores = list_matrix(part.column(1), width) @ weights
                yield pa.RecordBatch.from_arrays([part.column(0), lists(np.tile(ids, len(part)), len(part)), lists(scores, len(part))],
                                                 [row_id, "model_ids", "scores"])

    kind = rows.schema[row_id].dataType.simpleString()
    return rows.select(row_id, features).mapInArrow(multiply, f"`{row_id}` {kind}, model_ids array<bigint>, scores array<double>")


def squared_errors(rows: DataFrame, models: Sequence[LocalModel], by: str | None = None) -> DataFrame:
    """Rows and ``sum (features . w + intercept - label)^2`` per model, and per value of ``by``, in one pass.

    Each task multiplies its rows by the model matrix and sends on one partial
    sum per model and group.  Without models the result is empty.
    """
    keys = [by] if by else []
    kinds = "".join(f"`{k}` {rows.schema[k].dataType.simpleString()}, " for k in keys)
    width = len(models[0].weights) if models else 0
    weights = np.array([[*m.weights, m.intercept] for m in models], dtype=float).reshape(len(models), width + 1).T
    ids = np.array([m.model_id for m in models], dtype=np.int64)

    def part(batches):
        for batch in batches if len(ids) else ():
            if not batch.num_rows:
                continue
            codes = batch.column(2).dictionary_encode() if keys else None
            code = codes.indices.to_numpy() if keys else np.zeros(batch.num_rows, np.int64)
            features = list_matrix(batch.column(0), width)
            label = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), dtype=float)
            order = np.argsort(code, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(code[order]) != 0))
            counts = np.diff(np.append(first, len(order)))
            for i in range(0, len(ids), 256):
                w = weights[:, i:i + 256]
                error = features[order] @ w[:-1] + w[-1] - label[order, None]
                sums = np.add.reduceat(error * error, first, axis=0)
                k = sums.shape[1]
                columns = [pa.array(np.tile(ids[i:i + 256], len(first))), pa.array(np.repeat(counts, k)), pa.array(sums.ravel())]
                if keys:
                    columns.insert(0, codes.dictionary.take(pa.array(np.repeat(code[order[first]], k))))
                yield pa.RecordBatch.from_arrays(columns, [*keys, "model_id", "n", "s"])

    if by:
        rows = rows.where(F.col(by).isNotNull())
    parts = rows.select("features", "label", *keys).mapInArrow(part, f"{kinds}model_id bigint, n bigint, s double")
    return parts.groupBy(*keys, "model_id").agg(F.sum("n").alias("n_rows"), F.sum("s").alias("sse")).select(
        "model_id", *keys, "n_rows", "sse")


def gradients(rows: DataFrame, models: Sequence[LocalModel], width: int) -> DataFrame:
    """Per model: ``A'(Aw - b)`` (intercepts ignored), all models in one pass.

    Each task multiplies its rows by the local ``n x k`` model matrix with NumPy
    and emits one ``n x k`` partial sum; Spark adds the partials position by
    position.  Only ``n * k`` numbers reach the Spark driver.
    """
    W = np.array([m.weights for m in models], dtype=float).T.reshape(width, len(models))
    k = W.shape[1]

    def part(batches):
        acc = np.zeros((width, k))
        for b in batches:
            if b.num_rows == 0:
                continue
            A = list_matrix(b.column("features"), width)
            y = np.asarray(b.column("label").to_numpy(zero_copy_only=False), dtype=float)
            acc += A.T @ (A @ W - y[:, None])
        yield pa.RecordBatch.from_pydict({"v": [acc.ravel().tolist()]},
                                         schema=pa.schema([("v", pa.list_(pa.float64()))]))

    total = sum_partial_vectors(rows.select("features", "label").mapInArrow(part, "v array<double>"), width * k)
    G = total.reshape(width, k)
    spark = rows.sparkSession
    data = [(m.model_id, [float(v) for v in G[:, i]]) for i, m in enumerate(models)]
    return spark.createDataFrame(data, "model_id bigint, gradient array<double>")
