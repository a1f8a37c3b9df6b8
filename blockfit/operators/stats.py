"""Sufficient statistics of squared loss, per group of rows.

For every group (a source file, a block, a fold...) the Gram matrix ``A'A``,
the cross-product ``A'b``, the label energy ``b'b`` and the row count carry
every squared-loss fit and error figure of that group.  Computing them is the
one pass over the data that a fit needs; everything after it costs
``O(groups * n^2)`` whatever the number of rows.

Two plans:

* narrow vectors (the usual case) use one SQL aggregate of ``n(n+1)/2``
  products.  It runs in whole-stage generated code with map-side partial
  aggregation, so a hot group (one file holding a third of the rows) is
  pre-summed in every task and never lands whole in one task;
* wide or mixed-width vectors use a vectorised ``mapInArrow`` pass that
  accumulates ``[A b]'[A b]`` with NumPy per task and group.  The matrices move
  row by row, not entry by entry, and are added up with NumPy.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQL_MAX_WIDTH = 24


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def gram_statistics(
    df: DataFrame,
    keys: Sequence[str],
    features: str = "features",
    label: str | None = "label",
    width: int | None = None,
) -> DataFrame:
    """Per group of ``keys``: ``n_rows``, ``n_cols``, ``gram`` (row-major), ``atb`` and ``btb``.

    ``features`` must already be validated: every vector of a group has the same
    width, and holds no null or non-finite value.  Pass ``width`` when all rows
    share a known width to use the SQL plan.
    """
    keys = list(keys)
    if width is not None and width <= SQL_MAX_WIDTH:
        return _gram_sql(df, keys, features, label, width)
    return _gram_arrow(df, keys, features, label)


def _gram_sql(df, keys, features, label, n) -> DataFrame:
    f = F.col(features)
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_rows")]
    for p in range(n):
        for q in range(p, n):
            aggs.append(F.sum(f[p] * f[q]).alias(f"g{p}_{q}"))
    if label is not None:
        b = F.col(label)
        aggs += [F.sum(f[p] * b).alias(f"c{p}") for p in range(n)]
        aggs.append(F.sum(b * b).alias("btb"))
    out = df.groupBy(*keys).agg(*aggs)
    gram = F.array(*[F.col(f"g{min(p, q)}_{max(p, q)}") for p in range(n) for q in range(n)])
    cols = [*(F.col(k) for k in keys), F.col("n_rows"), F.lit(n).alias("n_cols"), gram.alias("gram")]
    if label is not None:
        cols += [F.array(*[F.col(f"c{p}") for p in range(n)]).alias("atb"), F.col("btb")]
    return out.select(*cols)


def _gram_arrow(df, keys, features, label) -> DataFrame:
    cols = [*keys, features] + ([label] if label is not None else [])
    schema = T.StructType([*_key_fields(df, keys), *MATRIX_ROW])
    arrow_schema = _arrow_schema(schema)

    def partial(batches):
        held: dict = {}  # key values -> [rows, product], the one used last at the end
        size = 0
        for batch in batches:
            vectors = batch.column(features)
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            values = vectors.values.to_numpy(zero_copy_only=False)
            starts = vectors.offsets.to_numpy()
            labels = batch.column(label).to_numpy(zero_copy_only=False) if label is not None else np.zeros(len(batch))
            groups: dict = {}
            for i, key in enumerate(zip(*(batch.column(k).to_pylist() for k in keys)) if keys else [()] * len(batch)):
                groups.setdefault(key, []).append(i)
            for key, at in groups.items():
                at = np.array(at)
                rows = np.empty((len(at), lengths[at[0]] + 1))
                rows[:, :-1] = values[starts[at][:, None] + np.arange(lengths[at[0]])]
                rows[:, -1] = labels[at]
                total = held.pop(key, None) or [0, np.zeros((rows.shape[1],) * 2)]
                size += 0 if total[0] else total[1].nbytes
                total[0] += len(at)
                total[1] += rows.T @ rows
                held[key] = total
                while size > HELD_BYTES and len(held) > 1:
                    old = next(iter(held))
                    count, product = held.pop(old)
                    size -= product.nbytes
                    yield matrix_rows(old, count, product, arrow_schema)
        for key, (count, product) in held.items():
            yield matrix_rows(key, count, product, arrow_schema)

    sums = sum_matrix_rows(df.select(*cols).mapInArrow(partial, schema), keys)
    whole = sums.groupBy(*keys).agg(F.max("n_rows").alias("n_rows"), F.array_sort(F.collect_list(F.struct("at", "v"))).alias("m"))
    whole = whole.where(F.size("m") > 0).withColumn("n_cols", F.size("m") - 1)
    upper = F.slice("m", F.lit(1), F.col("n_cols"))
    out = [*keys, "n_rows", "n_cols", F.flatten(F.transform(upper, lambda r: F.slice(r["v"], F.lit(1), F.col("n_cols")))).alias("gram")]
    if label is not None:
        out += [F.transform(upper, lambda r: F.element_at(r["v"], -1)).alias("atb"), F.element_at(F.element_at("m", -1)["v"], -1).alias("btb")]
    return whole.select(*out)


#: One row of a summed matrix ``[A b]'[A b]``: its place, its values, and the rows of ``A`` behind it.
MATRIX_ROW = [T.StructField("at", T.IntegerType()), T.StructField("n_rows", T.LongType()), T.StructField("v", T.ArrayType(T.DoubleType()))]
#: Bytes of matrices that a task holds before it passes the one on that it has not used for longest.
HELD_BYTES = 256 << 20


def matrix_rows(key: tuple, count: int, product: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """A matrix as one record per row."""
    n = len(product)
    columns = [pa.array([k] * n, schema.field(i).type) for i, k in enumerate(key)]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(np.arange(n, dtype=np.int32)), pa.array(np.full(n, count)), pa.array(list(product), pa.list_(pa.float64()))], schema=schema)


def sum_matrix_rows(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums of matrix rows (see ``MATRIX_ROW``) with equal ``keys`` and place.

    The rows of one matrix are dealt over many tasks, so a group that many tasks
    hold parts of does not load one of them.  Sorted rows are added up as they
    pass; what moves is in proportion to the matrices.
    """
    by = [*keys, "at"]

    def add(batches):
        held = None
        for batch in batches:
            batch = pa.Table.from_batches([*([held] if held else []), batch]).combine_chunks().to_batches()[0] if len(batch) else batch
            if not len(batch):
                continue
            new = np.zeros(len(batch), bool)
            new[0] = True
            for name in by:
                now, before = batch.column(name).slice(1), batch.column(name).slice(0, len(batch) - 1)
                new[1:] |= pc.fill_null(pc.not_equal(now, before), False).to_numpy(zero_copy_only=False)
                new[1:] |= now.is_null().to_numpy(zero_copy_only=False) != before.is_null().to_numpy(zero_copy_only=False)
            first = np.flatnonzero(new)
            counts = np.add.reduceat(batch.column("n_rows").to_numpy(), first)
            widths = batch.column("v").value_lengths().to_numpy()[first]
            of = np.cumsum(new) - 1
            sums: list = [None] * len(first)
            for width in np.unique(widths):
                groups = np.flatnonzero(widths == width)
                at = np.flatnonzero(widths[of] == width)
                rows = batch.column("v").take(pa.array(at)).flatten().to_numpy().reshape(len(at), width)
                for group, total in zip(groups, np.add.reduceat(rows, np.searchsorted(of[at], groups))):
                    sums[group] = total
            done = batch.take(pa.array(first))
            done = pa.RecordBatch.from_arrays(
                [*(done.column(name) for name in by), pa.array(counts), pa.array(sums, pa.list_(pa.float64()))], schema=done.schema)
            yield done.slice(0, len(done) - 1)
            held = done.slice(len(done) - 1)
        if held:
            yield held

    return parts.repartition(*by).sortWithinPartitions(*by).mapInArrow(add, parts.schema)


def collect_matrix(parts: DataFrame) -> tuple[int, np.ndarray]:
    """The sum over all tasks of one matrix ``[A b]'[A b]`` given as rows, and how many rows of ``A`` it covers."""
    rows = sorted(sum_matrix_rows(parts, []).collect(), key=lambda r: r["at"])
    return (rows[0]["n_rows"] if rows else 0), np.array([r["v"] for r in rows]).reshape(len(rows), len(rows))


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def sum_arrays(
    df: DataFrame,
    keys: Sequence[str],
    arrays: Sequence[str],
    scalars: dict | None = None,
    keep: dict | None = None,
) -> DataFrame:
    """Element-wise sums of array columns per group, for arrays of any width.

    Arrays are exploded to ``(group, position)`` rows, summed with partial
    aggregation, and put back together in position order.  No group is ever
    collected whole: a group's regrouped row holds one array of its own width.
    """
    keys = list(keys)
    scalars = scalars or {}
    keep = keep or {}
    pieces = []
    for a in arrays:
        e = df.select(*keys, F.posexplode(a).alias("pos", "v"))
        s = e.groupBy(*keys, "pos").agg(F.sum("v").alias("v"))
        g = s.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("_s"))
        pieces.append(g.select(*keys, F.transform("_s", lambda t: t["v"]).alias(a)))
    head_aggs = [F.sum(v).alias(k) for k, v in scalars.items()] + [F.max(v).alias(k) for k, v in keep.items()]
    out = df.groupBy(*keys).agg(*head_aggs) if head_aggs else df.select(*keys).distinct()
    for p in pieces:
        out = out.join(p, keys, "left") if keys else out.crossJoin(p)
    return out


def total_statistics(stats: DataFrame, keys: Sequence[str] = (), width: int | None = None) -> DataFrame:
    """Sum per-group statistics over groups (to ``keys``, or to one row)."""
    keys = list(keys)
    has_label = "atb" in stats.columns
    if width is not None and width <= SQL_MAX_WIDTH:
        aggs = [F.sum("n_rows").alias("n_rows"), F.max("n_cols").alias("n_cols"),
                F.array(*[F.sum(F.col("gram")[i]) for i in range(width * width)]).alias("gram")]
        if has_label:
            aggs += [F.array(*[F.sum(F.col("atb")[i]) for i in range(width)]).alias("atb"),
                     F.sum("btb").alias("btb")]
        return stats.groupBy(*keys).agg(*aggs)
    return sum_arrays(stats, keys, ["gram"] + (["atb"] if has_label else []),
                      scalars={"n_rows": "n_rows", **({"btb": "btb"} if has_label else {})},
                      keep={"n_cols": "n_cols"})


def list_matrix(arr, width: int) -> np.ndarray:
    """Rows of a fixed-width Arrow list column as a dense ``rows x width`` matrix."""
    flat = np.asarray(arr.values.to_numpy(zero_copy_only=False), dtype=float)
    start = arr.offsets[0].as_py()
    return flat[start : start + width * len(arr)].reshape(len(arr), width)


def sum_partial_vectors(parts: DataFrame, size: int, col: str = "v") -> np.ndarray:
    """Element-wise sum of per-task partial vectors: one shuffle of positions, ``size`` numbers back."""
    rows = parts.select(F.posexplode(col).alias("pos", "x")).groupBy("pos").agg(F.sum("x").alias("x")).collect()
    out = np.zeros(size)
    for r in rows:
        out[r["pos"]] = r["x"]
    return out
