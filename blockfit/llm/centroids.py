"""Clusters of whole-number vectors around centroids, found by equal-average equal-variance search.

Centroids are sorted by the mean of their components.  A vector scans them outward from
its own mean.  The scan ends where the difference of the means alone exceeds the best
distance so far, and passes over centroids whose mean and deviation together do.  The
others are compared exactly.  Both bounds hold for every pair, so the nearest is never missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfit.llm.common import stored


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid; ties go to the smaller number."""
    n, width = rows.shape
    k = len(centroids)
    sums, row_sums = centroids.sum(axis=1), rows.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    ranked = sums[order]

    def deviation(x, total):
        return np.sqrt(np.maximum(np.square(x.astype(np.float64)).sum(axis=1) - total.astype(np.float64) ** 2 / width, 0.0))

    spread, row_spread = deviation(centroids, sums)[order], deviation(rows, row_sums)
    best, distance = np.full(n, k), np.full(n, np.iinfo(np.int64).max)
    above = np.searchsorted(ranked, row_sums)
    below = above - 1
    scanning = np.arange(n)
    while len(scanning):
        up, down, mine = above[scanning], below[scanning], row_sums[scanning].astype(np.float64)
        up_gap = np.where(up < k, ranked[np.minimum(up, k - 1)] - mine, np.inf)
        down_gap = np.where(down >= 0, mine - ranked[np.maximum(down, 0)], np.inf)
        rise = up_gap <= down_gap
        gap = np.minimum(up_gap, down_gap)
        # a slight excess keeps rounding from ruling out an equal distance
        limit = distance[scanning].astype(np.float64) * (1 + 1e-9) + 1e-3
        going = gap ** 2 / width <= limit
        scanning, rise, gap, limit = scanning[going], rise[going], gap[going], limit[going]
        at = np.where(rise, above[scanning], below[scanning])
        above[scanning] += rise
        below[scanning] -= ~rise
        close = gap ** 2 / width + (row_spread[scanning] - spread[at]) ** 2 <= limit
        near, number = scanning[close], order[at[close]]
        exact = np.square(rows[near] - centroids[number]).sum(axis=1)
        better = (exact < distance[near]) | (exact == distance[near]) & (number < best[near])
        best[near[better]], distance[near[better]] = number[better], exact[better]
    return best, distance


def cluster(rows: DataFrame, vec_id: str, vector: str, start: list[list[int]], rounds: int = 3) -> tuple[DataFrame, list[list[int]], list[int]]:
    """Assigns vectors of whole numbers to centroids that move to their vectors' means, rounded down, ``rounds`` times.

    Returns the rows' ids with ``cluster`` and squared ``distance``, the final centroids, and
    the sum of the distances in each cluster.  Centroids without vectors stay where they are.
    Repeated rows count as often as they occur.  Every vector must have as many components
    as the centroids of ``start``; without any centroid no row is returned.
    """
    centroids = np.array(start, np.int64)
    kind = rows.schema[vec_id].dataType.simpleString()
    rows = stored(rows.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<long>").alias("x")), "vectors")

    def whole(column: pa.Array, width: int) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    def sums_by_centroid(centroids: np.ndarray) -> dict:
        k, width = centroids.shape

        def add(batches):
            total = np.zeros((k, width + 2), np.int64)
            for batch in batches:
                x = whole(batch.column(0), width)
                number, distance = nearest_centroids(x, centroids)
                for c in np.unique(number):
                    own = number == c
                    total[c] += np.concatenate([[own.sum(), distance[own].sum()], x[own].sum(axis=0)])
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(total[used]), pa.list_(pa.int64()))], ["c", "sums"])

        parts = rows.select("x").mapInArrow(add, "c int, sums array<long>").select("c", F.posexplode("sums").alias("at", "v"))
        found: dict = {}
        for c, at, v in parts.groupBy("c", "at").agg(F.sum(F.col("v").cast("decimal(38,0)"))).collect():
            found.setdefault(c, {})[at] = int(v)
        return found

    for _ in range(rounds if len(centroids) else 0):
        for c, sums in sums_by_centroid(centroids).items():
            centroids[c] = [sums[i] // sums[0] for i in range(2, len(sums))]
    final = sums_by_centroid(centroids) if len(centroids) else {}

    def assign(batches):
        for batch in batches:
            if len(centroids):
                number, distance = nearest_centroids(whole(batch.column("x"), centroids.shape[1]), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number, pa.int32()), pa.array(distance)], [vec_id, "cluster", "distance"])

    placed = rows.mapInArrow(assign, f"`{vec_id}` {kind}, cluster int, distance long")
    return placed, centroids.tolist(), [final[c][1] if c in final else 0 for c in range(len(centroids))]
