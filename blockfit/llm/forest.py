"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

Rows are dealt into blocks.  Each block hashes its vectors to long bit strings,
one for every tree, and sorts them.  A query descends every tree to the rows
that share its longest prefixes and then ascends all trees in step, one bit at a
time, until enough rows share a prefix of that length in some tree.  Those
candidates are compared on the original vectors, and each query keeps its best
over all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 32


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equal-length lists of numbers as rows of doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


class PrefixForest:
    """Sorted bit strings of one block's vectors, for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((trees, vectors.shape[1], BITS))
        self.rows, self.codes = [], []
        for planes in self.planes:
            codes = self._codes(vectors, planes)
            order = np.argsort(codes, kind="stable")
            self.rows.append(order)
            self.codes.append(codes[order])

    @staticmethod
    def _codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (vectors @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query the rows that share a prefix with it, as long as gives ``wanted`` finds over all trees."""
        own = [self._codes(queries, planes) for planes in self.planes]
        depth = np.full(len(queries), BITS)
        going = np.ones(len(queries), bool)
        low, high = (np.zeros((len(self.codes), len(queries)), np.int64) for _ in range(2))
        while going.any():
            drop = BITS - depth[going]
            for t, codes in enumerate(self.codes):
                prefix = own[t][going] >> drop
                low[t, going] = np.searchsorted(codes, prefix << drop)
                high[t, going] = np.searchsorted(codes, (prefix + 1) << drop)
            going &= ((high - low).sum(axis=0) < wanted) & (depth > 0)
            depth[going] -= 1
        for q in range(len(queries)):
            hit = np.zeros(len(self.rows[0]), bool)
            for rows, a, b in zip(self.rows, low[:, q], high[:, q]):
                hit[rows[a:b]] = True
            yield np.flatnonzero(hit)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(rows: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 5,
            trees: int = 64, effort: float = 0.5, rows_per_block: int = 16_384, queries_per_block: int = 16_384,
            seed: int = 42) -> DataFrame:
    """The ``k`` nearest found of each query row: ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``.

    ``score`` is the cosine in double precision; ties go to the smaller id.  A
    query is never its own neighbour.  Null, zero and non-finite vectors take no
    part, nor do rows without an id.  Vectors of different lengths only meet
    their own kind.  ``effort`` is the number of finds over all trees at which a
    query stops ascending, as a share of a block's rows; repeated finds count.
    """
    kind = rows.schema[vec_id].dataType.simpleString()
    good = rows.where(usable(vector) & F.col(vec_id).isNotNull())
    good = good.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"),
                       F.coalesce(is_query, F.lit(False)).alias("q"), F.size(vector).alias("width"))
    n, asked = good.agg(F.count(F.lit(1)), F.count(F.when(F.col("q"), 1))).first()
    row_blocks, query_blocks = -(-n // rows_per_block) or 1, -(-asked // queries_per_block) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int")).withColumn(other, every)

    index = dealt(good, "rb", row_blocks, "qb", query_blocks)
    queries = dealt(good.where("q"), "qb", query_blocks, "rb", row_blocks)

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        ids, wanted = block.column("id"), asked.column("id")
        order = pc.sort_indices(ids)
        block, ids = block.take(order), ids.take(order)
        name = ids.to_numpy(zero_copy_only=False)
        out: list[tuple] = []
        if len(block) and len(asked):
            found, points = matrix(block.column("v").combine_chunks()), matrix(asked.column("v").combine_chunks())
            # scaling by the largest component keeps squares of extreme values finite
            found, points = (x / np.abs(x).max(axis=1, keepdims=True) for x in (found, points))
            norms = np.sqrt((found * found).sum(axis=1))
            forest = PrefixForest(found, trees, seed)
            # each tree finds a row once at most, so these finds are of more than k rows
            enough = max((k + 1) * trees, int(effort * len(block)))
            for q, near in enumerate(forest.candidates(points, enough)):
                own = wanted[q].as_py()
                near = near[name[near] != own]
                score = (found[near] * points[q]).sum(axis=1) / (norms[near] * np.sqrt((points[q] * points[q]).sum()))
                best = np.lexsort((near, -score))[:k]
                out += [(own, int(near[b]), float(score[b])) for b in best]
        own, near, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(own, wanted.type), vec_id: ids.take(pa.array(near, pa.int64())).combine_chunks(),
                         "score": pa.array(score, pa.float64())})

    keys = ["rb", "qb", "width"]
    found = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(
        search, f"query_id {kind}, `{vec_id}` {kind}, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("far"), F.col(vec_id).alias("near")))), 1, k).alias("best"))
    best = best.select("query_id", F.posexplode("best").alias("at", "b"))
    return best.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("b.near").alias(vec_id),
                       (-F.col("b.far")).alias("score"))
