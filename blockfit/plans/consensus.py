"""Consensus ADMM for squared loss, run as distributed rounds.

The problem is ``minimize sum_i f_i(x) + g(x)`` where block ``i`` holds rows
``A_i, b_i``, ``f_i(x) = 1/2 |A_i x - b_i|^2`` and ``g`` is a penalty.  Each
round, in order:

1. ``u_i <- u_i + x_i - z``                    (dual step, on the executors)
2. ``x_i <- argmin f_i(x) + rho/2 |x - z + u_i|^2``  (local solve, on the executors)
3. ``z <- prox_g(mean_i(x_i + u_i), N rho)``      (on the Spark driver, ``n`` values)

Plan.  The blocks are summarised once into their statistics (see
:mod:`blockfit.operators.stats`) and each block's Gram matrix is factored once
(an eigendecomposition, which serves every ``rho``).  Factors and ``A'b`` lie in
one persisted table; the state of a round is only ``(x, u)`` per problem and block.

Wide blocks.  A block of ``h`` rows and more than ``h`` columns has a Gram matrix of
rank ``h``, so only ``h`` eigenvectors are kept: with ``A'A = V D V'`` the local solve from
``v`` is ``v + V (D + rho I)^-1 (V'A'b - D V'v)``, the matrix inversion lemma in this basis.
Such blocks come as rows, or as instructions to make them, and no square matrix of
their width is ever formed (see :mod:`blockfit.plans.wide`).

Many rounds per job.  With ``w_i = x_i + u_i``, ``S_i = (A_i'A_i + rho I)^-1`` and
``P_i = I - rho S_i``, a round is linear in the shared model::

    w_i <- P_i w_i + S_i A_i'b_i + (I - 2 P_i) z

so the mean of ``w_i`` after ``t`` rounds needs only the means of ``P_i^t``,
``P_i^t S_i A_i'b_i`` and ``P_i^t w_i`` over the blocks.  One pass sums these for a
stretch of rounds, the driver follows the shared model through the stretch, and
a second pass takes every block through the same rounds.  The shared model is then
taken from the blocks' own means.  A stretch ends where ``rho`` changes.  Lineage is
cut with reliable checkpoints in the session's checkpoint folder every few stretches.

Many independent problems (runs, requests) run in the same stretches over the same
blocks: each has a ``group`` value and its own penalty, step schedule, tolerances
and round limit, and stops on its own.

Stopping rule (Boyd et al., section 3.3.1), with ``u'_i`` the updated duals::

    primal   sqrt(sum_i |x_i - z|^2)  <= sqrt(nN) abs_tol + rel_tol max(sqrt(sum_i |x_i|^2), sqrt(N)|z|)
    dual     rho sqrt(N) |z - z_prev| <= sqrt(nN) abs_tol + rel_tol rho sqrt(sum_i |u'_i|^2)

Sums over blocks come from one pass using
``sum_i |v_i - c|^2 = N (sum_j var_pop(v_j) + |mean(v) - c|^2)``, where the
population variances are Spark's numerically stable aggregates.
"""

from __future__ import annotations

import logging
import math
import time
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockfit.functions.penalties import Penalty
from blockfit.session import default_parallelism, shared_dir

log = logging.getLogger(__name__)

# Most rounds of one stretch, and most numbers that its sums may hold per problem.
STRETCH_ROUNDS = 100
STRETCH_VALUES = 250_000
# Most bytes of factors that one Arrow batch, and one task, may hold.
BATCH_BYTES, TASK_BYTES = 64 << 20, 256 << 20

VECTOR = T.ArrayType(T.DoubleType())
STATE_FIELDS = [T.StructField("iteration", T.IntegerType()), T.StructField("x", VECTOR), T.StructField("u", VECTOR)]


@dataclass
class GroupSpec:
    """Settings of one consensus problem.

    ``first_round`` numbers its first round; an ``adaptive`` step changes between stretches.
    """

    penalty: Penalty
    rho: float | Callable[[int], float] = 1.0
    abs_tol: float = 1e-3
    rel_tol: float = 1e-3
    max_iter: int = 300
    stop_on_convergence: bool = True
    adaptive: bool = False
    first_round: int = 1

    def rho_at(self, k: int) -> float:
        return float(self.rho(k)) if callable(self.rho) else float(self.rho)

    def next_rho(self, rho, primal, primal_tol, dual, dual_tol, mu=10.0, tau=2.0):
        """Residual balancing: move ``rho`` toward equal scaled primal and dual residuals."""
        p = primal / max(primal_tol, 1e-300)
        d = dual / max(dual_tol, 1e-300)
        if p > mu * d:
            return rho * tau
        if d > mu * p:
            return rho / tau
        return rho


@dataclass
class GroupResult:
    """``rounds`` is the number of the last round; ``z`` stays None for a problem without blocks."""

    z: np.ndarray | None = None
    rounds: int = 0
    converged: bool = False
    history: list = field(default_factory=list)


@dataclass
class Stretch:
    """Rounds that one problem takes with one ``rho``: ``models[j]`` is the shared model that round ``j`` starts from."""

    first: int
    rounds: int
    rho: float
    rho_before: float
    models: list


def factor_schema(block_col: str) -> T.StructType:
    """A block's eigenvectors (one row per feature, flat), eigenvalues and ``A'b``."""
    return T.StructType([T.StructField(block_col, T.StringType()), *(T.StructField(c, VECTOR) for c in ("q", "evals", "atb"))])


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def matrix(column: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """Chosen rows of a list column, all of one length, as a matrix."""
    part = column.take(pa.array(rows))
    return part.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def rows_by_group(keys: list, ranks: pa.Array) -> list:
    """Row numbers of each value and rank."""
    rows: dict = {}
    for i, key in enumerate(zip(keys, ranks.to_pylist())):
        rows.setdefault(key, []).append(i)
    return [(key, np.array(at)) for (key, _), at in rows.items()]


def round_sums(x: np.ndarray, u: np.ndarray, z: np.ndarray, loss: float = 0.0) -> np.ndarray:
    """What the driver needs of some blocks' state after a round that started from the shared model ``z``.

    The number of blocks, the squares of ``x - z`` and ``x + u - z``, their sums per position, and the loss at ``z``.
    Near the solution these are small, so nothing cancels out.
    """
    apart, w = x - z, x + u - z
    return np.concatenate([[len(x), np.square(apart).sum(), np.square(w).sum()], apart.sum(axis=0), w.sum(axis=0), [loss]])


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class ConsensusSquaredLoss:
    """Consensus ADMM over per-block squared-loss statistics.

    ``blocks`` has one row per block with a block column and ``n_rows, gram, atb``, or
    already the factors ``q, evals, atb`` of wide blocks.
    ``start`` gives the ``x`` and ``u`` that a problem's blocks start from, one row per
    (group, block), and so also which blocks a problem has; without it every problem
    of ``specs`` has all blocks and starts at zero.  With ``totals``, the sums
    ``(A'A, A'b, b'b)`` over all blocks, histories tell each round's objective.  ``sizes``, the
    number of blocks, their width and most eigenvectors, spares a pass over factors that
    are costly to make.
    """

    #: Most rounds of a stretch.
    stretch = STRETCH_ROUNDS
    #: Stretches after which the states are saved.
    save_every = 1

    def __init__(self, spark: SparkSession, blocks: DataFrame, specs: dict[Any, GroupSpec], group_col: str = "group",
                 block_col: str = "block_key", start: DataFrame | None = None, totals: tuple | None = None, checkpoint_every: int = 3,
                 sizes: tuple[int, int, int] | None = None):
        self.spark = spark
        self.specs = specs
        self.group_col = group_col
        self.block_col = block_col
        self.checkpoint_every = checkpoint_every
        self.totals = totals
        self.sizes = sizes
        self._powers: dict = {}
        self.resumed = start is not None
        shared_dir(spark)
        self._batch_rows = spark.conf.get(BATCH_ROWS)
        self.blocks = self._prepare(blocks).persist(StorageLevel.MEMORY_AND_DISK)
        if start is None:
            # factors are made once, for the persisted table
            start = self._zeros(self.blocks if "q" in blocks.columns else blocks)
        self.state = start.select(group_col, block_col, F.lit(0).alias("iteration"), "x", "u")
        self.schema = T.StructType([self.state.schema[group_col], T.StructField(block_col, T.StringType()), *STATE_FIELDS])

    # ----------------------------------------------------------------- setup
    def _zeros(self, blocks: DataFrame) -> DataFrame:
        groups = F.explode(F.array(*[F.lit(key) for key in self.specs])).alias(self.group_col)
        zeros = F.array_repeat(F.lit(0.0), self.width)
        return blocks.select(groups, F.col(self.block_col).cast("string").alias(self.block_col), zeros.alias("x"), zeros.alias("u"))

    def _deal(self, blocks: DataFrame, n_blocks: int, per_task: int, block_bytes: int) -> DataFrame:
        """Blocks dealt and sorted so that joins leave them in place; batches and tasks hold a bounded amount of them."""
        tasks = max(1, min(default_parallelism(self.spark), -(-n_blocks // per_task)), -(-n_blocks * block_bytes // TASK_BYTES))
        self.spark.conf.set(BATCH_ROWS, str(max(1, min(int(self._batch_rows), BATCH_BYTES // max(1, block_bytes)))))
        return blocks.repartition(tasks, self.block_col).sortWithinPartitions(self.block_col)

    def _prepare(self, blocks: DataFrame) -> DataFrame:
        """What the rounds read of each block: the factors of its Gram matrix and ``A'b``."""
        b = self.block_col
        rank = F.max(F.size("evals")) if "q" in blocks.columns else F.lit(0)
        n_blocks, width, rank = self.sizes or blocks.agg(F.count(F.lit(1)), F.max(F.size("atb")), rank).first()
        self.width = width or 0
        self.stretch = max(1, min(self.stretch, STRETCH_VALUES // max(1, self.width**2)))
        if "q" in blocks.columns:
            return self._deal(blocks.select(F.col(b).cast("string").alias(b), "q", "evals", "atb"), n_blocks, 1, 8 * self.width * (rank or 0))
        schema = factor_schema(b)
        arrow_schema = _arrow_schema(schema)

        def factor(batches):
            for batch in batches:
                if batch.num_rows:
                    atb = matrix(batch.column("atb"), np.arange(batch.num_rows))
                    values, vectors = np.linalg.eigh(matrix(batch.column("gram"), np.arange(batch.num_rows)).reshape(*atb.shape, -1))
                    lists = [list(vectors.reshape(len(atb), -1)), list(np.maximum(values, 0.0)), list(atb)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(b), *(pa.array(v, type=pa.list_(pa.float64())) for v in lists)], schema=arrow_schema)

        factors = blocks.select(F.col(b).cast("string").alias(b), "gram", "atb").mapInArrow(factor, schema)
        return self._deal(factors, n_blocks, 64, 8 * self.width**2)

    # ----------------------------------------------------------------- rounds
    def _with_blocks(self, state: DataFrame) -> DataFrame:
        return self.blocks.join(state, self.block_col)

    def _look_ahead(self, state: DataFrame, plans: dict[Any, Stretch]) -> None:
        """Fill in the shared models between the rounds of each stretch.

        The sums over ``P_i^t`` hold for every stretch with the same ``rho`` and are taken once.
        """
        g, n = self.group_col, self.width
        known = self._powers
        long = {key: (p.rounds, p.rho, p.rho_before, key in known and known[key][0] == p.rho and len(known[key][1]) > p.rounds)
                for key, p in plans.items() if p.rounds > 1}
        if not long:
            return
        schema = T.StructType([self.schema[g], T.StructField("t", T.IntegerType()), T.StructField("sums", VECTOR)])
        arrow_schema = _arrow_schema(schema)

        def powers(batches):
            total: dict = {}
            for batch in batches:
                for key, at in rows_by_group(batch.column(g).to_pylist(), batch.column("evals").value_lengths()):
                    if key not in long:
                        continue
                    rounds, rho, rho_before, summed = long[key]
                    x, u, evals, atb = (matrix(batch.column(c), at) for c in ("x", "u", "evals", "atb"))
                    q = matrix(batch.column("q"), at).reshape(len(at), n, -1)
                    shrink = evals / (evals + rho)
                    pulled = np.einsum("bji,bj->bi", q, atb) / (evals + rho)
                    held = np.einsum("bji,bj->bi", q, x + u * (rho_before / rho))
                    flat = q.transpose(1, 0, 2).reshape(n, -1)
                    sums = total.setdefault(key, np.zeros((rounds + 1, n if summed else n * n + 2 * n + 1)))
                    power = np.ones_like(shrink)
                    for t in range(rounds + 1):
                        sums[t, :n] += flat @ (power * held).ravel()
                        if not summed:
                            sums[t, n:] += np.concatenate([[len(at)], flat @ (power * pulled).ravel(), ((flat * power.ravel()) @ flat.T).ravel()])
                        if t == 0 and not summed:
                            # no power yet: also what the eigenvectors of a wide block leave out
                            sums[t, -n * n:] += (len(at) * np.eye(n) - flat @ flat.T).ravel()
                        power = power * shrink
            for key, sums in total.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(sums), type=arrow_schema.field(g).type), pa.array(range(len(sums)), type=pa.int32()),
                     pa.array(list(sums), type=pa.list_(pa.float64()))], schema=arrow_schema)

        parts = self._with_blocks(state).mapInArrow(powers, schema).select(g, "t", F.posexplode("sums").alias("pos", "v"))
        sums = parts.groupBy(g, "t", "pos").agg(F.sum("v").alias("v")).groupBy(g, "t").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("pos", "v"))), lambda e: e["v"]).alias("sums"))
        found: dict = {}
        for row in sums.collect():
            found.setdefault(row[g], {})[row["t"]] = row["sums"]
        for key, by_round in found.items():
            plan, penalty = plans[key], self.specs[key].penalty
            sums = np.array([by_round[t] for t in range(plan.rounds + 1)])
            if not long[key][-1]:
                known[key] = plan.rho, sums[:, n:]
            once = known[key][1][: plan.rounds + 1]
            count = once[0, 0]
            held, pulled, power = sums[:, :n] / count, once[:, 1 : n + 1] / count, once[:, n + 1 :].reshape(-1, n, n) / count
            answer = power[:-1] - 2 * power[1:]
            models = np.zeros((plan.rounds, n))
            models[0] = plan.models[0]
            for t in range(1, plan.rounds):
                w = held[t] + pulled[:t].sum(axis=0) + np.einsum("tij,tj->i", answer[:t][::-1], models[:t])
                models[t] = penalty.prox(w, count * plan.rho)
            plan.models = list(models)

    def _advance(self, state: DataFrame, plans: dict[Any, Stretch]) -> DataFrame:
        """Every block's ``x`` and ``u`` after each round of the stretch.

        The same pass sums up what the driver needs: rows without a block have these sums in ``x``.
        """
        g, b, n = self.group_col, self.block_col, self.width
        arrow_schema = _arrow_schema(self.schema)

        def step(batches):
            total: dict = {}
            for batch in batches:
                for key, at in rows_by_group(batch.column(g).to_pylist(), batch.column("evals").value_lengths()):
                    if key not in plans:
                        continue
                    plan = plans[key]
                    x, u, evals, atb = (matrix(batch.column(c), at) for c in ("x", "u", "evals", "atb"))
                    q = matrix(batch.column("q"), at).reshape(len(at), n, -1)
                    known = np.einsum("bji,bj->bi", q, atb)
                    names = [column.take(pa.array(at)) for column in (batch.column(g), batch.column(b))]
                    u = u * (plan.rho_before / plan.rho)
                    for k, z in enumerate(plan.models, plan.first):
                        u = u + x - z
                        aim = (known - evals * np.einsum("bji,bj->bi", q, z - u)) / (evals + plan.rho)
                        x = z - u + np.einsum("bij,bj->bi", q, aim)
                        total.setdefault((key, k), np.zeros(2 * n + 4))
                        total[key, k] += round_sums(x, u, z)
                        lists = [pa.array(list(v), type=pa.list_(pa.float64())) for v in (x, u)]
                        yield pa.RecordBatch.from_arrays([*names, pa.array([k] * len(at), type=pa.int32()), *lists], schema=arrow_schema)
            yield sum_rows(total, arrow_schema)

        return self._with_blocks(state).mapInArrow(step, self.schema)

    def _held(self, states: DataFrame) -> DataFrame:
        """The states of a stretch, computed once for the uses that follow."""
        return states.persist(StorageLevel.MEMORY_AND_DISK)

    def _sums(self, state: DataFrame) -> dict:
        """``round_sums`` of all blocks per (group, round)."""
        g = self.group_col
        rows = state.where(F.col(self.block_col).isNull()).select(g, "iteration", F.posexplode("x").alias("pos", "v"))
        found: dict = {}
        for key, k, pos, v in rows.groupBy(g, "iteration", "pos").agg(F.sum("v")).collect():
            found.setdefault((key, k), np.zeros(2 * self.width + 4))[pos] = v
        return found

    def _start_models(self, state: DataFrame) -> dict:
        """Per group the number of blocks and the mean of ``x + u``."""
        g = self.group_col
        w = F.posexplode(F.zip_with("x", "u", lambda a, c: a + c)).alias("pos", "w")
        found: dict = {}
        for key, pos, count, mean in state.select(g, w).groupBy(g, "pos").agg(F.count(F.lit(1)), F.avg("w")).collect():
            found.setdefault(key, (count, np.zeros(self.width)))[1][pos] = mean
        return found

    def _plan(self, spec: GroupSpec, result: GroupResult, z, rho: float | None, rho_before: float | None) -> Stretch:
        done = len(result.history)
        first = spec.first_round + done
        now = rho or spec.rho_at(first)
        most = min(self.stretch, spec.max_iter - done)
        rounds = 1
        while rounds < most and (spec.adaptive or spec.rho_at(first + rounds) == now):
            rounds += 1
        return Stretch(first, rounds, now, rho_before or now, [z])

    def run(self, save: Callable[[DataFrame, dict], None] | None = None) -> dict[Any, GroupResult]:
        """Run rounds until every problem converged or reached its limit.

        ``save(states, results)`` is called after every ``save_every`` stretches and at the
        end.  It gets the state after each of their rounds (``iteration, x, u`` per group and
        block, up to the problem's last round) and all results so far.
        """
        specs, state = self.specs, self.state
        results = {key: GroupResult() for key in specs}
        models: dict = {key: np.zeros(self.width) for key in specs}
        rho_before: dict = {}
        rho_next: dict = {}
        active = set(specs)
        if self.resumed:
            for key, (count, mean) in self._start_models(state).items():
                if key in specs:
                    rho_before[key] = specs[key].rho_at(max(specs[key].first_round - 1, 1))
                    models[key] = specs[key].penalty.prox(mean, count * rho_before[key])
        chain: list[DataFrame] = []
        unsaved: list[DataFrame] = []
        last: dict = {}
        while active:
            began = time.perf_counter()
            plans = {key: self._plan(specs[key], results[key], models[key], rho_next.get(key), rho_before.get(key)) for key in active}
            self._look_ahead(state, plans)
            states = self._held(self._advance(state, plans))
            chain.append(states)
            sums = self._sums(states)
            seconds = (time.perf_counter() - began) / max(p.rounds for p in plans.values())
            for key, plan in plans.items():
                spec, result = specs[key], results[key]
                for k in range(plan.first, plan.first + plan.rounds):
                    if (key, k) not in sums:
                        active.discard(key)
                        break
                    self._note_loss(result, spec, sums[key, k][-1])
                    models[key], record = end_round(spec, k, plan.rho, models[key], plan.models[k - plan.first], sums[key, k])
                    result.history.append(record | {"z": models[key], "objective": self._objective(models[key], spec.penalty), "iter_seconds": seconds})
                    result.z, result.rounds, result.converged = models[key], k, record["converged"]
                    if (result.converged and spec.stop_on_convergence) or len(result.history) >= spec.max_iter:
                        active.discard(key)
                        if not result.converged and spec.stop_on_convergence:
                            log.warning("consensus problem %r reached %d rounds without converging", key, k)
                        break
                rho_before[key] = plan.rho
                if spec.adaptive and result.history:
                    last = result.history[-1]
                    rho_next[key] = spec.next_rho(plan.rho, *(last[c] for c in ("primal_residual", "primal_tolerance", "dual_residual", "dual_tolerance")))
            if save:
                unsaved.append(states)
                last |= {key: results[key].rounds for key in plans}
                if len(unsaved) >= self.save_every or not active:
                    save(reduce(DataFrame.union, unsaved).where(self._at_round(last, "<=")), results)
                    unsaved, last = [], {}
            if active:
                state = states.where(self._at_round({key: results[key].rounds for key in active}, "="))
                if len(chain) >= self.checkpoint_every and not unsaved:
                    # a reliable checkpoint cuts the lineage; only then may the cached stretches behind it go
                    state = state.checkpoint(eager=True)
                    self._forget(chain)
        self._forget(chain)
        return results

    def _note_loss(self, result: GroupResult, spec: GroupSpec, loss: float) -> None:
        """Called with the loss at the model of the round before, where the engine's passes tell it."""

    def _objective(self, z: np.ndarray, penalty: Penalty) -> float | None:
        if self.totals is None:
            return None
        gram, atb, btb = self.totals
        return 0.5 * float(z @ gram @ z - 2 * atb @ z + btb) + penalty.value(z)

    def _at_round(self, rounds: dict, how: str):
        """Rows of these groups up to, or at, the given round of each."""
        known = F.create_map(*[F.lit(v) for pair in rounds.items() for v in pair])[F.col(self.group_col)]
        at = F.col("iteration") <= known if how == "<=" else F.col("iteration") == known
        return at & F.col(self.block_col).isNotNull()

    @staticmethod
    def _forget(chain: list) -> None:
        while chain:
            chain.pop().unpersist()

    def release(self):
        self.blocks.unpersist()
        self.spark.conf.set(BATCH_ROWS, self._batch_rows)


def sum_rows(total: dict, schema: pa.Schema) -> pa.RecordBatch:
    """One task's sums per (group, round) as state rows without a block."""
    keys, rounds = zip(*total) if total else ((), ())
    none = pa.nulls(len(keys), pa.list_(pa.float64()))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, schema.field(0).type), pa.nulls(len(keys), pa.string()), pa.array(rounds, pa.int32()),
         pa.array(list(total.values()), pa.list_(pa.float64())), none], schema=schema)


def end_round(spec: GroupSpec, k: int, rho: float, z_before: np.ndarray, at: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, dict]:
    """The shared model after round ``k``, and the round's residuals and tolerances; ``sums`` are taken around ``at``."""
    n = len(at)
    count, x_squares, w_squares = sums[:3]
    x_sum, w_sum = sums[3 : n + 3], sums[n + 3 : 2 * n + 3]
    z = spec.penalty.prox(at + w_sum / count, count * rho)

    def apart(squares, total, point):
        """Distance of the blocks' vectors from a point."""
        move = point - at
        return math.sqrt(max(squares - 2 * float(total @ move) + count * float(move @ move), 0.0))

    primal, duals = apart(x_squares, x_sum, z), apart(w_squares, w_sum, z)
    models = max(apart(x_squares, x_sum, np.zeros(n)), math.sqrt(count) * float(np.linalg.norm(z)))
    dual = rho * math.sqrt(count) * float(np.linalg.norm(z - z_before))
    least = math.sqrt(n * count) * spec.abs_tol
    primal_tol, dual_tol = least + spec.rel_tol * models, least + spec.rel_tol * rho * duals
    return z, dict(iteration=k, rho=rho, primal_residual=primal, primal_tolerance=primal_tol, dual_residual=dual,
                   dual_tolerance=dual_tol, converged=primal <= primal_tol and dual <= dual_tol)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType()),
        T.StructField("rho", T.DoubleType()),
        T.StructField("primal_residual", T.DoubleType()),
        T.StructField("primal_tolerance", T.DoubleType()),
        T.StructField("dual_residual", T.DoubleType()),
        T.StructField("dual_tolerance", T.DoubleType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("objective", T.DoubleType()),
        T.StructField("iter_seconds", T.DoubleType()),
    ]
)


def history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    """A run's per-round history as a DataFrame (one row per round)."""
    rows = [
        (
            int(h["iteration"]),
            float(h["rho"]),
            float(h["primal_residual"]),
            float(h["primal_tolerance"]),
            float(h["dual_residual"]),
            float(h["dual_tolerance"]),
            bool(h["converged"]),
            None if h.get("objective") is None else float(h["objective"]),
            float(h["iter_seconds"]),
        )
        for h in history
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def suggest_rho(G_total: np.ndarray, n_blocks: int) -> float:
    """A step parameter from the spectrum of the mean block Gram matrix.

    ``sqrt(e_min * e_max)`` balances the slowest and fastest modes of the local
    solves; the smallest *positive* eigenvalue stands in for singular data.  A
    penalised model needs the fewest rounds near a tenth of that.
    """
    ev = np.linalg.eigvalsh(np.asarray(G_total, dtype=float) / max(n_blocks, 1))
    top = float(ev.max(initial=0.0))
    if top <= 0:
        return 1.0
    pos = ev[ev > top * 1e-12]
    return 0.1 * float(math.sqrt(pos.min() * top))


def solve_consensus(spark: SparkSession, blocks: DataFrame, specs: dict[Any, GroupSpec], **settings) -> dict[Any, GroupResult]:
    """Results of consensus problems over the same blocks."""
    engine = ConsensusSquaredLoss(spark, blocks, specs, **settings)
    try:
        return engine.run()
    finally:
        engine.release()
