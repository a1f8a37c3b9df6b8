"""Lines that many documents share, found with levelled sorted runs of line hashes.

Line hashes are dealt to tasks by value.  Each task keeps levelled sorted runs
of the hashes it has seen, with the number of documents that hold them.  A new
batch is merge-anti-joined with the hashes already settled as common, the rest
becomes a run of its own, and runs of one level are compacted into the next.
Hashes have 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfit.llm.common import SPACE, stored, text_bytes

_PAD = SPACE.encode()


def line_keys(text: bytes, shortest: int) -> np.ndarray:
    """The hash of each line's key; 0 for keys under ``shortest`` code points, which never count as common."""
    keys = [line.strip(_PAD).lower() for line in text.split(b"\n")]
    if shortest > 1:
        keys = [k if len(k.decode("utf-8", "replace")) >= shortest else b"" for k in keys]
    return np.array([xxhash.xxh3_64_intdigest(k) | 1 if k or shortest < 1 else 0 for k in keys], np.uint64).view(np.int64)


def _sorted_sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def within(keys: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Which keys occur in a sorted run."""
    if not len(run):
        return np.zeros(len(keys), bool)
    return run[np.minimum(np.searchsorted(run, keys), len(run) - 1)] == keys


class LevelledRuns:
    """Counts of keys in sorted runs; level ``i`` holds up to ``width`` runs before they merge into level ``i + 1``."""

    def __init__(self, enough: int, width: int = 4) -> None:
        self.enough, self.width = enough, width
        self.levels: list[list[tuple[np.ndarray, np.ndarray]]] = [[]]
        self.common = np.empty(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = _sorted_sums(keys, counts)
        new = ~within(keys, self.common)
        self.levels[0].append((keys[new], counts[new]))
        level = 0
        while len(self.levels[level]) >= self.width:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._compact(self.levels[level]))
            self.levels[level] = []
            level += 1

    def _compact(self, runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = _sorted_sums(*(np.concatenate(x) for x in zip(*runs)))
        stay = ~within(keys, self.common)
        keys, counts = keys[stay], counts[stay]
        enough = counts >= self.enough
        self.common = np.union1d(self.common, keys[enough])
        return keys[~enough], counts[~enough]

    def finish(self) -> np.ndarray:
        """All keys that were counted often enough."""
        if runs := [run for level in self.levels for run in level]:
            self.levels = [[self._compact(runs)]]
        return self.common


def common_lines(docs: DataFrame, text: str, documents: int, shortest: int = 1) -> DataFrame:
    """The hashes (``key``) of line keys that occur in at least ``documents`` rows."""

    def count(batches):
        for batch in batches:
            keys = [np.unique(line_keys(x, shortest)) for x in batch.column(0).to_pylist()]
            keys, counts = np.unique(np.concatenate(keys or [np.empty(0, np.int64)]), return_counts=True)
            seen = keys != 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[seen]), pa.array(counts[seen])], ["key", "n"])

    def settle(batches):
        runs = LevelledRuns(documents)
        for batch in batches:
            runs.add(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(runs.finish())], ["key"])

    counted = docs.select(text_bytes(text).alias("t")).mapInArrow(count, "key long, n long")
    return counted.repartition("key").mapInArrow(settle, "key long")


def _dropper(shortest: int, common: np.ndarray | None = None):
    """Drops lines by one sorted run for all texts, or by the third column's list for each text."""

    def drop(batches):
        run = common.value if hasattr(common, "value") else common
        for batch in batches:
            kept, lines, dropped = [], [], []
            lists = batch.column(2).to_pylist() if common is None else None
            for i, x in enumerate(batch.column(1).to_pylist()):
                own = run if lists is None else np.sort(np.array(lists[i] or [], np.int64))
                out = within(line_keys(x, shortest), own)
                lines.append(len(out))
                dropped.append(int(out.sum()))
                kept.append(b"\n".join(s for s, gone in zip(x.split(b"\n"), out) if not gone) if dropped[-1] else x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                ["id", "kept", "n_lines", "n_dropped"])

    return drop


def drop_common_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", documents: int = 10,
                      shortest: int = 1, broadcast_keys: int = 1_000_000) -> DataFrame:
    """One row per row of ``docs``: its id, ``text`` without common lines, ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    Keys of at least ``shortest`` code points that occur in at least
    ``documents`` rows lose all their lines; the others stay, joined by ``\\n``.
    A null or empty text is one empty line.  Up to ``broadcast_keys`` common keys (8 bytes each) are sent to every
    task; more are joined to the documents that hold them.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    common = stored(common_lines(docs, text, documents, shortest), "lines")
    texts = docs.select(F.col(doc_id).alias("id"), text_bytes(text).alias("t"))
    schema = f"id {kind}, kept binary, n_lines long, n_dropped long"
    if common.count() <= broadcast_keys:
        keys = np.sort(np.array([r[0] for r in common.collect()], np.int64))
        done = texts.mapInArrow(_dropper(shortest, spark.sparkContext.broadcast(keys)), schema)
    else:
        def held(batches):
            for batch in batches:
                own = [np.unique(line_keys(x, shortest)) for x in batch.column(1).to_pylist()]
                ids = np.repeat(np.arange(len(own)), [len(k) for k in own])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids)), pa.array(np.concatenate(own))],
                                                 ["id", "key"])

        lists = texts.mapInArrow(held, f"id {kind}, key long").join(common, "key").groupBy("id").agg(
            F.collect_set("key").alias("keys"))
        same = texts["id"].eqNullSafe(lists["id"])
        done = texts.join(lists, same, "left").select(texts["id"], "t", "keys").mapInArrow(_dropper(shortest), schema)
    return done.select(F.col("id").alias(doc_id), F.col("kept").cast("string").alias(text), "n_lines", "n_dropped")
