"""Exact duplicates by recursive hash partitioning and open-addressing tables.

Texts are compared without their white space.  Copies inside one block of
input merge before anything moves, so a text that fills a third of the table
sends one record per block.  Records are then dealt by content hash.  A task
whose share exceeds its memory bound cuts it by further hash bits into spill
files of its own, again and again, until a bucket fits an open-addressing table
that compares complete contents.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from blockfit.llm.common import SPACE

FAN_OUT_BITS = 4


class ContentTable:
    """Groups of equal contents in an open-addressing table with linear probing."""

    def __init__(self) -> None:
        self.slots = np.full(1 << 10, -1, np.int64)
        self.groups: list[list] = []  # hash, content, points of the best row, its id, rows
        self.bytes = 0

    def _slot(self, h: int, content: bytes) -> int:
        last = len(self.slots) - 1
        at = (h ^ h >> 32) & last
        while (g := self.slots[at]) >= 0 and not (self.groups[g][0] == h and self.groups[g][1] == content):
            at = (at + 1) & last
        return at

    def add(self, h: int, content: bytes, points: int, name, rows: int) -> None:
        at = self._slot(h, content)
        if (g := self.slots[at]) < 0:
            self.slots[at] = len(self.groups)
            self.groups.append([h, content, points, name, rows])
            self.bytes += len(content) + 200
            if 2 * len(self.groups) > len(self.slots):
                self._grow()
            return
        group = self.groups[g]
        group[4] += rows
        if points > group[2] or points == group[2] and name is not None and (group[3] is None or name < group[3]):
            group[2:4] = points, name

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, np.int64)
        for i, (h, content, *_) in enumerate(self.groups):
            self.slots[self._slot(h, content)] = i


def _groups(batches, budget: int, level: int, work: str):
    """The finished groups of all records in ``batches``, with at most about ``budget`` bytes of them in memory."""
    held, size = [], 0
    batches = iter(batches)
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > budget and (level + 1) * FAN_OUT_BITS <= 60:
            break
    else:
        table = ContentTable()
        for batch in held:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                table.add(*row)
        yield table.groups
        return
    folder = tempfile.mkdtemp(dir=work)
    paths = [os.path.join(folder, str(i)) for i in range(1 << FAN_OUT_BITS)]
    files = [pa.ipc.new_stream(p, held[0].schema) for p in paths]
    for part in (held, batches):
        for batch in part:
            bucket = batch.column(0).to_numpy() >> (level * FAN_OUT_BITS) & (len(files) - 1)
            for i in np.unique(bucket):
                files[i].write_batch(batch.take(pa.array(np.flatnonzero(bucket == i))))
        held = []
    for f in files:
        f.close()
    for path in paths:
        with pa.ipc.open_stream(path) as spilled:
            yield from _groups(spilled, budget, level + 1, work)
        os.remove(path)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     budget: int = 64 << 20) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without white space; null is empty,
    and all blank texts are one group.  The row with the most code points in
    its original text stays, then the one with the smallest id (a null id comes
    last).  ``text_sha256`` is of the text without white space.  ``budget``
    bounds the bytes of text that a task holds at once.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.translate(whole, SPACE, "")
    id_type = to_arrow_type(docs.schema[doc_id].dataType)
    schema = f"h long, content binary, points long, name {kind}, n long"

    def record(groups, names):
        h, content, points, name, n = zip(*groups)
        return pa.RecordBatch.from_arrays(
            [pa.array(h, pa.int64()), pa.array(content, pa.binary()), pa.array(points, pa.int64()),
             pa.array(name, names), pa.array(n, pa.int64())], ["h", "content", "points", "name", "n"])

    def merge_copies(batches):
        table, names = ContentTable(), None
        for batch in batches:
            names = batch.column(0).type
            for name, content, points in zip(*(c.to_pylist() for c in batch.columns)):
                table.add(xxhash.xxh3_64_intdigest(content) >> 1, content, points, name, 1)
                if table.bytes > budget // 2:
                    yield record(table.groups, names)
                    table = ContentTable()
        if table.groups:
            yield record(table.groups, names)

    def decide(batches):
        with tempfile.TemporaryDirectory() as work:
            for groups in _groups(batches, budget, 0, work):
                for i in range(0, len(groups), 10_000):
                    part = groups[i:i + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([hashlib.sha256(g[1]).hexdigest() for g in part], pa.string()),
                         pa.array([g[3] for g in part], id_type), pa.array([g[4] for g in part], pa.int64())],
                        ["text_sha256", "keep_id", "group_size"])

    records = docs.select(F.col(doc_id), bare.cast("binary"), F.length(whole).cast("long")).mapInArrow(merge_copies, schema)
    groups = records.repartition("h").mapInArrow(decide, f"text_sha256 string, keep_id {kind}, group_size long")
    rows = docs.select(F.col(doc_id), F.sha2(bare.cast("binary"), 256).alias("text_sha256"))
    return rows.join(groups, "text_sha256").select(
        doc_id, "keep_id", "group_size", F.col(doc_id).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
