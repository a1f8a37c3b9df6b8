"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint takes, bit by bit, the majority over the hashes of a text's word
shingles.  Documents link when their fingerprints differ in at most ``radius``
bits.  Links are found without comparing all pairs:

* Every bit position carries a non-zero vector of ``radius + 1`` binary digits,
  and every non-zero vector ``t`` makes a table that keeps the positions whose
  vector has an odd product with ``t``.  Any ``radius`` positions span fewer
  than ``radius + 1`` dimensions, so some table drops all of them: each pair
  within the radius shares a masked value in at least one table.
* Inside a shared masked value, fingerprints differ only in the dropped
  positions.  Each one offers its values with up to half the radius of those
  bits flipped; all that meet at one value are within the radius, and link to
  the smallest among them.  Work grows with the members, not their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfit.llm.common import stored, text_bytes
from blockfit.llm.components import components

BITS = 64


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """Bit-wise majority of the XXH64 values of all word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which any ``radius`` positions are missing together in at least one."""
    vectors = (1 << (radius + 1)) - 1
    carried = [i % vectors + 1 for i in range(BITS)]
    return [sum(1 << i for i, v in enumerate(carried) if (v & t).bit_count() % 2) for t in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _flips(mask: int, most: int) -> list[int]:
    """Every choice of up to ``most`` of the positions that ``mask`` drops."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    return [_signed(sum(c)) for n in range(most + 1) for c in combinations(free, n)]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fp`` within ``radius`` bits, directly or through others."""
    masks = covering_masks(radius)
    keys = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks]))
    rows = prints.select("fp", keys.alias("tab", "key"))
    shared = rows.groupBy("tab", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("tab", "key")
    rows = rows.join(shared, ["tab", "key"])

    def offers(most: int) -> Column:
        lists = F.array(*[F.array(*[F.lit(f) for f in _flips(m, most)]) for m in masks])
        return F.transform(F.element_at(lists, F.col("tab") + 1), lambda f: f.bitwiseXOR(F.col("fp")))

    near, far = radius // 2, radius - radius // 2
    meets = rows.select("tab", "fp", F.explode(offers(far)).alias("at"))
    # all in a group link to its smallest member that is at most `near` flips away
    steps = F.bit_count(F.col("fp").bitwiseXOR(F.col("at")))
    heads = meets.where(steps <= near).groupBy("tab", "at").agg(F.min("fp").alias("head"), F.max("fp").alias("last"))
    if near == far:
        heads = heads.where("head != last")
    links = meets.join(heads, ["tab", "at"]).where("fp != head")
    return links.select(F.col("fp").alias("a"), F.col("head").alias("b")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2,
                    seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents that can be reached
    over links of at most ``radius`` bits.  Words are lower-cased over A-Z; a
    text of fewer words than ``shingle`` is one shingle; null, empty and blank
    texts have fingerprint zero and link like any other.  A null id is never a
    component's id unless all its members lack one.
    """

    def prints(batches):
        for batch in batches:
            found = [fingerprint(x, shingle, seed) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [doc_id, "fp"])

    kind = docs.schema[doc_id].dataType.simpleString()
    marked = stored(docs.select(doc_id, text_bytes(text).alias("t")).mapInArrow(prints, f"`{doc_id}` {kind}, fp long"),
                    "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min(doc_id).alias("first")), "fingerprints")
    roots = components(near_links(distinct, radius))
    placed = distinct.join(roots, distinct["fp"] == roots["node"], "left")
    placed = placed.select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = placed.join(placed.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return marked.join(named.select("fp", "component_id"), "fp").select(doc_id, digits, "component_id")
