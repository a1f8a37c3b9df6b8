"""Remove every byte that lies in a string which also occurs earlier in the corpus.

Strings of a fixed length ``LENGTH`` are compared exactly, without a suffix
array over the whole corpus:

1. Each string is owned by one anchor inside it, the ``Q``-gram with the
   smallest hash, so equal strings have equal anchors at equal offsets.  All
   strings that one anchor owns form a segment, about one per 35 bytes.
2. Segments are dealt by anchor.  A segment that occurs earlier is removed as a
   whole.  An anchor that occurs nowhere else settles its segment as unique.
   What remains, the edges of repeated passages, is checked string by string.
3. The checked segments' bytes meet by anchor and their suffixes are sorted by
   bucket-pointer refinement: initial q-gram buckets are refined by sorting on
   the bucket pointers of later offsets, and each pass reuses the pointers that
   the last one has updated, until buckets agree on ``LENGTH`` bytes.

Copies within a block of texts settle before anything moves, and an anchor that
meets many surroundings in one block sends on only the first few; the others are
checked string by string at once.  An anchor whose checked segments are too many
bytes for one task has their strings dealt one by one, by a hash of their bytes,
after each task has settled those that it holds twice.  So a common passage does
not load one task with every document that holds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockfit.llm.common import stored, text_bytes

Q = 32
MIXERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
OPEN, COPY, CHECK = 0, 1, 2
#: Surroundings of one anchor that a block sends on.
FEW = 8


def gram_hashes(flat: bytes, n: int) -> np.ndarray:
    """The hash of the ``Q`` bytes from each of the first ``n`` positions; ``flat`` has ``Q`` bytes to spare."""
    eights = np.ndarray((len(flat) - 7,), "<u8", flat, 0, (1,))
    out = np.zeros(n, np.uint64)
    for i in range(0, Q, 8):
        out ^= eights[i:i + n]
        out *= MIXERS[0]
        out ^= out >> np.uint64(29)
    out *= MIXERS[1]
    out ^= out >> np.uint64(32)
    return out


def windows(texts: list[bytes], block: int, length: int):
    """Lists of (text, offset, bytes) of up to ``block`` bytes; the windows of a longer text share no string of ``length``."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - length + 1, 1), block):
            part = text[at:at + block + length - 1] if len(text) >= block + length else text
            if held and size + len(part) > block:
                yield held
                held, size = [], 0
            held.append((i, at, part))
            size += len(part)
    if held:
        yield held


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, first start, starts, anchor hash, digest) of all segments of the texts."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    n, ends = int(sizes.sum()), np.cumsum(sizes)
    flat = b"".join([*texts, bytes(length + Q)])
    hashes = gram_hashes(flat, n)
    # the upper half orders by hash, the lower half finds the leftmost of equal ones
    low = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(n, dtype=np.uint64)
    reach, span = length - Q + 1, 1
    while 2 * span <= reach:
        low = np.minimum(low[:-span], low[span:]) if len(low) > span else low[:0]
        span *= 2
    if reach > span:
        low = np.minimum(low[: span - reach], low[reach - span:]) if len(low) > reach - span else low[:0]
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= ends[text]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & whole)
    last = np.minimum(np.append(np.flatnonzero(new), len(anchor))[np.searchsorted(np.flatnonzero(new), first) + 1] - 1,
                      ends[text[first]] - length)
    view = memoryview(flat)
    digests = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())]
    text = text[first]
    return text, first - (ends - sizes)[text], last - first + 1, hashes[anchor[first]], np.array(digests, np.uint64)


def pack(start, count, tag, state):
    """Start, number of starts, text tag and state of a segment in one integer."""
    return start << 26 | count << 18 | tag << 2 | state


def settle_locally(order, start, anchor, digest) -> np.ndarray:
    """The state of each segment as far as its own block tells; ``order`` ranks the texts, equal rows alike."""
    state = np.zeros(len(order), np.int64)
    if not len(order):
        return state
    by = np.lexsort((start, order, digest, anchor))
    a, d, s, p = anchor[by], digest[by], order[by], start[by]
    new_anchor = np.append(True, a[1:] != a[:-1])
    new = new_anchor | np.append(True, d[1:] != d[:-1])
    head = np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))
    copy = (s != s[head]) | (p != p[head])
    nth = np.cumsum(new)
    nth -= nth[np.maximum.accumulate(np.where(new_anchor, np.arange(len(by)), 0))]
    state[by] = np.where(copy, COPY, np.where(nth >= FEW, CHECK, OPEN))
    return state


def refine(flat: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Bucket pointers of all positions: equal where ``length`` bytes agree, among positions with that many left.

    ``left`` counts the bytes from each position to the end of its string.
    """
    n = len(flat)
    eights = np.ndarray((n,), ">u8", np.append(flat, np.zeros(8, np.uint8)).tobytes(), 0, (1,)).astype(np.uint64)
    suffix = np.argsort(eights, kind="stable")
    sorted_ = eights[suffix]
    new = np.append(True, sorted_[1:] != sorted_[:-1])
    pointer = np.empty(n, np.int64)
    pointer[suffix] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    depth = 8
    while depth < length:
        offset = min(depth, length - depth)
        depth += offset
        sizes = np.bincount(pointer, minlength=n)
        slots = np.flatnonzero((sizes[pointer[suffix]] > 1) & (left[suffix] >= depth))
        if not len(slots):
            break
        at = suffix[slots]
        bucket, later = pointer[at], pointer[at + offset]
        order = np.lexsort((later, bucket))
        at, bucket, later = at[order], bucket[order], later[order]
        suffix[slots] = at
        new = np.append(True, (bucket[1:] != bucket[:-1]) | (later[1:] != later[:-1]))
        pointer[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
    return pointer


def repeated_starts(strings: list[bytes], place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(string, offset) of all strings of ``length`` bytes that occur before; ``place`` ranks the strings' starts."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    flat = np.frombuffer(b"".join(strings), np.uint8)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(strings)), sizes)
    left = ends[owner] - np.arange(len(flat))
    pointer = refine(flat, left, length)
    whole = np.flatnonzero(left >= length)
    offset = sizes[owner[whole]] - left[whole]
    # strings of one anchor never overlap as segments, so their order is that of their starts
    by = np.lexsort((offset, place[owner[whole]], pointer[whole]))
    sorted_ = pointer[whole][by]
    again = by[np.append(False, sorted_[1:] == sorted_[:-1])]
    again.sort()
    return owner[whole[again]], offset[again]


def runs(string: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring offsets in one string begin, and how long they are."""
    new = np.flatnonzero(np.append(True, (np.diff(string) != 0) | (np.diff(offset) != 1))[: len(string)])
    return new, np.diff(np.append(new, len(string)))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100,
                   block: int = 2 << 20) -> DataFrame:
    """One row per row of ``docs``: its id, ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte goes that is covered by a string of ``length`` bytes which also
    starts earlier: in a document with a smaller id (null comes last), or before
    it in the same one.  Strings never cross documents, and all are judged on
    the input.  ``n_spans`` counts maximal removed runs.  Null texts are empty.
    ``length`` is from 40 to 200; ``block`` bounds the bytes handled at once.
    """
    if not 40 <= length <= 200:
        raise ValueError("length must be from 40 to 200")
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), text_bytes(text).alias("t"))
    texts = texts.select("id", F.xxhash64("t").bitwiseAND(0xFFFF).alias("tag"), "t")

    def find(batches):
        for batch in batches:
            tag = batch.column(1).to_numpy()
            rank = pc.rank(batch.column(0), "ascending", null_placement="at_end", tiebreaker="dense").to_numpy().astype(np.int64)
            for window in windows(batch.column(2).to_pylist(), block, length):
                row, at, parts = zip(*window)
                piece, start, count, anchor, digest = segments(parts, length)
                row, start = np.array(row)[piece], start + np.array(at)[piece]
                state = settle_locally((rank << 16 | tag)[row], start, anchor, digest)
                route = np.where(state == OPEN, anchor, digest + start.astype(np.uint64) * MIXERS[0]) >> np.uint64(16)
                checked = pa.array((anchor >> np.uint64(16)).view(np.int64), mask=state != CHECK)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(pack(start, count, tag[row], state)), pa.array(route.view(np.int64)),
                     pa.array(digest.view(np.int64)), checked], ["id", "packed", "route", "digest", "anchor"])

    found = texts.mapInArrow(find, f"id {kind}, packed long, route long, digest long, anchor long")
    state = F.col("packed").bitwiseAND(3)
    place = F.shiftright("packed", 2)
    tag = F.shiftright("packed", 2).bitwiseAND(0xFFFF)
    equal = Window.partitionBy("route", "digest").orderBy(F.col("id").asc_nulls_last(), "packed")
    around = Window.partitionBy("route")
    seen = found.withColumn("copy", ~F.struct("id", place).eqNullSafe(F.first(F.struct("id", place)).over(equal)))
    seen = seen.withColumn("shared", F.min("digest").over(around) != F.max("digest").over(around))
    settled = F.when(state != OPEN, state).when(F.col("copy"), COPY).when(F.col("shared"), CHECK).otherwise(OPEN)
    settled = seen.select("id", tag.alias("tag"), F.shiftright("packed", 26).alias("start"),
                          F.shiftright("packed", 18).bitwiseAND(0xFF).alias("count"), settled.alias("state"),
                          F.when(settled == CHECK, F.coalesce("anchor", "route")).alias("anchor"))
    settled = stored(settled.where(F.col("state") != OPEN), "repeats")
    checked = settled.where(F.col("state") == CHECK)
    common = checked.groupBy("anchor").agg(F.sum(F.col("count") + length - 1).alias("size")).where(F.col("size") > block >> 1)
    common = common.select("anchor", F.lit(True).alias("common"))
    # dealt by start too, so that the segments of one common anchor do not meet in one task
    common = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(63))))
    checked = checked.withColumn("part", F.pmod("start", F.lit(64)).cast("int")).join(common, ["anchor", "part"], "left")
    checked = checked.select("id", "tag", "start", "count", "common")

    def by_text(rows: DataFrame, how: str) -> DataFrame:
        lists = rows.groupBy("id", "tag").agg(F.collect_list(F.struct(*rows.columns[2:])).alias("spans"))
        same = texts["id"].eqNullSafe(lists["id"]) & (texts["tag"] == lists["tag"])
        return texts.join(lists, same, how).select(texts["id"], texts["tag"], texts["t"], "spans")

    columns = ["route", "id", "tag", "start", "count", "part"]

    def deal(batch, segments):
        """Every string of the segments by itself, and runs of those that occur before in them, without their bytes."""
        keys = sorted(segments)
        rows, parts = zip(*(segments[k] for k in keys))
        rows, starts = np.array(rows), np.array([k[2] for k in keys])
        counts = np.maximum(np.fromiter(map(len, parts), np.int64, len(parts)) - length + 1, 0)
        string, offset = repeated_starts(parts, np.arange(len(parts)), length)
        before = np.cumsum(counts) - counts
        first = np.ones(counts.sum(), bool)
        first[before[string] + offset] = False
        new, count = runs(string, offset)
        owner = np.repeat(np.arange(len(parts)), counts)
        at = (np.arange(len(owner)) - before[owner])[first]
        owner = owner[first]
        single = [parts[i][a:a + length] for i, a in zip(owner.tolist(), at.tolist())]
        route = [xxhash.xxh3_64_intdigest(x) >> 16 for x in single]
        string, offset = string[new], offset[new]
        spread = (starts[string] + offset + keys[0][1]).astype(np.uint64) * MIXERS[0] >> np.uint64(16)
        for of, to, start, n, part in ((owner, route, starts[owner] + at, np.ones(len(owner), np.int64), single),
                                       (string, spread.view(np.int64), starts[string] + offset, count, [None] * len(string))):
            row = pa.array(rows[of])
            yield pa.RecordBatch.from_arrays([pa.array(to, pa.int64()), batch.column(0).take(row), batch.column(1).take(row),
                                              pa.array(start), pa.array(n), pa.array(part, pa.binary())], columns)

    def cut(batches):
        for batch in batches:
            rank = pc.rank(batch.column(0), "ascending", null_placement="at_end", tiebreaker="dense").to_pylist()
            tags, shared, size = batch.column(1).to_pylist(), {}, 0
            for i, (t, lists) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                parts = []
                for s in lists:
                    part = t[s["start"]:s["start"] + s["count"] + length - 1]
                    if s["common"]:
                        shared[rank[i], tags[i], s["start"]] = i, part
                        size += len(part)
                    else:
                        parts.append((s["start"], part))
                if size > block >> 1:
                    yield from deal(batch, shared)
                    shared, size = {}, 0
                if not parts:
                    continue
                starts, parts = zip(*parts)
                flat = b"".join([*parts, bytes(Q)])
                grams = gram_hashes(flat, len(flat) - Q)
                at = np.append(0, np.cumsum([len(x) for x in parts]))
                # any string of a segment holds its anchor; the first one finds it
                reach = length - Q + 1
                low = [grams[a:a + reach] for a in at[:-1]]
                anchors = [int(g[np.argmin(g >> np.uint64(32))]) >> 16 for g in low]
                same = pa.array(np.full(len(parts), i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors, pa.int64()), batch.column(0).take(same), batch.column(1).take(same),
                     pa.array(starts, pa.int64()), pa.nulls(len(parts), pa.int64()), pa.array(parts, pa.binary())], columns)
            if shared:
                yield from deal(batch, shared)

    def sort_suffixes(batches):
        def work(table):
            rows = table.combine_chunks()
            key = list(zip(*(rows.column(c).to_pylist() for c in ("id", "tag", "start"))))
            once = np.array([i == 0 or k != key[i - 1] for i, k in enumerate(key)], bool)
            rows = rows.filter(pa.array(once))
            starts = rows.column("start").to_numpy()
            string, offset = repeated_starts(rows.column("part").to_pylist(), np.arange(len(rows)), length)
            new, count = runs(string, offset)
            of = pa.array(string[new])
            return pa.RecordBatch.from_arrays(
                [rows.column("id").take(of).combine_chunks(), rows.column("tag").take(of).combine_chunks(),
                 pa.array(starts[string[new]] + offset[new]), pa.array(count)], ["id", "tag", "start", "count"])

        held, size = [], 0
        for batch in batches:
            known = pc.is_null(batch.column("part"))
            yield batch.filter(known).select(["id", "tag", "start", "count"])
            batch = batch.filter(pc.invert(known))
            if not len(batch):
                continue
            held.append(batch)
            size += batch.nbytes
            if size > block // 2:
                table = pa.Table.from_batches(held)
                route = table.column("route").to_numpy()
                whole = int(np.searchsorted(route, route[-1]))  # the last anchor may go on in the next batch
                if whole:
                    yield work(table.slice(0, whole))
                    table = table.slice(whole)
                held, size = table.to_batches(), table.nbytes
        if held:
            yield work(pa.Table.from_batches(held))

    edges = by_text(checked, "inner").mapInArrow(cut, f"route long, id {kind}, tag long, start long, count long, part binary")
    edges = edges.repartition("route").sortWithinPartitions("route", F.col("id").asc_nulls_last(), "tag", "start")
    edges = edges.mapInArrow(sort_suffixes, f"id {kind}, tag long, start long, count long")
    copies = settled.where(F.col("state") == COPY).select("id", "tag", "start", "count")

    def remove(batches):
        for batch in batches:
            kept, removed, runs = [], [], []
            texts = batch.column(1).to_pylist()
            for t, lists in zip(texts, batch.column(2)):
                if not lists.is_valid:
                    kept.append(t)
                    removed.append(0)
                    runs.append(0)
                    continue
                start, count = (lists.values.field(i).to_numpy() for i in range(2))
                by = np.argsort(start)
                start, end = start[by], np.maximum.accumulate((start + count + length - 1)[by])
                apart = np.flatnonzero(start[1:] > end[:-1])
                begin, end = np.append(start[0], start[apart + 1]), np.append(end[apart], end[-1])
                kept.append(b"".join(t[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(t)])))
                removed.append(int((end - begin).sum()))
                runs.append(len(begin))
            size = [len(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (size, removed, runs))],
                [doc_id, "kept", "n_bytes", "n_removed", "n_spans"])

    return by_text(copies.union(edges), "left").select("id", "t", "spans").mapInArrow(
        remove, f"`{doc_id}` {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
