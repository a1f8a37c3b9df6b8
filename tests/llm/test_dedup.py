"""Deduplication operators against plain versions that compare everything."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash
from texts import frame

from blockfit.llm import repeats
from blockfit.llm.components import components
from blockfit.llm.common import keep_best
from blockfit.llm.exact import exact_duplicates
from blockfit.llm.lines import LevelledRuns, drop_common_lines
from blockfit.llm.repeats import remove_repeats
from blockfit.llm.simhash import covering_masks, near_duplicates, near_links
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"


def groups_of(nodes, linked):
    """Smallest member of each node's component, by trying every pair."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    nodes = sorted(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                a_, b_ = top(a), top(b)
                root[max(a_, b_)] = min(a_, b_)
    return {n: top(n) for n in nodes}


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, rows):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    want = groups_of(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_links_connect_every_pair_within_each_radius(spark):
    rnd = random.Random(3)
    for radius in (0, 1, 2, 3):
        prints = set()
        for _ in range(12):
            p = rnd.getrandbits(64)
            for _ in range(8):
                prints.add(p)
                for b in rnd.sample(range(64), rnd.randrange(1, 5)):
                    p ^= 1 << b
        signed = [p - (1 << 64) if p >> 63 else p for p in prints]
        links = near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), radius)
        got = {r["node"]: r["root"] for r in components(links).collect()}
        close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= radius
        assert {p: got.get(p, p) for p in signed} == groups_of(signed, close), radius


def test_every_choice_of_positions_is_missing_in_some_mask():
    masks = covering_masks(2)
    assert len(masks) == 7
    for a in range(64):
        for b in range(64):
            assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_components_of_a_chain_a_hub_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 400)] + [(5, 4), (5, 4), (7, 7), (None, 3)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1400)}


def check_exact(got, rows):
    bare = {r[0]: "".join(c for c in r[1] or "" if c not in WHITE) for r in rows}
    length = {r[0]: len(r[1] or "") for r in rows}
    same = defaultdict(list)
    for i, t in bare.items():
        same[t].append(i)
    assert len(got) == len(rows)
    for r in got:
        group = same[bare[r["doc_id"]]]
        best = min(group, key=lambda i: (-length[i], i))
        assert (r["keep_id"], r["group_size"], r["kept"]) == (best, len(group), best == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(bare[r["doc_id"]].encode()).hexdigest()


def test_exact_duplicates_equal_a_dictionary_of_texts(docs, rows):
    check_exact(exact_duplicates(docs).collect(), rows)


def test_exact_duplicates_with_spill_files_at_every_level(docs, rows):
    check_exact(exact_duplicates(docs, budget=500).collect(), rows)


def test_rows_that_repeat_an_id_share_its_decision(spark):
    df = frame(spark, [(1, "a b", "s", "", 0), (1, "a b", "s", "", 0), (2, "ab", "s", "", 0), (None, "a  b", "s", "", 0), (2, "c", "s", "", 0)])
    got = exact_duplicates(df)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got.collect()) == {
        (None, None, 4, True): 1, (1, None, 4, False): 2, (2, None, 4, False): 1, (2, 2, 1, True): 1}
    assert sorted(r["text"] for r in keep_best(df, got, "doc_id", F.col("kept")).collect()) == ["a  b", "ab", "c"]


def plain_lines(rows, documents):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    held = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if held[key(x)] < documents]
        yield r[0], "\n".join(kept), len(lines), len(lines) - len(kept)


def test_common_lines_equal_a_counter_by_either_way_of_lookup(docs, rows):
    want = sorted(plain_lines(rows, 10))
    assert any(w[3] for w in want)
    for broadcast in (1000, 0):
        got = drop_common_lines(docs, documents=10, broadcast_keys=broadcast).collect()
        assert sorted((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got) == want


def test_levelled_runs_count_like_a_counter():
    rnd = np.random.default_rng(2)
    runs, seen = LevelledRuns(enough=7), Counter()
    for _ in range(60):
        keys, counts = np.unique(rnd.geometric(0.02, 40), return_counts=True)
        runs.add(keys, counts)
        seen.update(dict(zip(keys.tolist(), counts.tolist())))
    assert max(map(len, runs.levels)) < runs.width
    assert runs.finish().tolist() == sorted(k for k, n in seen.items() if n >= 7)


def plain_repeats(rows, length):
    seen, out = set(), {}
    for i, t, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        b = (t or "").encode()
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - length + 1):
            if (s := b[p:p + length]) in seen:
                gone[p:p + length] = True
            seen.add(s)
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[i] = (kept, len(b), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if b else 0)
    return out


def test_repeated_strings_equal_a_set_of_all_strings(spark, docs, rows):
    for length, df in ((100, docs), (100, frame(spark, rows, parts=1)), (48, docs)):
        got = remove_repeats(df, length=length, block=20_000).collect()
        found = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got}
        assert len(got) == len(rows) and found == plain_repeats(rows, length)


def test_repeated_passages_with_many_surroundings(spark):
    rnd = random.Random(8)
    noise = lambda n: "".join(rnd.choice("abcd ") for _ in range(n))
    passages = [noise(150), "x" * 260, noise(101)]
    rows = [(i, noise(rnd.randrange(200)) + rnd.choice(passages)[rnd.randrange(3):] + noise(rnd.randrange(200)), "s", "", 0) for i in range(200)]
    got = remove_repeats(frame(spark, rows, parts=3), block=8_000).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got} == plain_repeats(rows, 100)


def test_a_common_passage_does_not_fill_one_task(spark, monkeypatch):
    rnd, block, sort = random.Random(9), 20_000, repeats.repeated_starts
    noise = lambda n: "".join(rnd.choice("abcd ") for _ in range(n))
    passage = noise(300)
    rows = [(i, noise(150) + passage + noise(150), "s", "", 0) for i in range(500)]
    rows += rows[:20]

    def bounded(strings, place, length):
        assert sum(map(len, strings)) <= block
        return sort(strings, place, length)

    monkeypatch.setattr(repeats, "repeated_starts", bounded)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "20")
    try:
        got = remove_repeats(frame(spark, rows, parts=3), block=block).collect()
    finally:
        spark.conf.set(batch, before)
    assert len(got) == len(rows)
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got} == plain_repeats(rows[:500], 100)


def test_a_repeated_row_is_not_its_own_earlier_copy(spark):
    text = "".join(map(str, range(100)))
    got = remove_repeats(frame(spark, [(1, text, "s", "", 0)] * 2 + [(None, text, "s", "", 0)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, len(text)), (1, 0), (1, 0)]


def test_no_documents(no_docs):
    for operator in (near_duplicates, exact_duplicates, drop_common_lines, remove_repeats):
        assert operator(no_docs).collect() == []


def test_exact_duplicates_keep_the_type_of_ids(spark):
    got = exact_duplicates(spark.createDataFrame([(1, "a b"), (2, "ab"), (None, "c")], "doc_id int, text string"))
    assert got.schema["keep_id"].dataType.simpleString() == "int"
    assert sorted((r["doc_id"] or 0, r["keep_id"]) for r in got.collect()) == [(0, None), (1, 1), (2, 1)]
