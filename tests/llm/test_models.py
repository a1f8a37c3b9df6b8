"""Encoding, likelihood, quality, mixing, vector search and quote linking on small made-up rows."""

import json
import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from texts import frame
from tokenizers import Tokenizer

from blockfit.llm.bpe import encode_texts
from blockfit.llm.forest import nearest
from blockfit.llm.lattice import Lattice, score_texts
from blockfit.llm.mixing import mix_sources
from blockfit.llm.quality import fit_quality, quality_score

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_tokenizers_library(spark, rows):
    rnd = random.Random(4)
    odd = "aaaabcdeABCΣσς éÉİıßﬁ'’stre<|>endoftx|!!!.,$\x00\x1c\x85\xa0 ​　\n\t你好👍🏽́123½٣Ⅷǅ가ᄀ﻿"
    texts = [r[1] for r in rows] + ["a<|endoftext|>b<|startoftext|>", "it's we'LL"]
    texts += ["".join(rnd.choice(odd) for _ in range(rnd.randrange(60))) for _ in range(2000)]
    library = Tokenizer.from_file(WORDS)
    for block in (1000, 4 << 20):
        got = encode_texts(frame(spark, [(i, t, "", "", 0) for i, t in enumerate(texts)]), WORDS, block=block).collect()
        assert len(got) == len(texts)
        for r in got:
            ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
            assert r["token_ids"] == ids
            assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_lattice_sums_over_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"a\n", b"b\n", b"ab\n", b"bab\n"]
    rnd = np.random.default_rng(0)
    scores = np.log(rnd.dirichlet(np.ones(len(pieces)), 2).T)
    price = dict(zip(pieces, np.exp(scores)))

    def cuts(word):
        return sum((price[word[:i]] * cuts(word[i:]) for i in range(1, len(word) + 1) if word[:i] in price), start=np.zeros(2)) if word else np.ones(2)

    words = [b"a", b"ab", b"bab", b"abab", b"babab", b"aabbab" * 3]
    lattice = Lattice(pieces, scores)
    assert np.allclose(np.exp(lattice.likelihood(words)), [cuts(w + b"\n") for w in words])
    # expected uses are the slope of the log likelihood by the piece scores
    uses, of = np.zeros_like(scores), np.array([0, 1, 0, 1, 0, 1])
    lattice.add_uses(words, of, uses)
    for p in range(len(pieces)):
        moved = scores.copy()
        moved[p] += 1e-6
        change = (Lattice(pieces, moved).likelihood(words) - lattice.likelihood(words))[np.arange(6), of] / 1e-6
        assert math.isclose(change[of == 0].sum(), uses[p, 0], abs_tol=1e-4)
        assert math.isclose(change[of == 1].sum(), uses[p, 1], abs_tol=1e-4)


def word_table(path, words):
    """A vocabulary of single bytes and a few pieces, in the form that the operator reads."""
    from blockfit.llm.bpe import byte_symbols

    tokens = [c + end for end in ("", "</w>") for c in byte_symbols()] + words
    path.write_text(json.dumps({"model": {"vocab": {t: i for i, t in enumerate(tokens)}, "end_of_word_suffix": "</w>"}}))
    return str(path)


def test_scores_are_probabilities_and_do_not_depend_on_the_lookup(spark, rows, tmp_path):
    vocabulary = word_table(tmp_path / "v.json", ["an", "the</w>"])
    docs = frame(spark, rows)
    held = F.col("doc_id") % 5 == 1
    runs = [{r["doc_id"]: r for r in score_texts(docs, vocabulary, held, class_of=F.col("source"), most_classes=2, common_words=n).collect()}
            for n in (0, 50)]
    train = Counter()
    split = {r[0]: (r[1] or "").encode().lower().split() for r in rows}
    for i, words in split.items():
        if i % 5 != 1:
            train.update([*words, None])
    n, v = sum(train.values()), len(train)
    for i, words in split.items():
        a, b = runs[0][i], runs[1][i]
        tokens = [*words, None]
        base = sum(math.log10((train[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens)
        for r in (a, b):
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in train for t in tokens), n)
            assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["held_out"] == (i % 5 == 1)
        assert math.isclose(a["score"], b["score"], rel_tol=1e-9) and a["score"] < 0


def test_all_texts_of_one_word_share_less_than_one(spark, tmp_path):
    vocabulary = word_table(tmp_path / "v.json", [])
    letters = [bytes([b]).decode() for b in range(33, 127) if not 65 <= b <= 90]
    train = [(i, t, "s", "", 0) for i, t in enumerate(["a a b", "b", "", None, "a"])]
    tries = [(100 + i, t, "s", "", 0) for i, t in enumerate(["", *letters])]
    got = score_texts(frame(spark, train + tries), vocabulary, F.col("doc_id") >= 100).where("held_out").collect()
    total = sum(10 ** r["score"] for r in got)
    assert 0.3 < total < 1


def test_quality_of_held_out_texts(spark):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(rnd.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(rnd.randrange(5, 80))) + "."
    bad = lambda: "!! ".join(word().upper() for _ in range(rnd.randrange(5, 80)))
    rows = [(i, good() if i % 3 else bad(), "s", "", 0) for i in range(900)] + [(900, None, "s", "", 0), (901, "", "s", "", 0)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(0, 1), (None, 1), (5, None), (5000, 0)], "doc_id long, quality int")
    for most in (20_000, 200):
        trees = fit_quality(docs, labels, most=most)
        got = {r["doc_id"]: r["score"] for r in docs.select("doc_id", quality_score(trees).alias("score")).collect()}
        assert all(0 <= s <= 1 for s in got.values()) and got[900] == got[901]
        assert np.mean([(got[i] >= 0.5) == (i % 3 > 0) for i in range(600, 900)]) > 0.98
    for none in (labels.limit(0), labels.where("quality = 1")):
        trees = fit_quality(docs, none)
        assert all(0 <= r[0] <= 1 for r in docs.select(quality_score(trees)).collect())


def test_mix_meets_its_targets(spark, rows, no_docs):
    for repeats, share in ((3, 1.0), (1, 0.5)):
        got = mix_sources(frame(spark, rows), repeats=repeats, share=share).collect()
        again = mix_sources(frame(spark, rows, parts=2), repeats=repeats, share=share).collect()
        key = lambda r: (r["doc_id"], r["copies"], r["target"])
        assert sorted(map(key, got)) == sorted(map(key, again)) and len(got) == len(rows)
        source = {r[0]: r[2] for r in rows}
        sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
        for r in got:
            s = source[r["doc_id"]]
            assert r["size"] == len((next(x[1] for x in rows if x[0] == r["doc_id"]) or "").encode().split())
            assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= repeats
            sizes[s] += r["size"]
            taken[s] += r["taken"]
            target[s] = r["target"]
            largest[s] = max(largest[s], r["size"])
        assert all(r["source_size"] == sizes[source[r["doc_id"]]] for r in got)
        names = sorted(sizes, key=lambda s: (s is None, s))
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
        left, open_, want = share * sum(sizes.values()), set(names), {}
        while full := [s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > repeats * sizes[s]]:
            for s in full:
                want[s] = repeats * sizes[s]
                open_.remove(s)
            left = share * sum(sizes.values()) - sum(want.values())
        want |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        for s in names:
            assert math.isclose(target[s], want[s], rel_tol=1e-9)
            assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6
    assert mix_sources(no_docs).collect() == []


def test_nearest_vectors_against_all(spark):
    rnd = np.random.default_rng(1)
    vectors = rnd.standard_normal((1500, 16)).round(3)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2010, [0.0] * 16), (2020, [math.nan] + [1.0] * 15), (2030, [None] + [1.0] * 15), (2040, [math.inf] + [1.0] * 15), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for blocks in ({}, {"rows_per_block": 400, "queries_per_block": 60}):
        got = {}
        for r in nearest(df, F.col("vec_id") % 10 == 0, **blocks).collect():
            got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
        assert set(got) == set(range(0, 1500, 10))
        hits = 0
        for q, found in got.items():
            score = unit @ unit[q]
            order = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(score[i], 12), i))[:5]
            assert sorted(found) == [1, 2, 3, 4, 5]
            assert all(math.isclose(s, score[i], abs_tol=1e-12) for i, s in found.values())
            hits += len({i for i, _ in found.values()} & set(order))
        assert hits >= 0.9 * 5 * len(got)
        # equal vectors come in the order of their ids
        assert [got[0][k][0] for k in range(1, 6)] == [100, 101, 102, 103, 104]
    assert nearest(df.limit(0), F.lit(True)).collect() == []
    few = nearest(df.where("vec_id < 3"), F.lit(True)).collect()
    assert Counter(r["query_id"] for r in few) == {0: 2, 1: 2, 2: 2}
