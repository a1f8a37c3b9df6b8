"""Document probability under subword lattices, one for each class of documents.

The pieces are those of an existing tokenizer's vocabulary.  A word's lattice
probability sums over all ways to cut it into pieces, by forward recursion in
log space.  Piece scores start from the vocabulary's own order (rarer pieces
have higher numbers) and are refined by expectation passes over the distinct
training words of each class, such as a language.  In its class's lattice a word
that training has seen is also one arc of its own: its count less a discount.
The discounts are the weight of the piece-wise segmentations, so all words
together with the end of a text have probability one.  A document's probability
is the sum over the classes it may belong to; its own class is never looked at.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfit.llm.bpe import byte_symbols
from blockfit.llm.common import stored, text_bytes

#: Ends every word inside the lattice; no word holds white space.
END = b"\n"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(path: str) -> list[bytes]:
    """The vocabulary's pieces as bytes in the order of their ids; pieces at a word's end have ``END`` last."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    byte, suffix = {c: b for b, c in enumerate(byte_symbols())}, model["end_of_word_suffix"]
    tokens = sorted(model["vocab"], key=model["vocab"].get)
    return [bytes(byte[c] for c in t.removesuffix(suffix)) + END * t.endswith(suffix) for t in tokens]


class Lattice:
    """Piece scores (natural logs; a column for each class) and the recursions over batches of words."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray) -> None:
        self.scores = scores
        self.longest = max(map(len, pieces))
        self.powers = np.cumprod(np.append(np.uint64(1), np.repeat(_BASE, self.longest)), dtype=np.uint64)
        codes = np.array([self._prefixes(np.frombuffer(p, np.uint8)[None])[0, -1] for p in pieces], np.uint64)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        # most substrings are no piece, which one look at the top bits of their code tells
        self.some = np.zeros(1 << 20, bool)
        self.some[codes >> np.uint64(44)] = True

    @staticmethod
    def _prefixes(letters: np.ndarray) -> np.ndarray:
        """Polynomial codes of all prefixes of each row, modulo 2^64."""
        out = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
        for j in range(letters.shape[1]):
            out[:, j + 1] = out[:, j] * _BASE + letters[:, j] + np.uint64(1)
        return out

    def _arcs(self, letters: np.ndarray):
        """(end, start, rows, pieces) for all substrings that are pieces, by ascending end."""
        codes = self._prefixes(letters)
        for j in range(1, letters.shape[1] + 1):
            for i in range(max(0, j - self.longest), j):
                code = codes[:, j] - codes[:, i] * self.powers[j - i]
                rows = np.flatnonzero(self.some[code >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.codes, code[rows]), len(self.codes) - 1)
                same = self.codes[at] == code[rows]
                if same.any():
                    yield j, i, rows[same], self.order[at[same]]

    def _groups(self, words: list[bytes]):
        """Words of one length at a time, as rows of letters."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(lengths):
            same = np.flatnonzero(lengths == n)
            for part in np.array_split(same, max(1, len(same) * int(n) // 500_000)):
                joined = b"".join([words[i] + END for i in part])
                yield part, np.frombuffer(joined, np.uint8).reshape(len(part), n + 1)

    def likelihood(self, words: list[bytes]) -> np.ndarray:
        """Each word's log probability over all segmentations, for every class."""
        out = np.empty((len(words), self.scores.shape[1]))
        for part, letters in self._groups(words):
            n, arcs = letters.shape[1], list(self._arcs(letters))
            for k, scores in enumerate(self.scores.T):
                forward = np.full((n + 1, len(part)), -np.inf)
                forward[0] = 0
                for j, i, rows, piece in arcs:
                    forward[j, rows] = np.logaddexp(forward[j, rows], forward[i, rows] + scores[piece])
                out[part, k] = forward[n]
        return out

    def add_uses(self, words: list[bytes], of: np.ndarray, uses: np.ndarray) -> None:
        """Add to ``uses`` (like the scores) how often words, each in its class ``of``, are expected to use each piece."""
        classes, flat = self.scores.shape[1], self.scores.ravel()
        for part, letters in self._groups(words):
            n, own = letters.shape[1], of[part]
            forward, backward = (np.full((n + 1, len(part)), -np.inf) for _ in range(2))
            forward[0] = backward[n] = 0
            arcs = []
            for j, i, rows, piece in self._arcs(letters):
                at = piece * classes + own[rows]
                arcs.append((j, i, rows, at, flat[at]))
                forward[j, rows] = np.logaddexp(forward[j, rows], forward[i, rows] + arcs[-1][4])
            ats, shares = [], []
            for j, i, rows, at, score in reversed(arcs):
                through = backward[j, rows] + score
                backward[i, rows] = np.logaddexp(backward[i, rows], through)
                ats.append(at)
                shares.append(np.exp(forward[i, rows] + through - forward[n, rows]))
            uses += np.bincount(np.concatenate(ats), np.concatenate(shares), len(flat)).reshape(uses.shape)


def word_counts(texts: DataFrame, classes: int, most: int = 1_000_000) -> DataFrame:
    """``texts`` (t, class; -1 if held out) to distinct words with ``c``, their training count by class, and ``n``, in all."""

    def rows(counts):
        words = list(chain.from_iterable(counts))
        of = np.repeat(np.arange(-1, classes), [len(c) for c in counts])
        c = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, len(words))
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(of, pa.int32()), pa.array(c)], ["word", "class", "c"])

    def count(batches):
        counts = [Counter() for _ in range(classes + 1)]
        for batch in batches:
            for text, of in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[of + 1].update(text.lower().split())
                if sum(map(len, counts)) > most:
                    yield rows(counts)
                    counts = [Counter() for _ in range(classes + 1)]
        yield rows(counts)

    counted = texts.select("t", "class").mapInArrow(count, "word binary, class int, c long")
    by_class = [F.coalesce(F.sum(F.when(F.col("class") == k, F.col("c"))), F.lit(0)) for k in range(classes)]
    return counted.groupBy("word").agg(F.array(*by_class).alias("c"), F.sum("c").alias("n"))


def trained_scores(words: DataFrame, pieces: list[bytes], classes: int, passes: int, prior: float = 100.0) -> np.ndarray:
    """Piece scores by class after expectation passes over its distinct words; ``prior`` pieces follow the start."""
    start = 1.0 / (np.arange(len(pieces)) + 100.0)
    start = np.repeat((start / start.sum())[:, None], classes, axis=1)
    scores = np.log(start)
    seen = words.select("word", F.posexplode("c").alias("class", "c")).where("c > 0").select("word", "class")
    for _ in range(passes):
        known = seen.sparkSession.sparkContext.broadcast((pieces, scores))

        def expect(batches, known=known):
            lattice, uses = Lattice(*known.value), np.zeros_like(known.value[1])
            for batch in batches:
                lattice.add_uses(batch.column(0).to_pylist(), batch.column(1).to_numpy(), uses)
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(uses.reshape(-1)[used])], ["at", "uses"])

        sums = seen.mapInArrow(expect, "at int, uses double").groupBy("at").agg(F.sum("uses")).toPandas()
        uses = prior * start
        uses.reshape(-1)[sums.iloc[:, 0].to_numpy(np.int64)] += sums.iloc[:, 1].to_numpy(float)
        scores = np.log(uses / uses.sum(axis=0))
    return scores


def least_count(words: DataFrame, most: int) -> float:
    """A count ``n`` that at most ``most`` words reach, from a histogram of counts by sixteenths of powers of two."""
    step = F.floor(16 * F.log2("n")).alias("step")
    steps = sorted(((r["step"], r["count"]) for r in words.groupBy(step).count().collect()), reverse=True)
    total, least = 0, math.inf
    for step, count in steps:
        total += count
        if total > most:
            break
        least = 2 ** (step / 16) * (1 - 1e-9)
    return least


def score_texts(docs: DataFrame, tokenizer: str, held_out: Column, doc_id: str = "doc_id", text: str = "text",
                class_of: Column | None = None, most_classes: int = 6, passes: int = 2, shared: float = 0.1,
                common_words: int = 100_000) -> DataFrame:
    """One row per row of ``docs`` with the log10 probability of its whole text.

    Texts for which ``held_out`` is false or null train the model.  Tokens are
    the lower-cased (A-Z) words and one end per text; a null or empty text is
    just its end.  Columns: the id, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (each token by
    its count plus a half) and ``score`` (this model).

    ``class_of`` names the class of a training text; the ``most_classes`` most
    frequent ones get a lattice each, all others and null share one.  ``shared``
    is the weight of all classes' words among those new to a class.  The most
    frequent words, ``common_words`` at most, are looked up in place; all others
    are joined.
    """
    spark = docs.sparkSession
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("id"), text_bytes(text).alias("t"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        (F.lit("") if class_of is None else class_of.cast("string")).alias("name"))
    names = texts.where("NOT held_out AND name IS NOT NULL").groupBy("name").count().orderBy(F.desc("count"), "name")
    names = [r["name"] for r in names.limit(most_classes).collect()]
    found = F.array_position(F.array(*[F.lit(x) for x in names]).cast("array<string>"), F.col("name"))
    texts = texts.withColumn("class", F.when(F.col("held_out"), -1).when(found > 0, found - 1).otherwise(len(names)).cast("int"))
    texts = texts.drop("name")
    ends = dict(texts.where("class >= 0").groupBy("class").count().collect())
    classes = max(ends, default=0) + 1
    ends = np.array([ends.get(k, 0) for k in range(classes)], float)

    words = stored(word_counts(texts, classes), "words")
    of = [F.col("c")[k] for k in range(classes)]
    total = words.agg(*[F.sum(c) for c in of], *[F.count(F.when(c > 0, 1)) for c in of],
                      F.count(F.when(F.exists("c", lambda c: c > 0), 1)),
                      *[sum(F.count(F.when(c == n, 1)) for c in of) for n in (1, 2)]).first()
    sizes, distinct = (np.array([float(x or 0) for x in total[i * classes:(i + 1) * classes]]) for i in range(2))
    n_words, n = int(sizes.sum()), int(sizes.sum() + ends.sum())
    v = total[-3] + bool(ends.sum())
    discount = min(0.95, max(0.05, total[-2] / (total[-2] + 2 * total[-1]))) if total[-2] else 0.5
    # what each class leaves to words that it has not seen, and all its events
    left, events = discount * distinct + 1, sizes + ends + 2
    pieces = vocabulary_pieces(tokenizer)
    known = spark.sparkContext.broadcast((pieces, trained_scores(words, pieces, classes, passes)))

    def base(c):
        return np.log10((c + 0.5) / (n + 0.5 * (v + 1)))

    def model(batches):
        lattice = Lattice(*known.value)
        for batch in batches:
            c = np.array(batch.column(1).flatten()).reshape(len(batch), classes)
            everywhere = c.sum(axis=1)
            with np.errstate(divide="ignore"):
                by_pieces = lattice.likelihood(batch.column(0).to_pylist()) + np.log((1 - shared) * left / events)
                whole = np.log((np.maximum(c - discount, 0) + left * shared * everywhere[:, None] / max(1, n_words)) / events)
            log = pa.array((np.logaddexp(whole, by_pieces) / math.log(10)).reshape(-1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * classes, pa.int32()), log)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(everywhere > 0), pa.array(base(everywhere)), lists, batch.column(2)],
                                             ["word", "known", "base", "log", "n"])

    scored = stored(words.select("word", "c", "n").mapInArrow(
        model, "word binary, known boolean, base double, log array<double>, n long"), "words")
    top = scored.where(F.col("n") >= least_count(scored, common_words)).select("word", "known", "base", "log").toPandas()
    place = {bytes(w): i for i, w in enumerate(top["word"])}
    logs = np.array(top["log"].to_list()).reshape(len(top), classes)
    values = np.column_stack([np.ones(len(top)), top["known"].to_numpy(float), top["base"].to_numpy(float), logs])
    common = spark.sparkContext.broadcast((place, np.vstack([values, np.zeros(classes + 3)])))
    end = np.concatenate([[1.0, ends.sum() > 0, base(ends.sum())], np.log10((ends + 1) / events)])

    def look_up(batches):
        place, values = common.value
        for batch in batches:
            texts, row = batch.column(1).to_pylist(), batch.column(3).to_numpy()
            first = 0
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and (last == first or size < 4 << 20):
                    size += len(texts[last])
                    last += 1
                cut = [x.lower().split() for x in texts[first:last]]
                flat = list(chain.from_iterable(cut))
                at = np.fromiter(map(place.get, flat, repeat(-1)), np.int64, len(flat))
                doc = np.repeat(np.arange(last - first), np.fromiter(map(len, cut), np.int64, len(cut)))
                sums = np.column_stack([np.bincount(doc, values[at, k], last - first) for k in range(len(end))]) + end
                rest = np.flatnonzero(at < 0)
                part = batch.slice(first, last - first)
                # a text's own row has a key that is no word, so it meets nothing and spreads evenly
                own = [b"\n%d" % r for r in row[first:last]]
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([part.column(0), pa.nulls(len(rest), part.column(0).type)]),
                     pa.concat_arrays([part.column(2), pa.nulls(len(rest), pa.bool_())]),
                     pa.array(np.concatenate([row[first:last], row[first + doc[rest]]])),
                     pa.array(own + [flat[i] for i in rest], pa.binary()),
                     pa.array([*sums, *repeat(None, len(rest))], pa.list_(pa.float64()))],
                    ["id", "held_out", "row", "word", "sums"])
                first = last

    parts = texts.select("id", "t", "held_out", F.monotonically_increasing_id().alias("row")).mapInArrow(
        look_up, f"id {kind}, held_out boolean, row long, word binary, sums array<double>")
    joined = parts.join(scored.drop("n"), "word", "left")

    def both(k: int, joined: Column) -> Column:
        return F.sum(F.coalesce(F.col("sums")[k], joined.cast("double"), F.lit(0.0)))

    sums = joined.groupBy("row").agg(
        F.max("id").alias(doc_id), F.max("held_out").alias("held_out"), both(0, F.col("log").isNotNull()).alias("n_tokens"),
        both(1, F.col("known")).alias("n_known"), both(2, F.col("base")).alias("base_score"),
        *[both(3 + k, F.col("log")[k]).alias(f"s{k}") for k in range(classes)])
    share = np.log10((ends + 1) / (ends + 1).sum())
    logs = [F.col(f"s{k}") + F.lit(float(p)) for k, p in enumerate(share)]
    most = F.greatest(*logs, F.lit(float("-inf")))
    return sums.select(
        doc_id, "held_out", F.col("n_tokens").cast("long").alias("n_tokens"), F.col("n_known").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), "base_score",
        (most + F.log10(sum(F.pow(F.lit(10.0), x - most) for x in logs))).alias("score"))
