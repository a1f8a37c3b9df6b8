"""Byte-pair encoding and decoding in batched NumPy merge rounds.

The vocabulary file is a public tokenizer's JSON: byte-level symbols, a marker
on the last symbol of each piece, and ranked merges.  All texts of a batch are
cut at white space; each chunk not met before is normalised, cut into pieces
and encoded.  The symbols of many pieces lie in one flat array.  Every round
finds the rank of each adjacent pair by binary search over the sorted pair keys
and merges the lowest-ranked pair of each piece, until no piece has one left.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NONE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if visible in Latin-1, else the next one from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Encoder:
    """Encodes texts with one vocabulary and remembers the chunks that it has met."""

    def __init__(self, vocabulary: str, remembered: int = 1_000_000) -> None:
        data = json.loads(vocabulary)
        model, ids = data["model"], data["model"]["vocab"]
        end = model["end_of_word_suffix"]
        self.inner = np.array([ids[c] for c in byte_symbols()], np.int64)
        self.last = np.array([ids[c + end] for c in byte_symbols()], np.int64)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        merges = np.array([[ids[a], ids[b], ids[a + b]] for a, b in model["merges"]], np.int64).reshape(-1, 3)
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], np.append(order, NONE), merges[order, 2]
        self.pieces = regex.compile(next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.white = regex.compile(f"[{WHITE}]+")
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _lookup(self, symbols: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merge of each symbol in ``at`` with the next one, by binary search over the sorted pairs; -1 for none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pairs = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where((self.keys[found] == pairs) & (piece[at] == piece[after]) & (after > at), found, -1)

    def merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many pieces; ``piece`` tells which piece each symbol belongs to, in ascending order."""
        done_symbols, done_piece = [], []
        merge = self._lookup(symbols, piece, np.arange(len(symbols)))
        while len(symbols):
            rank = self.ranks[merge]
            first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(piece)))
            going = np.repeat(lowest != NONE, sizes)
            merged = np.flatnonzero((rank == np.repeat(lowest, sizes)) & going)
            # of overlapping pairs (a a a) take every other one, from the left
            run = np.flatnonzero(np.append(True, np.diff(merged) != 1)[: len(merged)])
            nth = np.arange(len(merged)) - np.repeat(run, np.diff(np.append(run, len(merged))))
            merged = merged[nth % 2 == 0]
            symbols[merged] = self.made[merge[merged]]
            done_symbols.append(symbols[~going])
            done_piece.append(piece[~going])
            going[merged + 1] = False
            symbols, piece, merge = symbols[going], piece[going], merge[going]
            changed = np.cumsum(going)[merged] - 1
            for at in (changed, changed[changed > 0] - 1):
                merge[at] = self._lookup(symbols, piece, at)
        symbols, piece = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_piece, piece])
        order = np.argsort(piece, kind="stable")
        return symbols[order], piece[order]

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks that are not known yet."""
        pieces, owner, fixed = [], [], []
        for i, chunk in enumerate(chunks):
            parts = self.marks.split(chunk) if "<" in chunk else [chunk]
            for part in parts:
                if part in self.special:
                    fixed.append((len(pieces), self.special[part]))
                    pieces.append(b"\0")
                    owner.append(i)
                    continue
                # one character at a time, as a capital sigma stays plain at the end of a word
                text = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found = [p.encode() for p in self.pieces.findall(text)]
                pieces += found
                owner += [i] * len(found)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = self.inner[flat]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[flat[ends - 1]]
        for at, token in fixed:
            symbols[ends[at] - 1] = token
        symbols, piece = self.merge(symbols, np.repeat(np.arange(len(pieces)), lengths))
        counts = np.bincount(np.array(owner, np.int64)[piece], minlength=len(chunks))
        self.ids = np.concatenate([self.ids, symbols.astype(np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids end."""
        if len(self.known) > self.remembered:
            self._forget()
        # Python also splits at four control characters that are not white space
        cut = [self.white.split(t) if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split() for t in texts]
        new = set(chain.from_iterable(cut)).difference(self.known)
        if new:
            self._learn(list(new))
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        chunk = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, int(sizes.sum()))
        starts, counts = self.ends[chunk], self.ends[chunk + 1] - self.ends[chunk]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(starts - (ends - counts), counts)]
        return ids, np.concatenate([[0], ends])[np.cumsum(sizes)]


def encode_texts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 block: int = 4 << 20) -> DataFrame:
    """One row per row of ``docs``: its id, ``token_ids`` and the text ``decoded`` from them.

    ``tokenizer`` is the path of the vocabulary file on the driver; its content
    travels with the job.  A null or empty text has no ids and decodes to an
    empty text.  The vocabulary joins decoded tokens by a space and keeps their
    word-end markers.  ``block`` bounds the characters encoded at once.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[doc_id].dataType.simpleString()

    def encode(batches):
        encoder = Encoder(vocabulary.value)
        tokens = pa.array([encoder.tokens.get(i, "") for i in range(max(encoder.tokens) + 1)], pa.string())
        for batch in batches:
            texts = batch.column(1).to_pylist()
            first = 0
            while first < len(texts):
                end, size = first, 0
                while end < len(texts) and (end == first or size + len(texts[end]) <= block):
                    size += len(texts[end])
                    end += 1
                ids, ends = encoder.encode(texts[first:end])
                offsets = pa.array(np.append(0, ends), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
                words = pa.ListArray.from_arrays(offsets, tokens.take(lists.values))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), lists, pc.binary_join(words, " ")],
                    [doc_id, "token_ids", "decoded"])
                first = end

    texts = docs.select(F.col(doc_id), F.coalesce(F.col(text), F.lit("")))
    return texts.mapInArrow(encode, f"`{doc_id}` {kind}, token_ids array<int>, decoded string")
