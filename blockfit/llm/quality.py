"""Document quality by histogram gradient-boosted trees over text statistics.

A bounded sample of labelled documents trains the trees: statistics are cut
into quantile bins, and each split is chosen from per-node histograms of
gradients.  Finished trees are flattened into arrays of split statistics,
thresholds and leaf values, which all texts of a batch walk down together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfit.llm.common import text_bytes

_BYTES = np.arange(256)
_UPPER, _LOWER = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT, _HIGH = (_BYTES >= 48) & (_BYTES <= 57), _BYTES >= 128
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_STOP = np.isin(_BYTES, np.frombuffer(b".,;:?", np.uint8))
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~(_UPPER | _LOWER | _DIGIT | _STOP)
#: Which bytes each share counts.
_CLASSES = np.vstack([_UPPER, _LOWER, _DIGIT, _HIGH, _SPACE, _STOP, _MARK, _BYTES == 10]).T
#: Lines of fewer words than this are short.
_SHORT = 4


def statistics(text: bytes) -> list[float]:
    """What the trees see of a text: sizes, shares of kinds of bytes, and how much words and lines repeat."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, words, lines = max(1, len(text)), text.split(), text.split(b"\n")
    shares = counts / size
    some = max(1, len(words))
    codes = np.fromiter(map(hash, words), np.int64, len(words))
    triples = codes[:-2] * 1_000_003 + codes[1:-1] * 8191 + codes[2:]
    used = shares[shares > 0]
    return [np.log1p(len(text)), np.log1p(len(words)), len(text) / some, *(shares @ _CLASSES),
            -float((used * np.log2(used)).sum()), len(set(words)) / some, len(set(text.lower().split())) / some,
            np.log1p(len(lines)), len(set(lines)) / len(lines), size / len(lines),
            len(np.unique(triples)) / max(1, len(triples)), sum(len(line.split(None, _SHORT - 1)) < _SHORT for line in lines) / len(lines),
            float(max(map(len, words), default=0))]


@dataclass
class Trees:
    """Complete binary trees of one depth; a node's children are ``2 i + 1`` and ``2 i + 2``."""

    start: float
    column: np.ndarray  # (trees, inner nodes)
    above: np.ndarray  # (trees, inner nodes): go right if the statistic is larger
    leaf: np.ndarray  # (trees, leaves)

    def score(self, stats: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(stats)), np.full(len(stats), self.start)
        for column, above, leaf in zip(self.column, self.above, self.leaf):
            node = np.zeros(len(stats), np.int64)
            while len(node) and node[0] < len(column):
                node = 2 * node + 1 + (stats[rows, column[node]] > above[node])
            total += leaf[node - len(column)]
        return 1 / (1 + np.exp(-total))


def fit_trees(stats: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, ridge: float = 2.0) -> Trees:
    """Boost trees on the logistic loss; a missing class gives the constant share of label 1, no rows one half."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    start, inner = float(np.log(mean / (1 - mean))), 2 ** depth - 1
    none = Trees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(labels)) < 2:
        return none
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in stats.T]
    binned = np.vstack([np.searchsorted(c, x) for c, x in zip(cuts, stats.T)])
    total, grown = np.full(len(labels), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        column, above = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, n = 2 ** level - 1, 2 ** level
            best = np.full(n, 1e-6)
            for k, b in enumerate(binned):
                at = (node - first) * bins + b
                g, h = (np.bincount(at, w, n * bins).reshape(n, bins).cumsum(axis=1) for w in (slope, bend))
                left, right = g[:, :-1], g[:, -1:] - g[:, :-1]
                gain = left ** 2 / (h[:, :-1] + ridge) + right ** 2 / (h[:, -1:] - h[:, :-1] + ridge)
                gain = (gain - g[:, -1:] ** 2 / (h[:, -1:] + ridge))[:, : len(cuts[k])]
                if not gain.size:
                    continue
                top = gain.argmax(axis=1)
                better = gain[np.arange(n), top] > best
                best[better] = gain[np.arange(n), top][better]
                column[first:first + n][better] = k
                above[first:first + n][better] = cuts[k][top[better]]
            node = 2 * node + 1 + (stats[np.arange(len(labels)), column[node]] > above[node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        grown.append((column, above, rate * g / (h + ridge)))
        total += grown[-1][2][leaf]
    return Trees(start, *(np.array(x) for x in zip(*grown)))


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                most: int = 20_000) -> Trees:
    """Train on labelled documents: all of them, or the ``most`` with the smallest hash of their id.

    Rows of ``labels`` without an id or label are ignored; of several labels for
    one document the more frequent counts, a tie as 1.
    """
    wanted = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(doc_id)
    wanted = wanted.agg((F.avg(label) >= 0.5).cast("int").alias("_label")).orderBy(F.xxhash64(doc_id), doc_id).limit(most)
    # at most `most` short rows: small enough to send to every task
    found = docs.select(doc_id, text_bytes(text).alias("_text")).join(F.broadcast(wanted), doc_id)

    @F.pandas_udf("array<double>")
    def stats(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    rows = found.select(doc_id, "_label", stats("_text").alias("_stats")).orderBy(doc_id).toPandas()
    if not len(rows):
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    return fit_trees(np.vstack(rows["_stats"].to_list()), rows["_label"].to_numpy(float))


def quality_score(trees: Trees, text: str = "text") -> Column:
    """The probability (0 to 1) that a text has label 1; null and empty texts are scored as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)))

    return score(text_bytes(text))
