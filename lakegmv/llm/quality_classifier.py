"""Score texts for quality with gradient-boosted trees over statistics of each document.

Trees are grown on histograms: every statistic is cut into a few dozen bins, and a split is chosen from sums over bins. All trees
have the same depth, so the model is three flat arrays, and numpy walks many texts down all trees at once.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

BINS = 64
DEPTH = 4
TREES = 120
RATE = 0.1  # share of each tree's correction that is applied
PENALTY = 1.0  # pulls the corrections of small leaves towards zero
LEAST_WEIGHT = 1.0  # of a leaf; a label that is a toss-up weighs a quarter
SAMPLE_ROWS = 50_000  # labelled texts that a model is fitted to

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
          "stop": b".,;:", "loud": b"!?", "symbol": b"#*$%&|<>@^~=+_\\/{}[]", "blank": b" \t\r\v\f", "line": b"\n"}
STATISTICS = ("bytes", "words", "word_length", "word_spread", "longest_word", "distinct_words", "commonest_word", "repeated_windows",
              "repeated_lines", "words_a_line", "other_bytes", "entropy", *_KINDS)


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text's make-up, mostly shares, in the order of ``STATISTICS``; all zero if it is empty."""
    data = (text or "").encode(errors="replace")
    if not data:
        return [0.0] * len(STATISTICS)
    octets = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) / len(data)
    kinds = [octets[list(members)].sum() for members in _KINDS.values()]
    used = octets[octets > 0]
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    if not words:
        return [len(data), *[0.0] * 9, octets[128:].sum(), -(used * np.log(used)).sum(), *kinds]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    found = Counter(words)
    windows = len(set(zip(words, words[1:], words[2:])))
    return [len(data), len(words), sizes.mean(), sizes.std(), sizes.max(), len(found) / len(words), max(found.values()) / len(words),
            1 - windows / max(len(words) - 2, 1) if windows else 0.0, 1 - len(set(lines)) / len(lines), len(words) / len(lines),
            octets[128:].sum(), -(used * np.log(used)).sum(), *kinds]


class Trees(NamedTuple):
    """Boosted trees, each a row. Children of node i are 2i + 1 and 2i + 2, and leaves follow the last level."""

    start: float  # log-odds before the first tree
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.leaf))
        odds = np.full(len(rows), self.start)
        for at in range(0, len(rows), 1024):  # bounds memory
            part = rows[at:at + 1024]
            node = np.zeros((len(part), len(tree)), dtype=np.int64)
            for _ in range(DEPTH):
                value = np.take_along_axis(part, self.feature[tree, node], axis=1)
                node = 2 * node + 1 + (value > self.threshold[tree, node])
            odds[at:at + 1024] += self.leaf[tree, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-odds))


def grow(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees to labels 0 and 1. Without labels of both kinds there is nothing to tell apart, and all rows score alike."""
    count, width = rows.shape
    start = float(np.log((labels.sum() + 0.5) / (count - labels.sum() + 0.5)))
    trees = TREES if 0 < labels.sum() < count else 0
    inner = 2**DEPTH - 1
    feature, threshold = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not trees:
        return Trees(start, feature, threshold, leaf)
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0, method="lower")
    codes = np.column_stack([np.searchsorted(edges[:, f], rows[:, f], side="left") for f in range(width)])  # bin b: value <= edge b
    cells = codes + BINS * np.arange(width)
    odds = np.full(count, start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(count, dtype=np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            at = (cells + ((node - first) * width * BINS)[:, None]).ravel()
            left = [np.bincount(at, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                    for x in (slope, weight)]
            right = [x[:, :, -1:] - x for x in left]
            gain = sum(s**2 / (w + PENALTY) for s, w in (left, right)) - left[0][:, :, -1:]**2 / (left[1][:, :, -1:] + PENALTY)
            gain = np.where((left[1] >= LEAST_WEIGHT) & (right[1] >= LEAST_WEIGHT), gain, 0)[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            splits = gain[np.arange(nodes), best] > 1e-6
            chosen, cut = best // (BINS - 1), best % (BINS - 1)
            feature[tree, first:first + nodes] = chosen
            threshold[tree, first:first + nodes] = np.where(splits, edges[cut, chosen], np.inf)
            node = 2 * node + 1 + (rows[np.arange(count), feature[tree, node]] > threshold[tree, node])
        end = node - inner
        leaf[tree] = RATE * np.bincount(end, slope, inner + 1) / (np.bincount(end, weight, inner + 1) + PENALTY)
        odds += leaf[tree, end]
    return Trees(start, feature, threshold, leaf)


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(statistics, na_action=None)


def train(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit a model to the texts that ``labels`` (``key`` and ``label``, 0 or 1) marks.

    If more than ``sample_rows`` are marked, those with the lowest hashes of their keys are taken, so the same tables always
    give the same model. Their statistics, some 200 bytes each, are all that reaches the driver. Null labels and
    labels without a document are left out.
    """
    marked = (labels.filter(F.col(label).isNotNull()).select(F.col(key).alias("_of"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_of"), "_of", "_label").limit(sample_rows))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(marked), F.col("_key") == F.col("_of"))
            .select("_key", "_label", _statistics("_text").alias("_row")).toPandas()
            .sort_values(["_key", "_label"], kind="stable"))
    if rows.empty:
        return grow(np.zeros((0, len(STATISTICS))), np.zeros(0))
    return grow(np.stack(rows["_row"].to_list()), rows["_label"].to_numpy(np.float64))


def quality_score(spark: SparkSession, text: Column, model: Trees) -> Column:
    """Probability that a whole text would be labelled 1. A null text scores like an empty one."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
        return pd.Series(Trees(*shared.value).scores(rows))

    return score(text)
