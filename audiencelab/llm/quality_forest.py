"""Quality rules whose joint verdict an isolation forest gives.

A few counts describe each text. Two fixed rules reject texts that are very
short or mostly repetition. An isolation forest judges the rest: random splits
of the counts' ratios part an unusual text from good ones in few steps. The
forest is grown on a bounded sample of labelled rows, and so is the threshold:
it rejects as many bad rows as it can while it loses at most ``MAX_LOSS`` of
the good ones.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS, MIN_WORDS, MAX_REPEATED = "#*$%&|<>", 50, 0.5
#: Labelled rows that forest and threshold are fitted on, at most.
LABELLED_ROWS = 20_000
TREES, TREE_ROWS, DEPTH, MAX_LOSS = 150, 256, 10, 0.002

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT = T.StructType(
    [*(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
)


def describe(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of a text, and the ratios that the forest sees."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    count = len(words)
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = text.split("\n")
    duplicates = 0
    if len(set(lines)) < len(lines):
        seen = Counter(line for line in lines if line.strip(" \t\v\f\r"))
        duplicates = sum(seen.values()) - len(seen)
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        times, last = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(last, at)
                last = at + 3
    per_word = 1 / max(count, 1)
    marks = text.count("!") + text.count("?")
    ratios = [
        symbols * per_word,
        marks * per_word,
        duplicates / len(lines),
        repeated * per_word,
        1 - len(raw.translate(None, _CAPITALS)) / max(len(raw), 1),
        min(chars * per_word, 40.0),
        len(set(words)) * per_word * max(1.0, count**0.25),
    ]
    return [count, chars, symbols, duplicates, repeated], [r**0.5 for r in ratios]


def base_failed(counts: list[int]) -> bool:
    return counts[0] < MIN_WORDS or counts[4] > MAX_REPEATED * counts[0]


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays; the children of node i are 2i + 1 and 2i + 2, a leaf has no feature."""

    features: np.ndarray
    borders: np.ndarray
    lengths: np.ndarray

    @classmethod
    def grow(cls, good: np.ndarray, rows: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 5) -> "IsolationForest":
        """Split the space that ``rows`` fill at random, and note how deep the ``good`` ones lie.

        Each tree sees ``TREE_ROWS`` of the good rows. A cell without any is a
        leaf, so what differs from them ends its path there.
        """
        rng = np.random.default_rng(seed)
        size = 2 ** (depth + 1) - 1
        features, borders, lengths = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
        for tree in range(trees):
            sample = good[rng.choice(len(good), min(TREE_ROWS, len(good)), replace=False)]
            held = {0: (sample, rows.min(0), rows.max(0))}
            for node in range(size):
                if node not in held:
                    continue
                part, low, high = held.pop(node)
                level = (node + 1).bit_length() - 1
                split = np.flatnonzero(high > low)
                if level == depth or len(part) == 0 or not len(split):
                    lengths[tree, node] = level + _expected_length(len(part))
                    continue
                feature = rng.choice(split)
                border = rng.uniform(low[feature], high[feature])
                features[tree, node], borders[tree, node] = feature, border
                left = part[:, feature] <= border
                below, above = high.copy(), low.copy()
                below[feature] = above[feature] = border
                held[2 * node + 1], held[2 * node + 2] = (part[left], low, below), (part[~left], above, high)
        return cls(features, borders, lengths)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Mean path lengths, negated: the higher, the more unusual."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for features, borders, lengths in zip(self.features, self.borders, self.lengths):
            node = np.zeros(len(rows), int)
            while (inner := features[node] >= 0).any():
                right = rows[every, features[node]] > borders[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total -= lengths[node]
        return total / len(self.features)


def _expected_length(count: int) -> float:
    """The mean depth at which ``count`` rows would still be parted."""
    return 0.0 if count < 2 else 2 * (np.log(count - 1) + 0.5772156649) - 2 * (count - 1) / count


@dataclass(frozen=True)
class QualityModel:
    forest: IsolationForest | None
    threshold: float

    @classmethod
    def fit(cls, ratios: np.ndarray, good: np.ndarray) -> "QualityModel":
        """Fit on labelled rows. Without good rows nothing is judged, and the fixed rules alone decide."""
        if not good.any():
            return cls(None, 0.0)
        forest = IsolationForest.grow(ratios[good], ratios)
        return cls(forest, float(np.quantile(forest.scores(ratios[good]), 1 - MAX_LOSS, method="higher")))

    def keeps(self, ratios: np.ndarray) -> np.ndarray:
        return self.forest.scores(ratios) <= self.threshold if self.forest else np.ones(len(ratios), bool)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = LABELLED_ROWS,
) -> QualityModel:
    """Fit on up to ``max_rows`` labelled rows that pass the fixed rules; 1 is good, 0 is bad, NULL is left out."""
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna().distinct()
    sample = labelled.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def measure(batches):
        for batch in batches:
            rows = [(r, bool(y)) for (c, r), y in zip(map(describe, batch.column(0).to_pylist()), batch.column(1).to_pylist()) if not base_failed(c)]
            yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in rows], pa.list_(pa.float64())), pa.array([y for _, y in rows], pa.bool_())], ["ratios", "good"])

    rows = texts.select("text", "label").mapInArrow(measure, "ratios array<double>, good boolean").collect()
    if not rows:
        return QualityModel.fit(np.zeros((0, 7)), np.zeros(0, bool))
    rows.sort()
    return QualityModel.fit(np.array([r.ratios for r in rows]), np.array([r.good for r in rows]))


def judge_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "verdict") -> DataFrame:
    """``docs`` with the struct column ``out``: the counts, ``base_failed`` and ``kept``.

    A column of that name is replaced. NULL and empty texts have no words, so
    they fail the fixed rules.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(VERDICT)
    def judge(texts: pa.Array) -> pa.Array:
        described = [describe(t) for t in texts.to_pylist()]
        failed = np.array([base_failed(c) for c, _ in described], bool)
        kept = ~failed
        if len(described):
            kept &= shared.value.keeps(np.array([r for _, r in described]))
        counts = np.array([c for c, _ in described], np.int64).reshape(len(described), len(COUNTS))
        return pa.StructArray.from_arrays([*map(pa.array, counts.T.copy()), pa.array(failed), pa.array(kept)], VERDICT.names)

    return docs.withColumn(out, judge.asNondeterministic()(text_col))
