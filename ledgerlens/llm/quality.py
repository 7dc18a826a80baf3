"""Text quality from a generalised additive model with pairwise interactions.

Each text is reduced to a few measures of its make-up. The model holds one
lookup table for each measure and one for each chosen pair of measures; a score
is the sum of the entries that a text's bins point to. The tables are learnt by
cyclic boosting: round after round, each measure in turn gets one shallow tree
fitted to what the others leave unexplained, and the tree is added to its table.

Null and empty texts are measured as all zeros and get a score like any other.
With labels of one class only, or none, the score is a constant.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the model learns from, at most.
MOST_LABELLED = 20_000

MEASURES = ("characters", "words", "word_length", "distinct_words", "repeated_next", "top_word",
            "upper", "digits", "stops", "marks", "symbols", "beyond_ascii", "line_length",
            "distinct_lines", "bare_marks", "longest_word")

_UPPER, _DIGIT, _STOP, _MARK, _SYMBOL, _SPACE, _BEYOND, _OTHER = range(8)
_KINDS = np.full(256, _OTHER, np.uint8)
for _kind, _signs in ((_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (_DIGIT, b"0123456789"),
                      (_STOP, b".,;:"), (_MARK, b"!?'\"()-"), (_SYMBOL, b"#$%&*+/<=>@[\\]^_`{|}~"),
                      (_SPACE, b" \t\r\n\v\f"), (_BEYOND, bytes(range(128, 256)))):
    _KINDS[list(_signs)] = _kind


def measure(text: str | None) -> tuple[float, ...]:
    """The values of ``MEASURES`` for one whole text."""
    words = text.split() if text else []
    if not words:
        return (0.0,) * len(MEASURES)
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(_KINDS[data], minlength=8) / len(data)
    codes = dict.fromkeys(words, 0)
    for position, word in enumerate(codes):
        codes[word] = position
    flow = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line]
    bare = sum(not word[0].isalnum() and len(word) < 3 for word in codes)
    return (np.log1p(len(text)), np.log1p(len(words)), len(text) / len(words),
            len(codes) / len(words), float((flow[1:] == flow[:-1]).mean()) if len(words) > 1 else 0.0,
            np.bincount(flow).max() / len(words), *kinds[[_UPPER, _DIGIT, _STOP, _MARK, _SYMBOL, _BEYOND]],
            np.log1p(len(text) / max(1, len(lines))), len(set(lines)) / max(1, len(lines)),
            bare / len(codes), np.log1p(max(map(len, codes))))


@dataclass(frozen=True)
class Boosting:
    """Bins of a table, rounds over all measures and pairs, step size, tree depth."""

    bins: int = 48
    pair_bins: int = 12
    rounds: int = 150
    pair_rounds: int = 60
    pairs: int = 8
    step: float = 0.1
    depth: int = 2
    ridge: float = 5.0


def _gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g * g / (h + ridge)


def tree(g: np.ndarray, h: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Values per bin of a tree that splits ordered bins ``depth`` times, by Newton steps."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h, ridge) + _gain(g.sum() - left_g, h.sum() - left_h, ridge)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum(), ridge) + 1e-9:
            return np.concatenate([tree(g[:cut], h[:cut], depth - 1, ridge),
                                   tree(g[cut:], h[cut:], depth - 1, ridge)])
    return np.full(len(g), -g.sum() / (h.sum() + ridge))


def pair_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Values of the best four-way cut of a table of two measures, and its gain."""
    below = [np.cumsum(np.cumsum(x, 0), 1) for x in (g, h)]
    corners = []
    for c in below:
        row, column = c[:, -1:], c[-1:, :]
        corners.append([c, row - c, column - c, c[-1, -1] - row - column + c])
    gains = sum(_gain(a, b, ridge) for a, b in zip(*corners))[:-1, :-1]
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    values = [-a[i, j] / (b[i, j] + ridge) for a, b in zip(*corners)]
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return out, float(gains[i, j] - _gain(g.sum(), h.sum(), ridge))


@dataclass
class QualityModel:
    """Bin edges and lookup tables; ``score`` adds up the entries of a text's bins."""

    bias: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def chances(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for rows of measures."""
        total = np.full(len(values), self.bias)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], values[:, i], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], values[:, i], "right"),
                           np.searchsorted(self.coarse[j], values[:, j], "right")]
        return 1 / (1 + np.exp(-total))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """The chance, from 0 to 1, that a text is good."""
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            values = np.array([measure(t) for t in texts], float).reshape(-1, len(MEASURES))
            return pd.Series(shared.value.chances(values))

        return scores(text)


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def fit_tables(values: np.ndarray, labels: np.ndarray, how: Boosting = Boosting()) -> QualityModel:
    """Learns the tables from rows of measures with a label of 0 or 1 each."""
    good = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    model = QualityModel(np.log(good / (1 - good)))
    if len(set(labels)) < 2:
        return model
    columns = range(values.shape[1])
    model.edges = [_cuts(values[:, i], how.bins) for i in columns]
    model.coarse = [_cuts(values[:, i], how.pair_bins) for i in columns]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    at = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(model.edges)]
    near = [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(model.coarse)]
    total = np.full(len(labels), model.bias)

    def slopes():
        chance = 1 / (1 + np.exp(-total))
        return chance - labels, chance * (1 - chance)

    for _ in range(how.rounds):
        for i in columns:
            g, h = (np.bincount(at[i], x, len(model.tables[i])) for x in slopes())
            grown = how.step * tree(g, h, how.depth, how.ridge)
            model.tables[i] += grown
            total += grown[at[i]]

    def pair(i: int, j: int) -> tuple[np.ndarray, float, np.ndarray]:
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        flat = near[i] * shape[1] + near[j]
        g, h = (np.bincount(flat, x, shape[0] * shape[1]).reshape(shape) for x in slopes())
        return *pair_tree(g, h, how.ridge), flat

    usable = [i for i in columns if len(model.coarse[i])]
    ranked = sorted(combinations(usable, 2), key=lambda ij: -pair(*ij)[1])[:how.pairs]
    model.pairs = {(i, j): np.zeros((len(model.coarse[i]) + 1, len(model.coarse[j]) + 1))
                   for i, j in ranked}
    for _ in range(how.pair_rounds):
        for ij, table in model.pairs.items():
            values_of, _, flat = pair(*ij)
            table += how.step * values_of
            total += how.step * values_of.ravel()[flat]
    return model


def fit_quality(sample: DataFrame, how: Boosting = Boosting()) -> QualityModel:
    """Learns from ``id, text, label`` rows; their number must be bounded.

    Texts are measured on the executors; the driver gets the measures only.
    """
    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t) for t in texts])

    rows = sample.select("id", "label", measures("text").alias("values")).toPandas()
    rows = rows.sort_values("id")
    values = np.array(rows["values"].tolist(), float).reshape(-1, len(MEASURES))
    return fit_tables(values, rows["label"].to_numpy(int), how)
