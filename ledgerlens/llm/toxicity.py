"""Toxicity scores from sparse logistic regression over hashed word n-grams.

A document's features are its distinct words, word beginnings (which inflected
forms share), word pairs and pairs with one word between them (skip-grams), all
hashed. FTRL-proximal learning gives every
feature its own learning rate, and its L1 term leaves all but the telling ones
at zero. Labelled documents are dealt into shards; one task learns each shard
and the weights are averaged. What is left is small enough to send to every
task that scores documents.

Null and empty texts have no features and get the score of the bias alone. With
no labelled rows every document scores 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import WordHashes, mix, sequence_hashes

#: Labelled documents that the model learns from, at most, and how many make a shard.
MOST_LABELLED = 32_768
SHARD_ROWS = 8_192

#: Features are hashed to this many bits.
FEATURE_BITS = 30

#: Features are counted by this many of their bits before rare ones are left out.
COUNTED_BITS = 23

#: Words remembered while learning, and features that are looked up at once.
REMEMBERED = 50_000
PIECE = 1 << 18

#: Letters in a word beginning.
BEGINNING = 6

_WORDS = re.compile(r"\w+").findall


@dataclass(frozen=True)
class Learning:
    """Settings of FTRL-proximal: step size, its smoothing, L1 and L2 terms."""

    alpha: float = 6.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    passes: int = 5
    least_documents: int = 3


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashed words, beginnings, pairs and skip-grams of a text, with repeats."""
    found = _WORDS(text.lower()) if text else []
    words, starts = hashes.of(found), hashes.of([word[:BEGINNING] for word in found])
    every = np.concatenate([mix(words), mix(sequence_hashes(words, 2) + np.uint64(1)),
                            mix(sequence_hashes(words, 2, 2) + np.uint64(2)),
                            mix(starts + np.uint64(3))])
    return (every >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def ftrl(rows: list[np.ndarray], labels: np.ndarray, size: int, how: Learning) -> np.ndarray:
    """Weights learnt from rows of distinct feature positions; the last is the bias."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at):
        own = z[at]
        rate = (how.beta + np.sqrt(n[at])) / how.alpha + how.l2
        return -np.sign(own) * np.maximum(np.abs(own) - how.l1, 0) / rate

    order = np.random.default_rng(7)
    for _ in range(how.passes):
        for i in order.permutation(len(rows)):
            at = rows[i].astype(np.intp)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / how.alpha * w
            n[at] = grown
    return weights(np.arange(size + 1))


def _positions(texts: pd.Series, least: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Features found in at least ``least`` texts, and where each text's own lie among them.

    Each text's positions end with that of the bias, one past the features. Texts are
    first counted by the low bits of their features. Features that share these bits
    are counted together, so no frequent one is lost and most rare ones go early. All
    features lie in one buffer, which positions replace piece by piece: the worker gives
    that back whole, where many small arrays would leave its memory in pieces.
    """
    hashes, low = WordHashes(REMEMBERED), (1 << COUNTED_BITS) - 1
    counts = np.zeros(low + 1, np.min_scalar_type(least + 1))  # up to ``least``
    end, found = np.int32(-1).tobytes(), bytearray()
    for text in texts:
        own = np.unique(features(text, hashes)).astype(np.int32)
        at = own & low
        counts[at] = np.minimum(counts[at] + 1, least)
        found += own.tobytes() + end
    del hashes
    every = np.frombuffer(found, np.int32)

    def keep(change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """What ``change`` leaves of each piece, moved together at the buffer's start."""
        size = 0
        for i in range(0, len(every), PIECE):
            part = change(every[i:i + PIECE])
            every[size:size + len(part)] = part
            size += len(part)
        return every[:size]

    every = keep(lambda part: part[(part < 0) | (counts[part & low] >= least)])
    del counts
    frequent = []
    for start in range(0, 1 << FEATURE_BITS, 1 << FEATURE_BITS - 4):
        own, documents = np.unique(every[(every >= start) & (every < start + (1 << FEATURE_BITS - 4))],
                                   return_counts=True)
        frequent.append(own[documents >= least])
    known = np.concatenate(frequent)

    def positions(part: np.ndarray) -> np.ndarray:
        at = np.searchsorted(known, part)
        hit = at < len(known)
        hit[hit] = known[at[hit]] == part[hit]
        at[part < 0] = len(known)
        return at[hit | (part < 0)]

    every = keep(positions)
    return known, np.split(every, np.flatnonzero(every == len(known))[:-1] + 1)


def _learn(how: Learning):
    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        known, rows = _positions(frame.pop("text"), how.least_documents)
        w = ftrl(rows, frame["label"].to_numpy(), len(known), how)
        out = pd.DataFrame({"feature": np.append(known, -1), "weight": w})
        return out[(out["weight"] != 0) | (out["feature"] == -1)]

    return learn


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashed features with a weight each, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """The chance, from 0 to 1, that a text is toxic."""
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            model, hashes = shared.value, WordHashes()
            maybe = np.zeros(1 << 20, bool)
            maybe[model.features & 0xFFFFF] = True
            return pd.Series([model.score_text(t, hashes, maybe) for t in texts], dtype="float64")

        return scores(text)

    def score_text(self, text: str | None, hashes: WordHashes, maybe: np.ndarray) -> float:
        """``maybe`` marks the low 20 bits of features with a weight, to pass over others fast."""
        found = features(text, hashes)
        found = np.unique(found[maybe[found & 0xFFFFF]])
        at = np.searchsorted(self.features, found)
        hit = at < len(self.features)
        hit[hit] = self.features[at[hit]] == found[hit]
        total = self.bias + self.weights[at[hit]].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def fit_toxicity(sample: DataFrame, how: Learning = Learning()) -> ToxicityModel:
    """Learns from ``id, text, label`` rows; their number must be bounded."""
    shards = max(1, round(sample.count() / SHARD_ROWS))
    spread = sample.withColumn("shard", F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(shards)))
    learnt = spread.groupBy("shard").applyInPandas(_learn(how), "feature long, weight double")
    mean = learnt.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).toPandas()
    mean = mean.sort_values("feature")
    known = mean[mean["feature"] >= 0]
    return ToxicityModel(known["feature"].to_numpy(), known["weight"].to_numpy(),
                         float(mean.loc[mean["feature"] < 0, "weight"].sum()))
