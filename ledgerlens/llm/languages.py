"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed vocabulary of byte
strings, learnt from how the vocabulary's tokenizer cuts texts of that language.
A word can be cut into pieces in many ways. Its probability is the sum over all of
them, which a forward algorithm finds by adding up, for each position, the ways
that lead there. A text's score for a language is the product over its words,
times the language's share of the texts learnt from.

Words are runs of letters with a space in front. Segmentations don't cross words,
nor every ``LONGEST`` bytes of a longer word. A text that is null or has no letter
gets ``und`` and the score 0, and so does every text if nothing was learnt.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: About so many texts of each language are learnt from, drawn by hash.
LEARNT_PER_LANGUAGE = 2_000

#: Languages that a model tells apart, at most.
MOST_LANGUAGES = 1_000

#: Occurrences added to each piece in each language.
ADDED = 0.1

#: Bytes of a word that are segmented together.
LONGEST = 32

#: Keeps the products of many small probabilities within the range of a double. It counts
#: once for each byte, so equally for all languages.
SCALE = 1_000.0

#: Words whose scores a worker remembers, and words scored in one go.
MAX_REMEMBERED = 200_000
TOGETHER = 20_000

_WORDS = regex.compile(r"\p{L}+").findall


def _word_counts(text: str | None) -> Counter:
    return Counter(_WORDS(text)) if text else Counter()


def _count_pieces(ranks: dict[bytes, int]):
    """Counts the pieces of each language's words, as the vocabulary's tokenizer cuts them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tiktoken.Encoding("pieces", pat_str=r" ?\p{L}+", mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            found: dict[str, np.ndarray] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                words = " ".join(["", *_WORDS(text.as_py())])
                ids = np.array(tokenizer.encode_ordinary(words), np.int64)
                found[lang] = found.get(lang, 0) + np.bincount(ids, minlength=len(ranks))
            for lang, counts in found.items():
                pieces = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(pieces), pa.string()), pa.array(pieces, pa.int32()),
                     pa.array(counts[pieces], pa.int64())], ["lang", "piece", "n"])

    return count


class _Pieces:
    """The pieces as a tree of bytes: ``step[node * 256 + byte]`` is the next node, or -1."""

    def __init__(self, pieces: list[bytes], chances: np.ndarray):
        children, ends = [{}], {}
        for i, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = i
        self.step = np.full(len(children) * 256, -1, np.int32)
        for node, after in enumerate(children):
            for byte, child in after.items():
                self.step[node * 256 + byte] = child
        self.leads_on = np.array([bool(after) for after in children])
        self.chance = np.zeros((len(children), chances.shape[1]))
        lengths = np.array([len(piece) for piece in pieces])
        self.chance[list(ends)] = (chances * SCALE ** lengths[:, None])[list(ends.values())]
        self.is_piece = self.chance.any(axis=1)

    def score(self, words: list[bytes]) -> np.ndarray:
        """The logarithm of each word's probability in each language, all segmentations added."""
        lengths = np.array([len(word) for word in words])
        width = int(lengths.max())
        data = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)
        ways = np.zeros((width + 1, len(words), self.chance.shape[1]))
        ways[0] = 1
        for start in range(width):
            rows = np.flatnonzero(lengths > start)
            node = np.zeros(len(rows), np.int32)
            for end in range(start, width):
                node = self.step[node * 256 + data[rows, end]]
                rows, node = rows[node >= 0], node[node >= 0]
                whole = self.is_piece[node]
                ways[end + 1, rows[whole]] += ways[start, rows[whole]] * self.chance[node[whole]]
                more = self.leads_on[node] & (lengths[rows] > end + 1)
                rows, node = rows[more], node[more]
                if not len(rows):
                    break
        return np.log(ways[lengths, np.arange(len(words))])


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their shares, and each piece's probability in each of them."""

    languages: list[str]
    shares: np.ndarray
    pieces: list[bytes]
    chances: np.ndarray

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """The likeliest language of each text and its probability: ``lang, score``."""
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf("lang string, score double")
        def languages(texts: pd.Series) -> pd.DataFrame:
            return _scorer(shared).predict(texts)

        return languages(text)


class _Scorer:
    """Scores texts with one model, remembering the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.tree = _Pieces(model.pieces, model.chances)
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)))

    def _learn(self, words: list[str]) -> None:
        """Adds words to those known. Shorter ones are scored apart from longer ones."""
        parts, owners = [], []
        for i, word in enumerate(words):
            data = b" " + word.encode()
            for start in range(0, len(data), LONGEST):
                parts.append(data[start:start + LONGEST])
                owners.append(i)
        total, owners = np.zeros((len(words), self.scores.shape[1])), np.array(owners)
        order = np.argsort([len(part) for part in parts], kind="stable")
        for start in range(0, len(order), TOGETHER):
            some = order[start:start + TOGETHER]
            np.add.at(total, owners[some], self.tree.score([parts[i] for i in some]))
        self.known.update(zip(words, range(len(self.scores), len(self.scores) + len(words)), strict=True))
        self.scores = np.concatenate([self.scores, total])

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        found, results = [], []
        for text in texts:
            found.append(_word_counts(text))
            if sum(map(len, found)) >= TOGETHER:
                results += self._languages(found)
                found = []
        return pd.DataFrame(results + self._languages(found), columns=["lang", "score"])

    def _languages(self, found: list[Counter]) -> list[tuple[str, float]]:
        if not self.model.languages:
            return [("und", 0.0)] * len(found)
        new = set().union(*found).difference(self.known)
        if len(self.known) + len(new) > MAX_REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
            new = set().union(*found)
        if new:
            self._learn(list(new))
        results = []
        for words in found:
            if not words:
                results.append(("und", 0.0))
                continue
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            score = np.log(self.model.shares) + np.fromiter(words.values(), float, len(words)) @ self.scores[at]
            best = int(score.argmax())
            results.append((self.model.languages[best], float(1 / np.exp(score - score[best]).sum())))
        return results


@lru_cache(maxsize=1)
def _scorer(shared) -> _Scorer:
    return _Scorer(shared.value)


def fit_languages(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id", most: int = LEARNT_PER_LANGUAGE) -> LanguageModel:
    """Learns piece probabilities from about ``most`` texts of each language.

    ``ranks`` is the vocabulary: byte strings with their ranks, single bytes among
    them. Its size times ``MOST_LANGUAGES`` bounds the counts that reach the driver;
    more languages are an error. Rows without a text or language are left out. Texts
    are drawn by a hash of id and text, so reruns draw the same ones.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    known = known.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    shares = {row["lang"]: row["size"] for row in sizes}
    size = F.broadcast(docs.sparkSession.createDataFrame(sizes, "lang string, size long"))
    chance = F.xxhash64("id", "text") / F.lit(2.0 ** 64) + 0.5
    drawn = known.join(size, "lang").where(chance * F.col("size") < most)
    counts = (drawn.select("lang", "text").mapInArrow(_count_pieces(ranks), "lang string, piece int, n long")
                   .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    used = np.union1d(counts["piece"].unique(), [i for piece, i in ranks.items() if len(piece) == 1]).astype(int)
    table = np.full((len(used), len(languages)), ADDED)
    table[np.searchsorted(used, counts["piece"]), np.searchsorted(languages, counts["lang"])] += counts["n"]
    by_rank = {i: piece for piece, i in ranks.items()}
    share = np.array([shares[lang] for lang in languages], float)
    return LanguageModel(languages, share / share.sum() if len(share) else share,
                         [by_rank[i] for i in used.tolist()], table / table.sum(axis=0))
