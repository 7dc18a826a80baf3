"""Collocations: phrases whose words occur together far more often than apart.

Each task counts the phrases of its texts in weighted acyclic automata. The
phrases that start at each word are sorted, and an automaton grows from them in
order: it reads a phrase word by word, and each state weighs as much as its
phrase occurs. States are then dealt into ranges of phrases, so those with a
common prefix lie together, and equal ones are merged by summing their weights.
The merged automaton is a table of ``lang, phrase, n``. The counts of a phrase's
two parts are looked up by joining both with that table.

A phrase can't occur more often than any phrase inside it. Texts are therefore
read three times: for words, for hashes of pairs of frequent words, and for longer
phrases made of frequent pairs only. Tasks know what is frequent from a bitmap of
fixed size. It lets some rare phrases pass, which are left out once their weights
are summed, but never stops a frequent one.

A null text has no words, and texts without a language count as ``und``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerlens.session import remove_intermediates, write_intermediate

#: Lower-cases A to Z and turns every sign that phrases don't cross into a line feed.
_PIECES = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b"\n" * 9)

#: Stands between pieces in a list of words. UTF-8 never holds this byte.
_END = b"\xff"

#: Bytes of text whose phrases make one automaton.
BLOCK_BYTES = 8 << 20

#: Places of the bitmap of frequent words or pairs, however many there are (16 MB). The
#: number is prime, so all bits of a hash decide its place.
FILTER_PLACES = 134_217_689

#: Different pairs that a task counts before it passes them on, about, and the parts they are dealt into.
PAIRS_HELD = 1 << 22
PAIR_PARTS = 1 << 12


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Each language with pieces of its texts, about ``BLOCK_BYTES`` at a time."""
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            data, start = text.as_py().translate(_PIECES), 0
            while len(data) - start > BLOCK_BYTES:
                cut = data.find(b"\n", start + BLOCK_BYTES)
                if cut < 0:
                    break
                yield lang.as_py(), data[start:cut]
                start = cut
            held.setdefault(lang.as_py(), []).append(data[start:] if start else data)
            size += len(data) - start
            if size >= BLOCK_BYTES:
                yield from ((own, b"\n".join(texts)) for own, texts in held.items())
                held, size = {}, 0
    yield from ((own, b"\n".join(texts)) for own, texts in held.items())


def _numbered(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The different words in byte order, and each word's number. Pieces end with number 0."""
    found = text.replace(b"\n", b" " + _END + b" ").split() + [_END]
    names = [_END, *sorted(set(found) - {_END})]
    numbers = {name: i for i, name in enumerate(names)}
    return names, np.fromiter(map(numbers.__getitem__, found), np.int32, len(found))


def _pair_hashes(names: list[bytes], words: np.ndarray) -> np.ndarray:
    """A hash of each word and the next one; -1 where a piece ends between or after them."""
    own = np.fromiter(map(zlib.crc32, names), np.int64, len(names))[words]
    pairs = np.full(len(words), -1)
    pairs[:-1] = np.where((words[:-1] > 0) & (words[1:] > 0), (own[:-1] << 31) ^ own[1:], -1)
    return pairs


def _frequent(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each hash may be frequent. Negative hashes never are."""
    place = hashes % FILTER_PLACES
    return (hashes >= 0) & (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def packed_pairs(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sums of counts by hash: a row for each part, with lists of its pairs and of their counts.

    A pair is its place in the bitmap and five more bits of its hash, and so takes four
    bytes instead of a row. Pairs that still share part and number are counted together.
    """
    more = hashes // FILTER_PLACES % (PAIR_PARTS * 32)
    keys, at = np.unique((more >> 5 << 32) | (hashes % FILTER_PLACES << 5) | (more & 31), return_inverse=True)
    sums = np.bincount(at, counts, minlength=len(keys)).astype(np.int64)
    parts, starts = np.unique(keys >> 32, return_index=True)
    starts = pa.array(np.append(starts, len(keys)), pa.int32())
    pairs = pa.array((keys & 0xFFFFFFFF).astype(np.uint32).view(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(parts.astype(np.int32)), pa.ListArray.from_arrays(starts, pairs),
         pa.ListArray.from_arrays(starts, pa.array(sums))], ["part", "pairs", "counts"])


def _count_pairs(frequent_words):
    """Counts pairs of frequent words by their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(frequent_words.value, np.uint8)
        held, size = [], 0
        for _, text in _blocks(batches):
            names, words = _numbered(text)
            known = _frequent(np.fromiter(map(zlib.crc32, names), np.int64, len(names)), bitmap)[words]
            pairs = _pair_hashes(names, words)[:-1][known[:-1] & known[1:]]
            held.append(np.unique(pairs[pairs >= 0], return_counts=True))
            size += len(held[-1][0])
            if size >= PAIRS_HELD:
                yield packed_pairs(*map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
        if size:
            yield packed_pairs(*map(np.concatenate, zip(*held, strict=True)))

    return count


def _windows(words: np.ndarray, passes: np.ndarray, most: int) -> np.ndarray:
    """The phrases of frequent pairs that start at each word: up to ``most`` word numbers, then zeros.

    ``passes`` says where a pair starts that may be frequent. A phrase goes on as long
    as all its pairs pass.
    """
    starts = np.flatnonzero(passes)
    columns, goes_on = [words[starts], words[starts + 1]], np.ones(len(starts), bool)
    for i in range(2, most):
        after = np.minimum(starts + i, len(words) - 1)
        goes_on &= passes[after - 1]
        columns.append(np.where(goes_on, words[after], 0))
    return np.stack(columns, 1)


def automaton(windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The states of a weighted automaton over all prefixes of the windows, depth by depth.

    Windows are added in sorted order, so each shares a path with the one before
    it and opens new states only from where they part. Yields for each depth the
    word numbers that lead to each state, and its weight: the windows through it.
    """
    windows = windows[np.lexsort(windows.T[::-1])]
    parted = np.arange(len(windows)) == 0
    for depth, words in enumerate(windows.T, 1):
        parted[1:] |= words[1:] != words[:-1]
        through = np.flatnonzero(words)
        opened = np.flatnonzero(parted[through])
        yield windows[through[opened], :depth], np.diff(np.append(opened, len(through)))


def _count_phrases(least: int, most: int, frequent_pairs=None):
    """Counts words, or phrases of ``least`` to ``most`` words whose pairs may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _blocks(batches):
            names, words = _numbered(text)
            if frequent_pairs is None:
                windows = words[words > 0][:, None]
            else:
                bitmap = np.frombuffer(frequent_pairs.value, np.uint8)
                windows = _windows(words, _frequent(_pair_hashes(names, words), bitmap), most)
            names = pa.array(names, pa.binary())
            for states, weights in automaton(windows):
                if len(states) and states.shape[1] >= least:
                    phrase = pc.binary_join_element_wise(*(names.take(pa.array(c)) for c in states.T), b" ")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(states), pa.string()), phrase.cast(pa.string()),
                         pa.array(np.full(len(states), states.shape[1], np.int32)), pa.array(weights, pa.int64())],
                        ["lang", "phrase", "words", "n"])

    return count


def _bitmap(hashes: DataFrame) -> bytes:
    """One bit for the place of each ``hash``; ``FILTER_PLACES`` bounds what reaches the driver."""
    place = F.col("hash") % FILTER_PLACES
    groups = (hashes.select((place / 32).cast("int").alias("group"), (place % 32).cast("int").alias("bit"))
                    .groupBy("group").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    bits = np.zeros(FILTER_PLACES // 32 + 1, "<u4")
    bits[groups["group"].to_numpy(int)] = groups["bits"].to_numpy(np.int64)
    return bits.tobytes()


def phrase_counts(docs: DataFrame, least_count: int = 100, most_words: int = 5, lang_col: str = "lang",
                  text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How often phrases occur in each language, and how many words each language has.

    The first table holds ``lang, phrase, words, n`` for all phrases of up to
    ``most_words`` words that occur ``least_count`` times or more, overlaps
    included. The second holds ``lang, total``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("binary").alias("text")).where("text is not null")

    def merged(least, most, frequent_pairs=None):
        """The states of all tasks, and the frequent ones of their union."""
        states, folder = write_intermediate(
            texts.mapInArrow(_count_phrases(least, most, frequent_pairs),
                             "lang string, phrase string, words int, n long"), "phrases")
        union = (states.repartitionByRange("lang", "phrase").groupBy("lang", "phrase", "words")
                       .agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
        return states, folder, write_intermediate(union, "frequent")[0]

    states, folder, counts = merged(1, 1)
    totals, _ = write_intermediate(states.groupBy("lang").agg(F.sum("n").alias("total")), "words")
    remove_intermediates(folder)
    if most_words > 1:
        words = spark.sparkContext.broadcast(_bitmap(counts.select(F.crc32("phrase").alias("hash"))))
        pairs = (texts.mapInArrow(_count_pairs(words), "part int, pairs array<int>, counts array<long>")
                      .repartition("part").select("part", F.inline(F.arrays_zip("pairs", "counts")))
                      .groupBy("part", "pairs").agg(F.sum("counts").alias("n")).where(F.col("n") >= least_count))
        pairs = spark.sparkContext.broadcast(_bitmap(pairs.select(F.shiftrightunsigned("pairs", 5).alias("hash"))))
        _, folder, phrases = merged(2, most_words, pairs)
        remove_intermediates(folder)
        counts = counts.union(phrases)
    return counts, totals


def _first_words(phrase: str, words: Column) -> Column:
    """So many words from the start of a phrase, or from its end if negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words)


def collocations(docs: DataFrame, top: int = 2000, least_count: int = 100, most_words: int = 5,
                 absorbed_percent: int = 100, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language whose parts belong together most.

    A phrase that occurs ``a`` times is cut in two at each gap; parts that occur
    ``l`` and ``r`` times give ``floor(1000 * a * total / (l * r))``. The lowest
    such value is its score, at the earliest gap that has it. Phrases are left out
    if a longer one around them occurs ``absorbed_percent`` as often or more.
    """
    counts, totals = phrase_counts(docs, least_count, most_words, lang_col, text_col)
    # Longer phrases around one never occur more often than those with one more word.
    around = (counts.where("words > 2")
                    .select("lang", "n", F.explode(F.array(_first_words("phrase", F.col("words") - 1),
                                                           _first_words("phrase", 1 - F.col("words")))).alias("phrase"))
                    .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    whole = (counts.where("words > 1").join(around, ["lang", "phrase"], "left")
                   .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("n")))
                   .select("lang", "phrase", "words", F.col("n").alias("a")))
    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", _first_words("phrase", F.col("k")).alias("head"),
        _first_words("phrase", F.col("k") - F.col("words")).alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "total")}
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
                  .withColumn("product", exact["l"] * exact["r"])
                  .withColumn("score", F.call_function("div", exact["a"] * exact["total"] * 1000, F.col("product")))
                  .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
                  .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                  .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                          "cut.score"))
