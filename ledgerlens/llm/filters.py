"""Audit of text filters: what each one removes, alone and behind the others.

One pass over the UTF-8 bytes of a text gives everything the filters measure. A
table holds, for each state and byte, what a finite-state transducer puts out
there: the start or end of a word, a code point, a capital, a symbol. Its state
says only whether the byte before was part of a word, so all steps can be looked
up at once. The words found enter a hash table that compares whole words where
hashes agree, which counts the different ones exactly.

Which filters a document fails doesn't depend on their order. Documents are
therefore counted by the set of filters they fail, and the effect of every order
follows from these counts.

A null text counts as empty, and a null part as the empty string. A document
repeats another if its text equals that of a smaller id; null ids neither repeat
nor are repeated. Rows that share an id share its labels; labels other than 1
count as none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import write_intermediate

#: What the transducer puts out at a byte, as bits.
WORD_START, WORD_END, CODE_POINT, CAPITAL, SYMBOL = 1, 2, 4, 8, 16

#: The filters, in the order of their bits: too few words, too few different words, too
#: many capitals, a symbol of markup or code, the text of another document.
FILTERS = "ABCDE"


def _outputs() -> np.ndarray:
    """The transducer's table: outputs by state (0 between words, 1 within one) and byte."""
    byte = np.arange(256)
    space = (byte == 0x20) | ((byte >= 0x09) & (byte <= 0x0D))
    seen = (np.where(byte & 0xC0 != 0x80, CODE_POINT, 0)
            | np.where((byte >= ord("A")) & (byte <= ord("Z")), CAPITAL, 0)
            | np.where(np.isin(byte, list(b"#$%&*|")), SYMBOL, 0))
    return np.stack([seen | np.where(space, 0, WORD_START), seen | np.where(space, WORD_END, 0)]).astype(np.uint8)


OUTPUTS = _outputs()

#: The state after each byte.
_WITHIN = (OUTPUTS[0] & WORD_START).astype(bool)


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, different words, code points, capitals and symbols of a UTF-8 text."""
    data = np.frombuffer(text + b" ", np.uint8)
    within = _WITHIN[data]
    outputs = np.where(np.append(False, within[:-1]), OUTPUTS[1][data], OUTPUTS[0][data])
    starts = np.flatnonzero(outputs & WORD_START)
    ends = np.flatnonzero(outputs & WORD_END)
    words = set(map(text.__getitem__, map(slice, starts.tolist(), ends.tolist())))
    points, capitals, symbols = (int(np.count_nonzero(outputs & kind)) for kind in (CODE_POINT, CAPITAL, SYMBOL))
    return len(starts), len(words), points - 1, capitals, symbols


def _failed(text: bytes) -> int:
    """The bits of the filters A to D that a text fails."""
    words, different, points, capitals, symbols = text_measures(text)
    return ((words < 200) | (100 * different < 50 * words) << 1 | (100 * capitals > 2 * points) << 2
            | (symbols > 0) << 3)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed = pa.array((_failed(text.as_py()) for text in batch["text"]), pa.int32())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["part"], batch["digest"], failed],
                                         ["id", "part", "digest", "failed"])


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """``id``, ``part`` and ``failed`` for each document: the bits of the filters it fails.

    Repeated texts are found by their SHA-256 digest. Only the smallest id of each
    digest is looked up again, by id and digest, so no text however common comes
    together in one task.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    kinds = f"id {dict(rows.dtypes)['id']}, part string, digest binary, failed int"
    measured, _ = write_intermediate(rows.mapInArrow(_measure, kinds), "measured")
    first = measured.where("id is not null").groupBy("digest").agg(F.min("id").alias("id"))
    repeated = F.when(F.col("id").isNotNull() & F.col("first").isNull(), 1 << 4).otherwise(0)
    return (measured.join(first.withColumn("first", F.lit(True)), ["id", "digest"], "left")
                    .select("id", "part", F.col("failed").bitwiseOR(repeated).alias("failed")))


def filter_steps() -> list[tuple[str, int, int, int]]:
    """Each step of each order of the filters: order, step, its filter's bit, the bits before it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, own in enumerate(order, 1):
            steps.append(("".join(FILTERS[i] for i in order), step, 1 << own, before))
            before |= 1 << own
    return steps


def filter_audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 part_col: str = "source") -> DataFrame:
    """What each step of each order of the filters does to each part of the documents.

    ``labels`` holds the id and ``quality`` and ``toxic`` (0 or 1). Of the documents
    of a part, a step keeps ``kept`` and removes ``removed``, of which ``good_lost``
    have quality 1 and ``toxic_lost`` are toxic. ``redundant`` fail its filter but are
    gone already; ``unique_fails`` fail no other filter. ``shapley`` adds up what its
    filter removes over all orders, which shares the removals fairly.
    """
    spark = docs.sparkSession
    known = (labels.where("quality = 1 or toxic = 1").groupBy(F.col(id_col).alias("id"))
                   .agg(F.max(F.expr("if(quality = 1, 1, 0)")).alias("good"),
                        F.max(F.expr("if(toxic = 1, 1, 0)")).alias("toxic")))
    patterns = (failed_filters(docs, id_col, text_col, part_col).join(known, "id", "left")
                .groupBy("part", "failed")
                .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                     F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    steps = filter_steps()
    places = sorted({(own, before) for _, _, own, before in steps})
    place = F.explode(F.array(*(F.struct(F.lit(own).alias("own"), F.lit(before).alias("before"))
                                for own, before in places)))
    spread = patterns.withColumn("place", place).select("*", "place.own", "place.before")
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    orders = len(steps) // len(FILTERS)

    def total(condition, value=F.col("n")):
        return F.sum(F.when(condition, value).otherwise(0))

    # A filter comes first among all that a document fails in an equal share of the orders.
    effects = spread.groupBy("part", "own", "before").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, F.col("good")).alias("good_lost"), total(fails & ~gone, F.col("toxic")).alias("toxic_lost"),
        total(fails, (F.col("n") * orders / F.bit_count("failed")).cast("long")).alias("shapley"))
    table = spark.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return effects.join(F.broadcast(table), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")
