"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents.

    Rows are drawn by a hash of their id, so reruns draw the same ones. Labels
    other than 0 and 1 are ignored. The sample's ids are broadcast; ``most``
    bounds their size.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(drawn), "id")
