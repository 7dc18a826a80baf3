"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the
tables, and returns a DataFrame that is written before the next stage reads it.
All but the last return the columns of the documents. A table without rows, and
null or empty texts, pass through as each stage's operator defines it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, quality, toxicity
from ledgerlens.llm.jaccard import without_near_copies
from ledgerlens.llm.labelled import labelled_sample
from ledgerlens.llm.mixing import mixed_texts
from ledgerlens.session import write_intermediate
from ledgerlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose quality score is under 0.3."""
    sample = labelled_sample(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                             "quality", quality.MOST_LABELLED)
    score = quality.fit_quality(sample).score(spark, F.col("text"))
    return docs.where(score >= 0.3)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose toxicity score is 0.7 or more."""
    sample = labelled_sample(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                             "toxic", toxicity.MOST_LABELLED)
    score = toxicity.fit_toxicity(sample).score(spark, F.col("text"))
    return docs.where(score < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group that shares four fifths of its five-word shingles."""
    return without_near_copies(docs, n=5, percent=80)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and cuts documents until sources have the weights 1, 2 and 3 in turn."""
    return mixed_texts(docs, [1, 2, 3])


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, and whether decoding them gives the text again."""
    model = bpe.model_from_ranks(bpe.read_ranks(bpe.default_vocabulary()))
    ids = docs.select("doc_id", "source", "text", bpe.token_ids(spark, F.col("text"), model).alias("ids"))
    same = bpe.text_bytes(spark, F.col("ids"), model) == F.coalesce("text", F.lit("")).cast("binary")
    return ids.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids", same.alias("restored"))


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near_copies", drop_near_copies),
          ("mix", mix_by_source), ("tokens", encode)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs, _ = write_intermediate(stage(spark, docs, root), name)
    return docs
