"""The corpus operators applied to whole tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, quality, toxicity
from ledgerlens.llm.filters import filter_audit
from ledgerlens.llm.jaccard import similar_documents
from ledgerlens.llm.labelled import labelled_sample
from ledgerlens.llm.languages import fit_languages
from ledgerlens.llm.mixing import mixed_documents
from ledgerlens.llm.phrases import collocations
from ledgerlens.llm.search import top_inner_products
from ledgerlens.llm.sharding import shard_records
from ledgerlens.llm.vectors import near_duplicate_vectors, usable
from ledgerlens.sources.tables import read_table


def _fold(of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of ids and decoded bytes, for each document."""
    model = bpe.model_from_ranks(bpe.read_ranks(bpe.default_vocabulary()))
    ids = read_table(spark, root, "documents").select(
        "doc_id", bpe.token_ids(spark, F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.text_bytes(spark, F.col("ids"), model), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learnt from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(_fold(5) != 0)
    model = quality.fit_quality(labelled_sample(docs, labels, "quality", quality.MOST_LABELLED))
    return _predicted(docs, _fold(5) == 0, model.score(spark, F.col("text")), 0.3)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, learnt from two thirds of the labels."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(_fold(3) != 1)
    model = toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", toxicity.MOST_LABELLED))
    return _predicted(docs, _fold(3) == 1, model.score(spark, F.col("text")), 0.7)


def _predicted(docs: DataFrame, held_out: Column, score: Column, least: float) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), n=3, percent=90)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 1, 2 and 3 takes of each document."""
    mixed = mixed_documents(read_table(spark, root, "documents"), [1, 2, 3])
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of near-equal size in bytes, with a slot for each document."""
    placed = shard_records(read_table(spark, root, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding", "label")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding, in steps of 1/64."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    rows = read_table(spark, root, "embeddings").where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), parts.alias("vector"))
    return top_inner_products(rows, F.col("id") % 20 == 0)


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source, in every order and at every step."""
    return filter_audit(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learnt from three quarters of the documents."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(_fold(4) != 2), bpe.read_ranks(bpe.default_vocabulary()))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), model.predict(spark, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, root, "documents"))
