"""URL filters with lists that change over time.

A list is kept as dated entries: on a date, a host is put on the list under a
category, or taken off. Each host's entries become validity intervals, and an
as-of join checks every capture against the intervals that hold at its fetch
time. An entry covers its host and all hosts below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import write_keyed


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port or final dot; else null.

    An IPv6 address keeps its brackets.
    """
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^/?#\]]+\]|[^/?#:\[\]]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def covering_hosts(host: Column) -> Column:
    """The host and each domain above it, longest first."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host, category, valid_from, valid_to`` from ``host, category, listed, at`` rows.

    An interval starts when a host is listed and ends, exclusively, at the entry
    that follows; ``valid_to`` is null while none does. Entries of one host,
    category and time count once, and taking a host off wins over listing it.
    Entries without a host or time are ignored.
    """
    known = entries.where("host is not null and at is not null").groupBy(
        F.lower("host").alias("host"), "category", "at").agg(F.min("listed").alias("listed"))
    following = F.lead("at").over(Window.partitionBy("host", "category").orderBy("at"))
    return (known.withColumn("valid_to", following).where("listed")
                 .select("host", "category", F.col("at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id",
                    url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``id_col, host, blocked, listed_host, category, listed_since`` of every capture.

    Of several entries that hold, the one for the longest host is named, then the
    first category. Captures without a readable host or a fetch time match
    nothing and are not blocked. Ids may repeat or be null: each row is a capture of
    its own.
    """
    seen = write_keyed(captures.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                                       F.col(time_col).alias("time")), "captures", "row")
    asked = seen.where("time is not null and host is not null").select(
        "row", "time", F.explode(covering_hosts(F.col("host"))).alias("host"))
    lists = validity_intervals(entries)
    holds = (F.col("time") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    matched = asked.join(lists, "host").where(holds).groupBy("row").agg(F.min(F.struct(
        (-F.length("host")).alias("order"), F.col("category"), F.col("host").alias("listed_host"),
        F.col("valid_from").alias("listed_since"))).alias("entry"))
    return seen.join(matched, "row", "left").select(
        F.col("id").alias(id_col), "host", F.col("entry").isNotNull().alias("blocked"),
        "entry.listed_host", "entry.category", "entry.listed_since")
