"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import remove_intermediates, write_intermediate


def _stars(edges: DataFrame) -> DataFrame:
    """One round: hang each node's larger, then its smaller neighbours on its smallest one."""
    both = edges.union(edges.select("parent", "node").toDF("node", "parent"))
    least = both.groupBy("node").agg(F.min("parent").alias("low"))
    large = (both.join(least, "node").where(F.col("parent") > F.col("node"))
                 .select(F.col("parent").alias("node"), F.least("node", "low").alias("parent"))
                 .distinct())
    low = large.groupBy("node").agg(F.min("parent").alias("low"))
    return (large.join(low, "node").where(F.col("parent") != F.col("low"))
                 .select(F.col("parent").alias("node"), F.col("low").alias("parent"))
                 .union(low).distinct())


def _print(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent")),
                           F.sum(F.col("parent") % 1_000_003)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for each linked node.

    ``edges`` has two long columns; direction, repeated edges and loops don't
    matter, and edges with a null end are left out. Nodes without an edge to
    another node don't appear. Alternating large and small stars need a number
    of rounds that grows with the logarithm of the longest chain, and never
    hold a component in one task. Each round is written to the shared folder.
    """
    a, b = edges.columns
    now, folder = write_intermediate(
        edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
             .distinct(), "links")
    seen = _print(now)
    while seen[0]:
        after, made = write_intermediate(_stars(now), "links")
        remove_intermediates(folder)
        now, folder, before, seen = after, made, seen, _print(after)
        if seen == before:
            break
    roots = now.select(F.col("parent").alias("node")).distinct()
    return (now.toDF("node", "component")
               .union(roots.select("node", F.col("node").alias("component"))))
