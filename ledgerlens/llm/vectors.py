"""Near-duplicate vectors: cells by spherical k-means, exact cosines within cells.

Every vector belongs to the cell whose centre it is most like. Two linked vectors
can fall into different cells, but then both lie near the border between them, so
a vector also visits each lower-numbered cell whose border is within linking
distance. That finds every linked pair exactly once: in the lower of its two home
cells. Cells are cut into blocks; one group compares two blocks as a matrix
product and returns counts and a spanning set of the links, never all pairs.
Vectors with equal components are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.jaccard import merge_links
from ledgerlens.session import write_intermediate, write_keyed

#: Vectors that the centres are fitted on, at most; vectors for each cell; most cells.
SAMPLE = 16_384
CELL_VECTORS = 4_096
MOST_CELLS = 512

#: Vectors in one side of a comparison.
BLOCK_VECTORS = 1_024


def usable(vector: Column) -> Column:
    """True for vectors that hold only finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest part first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors; empty groups keep their centre."""
    centres = vectors[np.random.default_rng(3).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        home = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def visited_cells(vectors: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and which cells it takes part in."""
    like = vectors @ centres.T
    home = np.argmax(like, axis=1)
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)[home]
    near = like.max(axis=1, keepdims=True) - like <= reach * apart + 1e-9
    return home, near & (np.arange(len(centres)) <= home[:, None])


def _compare(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    frame = frame.sort_values("id")
    ids, copies = frame["id"].to_numpy(), frame["copies"].to_numpy()
    home, block = frame["home"].to_numpy(bool), frame["block"].to_numpy()
    vectors = unit(np.stack(frame["vector"].to_numpy()).astype(float))
    links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    one, two = np.nonzero(block == block.min())[0], np.nonzero(block == block.max())[0]
    if frame["low"].iat[0] != frame["high"].iat[0] and block.min() == block.max():
        return pd.DataFrame({"id": [], "links": [], "other": []}, dtype="int64")
    like = (vectors[one] @ vectors[two].T >= least) & (home[one][:, None] | home[two][None])
    if block.min() == block.max():
        like &= ~np.eye(len(one), dtype=bool)
    else:
        links[two] += like.T @ copies[one]
    links[one] += like @ copies[two]
    a, b = np.nonzero(like)
    first = ids[merge_links(roots, one[a], two[b])]
    return pd.DataFrame({"id": ids, "links": links, "other": first})[links > 0]


def near_duplicate_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str,
                           least: float = 0.98) -> DataFrame:
    """``id_col, n_links, component_id, kept`` of every vector.

    Vectors link when their labels are equal and their cosine is at least
    ``least``. Null vectors, zero vectors, those with a null or non-finite part and
    those without a label link with nothing; nor do vectors of different lengths.
    ``component_id`` is the smallest id that links reach, and its vector is kept.
    Ids may repeat or be null: each row is a vector of its own. ``component_id`` is
    null only where links reach no id at all. Rows that share the smallest id, or all
    of a group without ids, are kept.
    """
    given = write_keyed(rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                                    F.col(vector_col).cast("array<double>").alias("vector")), "rows", "row")
    good = given.where(usable(F.col("vector")) & F.col("label").isNotNull()
                       & F.exists("vector", lambda x: x != 0))
    groups = good.groupBy("label", "vector").agg(F.min("row").alias("first"), F.count("*").alias("copies"))
    groups, _ = write_intermediate(groups, "vectors")
    same, _ = write_intermediate(good.join(groups, ["label", "vector"]).select("row", "first", "copies"), "copies")
    found, _ = write_intermediate(_links(groups, least), "vector_links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select("id", "other").union(
        same.where("row != first").select("row", "first"))).toDF("row", "component")
    counted = same.join(counts.withColumnRenamed("id", "first"), "first", "left").select(
        "row", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = given.select("row", "id").join(linked, "row")
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    named = members.join(smallest, "component").select("row", "component_id", F.lit(True).alias("grouped"))
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id"))
    return (given.select("row", "id").join(counted, "row", "left").join(named, "row", "left")
                 .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")))


def _links(groups: DataFrame, least: float) -> DataFrame:
    """``id, links, other`` for distinct vectors that have links."""
    sample = groups.orderBy(F.xxhash64("first")).limit(SAMPLE).select("vector").toPandas()["vector"]
    length = int(sample.map(len).mode().iat[0]) if len(sample) else 0
    fit = [v for v in sample if len(v) == length]
    cells = min(MOST_CELLS, groups.count() // CELL_VECTORS + 1)
    centres = spherical_kmeans(unit(np.array(fit, float)), cells) if fit else np.zeros((1, 1))
    reach = np.sqrt(max(0.0, 2 - 2 * least))

    @F.pandas_udf("array<int>")
    def cells_of(vectors: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(vectors), dtype=object)
        regular = np.nonzero(vectors.map(len).to_numpy() == length)[0]
        if len(regular):
            whole = unit(np.stack(vectors.iloc[regular].to_numpy()))
            for at, near in zip(regular, visited_cells(whole, centres, reach)[1]):
                out.iat[at] = np.nonzero(near)[0].tolist()
        return out

    dealt = groups.select(F.col("first").alias("id"), "label", "vector", "copies",
                          F.size("vector").alias("length"), cells_of("vector").alias("cells"))
    dealt, _ = write_intermediate(dealt, "cells")
    dealt = dealt.select("*", F.explode("cells").alias("cell")).withColumn(
        "home", F.col("cell") == F.array_max("cells")).drop("cells")
    place = ["label", "length", "cell"]
    blocks = dealt.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    dealt = (dealt.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
                  .withColumn("facing", F.explode(F.expr("sequence(0, blocks - 1)")))
                  .withColumn("low", F.least("block", "facing"))
                  .withColumn("high", F.greatest("block", "facing")))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return _compare(frame, least)

    return dealt.groupBy(*place, "low", "high").applyInPandas(
        compare, "id long, links long, other long")
