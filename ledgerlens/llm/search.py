"""Exact top-k search by inner product, with bounds at several resolutions.

Vectors are cut into segments. Segment means and deviations give a lower bound on
the distance of two vectors, and with their lengths an upper bound on the inner
product. A block of queries meets a block of candidates. Each query first gets a
threshold from some of them. The block is then passed in tiles of like vectors:
bounds from few segments rule out tiles for most queries, bounds from more segments
for some of the rest, and the others are scored as one matrix product. A query's best
candidates of all blocks are then ranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import write_keyed

#: Segments at each resolution, coarse to fine.
SEGMENTS = (4, 16)

#: Queries and candidates in one comparison.
QUERY_BLOCK = 1_024
CANDIDATE_BLOCK = 8_192

#: Queries and candidates in one matrix product, which bounds its memory.
QUERY_TILE = 256
CANDIDATE_TILE = 1_024

#: Stands for a missing id, behind all others.
NO_ID = (1 << 63) - 1


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each segment.

    The inner product of two rows of statistics is at least that of the vectors;
    in terms of distance, the squared distance of the statistics is at most that
    of the vectors.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scale = [np.sqrt(part.shape[1]) for part in parts]
    return np.column_stack([s * part.mean(axis=1) for s, part in zip(scale, parts)]
                           + [s * part.std(axis=1) for s, part in zip(scale, parts)])


def inner_products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors; as floats, which are faster, where these are exact."""
    largest = float(np.abs(one).max()) * float(np.abs(two).max()) * one.shape[1]
    return one.astype(float) @ two.T.astype(float) if largest < 1 << 53 else one @ two.T


def best_candidates(queries: np.ndarray, asking: np.ndarray, vectors: np.ndarray,
                    rows: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest inner products of each query; ties go to smaller ids, then rows.

    ``asking`` and ``rows`` are the row keys of queries and candidates.
    """
    levels = [(segment_statistics(queries.astype(float), s), segment_statistics(vectors.astype(float), s))
              for s in SEGMENTS]
    slack = 1e-9 * (1 + np.linalg.norm(queries.astype(float), axis=1)
                    * np.linalg.norm(vectors.astype(float), axis=1).max())
    some = np.arange(0, len(rows), -(-len(rows) // CANDIDATE_TILE))
    seen = np.where(asking[:, None] == rows[some], -np.inf, inner_products(queries, vectors[some]))
    least = np.partition(seen, -k, axis=1)[:, -k] if len(some) >= k else np.full(len(asking), -np.inf)
    alike = np.argsort(levels[0][1].argmax(axis=1), kind="stable")
    found = []
    for start in range(0, len(rows), CANDIDATE_TILE):
        tile, left = alike[start:start + CANDIDATE_TILE], np.arange(len(asking))
        for asked, offered in levels:
            bound = (asked[left] @ offered[tile].T).max(axis=1, initial=-np.inf)
            left = left[bound + slack[left] >= least[left]]
        if len(left):
            scores = inner_products(queries[left], vectors[tile])
            one, two = np.nonzero((scores >= least[left][:, None]) & (asking[left][:, None] != rows[tile]))
            found.append((left[one], tile[two], scores[one, two].astype(np.int64)))
    query, candidate, score = map(np.concatenate, zip(*found))
    order = np.lexsort((rows[candidate], ids[candidate], -score, query))
    query, candidate, score = query[order], candidate[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pd.DataFrame({"query": asking[query[best]], "row": rows[candidate[best]],
                         "vec_id": ids[candidate[best]], "score": score[best]})


def _search(frame: pd.DataFrame, k: int) -> pd.DataFrame:
    asks = frame["asks"].to_numpy(bool)
    if asks.all() or not asks.any():
        return pd.DataFrame({"query": [], "row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
    vectors, rows, ids = np.stack(frame["vector"].to_numpy()), frame["row"].to_numpy(), frame["id"].to_numpy()
    asked = np.flatnonzero(asks)
    found = pd.concat([best_candidates(vectors[some], rows[some], vectors[~asks], rows[~asks], ids[~asks], k)
                       for some in np.split(asked, range(QUERY_TILE, len(asked), QUERY_TILE))])
    return found.merge(pd.DataFrame({"query": rows[asks], "query_id": ids[asks]}), on="query")


def top_inner_products(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each row where ``asks`` is true.

    ``vectors`` holds ``id`` and ``vector``, an array of whole numbers whose products
    fit 64 bits. A query finds only vectors of its own length, and gets fewer rows
    where fewer exist. Ties go to smaller ids. Null and empty vectors, and vectors
    with a null part, take no part. Ids may repeat or be null: each row is a vector of
    its own, and those without an id come last in ties.
    """
    rows = write_keyed(vectors.where((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())).select(
        F.coalesce("id", F.lit(NO_ID)).alias("id"), "vector", F.size("vector").alias("length"),
        F.coalesce(asks, F.lit(False)).alias("asks")), "vectors", "row")
    n_queries, n_candidates = (max(1, -(-n // block)) for n, block in zip(
        rows.agg(F.count_if("asks"), F.count(F.lit(1))).first(), (QUERY_BLOCK, CANDIDATE_BLOCK)))
    own = F.xxhash64("row")
    asking = rows.where("asks").select("*", F.pmod(own, F.lit(n_queries)).alias("low"),
                                       F.explode(F.expr(f"sequence(0L, {n_candidates - 1}L)")).alias("high"))
    facing = rows.withColumn("asks", F.lit(False)).select(
        "*", F.explode(F.expr(f"sequence(0L, {n_queries - 1}L)")).alias("low"),
        F.pmod(own, F.lit(n_candidates)).alias("high"))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        return _search(frame, k)

    found = asking.union(facing).groupBy("length", "low", "high").applyInPandas(
        search, "query long, row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.nullif("query_id", F.lit(NO_ID)).alias("query_id"), "rank",
        F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")
