"""Similarity join of documents on their word shingles, by PartEnum signatures.

Two shingle sets link when their Jaccard similarity reaches a threshold. Sets
are put into bands of nearly equal size. Within a band, linked sets differ in
at most ``k`` shingles, so if the domain of shingles is cut into parts by hash,
those few differences leave some parts, or some subset of parts, untouched. The
content of each such part or subset is a signature; linked sets share one.

The steps are: signatures per document, candidate clusters of documents that
share a signature, exact comparison within clusters, connected components of
the links found. Equal sets are compared once. Within a cluster, documents are
dealt into blocks of bounded volume and each pair of blocks is one group, which
returns a spanning set of its links and not every pair.

Up to 63 differences the pigeonhole principle guarantees a shared signature.
Above that, ``MAX_PARTS`` of the parts are listed. Each is untouched with a
chance of at least 1/e, so a pair goes unseen with a chance under 1e-12.
Parts with fewer than ``LEAST_CONTENT`` shingles say little and are left out;
smaller sets then get further cuts of the domain until about as many
signatures remain.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.words import MIX_A, MIX_B, WordHashes, mix, shingle_set
from ledgerlens.session import write_intermediate, write_keyed

MAX_PARTS = 64
LEAST_SIGNATURES = 48
LEAST_CONTENT = 3

#: Up to so many differences, signatures cover pairs of parts instead of single ones.
PAIRED_DIFFERENCES = 10

#: Shingles of the documents in one block; bounds the memory of one comparison.
BLOCK_SHINGLES = 1_000_000

SIGNED = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.int64()),
                    ("check", pa.int64()), ("signatures", pa.list_(pa.int64())),
                    ("neighbours", pa.list_(pa.int64()))])
SIGNED_DDL = ("id long, n_shingles long, digest long, check long, "
              "signatures array<long>, neighbours array<long>")


@lru_cache(maxsize=8)
def size_bands(percent: int) -> tuple[list[int], list[int]]:
    """Largest set size of each band, and how many shingles linked sets can differ in.

    A band reaches from the size after the last one to that size divided by the
    threshold, so linked sets lie in one band or in neighbouring ones.
    """
    tops, differences, low = [], [], 1
    while low < 2 ** 40:
        top = low * 100 // percent
        tops.append(top)
        differences.append((100 - percent) * 2 * top // (100 + percent))
        low = top + 1
    return tops, differences


def _parts(shingles: np.ndarray, seed: int, n: int, used: int) -> tuple[np.ndarray, np.ndarray]:
    """Content hash and number of shingles of the first ``used`` of ``n`` parts."""
    where = (mix(shingles + np.uint64(seed)) % np.uint64(n)).astype(np.int64)
    if used < n:
        shingles, where = shingles[where < used], where[where < used]
    sums = [np.bincount(where, half.astype(np.float64), used).astype(np.uint64)
            for half in (shingles & np.uint64(0xFFFFFFFF), shingles >> np.uint64(32))]
    return sums[0] * MIX_A + sums[1] * MIX_B, np.bincount(where, minlength=used)


def _band_signatures(shingles: np.ndarray, band: int, k: int) -> list[np.ndarray]:
    base = np.uint64(band) * np.uint64(1_000_003)
    if k <= PAIRED_DIFFERENCES:
        content, size = _parts(shingles, band, k + 2, k + 2)
        one, two = np.array(list(combinations(range(k + 2), 2))).T
        kept = (size[one] + size[two] > 0) | (len(shingles) <= 20)
        tags = (one * 64 + two).astype(np.uint64) + base
        return [mix(mix(content[one] + tags) + content[two])[kept]]
    n, found, out = k + 1, 0, []
    used = min(n, MAX_PARTS)
    for turn in range(-(-LEAST_SIGNATURES // used)):
        content, size = _parts(shingles, band + 100_003 * (turn + 1), n, used)
        tags = np.arange(used, dtype=np.uint64) + base + np.uint64(4096 * (turn + 1))
        out.append(mix(content + mix(tags))[size >= LEAST_CONTENT])
    return out


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of one set, for its own size band and the next."""
    tops, differences = size_bands(percent)
    own = bisect_left(tops, len(shingles))
    whole = mix(np.array([shingles.sum()], np.uint64) + np.uint64(len(shingles)))
    return np.concatenate([whole, *(s for band in (own, own + 1) if differences[band]
                                    for s in _band_signatures(shingles, band, differences[band]))])


def _signed(batch: pa.RecordBatch, n: int, percent: int, hashes: WordHashes) -> pa.RecordBatch:
    """Signs the documents of one batch.

    A signature met before in the batch is not listed again. The document names
    the first one that had it as its neighbour instead, so a signature of very
    many documents is shuffled once for each batch.
    """
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    sets = [shingle_set(t.as_py(), n, hashes) for t in batch.column(1)]
    signed = [signatures(s, percent) if len(s) else s for s in sets]
    owner = np.repeat(np.arange(len(ids)), [len(s) for s in signed])
    flat = np.concatenate([*signed, np.empty(0, np.uint64)])
    _, first, code = np.unique(flat, return_index=True, return_inverse=True)
    new = np.zeros(len(flat), bool)
    new[first] = True
    pairs = np.unique(np.stack([owner, owner[first][code]])[:, ~new], axis=1)
    pairs = pairs[:, pairs[0] != pairs[1]]

    def lists(of: np.ndarray, values: np.ndarray) -> pa.Array:
        ends = np.searchsorted(of, np.arange(len(ids) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(ends, values.astype(np.int64))

    total = np.array([s.sum() for s in sets], np.uint64)
    cross = np.array([mix(s).sum() for s in sets], np.uint64)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array([len(s) for s in sets], pa.int64()), pa.array(total.view(np.int64)),
         pa.array(cross.view(np.int64)), lists(owner[new], flat[new].view(np.int64)),
         lists(pairs[0], ids[pairs[1]])], schema=SIGNED)


def signed_documents(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``id, n_shingles, digest, check, signatures, neighbours`` of ``(id, text)`` rows."""
    def sign(batches):
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                yield _signed(batch.slice(start, 2000), n, percent, hashes)

    return docs.mapInArrow(sign, SIGNED_DDL)


def candidate_links(signed: DataFrame) -> DataFrame:
    """``id`` and the smallest id that shares one of its signatures."""
    rows = signed.select("id", F.explode("signatures").alias("signature")).repartition("signature")
    first = (rows.groupBy("signature").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                 .where("first < last").drop("last"))
    near = signed.select("id", F.explode("neighbours").alias("first"))
    return (rows.join(first, "signature").where("id > first").select("id", "first")
                .union(near).distinct())


def merge_links(roots: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Components after adding links; ``roots`` holds the smallest position of each."""
    while True:
        low = np.minimum(roots[one], roots[two])
        if (roots[one] == low).all() and (roots[two] == low).all():
            return roots
        new = roots.copy()
        for side in (one, two):
            np.minimum.at(new, roots[side], low)
            np.minimum.at(new, side, low)
        while (new[new] != new).any():
            new = new[new]
        roots = new


def linked_sets(sets: list[np.ndarray], percent: int, rows: int = 256,
                columns: int = 4096) -> np.ndarray:
    """For each set, the first set of its component under the similarity threshold.

    Intersections are counted as products of 0/1 matrices over the shingles that
    at least two sets hold, in tiles of bounded size. Tiles whose sets cannot
    reach the threshold by size, or are joined already, are passed over.
    """
    count = np.array([len(s) for s in sets])
    order = np.argsort(count, kind="stable")
    _, code, times = np.unique(np.concatenate([sets[i] for i in order]),
                               return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(sets)), count[order])[shared[code]]
    code, count = column[code[shared[code]]], count[order]
    starts = range(0, len(sets), rows)
    slices = [slice(*np.searchsorted(owner, [s, s + rows])) for s in starts]
    roots = np.arange(len(sets))

    def dense(tile: int, features: np.ndarray) -> np.ndarray:
        own, cut = code[slices[tile]], owner[slices[tile]] - starts[tile]
        at = np.minimum(np.searchsorted(features, own), len(features) - 1)
        hit = features[at] == own
        out = np.zeros((min(rows, len(sets) - starts[tile]), len(features)), np.float32)
        out[cut[hit], at[hit]] = 1
        return out

    for a, low in enumerate(starts):
        for b in range(a, len(starts)):
            high = starts[b]
            if count[high] * percent > 100 * count[min(low + rows, len(sets)) - 1]:
                break
            own = np.r_[roots[low:low + rows], roots[high:high + rows]]
            if (own == own[0]).all():
                continue
            common = np.intersect1d(code[slices[a]], code[slices[b]])
            both = sum((dense(a, f) @ dense(b, f).T for f in
                        np.split(common, range(columns, len(common), columns)) if len(f)),
                       np.zeros((len(roots[low:low + rows]), len(roots[high:high + rows]))))
            union = count[low:low + rows, None] + count[None, high:high + rows] - both
            one, two = np.nonzero((100 * both >= percent * union) & (both > 0))
            roots = merge_links(roots, one + low, two + high)
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, roots, order)
    out = np.empty(len(sets), np.int64)
    out[order] = first[roots]
    return out


def _compare(n: int, percent: int):
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "other": []}, dtype="int64")]
        for _, own in frame.groupby("cluster"):
            own = own.sort_values("id")
            ids = own["id"].to_numpy()
            sets = [np.asarray(s).view(np.uint64) for s in own["shingles"]]
            first = ids[linked_sets(sets, percent)]
            found.append(pd.DataFrame({"id": ids, "other": first})[ids != first])
        return pd.concat(found)

    return compare


def _shingles(docs: DataFrame, n: int) -> DataFrame:
    """Adds the shingles of ``text`` and drops the text."""
    kept = [c for c in docs.columns if c != "text"]

    @F.arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        sets = [shingle_set(t.as_py(), n, hashes) for t in texts]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        return pa.ListArray.from_arrays(
            ends, np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64))

    return docs.select(*kept, of("text").alias("shingles"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when the Jaccard similarity of their ``n``-word shingles is
    at least ``percent`` hundredths; ``component_id`` is the smallest id that
    links reach. Documents without words, or whose text is null, have no
    shingles and stay alone. Ids may repeat or be null: each row counts for itself,
    and ``component_id`` is null when no row of the component has an id. Columns
    other than the two named are ignored.
    """
    rows = write_keyed(docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")),
                       "texts", "id")
    return _components(rows, n, percent).select(F.col("doc").alias(id_col), "n_shingles", "component_id")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component of ``similar_documents``: the one with the smallest id.

    Rows without an id come after those with one. Of rows with the same id, one is kept.
    """
    rows = write_keyed(docs, "documents", "_row")
    texts = rows.select(F.col("_row").alias("id"), F.col(id_col).cast("long").alias("doc"),
                        F.col(text_col).alias("text"))
    first = _components(texts, n, percent).where("id = first").select(F.col("id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def _components(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """``id, doc, n_shingles, first, component_id`` of ``id, doc, text`` rows.

    ``id`` is the key of a row and ``doc`` the document's own id. ``first`` is the key
    of the component's row with the smallest ``doc``, which is its ``component_id``.
    """
    texts, names = rows.select("id", "text"), rows.select("id", "doc")
    signed, _ = write_intermediate(signed_documents(texts, n, percent), "signatures")
    sized = signed.select("id", "n_shingles", "digest", "check")
    clusters = connected_components(candidate_links(signed)).toDF("id", "cluster")
    same = ["cluster", "n_shingles", "digest", "check"]
    members = clusters.join(sized, "id")
    firsts = members.groupBy(*same).agg(F.min("id").alias("first"))
    members, _ = write_intermediate(members.join(firsts, same).drop("digest", "check"), "clusters")
    distinct = members.where("id = first")
    volume = (distinct.groupBy("cluster")
                      .agg(F.sum("n_shingles").alias("volume"), F.count("*").alias("size"))
                      .where("size > 1")
                      .select("cluster", F.ceil(F.col("volume") / BLOCK_SHINGLES).alias("blocks")))
    links = _links(texts, distinct.join(volume, "cluster"), n, percent)
    copies = members.where("id != first").select("id", "first")
    linked = connected_components(links.union(copies)).toDF("id", "component")
    least = linked.join(names, "id").groupBy("component").agg(
        F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "id")).alias("least"))
    linked = linked.join(least, "component").select("id", "least")
    return (sized.join(names, "id").join(linked, "id", "left")
                 .select("id", "doc", "n_shingles", F.coalesce("least.id", "id").alias("first"),
                         F.when(F.col("least").isNull(), F.col("doc")).otherwise(F.col("least.doc"))
                          .alias("component_id")))


def _links(texts: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Compares the members of each cluster; small clusters share a group.

    Members grow with the corpus, so they are never broadcast to its texts.
    """
    block: Column = F.pmod(F.xxhash64("id"), F.col("blocks"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    packs = F.when(F.col("blocks") == 1, F.pmod(
        F.xxhash64("cluster"), F.lit(16 * total // BLOCK_SHINGLES + 1))).otherwise(-1 - F.col("cluster"))
    placed = members.select("id", "cluster", "blocks", packs.alias("pack"), block.alias("block"))
    blocks = texts.join(placed.hint("merge"), "id")
    dealt = _shingles(blocks, n).select(
        "id", "cluster", "pack", "shingles", "block",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return (dealt.groupBy("pack", F.least("block", "other").alias("low"),
                          F.greatest("block", "other").alias("high"))
                 .applyInPandas(_compare(n, percent), "id long, other long"))
