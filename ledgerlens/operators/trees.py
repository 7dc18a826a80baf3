"""Gradient-boosted regression trees (squared loss) over a table of any size.

A tree only asks in which bin of a feature a row lies. The rows are therefore
kept as blocks of small bin numbers, and each level of each tree adds up
the residuals per node, feature and bin in one pass over these blocks. The
driver sees those sums, whose size depends on the bins and not on the rows,
and picks the best splits from them.

Labels and leaf values are whole multiples of one small unit. Their sums are exact, so a
model depends on the rows and the seed alone, not on how the rows are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Levels of a tree. Its at most 16 leaves are the bits of one 16-bit number.
MOST_DEPTH = 4

#: Most bins of a numeric feature, and rows that are read to choose their bounds, about.
NUMERIC_BINS = 64
BOUND_ROWS = 200_000

#: Most bins of features that are joined to one number, so that they are added up together.
JOINED_BINS = 1024

#: Rows of one block, and rounds after which the blocks are kept with their new residuals.
BLOCK_ROWS = 1 << 16
ROUNDS_KEPT = 5


@dataclass
class Tree:
    """``masks[feature][bin]`` holds the leaves that a row of this bin can still reach.

    The leaves common to all features are the row's own leaf, or several places for a
    leaf above the last level; ``values`` maps them to its value.
    """

    masks: dict[int, np.ndarray]
    values: dict[int, float]

    def reached(self, bins: np.ndarray) -> np.ndarray:
        found = np.full(bins.shape[1], 0xFFFF, np.uint16)
        for feature, mask in self.masks.items():
            found &= np.take(mask, bins[feature], mode="clip")
        return found

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return np.take(_table(self.values, 0.0), self.reached(bins), mode="clip")


def _table(values: dict[int, float], other: float) -> np.ndarray:
    table = np.full(1 << 16, other)
    table[list(values)] = list(values.values())
    return table


@dataclass
class BoostedTrees:
    """Bounds of the numeric features' bins (None for a factor's index), trees and the labels' unit."""

    bounds: list[np.ndarray | None]
    width: int
    unit: float
    trees: list[Tree]

    def bins(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Bin numbers, one row per feature; missing numbers fall into the last bin."""
        return np.stack([values if bounds is None else np.searchsorted(bounds, values)
                         for values, bounds in zip(columns, self.bounds, strict=True)]).astype(
                             np.min_scalar_type(self.width))

    def predict(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        bins = self.bins(columns)
        return sum((tree.predict(bins) for tree in self.trees), np.zeros(bins.shape[1])) * self.unit


def _bounds(values: np.ndarray) -> np.ndarray:
    """Upper bounds of bins: every value if they are few, else evenly spaced ranks."""
    values = np.sort(values[~np.isnan(values)])
    distinct = np.unique(values)
    if len(distinct) >= NUMERIC_BINS:
        distinct = np.unique(values[np.arange(1, NUMERIC_BINS) * len(values) // NUMERIC_BINS])
    return distinct[:NUMERIC_BINS - 1]


@dataclass
class Joined:
    """Features whose bins are joined to one number for each group of ``places``.

    A row then has few numbers instead of many bins. Sums over joined bins give those
    of each feature exactly.
    """

    widths: list[int]
    places: list[list[int]]

    @classmethod
    def of(cls, widths: Sequence[int]) -> Joined:
        """Groups of at most ``JOINED_BINS`` joined bins; a wider feature stays alone."""
        places: list[list[int]] = []
        for feature in sorted(range(len(widths)), key=lambda f: -widths[f]):
            fits = (g for g in places if math.prod(widths[f] for f in g) * widths[feature] <= JOINED_BINS)
            group = next(fits, None)
            if group is None:
                places.append([feature])
            else:
                group.append(feature)
        return cls(list(widths), places)

    def shape(self, group: int) -> list[int]:
        return [self.widths[f] for f in self.places[group]]

    @property
    def size(self) -> int:
        return max(math.prod(self.shape(g)) for g in range(len(self.places)))

    def bins(self, bins: np.ndarray) -> np.ndarray:
        return np.stack([np.ravel_multi_index(tuple(bins[self.places[g]].astype(np.intp)), self.shape(g))
                         for g in range(len(self.places))]).astype(np.min_scalar_type(self.size))

    def tree(self, tree: Tree) -> Tree:
        """The same tree for joined bins."""
        masks = {}
        for g, features in enumerate(self.places):
            if any(f in tree.masks for f in features):
                each = np.unravel_index(np.arange(math.prod(self.shape(g))), self.shape(g))
                masks[g] = Tree({i: tree.masks[f] for i, f in enumerate(features) if f in tree.masks}, {}).reached(
                    np.stack(each))
        return Tree(masks, tree.values)

    def sums(self, sums: np.ndarray, feature: int, width: int) -> np.ndarray:
        """One feature's sums by bin, from those by [.., group, node, joined bin]."""
        g = next(g for g, features in enumerate(self.places) if feature in features)
        shape, at = self.shape(g), self.places[g].index(feature)
        part = sums[:, g, :, :math.prod(shape)].reshape(*sums.shape[:1], sums.shape[2], *shape)
        part = part.sum(tuple(2 + i for i in range(len(shape)) if i != at))
        return np.pad(part, ((0, 0), (0, 0), (0, width - part.shape[2])))


#: Joined bins (one row per group of features), marks and residuals of some rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def _blocks(model: BoostedTrees, joined: Joined, rows: DataFrame) -> RDD:
    """Rows of features, label and mark as blocks."""
    kind = np.min_scalar_type(joined.size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            *features, label, mark = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
            parts = joined.bins(model.bins(features)), mark.astype(np.uint32), np.rint(label / model.unit)
            return pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts],
                                              ["bins", "marks", "residuals"])

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                piece = batch.slice(at, BLOCK_ROWS)
                if size + piece.num_rows > BLOCK_ROWS:
                    yield block(held)
                    held, size = [], 0
                held.append(piece)
                size += piece.num_rows
        if size:
            yield block(held)

    def arrays(row) -> Block:
        marks = np.frombuffer(row[1], np.uint32)
        return np.frombuffer(row[0], kind).reshape(-1, len(marks)), marks, np.frombuffer(row[2], float)

    return rows.mapInArrow(pack, "bins binary, marks binary, residuals binary").rdd.map(arrays)


def _less(block: Block, trees: Sequence[Tree]) -> Block:
    """The block with its residuals after ``trees``."""
    bins, marks, residuals = block
    for tree in trees:
        residuals = residuals - tree.predict(bins)
    return bins, marks, residuals


def _sums(width: int, joined: Joined, blocks: RDD, trees: Sequence[Tree], grown: Tree, nodes: Sequence[int],
          features: Sequence[int], factor: int, share: float) -> np.ndarray:
    """Rows and residuals of the round's sample, by [rows or residuals, feature, node, bin]."""
    size, last = joined.size, np.uint32(share * 2 ** 32 - 1)
    length = (len(nodes) + 1) * size
    groups = [g for g, members in enumerate(joined.places) if set(members) & set(features)]

    def add(part: Iterator[Block]) -> Iterator[np.ndarray]:
        sums = np.zeros((2, len(joined.places), length), np.int64)
        place = _table({node: i * size for i, node in enumerate(nodes)}, len(nodes) * size).astype(np.int64)
        for block in part:
            bins, marks, residuals = _less(block, trees)
            at = np.take(place, grown.reached(bins), mode="clip")
            at[marks * np.uint32(factor) > last] = len(nodes) * size
            for g in groups:
                slot = at + bins[g]
                sums[0, g] += np.bincount(slot, minlength=length)
                sums[1, g] += np.bincount(slot, residuals, minlength=length).astype(np.int64)
        sums = sums.reshape(2, len(joined.places), len(nodes) + 1, size)[:, :, :-1]
        yield np.stack([joined.sums(sums, feature, width) for feature in features], 1)

    return sum(blocks.mapPartitions(add).collect(), np.zeros((2, len(features), len(nodes), width), np.int64))


def _best_split(counts: np.ndarray, sums: np.ndarray, ordered: Sequence[bool]):
    """Best split of one node as (feature's place, bins that go left, (rows, sum) left and right), or None.

    Numbers are split by their order. A factor's levels are split by the order of their
    mean residuals, among which the best set of levels is always found.
    """
    best, split = 0.0, None
    for i, (n, s) in enumerate(zip(counts, sums.astype(float), strict=True)):
        rows, total = n.sum(), s.sum()
        if rows < 2:
            return None
        best = max(best, 1e-12 * total ** 2 / rows)  # less is a rounding error
        means = np.where(n > 0, s / np.maximum(n, 1), total / rows)
        order = np.arange(len(n)) if ordered[i] else np.argsort(means, kind="stable")
        left, part = np.cumsum(n[order])[:-1], np.cumsum(s[order])[:-1]
        fits = (left > 0) & (left < rows)
        gain = np.where(fits, part ** 2 / np.maximum(left, 1) + (total - part) ** 2 / np.maximum(rows - left, 1)
                        - total ** 2 / rows, 0.0)
        at = int(np.argmax(gain))
        if gain[at] > best:
            goes_left = np.zeros(len(n), bool)
            goes_left[order[:at + 1]] = True
            best, split = gain[at], (i, goes_left, (left[at], part[at]), (rows - left[at], total - part[at]))
    return split


def _grow(model: BoostedTrees, joined: Joined, blocks: RDD, trees: Sequence[Tree], features: Sequence[int],
          factor: int, share: float, depth: int, step: float) -> Tree:
    """One tree, level by level; a node is the set of the leaves below it."""
    tree, nodes = Tree({}, {}), {0xFFFF: (0, 16)}
    for level in range(depth):
        if not nodes:
            break
        counts, sums = _sums(model.width, joined, blocks, trees, joined.tree(tree), list(nodes), features, factor,
                             share)
        below = {}
        for i, (node, (start, size)) in enumerate(nodes.items()):
            split = _best_split(counts[:, i], sums[:, i], [model.bounds[f] is not None for f in features])
            if split is None:
                if level == 0 and counts[0, i].sum():
                    tree.values[node] = float(np.rint(step * sums[0, i].sum() / counts[0, i].sum()))
                continue
            tree.values.pop(node, None)
            place, goes_left, *sides = split
            half = size // 2
            parts = [((1 << half) - 1) << start, ((1 << half) - 1) << (start + half)]
            mask = tree.masks.setdefault(features[place], np.full(model.width, 0xFFFF, np.uint16))
            mask &= np.where(goes_left, 0xFFFF ^ parts[1], 0xFFFF ^ parts[0]).astype(np.uint16)
            for part, at, (n, total) in zip(parts, (start, start + half), sides, strict=True):
                tree.values[part] = float(np.rint(step * total / n))
                below[part] = (at, half)
        nodes = below
    return tree


def boost(rows: DataFrame, label: str, numeric: Sequence[Column], indices: Sequence[Column], levels: Sequence[int],
          seed: int, rounds: int, step: float, depth: int, subsample: float, feature_share: float) -> BoostedTrees:
    """Trees for ``label`` on numbers and on factors given as indices below ``levels``.

    The first tree counts whole and each later one ``step`` times. Every round draws its own
    rows, by a hash of their values, and its own features. Rows without a label are left out.
    """
    if not 1 <= depth <= MOST_DEPTH:
        raise ValueError(f"trees can have 1 to {MOST_DEPTH} levels, not {depth}")
    y = F.col(label).cast("double")
    names = [f"_f{i}" for i in range(len(numeric) + len(indices))]
    mark = F.xxhash64(*rows.columns, F.lit(seed)).bitwiseAND(F.lit(0xFFFFFFFF))
    data = rows.where(y.isNotNull()).select(*[c.alias(n) for c, n in zip([*numeric, *indices], names, strict=True)],
                                            y.alias("_label"), mark.alias("_mark"))
    size = data.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs("_label")).alias("most")).first()
    few = data.where(F.col("_mark") < int(2 ** 32 * min(1.0, BOUND_ROWS / max(size["n"], 1)))).select(
        *names[:len(numeric)]).toPandas() if numeric else pd.DataFrame()
    bounds = [_bounds(few[c].to_numpy(float)) for c in few]
    # 16 bits are left for the rows of a block in a double, and those of the whole table in a long.
    unit = 2.0 ** math.ceil(math.log2(size["most"] or 1.0) - min(35, 61 - math.log2(max(size["n"], 1))))
    widths = [*[len(b) + 1 for b in bounds], *levels]
    model, joined = BoostedTrees([*bounds, *[None] * len(indices)], max(widths), unit, []), Joined.of(widths)

    blocks = _blocks(model, joined, data).persist(StorageLevel.MEMORY_AND_DISK)
    draw, fresh = np.random.default_rng(seed), []
    for turn in range(rounds):
        if len(fresh) == ROUNDS_KEPT:
            old, done = blocks, fresh
            blocks = old.map(lambda block, done=done: _less(block, done)).persist(StorageLevel.MEMORY_AND_DISK)
            blocks.count()
            old.unpersist()
            fresh = []
        chosen = draw.choice(len(names), max(1, round(feature_share * len(names))), replace=False)
        model.trees.append(_grow(model, joined, blocks, fresh, sorted(map(int, chosen)),
                                 int(draw.integers(2 ** 31)) * 2 + 1, subsample, depth, step if turn else 1.0))
        fresh.append(joined.tree(model.trees[-1]))
    blocks.unpersist()
    return model
