"""Random forests whose cost follows the number of users, not that of nodes.

Deep forests have many small nodes.  Exchanging counts for each of them, level by
level, costs far more than the counting itself.  So only large nodes are split
by counts that Spark adds up over all rows.  As soon as a node holds few enough
rows, they are brought together and the tree below it grows in one task.  Both
ways use the same draws of rows and features and find the same splits.

Features are compared by their bin, at most 32 per feature.  A tree's root has
number 1, and node i has children 2i and 2i + 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import shuffle_partitions

BINS = 32
NODE_ROWS = 2 ** 18  # a node with more rows is never brought together
BLOCK_ROWS = 2 ** 17
NODE = np.dtype([("id", "u4"), ("feature", "i2"), ("bin", "u1"), ("share", "f4"), ("gain", "f4")])
#: Of 65,536 equally likely draws, how often a row is taken: a Poisson variate with mean 1.
TIMES = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(2 ** 16) + 0.5) / 2 ** 16).astype("uint8")


@dataclass(frozen=True)
class Growth:
    """How trees grow: features drawn per node, deepest level, fewest rows of a node, and the seed."""

    features: int
    drawn: int
    depth: int
    least: int
    seed: int

    def times(self, tree: int, block: int, rows: int) -> np.ndarray:
        """How often each row of a block is taken for a tree."""
        return TIMES[np.random.default_rng([self.seed, tree, block]).integers(0, 2 ** 16, rows, dtype="uint16")]

    def draw(self, tree: int, ids: np.ndarray) -> np.ndarray:
        """The features that each node may split by."""
        salt = np.random.default_rng([self.seed, tree]).integers(1, 2 ** 63, self.features, dtype="uint64")
        h = (ids.astype("uint64")[:, None] * np.uint64(0x9E3779B97F4A7C15)) ^ salt
        h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return np.argsort(h ^ h >> np.uint64(29), axis=1)[:, :self.drawn]


def count(x: np.ndarray, rows: np.ndarray, at: np.ndarray, label: np.ndarray, weight: np.ndarray, times: np.ndarray,
          drawn: np.ndarray) -> np.ndarray:
    """Per node, drawn feature and bin: the weight of class 0 and of class 1, and the number of rows.

    `x` holds bins by feature and row; the other arrays belong to `rows`, and `at` is the node's place in `drawn`.
    """
    out = np.empty((drawn.shape[1], len(drawn) * BINS, 3))
    flat, first, start, times = x.ravel(), 2 * BINS * at + label, drawn * x.shape[1], times.astype("float64")
    for k in range(drawn.shape[1]):
        cell = first + 2 * flat.take(start[:, k].take(at) + rows).astype("int64")
        out[k, :, :2] = np.bincount(cell, weight, 2 * len(out[k])).reshape(-1, 2)
        out[k, :, 2] = np.bincount(cell, times, 2 * len(out[k])).reshape(-1, 2).sum(axis=1)
    return out.reshape(drawn.shape[1], len(drawn), BINS, 3).transpose(1, 0, 2, 3)


def split(ids: np.ndarray, counts: np.ndarray, drawn: np.ndarray, growth: Growth) -> tuple[np.ndarray, np.ndarray]:
    """The nodes with their best splits by Gini impurity (feature -1: none), and the rows on either side."""
    left = counts.cumsum(axis=2)
    total = left[:, :1, -1:]
    right = total - left

    def purity(c: np.ndarray) -> np.ndarray:
        return (c[..., 0] ** 2 + c[..., 1] ** 2) / np.maximum(c[..., 0] + c[..., 1], 1e-300)

    gain = purity(left) + purity(right) - purity(total)
    gain[(left[..., 2] < growth.least) | (right[..., 2] < growth.least)] = 0
    best = gain.reshape(len(ids), -1).argmax(axis=1)
    each, k, cut = np.arange(len(ids)), best // BINS, best % BINS
    weight = total[:, 0, 0, :2].sum(axis=1)
    out = np.zeros(len(ids), dtype=NODE)
    out["id"], out["bin"], out["gain"] = ids, cut, gain[each, k, cut]
    out["share"] = total[:, 0, 0, 1] / np.maximum(weight, 1e-300)
    out["feature"] = np.where((gain[each, k, cut] > 1e-9 * weight) & (ids < 2 ** growth.depth), drawn[each, k], -1)
    return out, np.stack([left[each, k, cut, 2], right[each, k, cut, 2]], axis=1)


def children(ids: np.ndarray) -> np.ndarray:
    return (2 * ids.astype("int64")[:, None] + [0, 1]).ravel()


def grow(tree: int, root: int, x: np.ndarray, label: np.ndarray, weight: np.ndarray, times: np.ndarray, growth: Growth) -> np.ndarray:
    """All nodes from `root` down, given its rows."""
    rows, at, ids, out = np.arange(len(label)), np.zeros(len(label), dtype="int64"), np.array([root]), []
    while len(ids):
        drawn = growth.draw(tree, ids)
        found, _ = split(ids, count(x, rows, at, label[rows], weight[rows], times[rows], drawn), drawn, growth)
        out.append(found)
        inner = found["feature"] >= 0
        kept = inner[at]
        rows, at = rows[kept], at[kept]
        at = 2 * (inner.cumsum() - 1)[at] + (x[found["feature"][at], rows] > found["bin"][at])
        ids = children(ids[inner])
    return np.concatenate(out)


class Tree:
    def __init__(self, nodes: np.ndarray):
        """`nodes`: in any order; those whose children are missing count as leaves."""
        nodes = np.sort(nodes, order="id")
        left = np.searchsorted(nodes["id"], 2 * nodes["id"].astype("int64"))
        leaf = nodes["feature"] < 0
        self.nodes, self.depth = nodes, int(nodes["id"][-1]).bit_length() - 1
        # A leaf leads to itself: no bin is greater than 255.
        self.left = np.where(leaf, np.arange(len(nodes)), left).astype("int32")
        self.feature, self.bin = np.where(leaf, 0, nodes["feature"]), np.where(leaf, 255, nodes["bin"]).astype("uint8")

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """The place in `nodes` where each row ends."""
        at, rows = np.zeros(x.shape[1], dtype="int32"), np.arange(x.shape[1])
        for _ in range(self.depth):
            at = self.left[at] + (x[self.feature[at], rows] > self.bin[at])
        return at


def binned(values: pd.Series, cuts: list[np.ndarray]) -> np.ndarray:
    """Bins by feature and row; a missing value counts as the greatest."""
    table = np.stack(values).T
    return np.stack([np.searchsorted(c, v) for c, v in zip(cuts, table)]).astype("uint8")


@dataclass(frozen=True)
class Forest:
    """A fitted forest; its score is the trees' mean share of churners in the user's leaf."""

    cuts: list[np.ndarray]
    trees: list[Tree]

    def score(self, df: DataFrame) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast(self)  # bounded by the number of trees and their depth

        @F.pandas_udf("double")
        def share(values: pd.Series) -> pd.Series:
            if not len(values):
                return pd.Series([], dtype="float64")
            forest = shared.value
            x = binned(values, forest.cuts)
            return pd.Series(sum(t.nodes["share"][t.leaf(x)].astype("float64") for t in forest.trees) / len(forest.trees))

        return df.withColumn("score", share(vector_to_array("features")))

    @property
    def importances(self) -> np.ndarray:
        """Impurity decrease by feature, each tree's adding up to 1, averaged over the trees that split."""
        total = np.zeros(len(self.cuts))
        for t in self.trees:
            inner = t.nodes[t.nodes["feature"] >= 0]
            own = np.bincount(inner["feature"], inner["gain"], len(total))
            total += own / max(own.sum(), 1e-300)
        return total / max(total.sum(), 1e-300)


def cut_points(train: DataFrame, bins: int = BINS) -> list[np.ndarray]:
    """Per feature, ascending values that part its bins: between all values if there are few, else at quantiles."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: list[np.ndarray] = []
        for batch in batches:
            table = np.stack(batch["x"]).T
            seen = [np.unique(np.append(s, v[~np.isnan(v)]))[:bins + 1] for s, v in zip(seen or [[]] * len(table), table)]
        if seen:
            yield pd.DataFrame({"feature": range(len(seen)), "seen": seen})

    values = train.select(vector_to_array("features").alias("x"))
    seen: dict[int, np.ndarray] = {}
    for row in values.mapInPandas(run, "feature int, seen array<double>").collect():  # at most bins + 1 values per feature and partition
        seen[row.feature] = np.union1d(seen.get(row.feature, []), row.seen)
    many = [f for f, s in seen.items() if len(s) > bins]
    columns = values.select(*[F.col("x")[f].alias(f"x{f}") for f in many])
    quantiles = columns.approxQuantile(columns.columns, [k / bins for k in range(1, bins)], 0.001) if many else []
    cuts = {f: (s[1:] + s[:-1]) / 2 for f, s in seen.items()} | {f: np.unique(q) for f, q in zip(many, quantiles)}
    return [cuts[f] for f in range(len(cuts))]


def blocks_of(train: DataFrame, weight: str | None, cuts: list[np.ndarray]) -> DataFrame:
    """The rows in blocks of bounded size: bins by feature and row, labels and weights."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size, block = [], 0, TaskContext.get().partitionId() << 32

        def packed() -> pd.DataFrame:
            x, label, w = (np.concatenate(p, axis=-1) for p in zip(*parts))
            return pd.DataFrame({"block": [block], "x": [x.tobytes()], "label": [label.tobytes()], "weight": [w.tobytes()]})

        for batch in batches:
            parts.append((binned(batch["x"], cuts), batch["label"].to_numpy("uint8"), batch["weight"].to_numpy("float32")))
            size += len(batch)
            if size >= BLOCK_ROWS:
                yield packed()
                parts, size, block = [], 0, block + 1
        if parts:
            yield packed()

    return train.select(vector_to_array("features").alias("x"), "label", (F.col(weight) if weight else F.lit(1.0)).alias("weight")).mapInPandas(
        pack, "block long, x binary, label binary, weight binary")


def fit(train: DataFrame, weight: str | None = None, *, numTrees: int, maxDepth: int, seed: int, minInstancesPerNode: int = 1,
        featureSubsetStrategy: str = "sqrt", node_rows: int = NODE_ROWS) -> Forest:
    """Fit a forest on `label` (0 or 1) and the vector `features`; each tree takes rows with replacement.

    Seeded fits agree if the rows' partitions and their order there do.
    Nodes with more than `node_rows` rows, or a quarter of all, are split by counts over all partitions.
    """
    if featureSubsetStrategy != "sqrt":
        raise ValueError(f"unknown way to draw features: {featureSubsetStrategy}")
    cuts = cut_points(train)
    if not cuts:
        raise ValueError("no rows to learn from")
    growth = Growth(len(cuts), math.ceil(math.sqrt(len(cuts))), maxDepth, minInstancesPerNode, seed)

    blocks = blocks_of(train, weight, cuts).persist(StorageLevel.MEMORY_AND_DISK)
    rows = blocks.agg(F.sum(F.octet_length("label"))).first()[0]
    few = min(node_rows, rows // 4)

    def taken(batches: Iterator[pd.DataFrame], tops: list[Tree], ids: list[np.ndarray]) -> Iterator[tuple]:
        """Per block and tree, the rows taken that end in one of the nodes `ids`, with the node's place there."""
        for b in (b for batch in batches for b in batch.itertuples()):
            label, w = np.frombuffer(b.label, dtype="uint8"), np.frombuffer(b.weight, dtype="float32")
            x = np.frombuffer(b.x, dtype="uint8").reshape(-1, len(label))
            for tree, wanted in enumerate(ids):
                if len(wanted):
                    place = np.full(len(tops[tree].nodes), -1)
                    place[np.searchsorted(tops[tree].nodes["id"], wanted)] = np.arange(len(wanted))
                    times, at = growth.times(tree, b.block, len(label)), place[tops[tree].leaf(x)]
                    rows = np.flatnonzero((at >= 0) & (times > 0))
                    yield tree, x, rows, at[rows], label[rows], (w * times)[rows], times[rows]

    def split_large(tops: list[Tree], large: list[np.ndarray]) -> DataFrame:
        """Per tree, the best splits of its large nodes by the counts of all blocks."""

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for tree, x, *taken_rows in taken(batches, tops, large):
                found = count(x, *taken_rows, growth.draw(tree, large[tree]))
                yield pd.DataFrame({"tree": [tree], "counts": [found.tobytes()]})

        def best(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            ids, drawn = large[key[0]], growth.draw(key[0], large[key[0]])
            counts = sum(np.frombuffer(c) for c in parts["counts"]).reshape(*drawn.shape, BINS, 3)
            found, sides = split(ids, counts, drawn, growth)
            return pd.DataFrame({"tree": [key[0]], "found": [found.tobytes()], "sides": [sides.tobytes()]})

        return blocks.mapInPandas(counted, "tree int, counts binary").groupBy("tree").applyInPandas(
            best, "tree int, found binary, sides binary")

    # The top of each tree.  Nodes yet to be split stand in it as leaves.
    nodes = [np.array([(1, -1, 0, 0, 0)], dtype=NODE) for _ in range(numTrees)]
    large, small = [np.array([1])] * numTrees, [np.zeros(0, dtype="int64")] * numTrees
    while any(map(len, large)):
        splits = split_large([*map(Tree, nodes)], large)
        large = [np.zeros(0, dtype="int64")] * numTrees
        for row in splits.collect():  # a few nodes per tree
            found = np.frombuffer(row.found, dtype=NODE)
            inner = found["feature"] >= 0
            below, size = children(found["id"][inner]), np.frombuffer(row.sides).reshape(-1, 2)[inner].ravel()
            large[row.tree] = below[size > few]
            small[row.tree] = np.append(small[row.tree], below[size <= few])
            new = np.zeros(len(below), dtype=NODE)
            new["id"], new["feature"] = below, -1
            nodes[row.tree] = np.concatenate([nodes[row.tree][~np.isin(nodes[row.tree]["id"], found["id"])], found, new])

    tops = [*map(Tree, nodes)]

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree, x, rows, at, *columns in taken(batches, tops, small):
            order = np.argsort(at, kind="stable")
            ends = np.searchsorted(at[order], np.arange(1, len(small[tree])))
            out = [(tree, int(i), x[:, rows[p]].tobytes(), *(c[p].tobytes() for c in columns))
                   for i, p in zip(small[tree], np.split(order, ends)) if len(p)]
            yield pd.DataFrame(out, columns=["tree", "node", "x", "label", "weight", "times"])

    def finish(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        x = np.concatenate([np.frombuffer(p, dtype="uint8").reshape(growth.features, -1) for p in parts["x"]], axis=1)
        label, w, times = (np.frombuffer(b"".join(parts[c]), dtype=t) for c, t in (("label", "uint8"), ("weight", "float32"), ("times", "uint8")))
        return pd.DataFrame({"tree": [key[0]], "found": [grow(*key, x, label, w, times, growth).tobytes()]})

    grown = (blocks.mapInPandas(dealt, "tree int, node long, x binary, label binary, weight binary, times binary")
             .repartition(shuffle_partitions(train.sparkSession), "tree", "node").groupBy("tree", "node").applyInPandas(finish, "tree int, found binary"))
    below = [[] for _ in nodes]
    for row in grown.collect():  # the model itself
        below[row.tree].append(np.frombuffer(row.found, dtype=NODE))
    blocks.unpersist()
    return Forest(cuts, [Tree(np.concatenate([n[~np.isin(n["id"], s)], *b])) for n, s, b in zip(nodes, small, below)])
