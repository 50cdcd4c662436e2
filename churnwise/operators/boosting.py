"""Gradient boosting that exchanges counts once a round, however deep its trees are.

A level of a tree can only be split when the level above is known, so trees that
grow one after another need an exchange for each level of each tree.  Here as
many trees as there are levels grow at once, each one level behind the next older
one.  A single pass over the users counts for all of them: it ends the oldest
tree and begins a new one.  All counts are taken with the newest model's errors, so a
tree's last splits and its leaves correct what all earlier trees have left.
Only its upper levels were chosen a few rounds before.

Trees have room for all nodes of their depth.  The root has number 1, and node i
has children 2i and 2i + 1; a row in a node that isn't split always goes left.
"""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, fields
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.forests import blocks_of, cut_points
from churnwise.session import work_dir

PENALTY = 1.0  # added to a leaf's weight, so that leaves of few users say little
ABREAST, ABREAST_STEPS = 4, 0.2  # passes that run at once: so many, while their trees' steps add up to so little
SETTLED = 16  # finished trees are added to the users' margins in groups of so many
PARTS = 8  # nodes are dealt to so many tasks, which find their best splits
NEVER = 255  # no bin is greater
#: Errors are counted in whole units, so that sums don't depend on their order.  A user's error has less than 2^15 units
#: and a block less than 2^18 users, so one float holds the sum of errors and the number of users, which counts 2^34 each.
UNITS, USER = 2.0 ** 15, 2.0 ** 34


class Block(NamedTuple):
    x: np.ndarray  # bins by feature and row
    label: np.ndarray
    weight: np.ndarray  # 1 at most
    margin: np.ndarray  # log-odds by the settled trees
    losses: np.ndarray  # summed log loss after each of the trees settled last


class Trees(NamedTuple):
    """Arrays by tree and node; `value` by tree and place in the lowest level."""

    feature: np.ndarray
    bin: np.ndarray
    value: np.ndarray

    def part(self, start: int, end: int) -> Trees:
        return Trees(*(a[start:end] for a in self))


def walk(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after some levels of one tree."""
    rows = np.arange(x.shape[1])
    at, flat, start = np.ones_like(rows), x.ravel(), feature * np.int64(len(rows))
    for _ in range(levels):
        at = 2 * at + (flat.take(start.take(at) + rows) > cut.take(at))
    return at


def added(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, value: np.ndarray) -> np.ndarray:
    """What one tree adds to each row's log-odds."""
    return value[walk(x, feature, cut, len(value).bit_length() - 1) - len(value)]


def settle(block: Block, trees: Trees) -> Block:
    margin, losses = block.margin, []
    for tree in zip(*trees):
        margin = margin + added(block.x, *tree)
        losses.append(np.logaddexp(0, np.where(block.label == 1, -margin, margin)).sum())
    return block._replace(margin=margin, losses=np.array(losses))


def count(block: Block, done: Trees, growing: Trees, levels: list[int], places: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Per open node and bin of any feature: users with their errors, and weights.

    `places`: by growing tree and node, its place in the result, or -1 if it isn't open.
    """
    chance = 1 / (1 + np.exp(-settle(block, done).margin))
    error = np.rint(UNITS * block.weight * (block.label - chance)) + USER
    weight = np.rint(UNITS * block.weight * chance * (1 - chance))
    out = np.empty((places.max() + 1, bins.sum(), 2))
    ends = bins.cumsum()
    for f, b, level, place in zip(growing.feature, growing.bin, levels, places):
        at = place[walk(block.x, f, b, level)]
        x, e, w, here = block.x, error, weight, place[place >= 0]
        if not len(here):
            continue
        if (at < 0).any():
            rows = np.flatnonzero(at >= 0)
            at, x, e, w = at[rows], x[:, rows], e[rows], w[rows]
        at, own, cell = at - here[0], out[here[0]:here[-1] + 1], np.empty_like(at)
        for values, n, end in zip(x, bins, ends):
            np.add(np.multiply(at, n, out=cell), values, out=cell)
            own[:, end - n:end, 0] = np.bincount(cell, e, len(own) * n).reshape(-1, n)
            own[:, end - n:end, 1] = np.bincount(cell, w, len(own) * n).reshape(-1, n)
    return out


def best_splits(counts: Iterable[np.ndarray], bins: np.ndarray, least: int, penalty: float) -> pd.DataFrame:
    """Per node, the split that explains most, gain 0 if there is none, and users, errors and weights of both sides."""
    total = 0
    for part in counts:
        users = np.rint(part[..., 0] / USER)
        total = total + np.stack([users, (part[..., 0] - users * USER) / UNITS, part[..., 1] / UNITS])
    feature = np.repeat(np.arange(len(bins)), bins)
    left = total.cumsum(axis=2)
    every = left[:, :, bins[0] - 1, None]
    left -= feature * every  # each feature's bins hold all users of the node
    right = every - left

    def explained(side: np.ndarray) -> np.ndarray:
        return side[1] ** 2 / (side[2] + penalty)

    gain = explained(left) + explained(right) - explained(every)
    gain[(left[0] < least) | (right[0] < least) | (gain < 1e-9)] = 0
    best, each = gain.argmax(axis=1), np.arange(len(gain))
    sides = {f"{name}_{side}": c[k, each, best] for side, c in (("left", left), ("right", right))
             for k, name in enumerate(("users", "error", "weight"))}
    return pd.DataFrame({"feature": feature[best], "bin": best - (bins.cumsum() - bins)[feature[best]], "gain": gain[each, best], **sides})


@dataclass(frozen=True)
class Boosted:
    """A boosted model: arrays by tree and node.  Its score is the chance of churn."""

    feature: np.ndarray
    threshold: np.ndarray  # greater values go right
    left: np.ndarray  # share of a node's training users that go left
    gain: np.ndarray
    value: np.ndarray  # log-odds by tree and place in the lowest level

    @property
    def rounds(self) -> int:
        return len(self.value)

    def first(self, rounds: int) -> Boosted:
        """The model as it was after so many rounds."""
        return Boosted(*(getattr(self, f.name)[:rounds] for f in fields(self)))

    def score(self, df: DataFrame) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast(self)  # bounded by the number of trees and their depth

        @F.pandas_udf("double")
        def chance(values: pd.Series) -> pd.Series:
            if not len(values):
                return pd.Series([], dtype="float64")
            x, m = np.stack(values).T, shared.value
            x = np.where(np.isnan(x), np.inf, x)  # a missing value counts as the greatest
            return pd.Series(1 / (1 + np.exp(-sum(added(x, *tree) for tree in zip(m.feature, m.threshold, m.value)))))

        return df.withColumn("score", chance(vector_to_array("features")))

    def importances(self, features: int) -> np.ndarray:
        """Gain by feature, each tree's adding up to 1, averaged over the trees that split."""
        own = np.stack([np.bincount(f, g, features) for f, g in zip(self.feature, self.gain)])
        total = (own / np.maximum(own.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
        return total / max(total.sum(), 1e-300)

    def nodes(self, tree: int) -> list[dict]:
        """A tree's nodes in the form in which MLlib saves them, with shares of all users for their numbers."""
        out, todo, size = [], [(1, 1.0)], self.value.shape[1]
        while todo:
            at, share = todo.pop()
            node = {"id": at - 1, "leftChild": -1, "rightChild": -1, "rawCount": share}
            if at < size and self.gain[tree, at] > 0:
                node |= {"leftChild": 2 * at - 1, "rightChild": 2 * at, "split": {
                    "featureIndex": int(self.feature[tree, at]), "leftCategoriesOrThreshold": [self.threshold[tree, at]]}}
                todo += [(2 * at, share * self.left[tree, at]), (2 * at + 1, share * (1 - self.left[tree, at]))]
            else:
                node["prediction"] = self.value[tree, (at << size.bit_length() - at.bit_length()) - size]
            out.append(node)
        return out

    def save(self, spark: SparkSession, folder: str) -> None:
        names = [f.name for f in fields(self)]
        rows = [(i, *(a.tolist() for a in arrays)) for i, arrays in enumerate(zip(*(getattr(self, n) for n in names)))]
        kinds = ", ".join(f"{n} array<{'int' if n == 'feature' else 'double'}>" for n in names)
        spark.createDataFrame(rows, f"round int, {kinds}").coalesce(1).write.mode("overwrite").parquet(folder)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Boosted:
        rows = spark.read.parquet(folder).orderBy("round").toPandas()  # bounded by the number of trees and their depth
        return Boosted(*(np.stack(rows[f.name]) for f in fields(Boosted)))


def fit(learner: GBTClassifier, train: DataFrame, valid: DataFrame, enough: Callable[[list[float]], bool]) -> tuple[Boosted, list[float]]:
    """Boost with the settings of `learner` on `label` (0 or 1) and the vector `features`.

    Returns the model and its mean log loss on `valid` after each round.  Ends
    early once `enough` says so of the losses, which it sees every few rounds.
    """
    rounds, depth, least = learner.getMaxIter(), learner.getMaxDepth(), learner.getMinInstancesPerNode()
    if learner.getSubsamplingRate() < 1 or learner.getFeatureSubsetStrategy() not in ("all", "auto"):
        raise ValueError("samples of rows or features are not supported")
    weight = learner.getWeightCol() if learner.isDefined("weightCol") else None
    cuts = cut_points(train, learner.getMaxBins())
    if not cuts:
        raise ValueError("no rows to learn from")
    heaviest = float(train.agg(F.max(weight)).first()[0]) if weight else 1.0
    penalty, step, bins = PENALTY / heaviest, learner.getStepSize(), np.array([len(c) + 1 for c in cuts])
    sc = train.sparkSession.sparkContext
    work_dir(train.sparkSession)

    def unpacked(row) -> Block:
        label = np.frombuffer(row.label, dtype="uint8")
        x, w = np.frombuffer(row.x, dtype="uint8").reshape(-1, len(label)), np.frombuffer(row.weight, dtype="float32")
        return Block(x, label, w / heaviest, np.zeros(len(label)), np.zeros(0))

    def blocks(df: DataFrame) -> RDD:
        return blocks_of(df, weight, cuts).checkpoint().rdd.map(unpacked).persist(StorageLevel.MEMORY_AND_DISK)

    users, judges = blocks(train), blocks(valid)
    judged = judges.map(lambda b: len(b.label)).sum()
    size = 2 ** depth
    trees = Trees(np.zeros((rounds, size), dtype="int32"), np.full((rounds, size), NEVER, dtype="uint8"), np.zeros((rounds, size)))
    left, gain = np.ones((rounds, size)), np.zeros((rounds, size))
    opened = [np.array([1])] * rounds  # nodes of each tree to be split next
    settled, losses = 0, []

    def settled_blocks(users: RDD, judges: RDD, new: Trees) -> Iterator[RDD]:
        shared = sc.broadcast(new)
        return (b.map(lambda block: settle(block, shared.value)).persist(StorageLevel.MEMORY_AND_DISK) for b in (users, judges))

    # The next passes don't wait for the last one: a tree's levels are `abreast` turns apart.
    abreast = max(1, min(ABREAST, int(ABREAST_STEPS / step)))

    def grown(turn: int) -> range:
        """The trees that a turn's pass counts for, the oldest first."""
        return range(turn - abreast * min(depth - 1, turn // abreast), min(turn + 1, rounds), abreast)

    def counted(users: RDD, shared: Broadcast) -> pd.DataFrame:
        dealt = users.flatMap(lambda b: enumerate(np.array_split(count(b, *shared.value), PARTS))).partitionBy(PARTS, int)
        found = pd.concat(dealt.mapPartitions(lambda parts: [best_splits((c for _, c in parts), bins, least, penalty)]).collect())
        shared.destroy()
        return found

    def begin(turn: int, finished: int) -> tuple:
        """Start to count for the open nodes of a turn's trees."""
        growing = [*grown(turn)]
        places, n = np.full((len(growing), size), -1), 0
        for place, t in zip(places, growing):
            place[opened[t]] = np.arange(n, n := n + len(opened[t]))
        levels = [(turn - t) // abreast for t in growing]
        shared = n and sc.broadcast((trees.part(settled, finished), Trees(*(a[growing] for a in trees)), levels, places, bins))
        return growing, levels, places, n and pool.submit(counted, users, shared)

    def end(growing: list[int], levels: list[int], places: np.ndarray, counting: Future) -> None:
        """Split the nodes by what was found."""
        found = counting and counting.result()
        for place, level, t in zip(places, levels, growing):
            at, below = opened[t], depth - level  # levels below these nodes
            if not len(at):
                continue
            own = found.iloc[place[at]]
            inner = own["gain"].to_numpy() > 0
            trees.feature[t, at], trees.bin[t, at] = own["feature"], np.where(inner, own["bin"], NEVER)
            gain[t, at], left[t, at] = own["gain"], own["users_left"] / (own["users_left"] + own["users_right"])
            sides = np.stack([own[[f"{c}_left", f"{c}_right"]].to_numpy() for c in ("users", "error", "weight")])
            _, error, weight = sides[:, ~inner].sum(axis=2)
            trees.value[t, (at[~inner] << below) - size] = step * error / (weight + penalty)
            at, (number, error, weight) = (2 * at[inner, None] + [0, 1]).ravel(), sides[:, inner].reshape(3, -1)
            ends = (number < 2 * least) | (below == 1)
            trees.value[t, (at[ends] << below - 1) - size] = (step * error / (weight + penalty))[ends]
            opened[t] = at[~ends]

    passes, kept = deque(), deque()
    with ThreadPoolExecutor(abreast) as pool:
        for turn in range(rounds + abreast * depth):
            if len(passes) == abreast:
                end(*passes.popleft())
            finished = min(rounds, max(0, turn - abreast * depth + 1))
            if finished - settled == SETTLED or finished == rounds:
                kept.append((users, judges))
                users, judges = settled_blocks(users, judges, trees.part(settled, finished))
                if len(kept) > 2:  # no pass reads these any more
                    for old in kept.popleft():
                        old.unpersist()
                losses += [*(judges.map(lambda b: b.losses).reduce(np.add) / judged)]
                settled = finished
                if finished == rounds or enough(losses):
                    break
            passes.append(begin(turn, finished))
    for old in (*itertools.chain(*kept), users, judges):
        old.unpersist()
    table = np.full((len(cuts), NEVER + 1), np.inf)
    for own, c in zip(table, cuts):
        own[:len(c)] = c
    return Boosted(trees.feature, table[trees.feature, trees.bin], left, gain, trees.value).first(settled), losses
