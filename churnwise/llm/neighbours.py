"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is grown on a bounded sample and is small; every vector is then
placed in one of its leaves.  A query walks the tree best bin first: a
priority queue yields the branch whose centre is nearest, wherever it hangs,
until enough leaves have been reached.  How many are enough is calibrated on
the sample.  Spark compares queries and vectors in blocks of neighbouring leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.common import read
from churnwise.session import work_dir


@dataclass
class Tree:
    """A node's children have consecutive numbers; a node without children is a leaf."""

    centres: np.ndarray
    first: list[int] = field(default_factory=list)  # first child, or -1
    count: list[int] = field(default_factory=list)
    visits: int = 1  # leaves a query reaches

    @classmethod
    def grow(cls, sample: np.ndarray, branches: int = 8, leaf_size: int = 256, seed: int = 42) -> Tree:
        rng = np.random.default_rng(seed)
        tree, centres = cls(np.empty((0, sample.shape[1]))), [sample.mean(axis=0)]
        waiting = [sample]
        for rows in waiting:  # grows while it is read
            parts = _kmeans(rows, branches, rng) if len(rows) > leaf_size else []
            tree.first.append(len(centres) if len(parts) > 1 else -1)
            tree.count.append(len(parts) if len(parts) > 1 else 0)
            if len(parts) > 1:
                waiting.extend(parts)
                centres.extend(p.mean(axis=0) for p in parts)
        tree.centres = np.array(centres)
        return tree

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: the nearest child at every level."""
        at = np.zeros(len(rows), dtype=np.int64)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            if self.first[node] < 0:
                at[own] = node
            elif len(own):
                children = np.arange(self.first[node], self.first[node] + self.count[node])
                nearest = _squares(rows[own], self.centres[children]).argmin(axis=1)
                waiting += [(int(c), own[nearest == k]) for k, c in enumerate(children)]
        return at

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.first[node] < 0:
                yield node
                continue
            first, end = self.first[node], self.first[node] + self.count[node]
            for k, gap in enumerate(_squares(query[None], self.centres[first:end])[0]):
                heapq.heappush(queue, (float(gap), first + k))

    def calibrate(self, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> None:
        """Set `visits` to the fewest leaves that hold `recall` of the sample's own nearest neighbours."""
        leaf = self.place(sample)
        needed = []
        for i in np.linspace(0, len(sample) - 1, min(queries, len(sample)), dtype=int):
            near = np.argsort(_squares(sample[i][None], sample)[0], kind="stable")[:k + 1]
            order = {node: n for n, node in enumerate(self.walk(sample[i]), 1)}
            needed += [order[leaf[j]] for j in near if j != i]
        self.visits = int(np.quantile(needed, recall, method="higher")) if needed else 1


def _matrix(rows) -> np.ndarray:
    return np.stack([*rows]).astype(float)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1))


def _kmeans(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> list[np.ndarray]:
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(rows, centres).argmin(axis=1)
        centres = np.array([rows[nearest == c].mean(axis=0) for c in np.unique(nearest)])
    nearest = _squares(rows, centres).argmin(axis=1)
    return [rows[nearest == c] for c in np.unique(nearest)]


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    x = F.col(vector)
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    return F.coalesce(F.forall(x, finite) & F.exists(x, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 10, recall: float = 0.95, sample: int = 50_000,
            block: int = 4096) -> DataFrame:
    """The `k` nearest other vectors found for each query.

    `vectors` has vec_id and embedding; queries are among them.  Returns
    query_id, rank (from 1), vec_id and score, the Euclidean distance of the
    original vectors in double precision; ties go to the smaller vec_id.

    The tree is grown on at most `sample` vectors, those with the smallest
    hash of their id; all vectors are indexed.  NULL and zero vectors, vectors
    with NULL or non-finite components and rows with a NULL vec_id take no
    part, nor do vectors of another length than most in the sample.  A query always
    visits enough leaves to find `k` others, if there are as many.  Of equal
    vectors only the `k + 1` with the smallest ids can be an answer, so only
    those are compared; all can be queries.  Repeated rows count as one.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    rows = vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").alias("x"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("x").toPandas()["x"]
    result = "query_id long, vec_id long, score double"
    answer = "query_id long, rank int, vec_id long, score double"
    if drawn.empty:
        return spark.createDataFrame([], answer)
    width = drawn.map(len).mode().iloc[-1]
    points = _matrix([x for x in drawn if len(x) == width])
    tree = Tree.grow(points)
    tree.calibrate(points, k, recall)
    shared = spark.sparkContext.broadcast(tree)  # bounded by the sample

    @F.pandas_udf("long")
    def leaf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(shared.value.place(_matrix(x)) if len(x) else [], dtype="int64")

    placed = rows.filter(F.size("x") == width).dropDuplicates(["vec_id"]).withColumn("leaf", leaf("x")).checkpoint()
    copies = Window.partitionBy(F.xxhash64("x"), "x").orderBy("vec_id")
    index = placed.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy", "asks").checkpoint()
    held = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}  # a row for each leaf
    shelf, parts = shelves(held, block)

    @F.pandas_udf("array<int>")
    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series([sorted({shelf[n] for n in _leaves(shared.value, np.asarray(q, dtype=float), held, k)}) for q in x], dtype="object")

    asked = placed.filter("asks").select(F.col("vec_id").alias("query_id"), F.col("x").alias("q"), F.explode(route("x")).alias("shelf")).checkpoint()
    crowds = {r["shelf"]: -(-r["count"] // block) for r in asked.groupBy("shelf").count().collect()}
    if not crowds:
        return spark.createDataFrame([], answer)

    def look_up(numbers: dict[int, int], key: str) -> Column:
        table = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])
        return F.coalesce(F.element_at(table, F.col(key)), F.lit(1))

    own = lambda numbers, key: F.pmod(F.xxhash64(key), look_up(numbers, "shelf")).cast("int")
    every = lambda numbers: F.explode(F.sequence(F.lit(0), look_up(numbers, "shelf") - 1))
    left = asked.withColumn("crowd", own(crowds, "query_id")).withColumn("part", every(parts))
    right = (index.withColumn("shelf", look_up(shelf, "leaf")).withColumn("part", own(parts, "vec_id"))
             .withColumn("crowd", every(crowds)))

    def compare(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _closest(queries, others, k)

    keys = ["shelf", "part", "crowd"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def shelves(held: dict[int, int], block: int) -> tuple[dict[int, int], dict[int, int]]:
    """Put neighbouring leaves together on shelves of about `block` vectors.

    Returns the shelf of each leaf, and into how many parts each shelf is
    split; only a leaf above the block size makes that more than one.  A query
    is compared with all of a shelf where it visits a leaf.
    """
    shelf, sizes = {}, [0]
    for leaf, n in sorted(held.items()):
        if sizes[-1] and sizes[-1] + n > block:
            sizes.append(0)
        shelf[leaf] = len(sizes) - 1
        sizes[-1] += n
    return shelf, {k: -(-n // block) for k, n in enumerate(sizes) if n}


def _leaves(tree: Tree, query: np.ndarray, held: dict[int, int], k: int) -> list[int]:
    """The leaves a query visits: as many as calibrated, and more until they hold `k` others."""
    out, total = [], 0
    for visited, node in enumerate(tree.walk(query), 1):
        if node in held:
            out.append(node)
            total += held[node]
        if visited >= tree.visits and total > k:
            break
    return out


def _closest(queries: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's `k` nearest in one block; candidates by fast, ranks by exact distances."""
    q, x, ids = _matrix(queries["q"]), _matrix(others["x"]), others["vec_id"].to_numpy()
    out = []
    for at in range(0, len(q), 256):
        gaps = _squares(q[at:at + 256], x)
        for query, name, gap in zip(q[at:at + 256], queries["query_id"].to_numpy()[at:at + 256], gaps):
            gap[ids == name] = np.inf
            worst = np.partition(gap, k - 1)[k - 1] if len(gap) > k else np.inf
            near = np.flatnonzero((gap <= worst * (1 + 1e-9) + 1e-9) & (ids != name))
            exact = np.sqrt(((x[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            out.append(pd.DataFrame({"query_id": name, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(out)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
