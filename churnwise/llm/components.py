"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import work_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest node reachable from each node: rows of (node, component).

    Alternates the "large star" and "small star" steps: each node hands its
    larger neighbours, then its smaller ones, to its smallest neighbour.  Both
    are a map-side combined minimum and one join, so a node with very many
    neighbours is never gathered in one task.  Every round is checkpointed,
    and the rounds grow with the logarithm of the longest path.  Smallest
    nodes themselves, and nodes without an edge to another one, get no row;
    NULL ends drop out.  An empty edge table gives an empty result.
    """
    work_dir(edges.sparkSession)
    now = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
           .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint())
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Changes whenever the edge set does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
