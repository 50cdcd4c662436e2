"""Mixing document sources to target sizes by entropy balancing.

Each source is to contribute a target number of words.  Among all document
rates that meet the targets, entropy balancing takes those closest to one copy
of each document, in relative entropy per word.  The solution tilts every
document's rate exponentially, by one exponent for each constraint it counts
towards; the exponents solve a convex dual problem.  Spark sums up its gradient
and curvature and takes Newton steps until the targets are met.  Rates then
become whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read, word_count
from churnwise.operators.prefix import ranked
from churnwise.session import work_dir

#: No document is taken more often than this.
MOST_COPIES = 2

#: Rates are rounded to this fraction of a copy, so that their sums are exact.
STEPS = 1 << 20


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """Add `target` to a (source, source_size) table.

    Sources in code point order, NULL last, have the given weights in turn.
    Together they are to hold `share` times the words of all sources.  A
    target stops at `MOST_COPIES` times its source, and the excess is shared
    out by weight again, until no target is above.
    """
    room = F.col("source_size") * MOST_COPIES
    rows = ranked(sizes, [], [F.col("source").asc_nulls_last()], rank_col="place")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights)).cast("int"))
    rows = rows.withColumn("weight", weight).checkpoint()
    level, full = 0.0, -1
    while True:  # each round fills up at least one more source, or ends
        over = room <= level * F.col("weight")
        words, filled, weights_left, now_full = rows.agg(
            F.sum("source_size"), F.sum(F.when(over, room)), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)).first()
        if not weights_left or now_full == full:
            break
        full, level = now_full, (share * words - (filled or 0)) / weights_left
    return rows.select("source", "source_size", F.least(room.cast("double"), level * F.col("weight")).alias("target"))


def balance(cells: DataFrame, margins: dict[str, DataFrame], *, tolerance: float = 1e-6, most_steps: int = 60) -> DataFrame:
    """Add `rate` to cells of documents, so that the margins meet their targets.

    `cells` has a column for each margin and `words`, the size of the
    documents that share these values.  `margins` maps a column to a (value,
    target) table with the same column name.  One Newton step adjusts the
    exponents of one margin; with several margins they take turns.  Values
    without a target, and empty ones, keep their rate.  Targets that can't all
    be met, or not within `most_steps`, raise a `ValueError`.
    """
    work_dir(cells.sparkSession)
    now = cells.withColumn("tilt", F.lit(0.0)).checkpoint()
    for _ in range(most_steps):
        off = 0.0
        for column, target in margins.items():
            mass = now.groupBy(column).agg(F.sum(F.col("words") * F.exp("tilt")).alias("mass"))
            steps = (mass.join(target.select(F.col(column).alias("_of"), "target"), F.col(column).eqNullSafe(F.col("_of")))
                     .filter("mass > 0").select("_of", "mass", "target", ((F.col("target") - F.col("mass")) / F.col("mass")).alias("step"))
                     .checkpoint())
            worst, total = steps.agg(F.max(F.abs(F.col("target") - F.col("mass"))), F.sum("mass")).first()
            off = max(off, (worst or 0.0) / (total or 1.0))
            now = (now.join(steps.select("_of", "step"), F.col(column).eqNullSafe(F.col("_of")), "left")
                   .withColumn("tilt", F.col("tilt") + F.coalesce("step", F.lit(0.0))).drop("_of", "step").checkpoint())
        if off < tolerance:
            break
    else:
        raise ValueError(f"targets are still missed by {off:.2g} of all words after {most_steps} steps")
    return now.withColumn("rate", F.least(F.exp("tilt"), F.lit(float(MOST_COPIES)))).drop("tilt")


def whole_copies(rates: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add `copies`: `rate` rounded up or down so that running totals within a group stay within one copy.

    With documents ordered by size, neighbours are alike, so a group's words
    come out right to about one document.
    """
    units = F.round(F.col("rate") * STEPS).cast("bigint")
    rows = ranked(rates.withColumn("_units", units), [group], order, rank_col="_nth", sums={"_upto": F.col("_units")})
    whole = lambda x: F.floor((x + STEPS // 2) / STEPS)
    return rows.withColumn("copies", (whole(F.col("_upto")) - whole(F.col("_upto") - F.col("_units"))).cast("int")).drop("_units", "_nth", "_upto")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words), source_size, target (words wanted of its
    source), rate, copies (0 to `MOST_COPIES`) and taken (copies times size).
    NULL and empty texts have size 0 and need no room.  Documents without a
    source form one of their own.  Repeated rows count and are taken like
    different documents; an empty table gives an empty result.  Reruns agree.
    """
    spark = docs.sparkSession
    work_dir(spark)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share).checkpoint()
    cells = balance(targets.select("source", F.col("source_size").alias("words")), {"source": targets})
    known = (targets.join(cells.select(F.col("source").alias("_of"), "rate"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
             .select(F.xxhash64("source", F.col("source").isNull()).alias("_source"), "source_size", "target", "rate"))
    rows = sized.withColumn("_source", F.xxhash64("source", F.col("source").isNull())).drop("source").join(known, "_source")
    taken = whole_copies(rows, "_source", [F.col("size").desc(), F.col("doc_id")])
    return taken.select("doc_id", "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix(read(spark, data_dir, "documents"))
