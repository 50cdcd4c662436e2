"""Global ranks, running sums and exact order statistics without a one-task window.

A window with `partitionBy(model)` and an `orderBy` sends every row of a
model to one task; a model may hold a third of all rows.  Instead:

1. range-partition the rows on (group, order) so each task holds one
   contiguous slice of the global order, and tag rows with their partition;
2. checkpoint, so every later branch sees the same slice boundaries (range
   bounds come from sampling and could differ on recomputation);
3. count and total each (partition, group) slice: a table of at most
   (partitions + groups) rows, bounded and broadcast;
4. turn those totals into offsets per group.  Rows are sorted inside each
   slice and numbered before the checkpoint, so a rank is the offset plus
   the row's position in its slice; running sums add a window per slice.

Groups are meant to be few (models, classes, columns): the offsets table is
broadcast, and its size is the number of slices plus the number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import shuffle_partitions, work_dir

PID = "_slice"


def ranked(df: DataFrame, groups: list[str], order: list[Column], *, rank_col: str = "rank",
           sums: dict[str, Column] | None = None, num_slices: int | None = None) -> DataFrame:
    """Add a 1-based row number per group in `order`, and inclusive running sums.

    `order` must be a total order inside each group when ranks must be
    reproducible (break ties with a key).  `sums` maps output names to
    numeric columns; each output is the sum over the rows up to and
    including the current one.
    """
    sums = sums or {}
    spark = df.sparkSession
    work_dir(spark)
    n = num_slices or shuffle_partitions(spark)
    value_cols = {f"_v_{name}": col for name, col in sums.items()}
    staged = df.select("*", *[col.alias(k) for k, col in value_cols.items()])
    keys = [F.col(g) for g in groups] + list(order)
    staged = (staged.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn(PID, F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id()))
    staged = staged.checkpoint(eager=True)

    totals = staged.groupBy(PID, *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"), *[F.sum(k).alias(f"_t{k}") for k in value_cols])
    before = Window.partitionBy(*groups).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PID, *groups, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_t{k}").over(before), F.lit(0)).alias(f"_off{k}") for k in value_cols],
    )
    if value_cols:
        # Running sums need a scan in order: a window per slice (one extra, balanced shuffle).
        local = Window.partitionBy(PID, *groups).orderBy("_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        staged = staged.select("*", *[F.sum(k).over(local).alias(f"_r{k}") for k in value_cols])
    # Rows were numbered in sorted order inside each slice, so the rank needs no window.
    out = staged.join(F.broadcast(offsets), [PID, *groups])
    out = out.select(
        *[c for c in df.columns],
        (F.col("_off_n") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias(rank_col),
        *[(F.col(f"_off{k}") + F.col(f"_r{k}")).alias(name) for k, name in zip(value_cols, sums)],
    )
    return out


def exact_quantiles(df: DataFrame, groups: list[str], value: str, quantiles: dict[str, float], count: str | None = None) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics.

    For q, the position is q × (n − 1) from 0 over the group's sorted
    non-null values, as in Spark's `percentile` and NumPy's default.  Only
    the two order statistics around each position are read back, so no
    group is ever held in one buffer.  Returns one row per group with a
    column per quantile name and `n`.

    Rows are first counted per (group, value), combined map-side, so the
    sort sees one row per distinct value: a value repeated by a large share
    of rows is a single row, and low-cardinality columns shrink to a few
    rows per group.  A running count over the distinct values in order
    gives each value the 0-based positions [cum − count, cum) it covers.
    Where `count` names a column, a row stands for so many equal ones.
    """
    keys = list(groups) or ["_all"]
    base = df if groups else df.withColumn("_all", F.lit(0))
    rows = F.col(count) if count else F.lit(1)
    dist = (base.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_x"), rows.alias("_c"))
            .groupBy(*keys, "_x").agg(F.sum("_c").alias("_c")))
    r = ranked(dist, keys, [F.col("_x")], rank_col="_dr", sums={"_cum": F.col("_c")})
    counts = r.groupBy(*keys).agg(F.sum("_c").cast("bigint").alias("n"))
    qs = F.explode(F.array(*[F.struct(F.lit(k).alias("q_name"), F.lit(float(q)).alias("q")) for k, q in quantiles.items()]))
    pos = counts.select(*keys, "n", qs.alias("_q")).select(
        *keys, "n", "_q.q_name", (F.col("_q.q") * (F.col("n") - 1)).alias("_pos"))
    pos = pos.select("*", F.floor("_pos").alias("_lo"), F.ceil("_pos").alias("_hi"))
    # At most two positions per group and quantile: a small table to broadcast.
    picks = pos.select(*keys, "q_name", "_pos", "_lo", F.explode(F.array(F.col("_lo"), F.col("_hi"))).alias("_k")).distinct()
    covers = (F.col("_cum") - F.col("_c") <= F.col("_k")) & (F.col("_k") < F.col("_cum"))
    hit = r.join(F.broadcast(picks), keys).filter(covers)
    vals_at = hit.groupBy(*keys, "q_name", "_pos", "_lo").agg(
        F.max(F.when(F.col("_k") == F.col("_lo"), F.col("_x"))).alias("_vlo"),
        F.max(F.when(F.col("_k") != F.col("_lo"), F.col("_x"))).alias("_vhi"))
    interp = F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.coalesce(F.col("_vhi"), F.col("_vlo")) - F.col("_vlo"))
    wide = vals_at.groupBy(*keys).pivot("q_name", list(quantiles)).agg(F.first(interp))
    out = counts.join(wide, keys, "left")
    return out if groups else out.drop("_all")
