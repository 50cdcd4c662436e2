"""Seeded, exact-size samples of the labelled users.

Rows are ordered by the md5 of a seed text followed by `msno`, which does
not depend on partitioning or file order, and the k users with the
smallest hash in each class are taken.  Class quotas use largest
remainders, so sizes are exact.  Per-class ranks come from
`prefix.ranked`, because one class usually holds most users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise import SEED
from churnwise.functions import md5_rank_key
from churnwise.operators.prefix import ranked

LABEL = "is_churn"


def class_counts(users: DataFrame, label: str = LABEL) -> DataFrame:
    return users.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))


def largest_remainder_quotas(counts: DataFrame, total: "F.Column", label: str = LABEL) -> DataFrame:
    """Split `total` seats over classes in proportion to `n_c`.

    Each class gets floor(total × n_c / N); the seats left over go one each
    to the classes with the largest remainder, class 1 first on ties.  The
    class table has one row per class, so its window is tiny.
    """
    n_all = F.sum("n_c").over(Window.partitionBy())
    t = counts.select("*", total.alias("_total"), n_all.alias("_n"))
    t = t.select("*", F.expr("(_total * n_c) div _n").alias("_floor"),
                 ((F.col("_total") * F.col("n_c")) % F.col("_n")).alias("_rem"))
    left = F.col("_total") - F.sum("_floor").over(Window.partitionBy())
    order = Window.orderBy(F.desc("_rem"), F.desc(label))
    t = t.select("*", left.alias("_left"), F.row_number().over(order).alias("_pos"))
    return t.select(label, "n_c", (F.col("_floor") + F.when(F.col("_pos") <= F.col("_left"), 1).otherwise(0)).alias("quota"))


def _take_smallest_hash(users: DataFrame, quotas: DataFrame, prefix: str, label: str = LABEL) -> DataFrame:
    keyed = users.select("msno", label, md5_rank_key(prefix, "msno").alias("_h"))
    r = ranked(keyed, [label], [F.col("_h"), F.col("msno")], rank_col="_rank")
    return r.join(F.broadcast(quotas.select(label, "quota")), label).select(
        "msno", label, (F.col("_rank") <= F.col("quota")).alias("_in"))


def stratified_split(labels: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Every labelled user as 'train' or 'holdout'; holdout size is ceil(fraction × N)."""
    users = labels.select("msno", LABEL)
    counts = class_counts(users)
    total = F.ceil(F.lit(float(test_fraction)) * F.sum("n_c").over(Window.partitionBy())).cast("bigint")
    quotas = largest_remainder_quotas(counts, total)
    picked = _take_smallest_hash(users, quotas, f"{seed}:")
    return picked.select("msno", LABEL, F.when(F.col("_in"), "holdout").otherwise("train").alias("split"))


def calibration_sample(labels: DataFrame, train_fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    """Per class, the max(1, floor(fraction × n_c)) users with the smallest hash; all users if N < 2."""
    users = labels.select("msno", LABEL)
    counts = class_counts(users)
    n_all = F.sum("n_c").over(Window.partitionBy())
    quota = (F.when(n_all < 2, F.col("n_c"))
             .when(F.lit(train_fraction) >= 1, F.col("n_c"))
             .otherwise(F.greatest(F.lit(1), F.floor(F.lit(float(train_fraction)) * F.col("n_c")))))
    quotas = counts.select(LABEL, "n_c", quota.cast("bigint").alias("quota"))
    picked = _take_smallest_hash(users, quotas, f"calibration:{seed}:")
    return picked.filter("_in").select("msno", LABEL)


def stratified_subsample(split: DataFrame, max_rows: int = 200_000, seed: int = SEED) -> DataFrame:
    """Class-proportional sample of min(max_rows, n) 'train' users."""
    train = split.filter(F.col("split") == "train").select("msno", LABEL)
    counts = class_counts(train)
    total = F.least(F.lit(int(max_rows)).cast("bigint"), F.sum("n_c").over(Window.partitionBy()))
    quotas = largest_remainder_quotas(counts, total)
    picked = _take_smallest_hash(train, quotas, f"subsample:{seed}:")
    return picked.filter("_in").select("msno", LABEL)


def inner_validation_slice(train: DataFrame, fraction: float = 0.05, seed: int = SEED) -> DataFrame:
    """Class-proportional slice of training users held out for inner early stopping."""
    counts = class_counts(train)
    total = F.ceil(F.lit(float(fraction)) * F.sum("n_c").over(Window.partitionBy())).cast("bigint")
    quotas = largest_remainder_quotas(counts, total)
    picked = _take_smallest_hash(train.select("msno", LABEL), quotas, f"inner:{seed}:")
    return picked.select("msno", LABEL, F.col("_in").alias("is_inner"))


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced and positive-only class weights over the 'train' users."""
    train = split.filter(F.col("split") == "train")
    counts = class_counts(train).withColumnRenamed("n_c", "n")
    everyone = Window.partitionBy()
    n_all = F.sum("n").over(everyone)
    pos = F.sum(F.when(F.col(LABEL) == 1, F.col("n")).otherwise(0)).over(everyone)
    neg = F.sum(F.when(F.col(LABEL) == 0, F.col("n")).otherwise(0)).over(everyone)
    return counts.select(
        LABEL, "n",
        (n_all / (2.0 * F.col("n"))).alias("balanced_weight"),
        F.when(F.col(LABEL) == 1, neg / F.greatest(F.lit(1), pos)).otherwise(1.0).cast("double").alias("positive_weight"),
    )
