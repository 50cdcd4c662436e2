"""Laws that hold for any input: exact sample sizes, stable ranks, monotone curves."""

import math
import os

import pytest
from pyspark.sql import functions as F

from churnwise.operators import evaluation as E
from churnwise.operators.prefix import exact_quantiles, ranked
from churnwise.plans import jobs

SCALES = ["sf0.01", "odd"]


def _dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_split_sizes_are_exact_and_proportional(spark, scale):
    split = jobs.stratified_split(spark, _dir(scale))
    counts = {(r.is_churn, r.split): r["count"] for r in split.groupBy("is_churn", "split").count().collect()}
    n = sum(counts.values())
    holdout = sum(v for (c, s), v in counts.items() if s == "holdout")
    assert holdout == math.ceil(0.2 * n)
    for c in (0, 1):
        n_c = counts.get((c, "train"), 0) + counts.get((c, "holdout"), 0)
        assert abs(counts.get((c, "holdout"), 0) - holdout * n_c / n) < 1


def test_ranks_do_not_depend_on_slicing(spark):
    df = spark.range(5000).select((F.col("id") % 3).cast("string").alias("g"), ((F.col("id") * 7919) % 1000).alias("v"),
                                  F.col("id").alias("k"))
    a = ranked(df, ["g"], [F.desc("v"), F.asc("k")], sums={"s": F.col("v")}, num_slices=3)
    b = ranked(df.repartition(17), ["g"], [F.desc("v"), F.asc("k")], sums={"s": F.col("v")}, num_slices=11)
    ra = {(r.g, r.k): (r["rank"], r.s) for r in a.collect()}
    rb = {(r.g, r.k): (r["rank"], r.s) for r in b.collect()}
    assert ra == rb
    per_group = {}
    for (g, _), (rank, _) in ra.items():
        per_group.setdefault(g, []).append(rank)
    for ranks in per_group.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 3, 4, 10]] + [("y", 5.0)], "g string, v double")
    q = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    assert q["x"].p50 == 3.0 and math.isclose(q["x"].p90, 4 + 0.6 * 6)
    assert q["y"].p50 == 5.0 and q["y"].n == 1


@pytest.mark.parametrize("scale", SCALES)
def test_ranking_is_one_to_n_and_recall_grows(spark, scale):
    ranking = jobs.churn_ranking(spark, _dir(scale))
    stats = ranking.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
                                         F.count_distinct("rank").alias("d")).collect()
    for r in stats:
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)
    at_k = jobs.recall_precision_at_k(spark, _dir(scale)).orderBy("model", "k").collect()
    last = {}
    for r in at_k:
        assert r.recall >= last.get(r.model, 0.0)
        last[r.model] = r.recall


@pytest.mark.parametrize("scale", SCALES)
def test_sweep_flags_more_as_threshold_falls(spark, scale):
    rows = jobs.threshold_sweep(spark, _dir(scale)).orderBy("model", F.desc("threshold")).collect()
    prev = {}
    for r in rows:
        f0, r0 = prev.get(r.model, (0, 0.0))
        assert r.flagged >= f0 and r.recall >= r0
        prev[r.model] = (r.flagged, r.recall)


@pytest.mark.parametrize("scale", SCALES)
def test_confusion_counts_sum_to_scored_users(spark, scale):
    cm = {r.model: r.tn + r.fp + r.fn + r.tp for r in jobs.confusion_matrix(spark, _dir(scale)).collect()}
    bm = {r.model: r.n_users for r in jobs.binary_metrics(spark, _dir(scale)).collect()}
    assert cm == bm


def test_auc_invariant_to_increasing_transform(spark):
    df = spark.createDataFrame([("m", f"u{i}", i % 3 == 0, float(i % 7)) for i in range(200)], "model string, msno string, c boolean, score double")
    s = df.select("model", "msno", F.col("c").cast("int").alias("is_churn"), "score")
    a = E.ranking_metrics(E.score_curve(s)).collect()[0].roc_auc
    b = E.ranking_metrics(E.score_curve(s.withColumn("score", F.exp("score") * 3 + 1))).collect()[0].roc_auc
    assert math.isclose(a, b)


def test_rank_only_path_matches_running_sum_path(spark):
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), ((F.col("id") * 104729) % 997).alias("v"), F.col("id").alias("k"))
    plain = {(r.g, r.k): r["rank"] for r in ranked(df, ["g"], [F.asc("v"), F.desc("k")], num_slices=5).collect()}
    summed = {(r.g, r.k): r["rank"] for r in ranked(df, ["g"], [F.asc("v"), F.desc("k")], sums={"s": F.col("v")}, num_slices=7).collect()}
    assert plain == summed


def test_quantiles_with_a_dominant_value_use_many_slices(spark):
    df = spark.range(20000).select(F.lit("g").alias("g"), F.when(F.col("id") % 10 < 7, 0.0).otherwise(F.col("id").cast("double")).alias("v"))
    q = exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p80": 0.8}).collect()[0]
    assert q.p50 == 0.0 and q.p80 > 0
    staged = ranked(df.select("g", "v", F.monotonically_increasing_id().alias("t")), ["g"], [F.col("v"), F.col("t")], num_slices=8)
    per_slice = staged.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_slice) > 1
