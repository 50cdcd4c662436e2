"""Threshold and ranking metrics of churn scores, per model.

Input is a scores table `(model, msno, is_churn, score)`.  Ranking metrics
are computed from one table of distinct scores per model with running class
counts (`prefix.ranked`), so ties are grouped exactly and no model's rows
are gathered into one task.  Threshold metrics are conditional counts in one
aggregation per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions import round_half_up, safe_div
from churnwise.operators.prefix import ranked
from churnwise.session import work_dir

THRESHOLD = 0.5
SWEEP = (0.5, 0.4, 0.3, 0.2, 0.1)
BUDGETS = (5000, 10000, 25000, 50000, 100000)
"""Fixed outreach budgets K (users contacted)."""
BUDGET_DIVISORS = (50, 20, 10)
"""Budgets relative to the population: N // d users."""
GAINS_STEP = 1000
LOSS_RATIOS = (2, 5, 10, 20)
"""What a missed churner costs, in contacts."""


def scored_users(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of labelled users with their label; a repeated (model, user) row counts once."""
    s = scores.filter(F.col("score").isNotNull()).groupBy("model", "msno").agg(F.max("score").alias("score"))
    return s.join(labels.select("msno", "is_churn"), "msno").select("model", "msno", "is_churn", "score")


def _counts_at(scored: DataFrame, t: float) -> list:
    pred = F.col("score") >= F.lit(t)
    pos = F.col("is_churn") == 1
    return [F.count_if(pred & pos), F.count_if(pred & ~pos), F.count_if(~pred & pos), F.count_if(~pred & ~pos)]


def confusion_matrix(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    tp, fp, fn, tn = _counts_at(scored, threshold)
    return scored.groupBy("model").agg(tn.alias("tn"), fp.alias("fp"), fn.alias("fn"), tp.alias("tp"))


def _prf(tp, fp, fn):
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    f1 = safe_div(2 * precision * recall, precision + recall)
    return precision, recall, f1


def score_curve(scored: DataFrame) -> DataFrame:
    """One row per model and distinct score, descending: class counts at and above it.

    Columns: model, point (1 = highest score), threshold, p, q (churners and
    non-churners at the score), tp, fp (at or above it), n_pos, n_neg (model totals).
    """
    per_score = scored.groupBy("model", "score").agg(
        F.sum("is_churn").cast("bigint").alias("p"),
        (F.count(F.lit(1)) - F.sum("is_churn")).cast("bigint").alias("q"))
    r = ranked(per_score, ["model"], [F.desc("score")], rank_col="point", sums={"tp": F.col("p"), "fp": F.col("q")})
    totals = r.groupBy("model").agg(F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg"))
    return r.join(F.broadcast(totals), "model").select(
        "model", F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"),
        "p", "q", F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"), "n_pos", "n_neg")


def ranking_metrics(curve: DataFrame) -> DataFrame:
    """Exact ROC AUC (ties count half) and step-wise average precision per model."""
    auc_term = F.col("q") * (F.col("tp") - F.col("p") / 2.0)
    ap_term = (F.col("p") / F.col("n_pos")) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    return curve.groupBy("model").agg(
        F.when((F.first("n_pos") > 0) & (F.first("n_neg") > 0), F.sum(auc_term) / (F.first("n_pos") * F.first("n_neg"))).alias("roc_auc"),
        F.when(F.first("n_pos") > 0, F.sum(F.when(F.col("n_pos") > 0, ap_term))).alias("average_precision"))


def auc_differences(scored: DataFrame) -> DataFrame:
    """Difference in ROC AUC of each pair of models, with its 95 % confidence interval.

    Over the users scored by both models, a churner's placement is the share of
    non-churners scored lower, a non-churner's the share of churners scored
    higher, ties counting half.  The AUC is the churners' mean placement, and its
    difference varies as the users' differences in placement do.

    Placements are read from running class counts per distinct score, so no
    model's users are gathered in one task.
    """
    work_dir(scored.sparkSession)
    side = lambda x: scored.select(F.col("model").alias(f"model_{x}"), "msno", "is_churn", F.col("score").alias(f"score_{x}"))
    both = side("a").join(side("b").drop("is_churn"), "msno").filter("model_a < model_b").checkpoint()
    pair = ["model_a", "model_b"]
    totals = both.groupBy(*pair).agg(F.count_if(F.col("is_churn") == 1).alias("p"), F.count_if(F.col("is_churn") != 1).alias("q"))
    at_score = (both.select(*pair, "is_churn", F.explode(F.array(*[F.struct(F.lit(x).alias("side"), F.col(f"score_{x}").alias("score")) for x in "ab"])).alias("s"))
                .groupBy(*pair, "s.side", "s.score").agg(F.count_if(F.col("is_churn") == 1).alias("_p"), F.count_if(F.col("is_churn") != 1).alias("_q")))
    upto = ranked(at_score, [*pair, "side"], [F.col("score")], sums={"_p_upto": F.col("_p"), "_q_upto": F.col("_q")})
    placed = upto.join(F.broadcast(totals), pair).select(
        *pair, "side", "score", F.try_divide(F.col("_q_upto") - F.col("_q") / 2, "q").alias("churner"),
        F.try_divide(F.col("p") - F.col("_p_upto") + F.col("_p") / 2, "p").alias("other"))
    users = both
    for x in "ab":
        own = placed.filter(F.col("side") == x).select(*pair, F.col("score").alias(f"score_{x}"), F.struct("churner", "other").alias(f"_{x}"))
        users = users.join(own, [*pair, f"score_{x}"])
    churner = F.col("is_churn") == 1
    gap = lambda kind: F.col(f"_a.{kind}") - F.col(f"_b.{kind}")
    found = users.groupBy(*pair).agg(
        F.avg(F.when(churner, F.col("_a.churner"))).alias("auc_a"), F.avg(F.when(churner, F.col("_b.churner"))).alias("auc_b"),
        F.var_samp(F.when(churner, gap("churner"))).alias("_v1"), F.var_samp(F.when(~churner, gap("other"))).alias("_v0"))
    models = scored.select("model").distinct()
    pairs = models.select(F.col("model").alias("model_a")).join(models.select(F.col("model").alias("model_b")), F.col("model_a") < F.col("model_b"))
    error = F.sqrt(F.try_divide("_v1", "p") + F.try_divide("_v0", "q"))
    return (pairs.join(totals, pair, "left").join(found, pair, "left")
            .select(*pair, F.coalesce(F.col("p") + F.col("q"), F.lit(0)).alias("n_users"), "auc_a", "auc_b",
                    (F.col("auc_a") - F.col("auc_b")).alias("difference"), error.alias("std_error"))
            .withColumn("ci_low", F.col("difference") - 1.96 * F.col("std_error"))
            .withColumn("ci_high", F.col("difference") + 1.96 * F.col("std_error")))


def cheapest_thresholds(curve: DataFrame, loss_ratios: tuple[int, ...] = LOSS_RATIOS) -> DataFrame:
    """Per model and loss ratio, the score threshold at which outreach costs least.

    Contacting a user costs 1, and a churner who is not contacted costs the
    loss ratio.  Every distinct score can be the threshold, and so can
    contacting nobody (NULL); ties go to fewest contacts.
    """
    each = curve.select("*", F.explode(F.array(*map(F.lit, loss_ratios))).alias("loss_ratio"), (F.col("tp") + F.col("fp")).alias("contacted"))
    missed = F.col("loss_ratio") * (F.col("n_pos") - F.col("tp"))
    option = F.struct((F.col("contacted") + missed).alias("cost"), "contacted", "threshold", F.col("tp").alias("churners_reached"))
    nobody = F.struct((F.col("loss_ratio") * F.col("n_pos")).alias("cost"), F.lit(0).cast("bigint").alias("contacted"),
                      F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("churners_reached"))
    at_half = F.max_by(F.col("contacted") + missed, F.when(F.col("threshold") >= THRESHOLD, -F.col("threshold")))
    best = each.groupBy("model", "loss_ratio").agg(F.min(option).alias("o"), F.first(nobody).alias("n"), at_half.alias("half"))
    return best.withColumn("o", F.least("o", "n")).select(
        "model", "loss_ratio", "o.threshold", "o.contacted", "o.churners_reached", "o.cost",
        F.coalesce("half", "n.cost").alias("cost_at_half"))


def roc_curve(curve: DataFrame) -> DataFrame:
    pts = curve.select(
        "model", "point", "threshold", "tp", "fp",
        F.try_divide(F.col("fp").cast("double"), F.col("n_neg")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("n_pos")).alias("tpr"))
    origin = curve.select("model").distinct().select(
        "model", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def pr_curve(curve: DataFrame) -> DataFrame:
    base = F.col("n_pos") / (F.col("n_pos") + F.col("n_neg"))
    pts = curve.select(
        "model", "point", "threshold",
        F.try_divide(F.col("tp").cast("double"), F.col("n_pos")).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        base.alias("baseline"))
    origin = curve.filter(F.col("point") == 1).select(
        "model", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision"), base.alias("baseline"))
    return origin.unionByName(pts)


def binary_metrics(scored: DataFrame, threshold: float = THRESHOLD, curve: DataFrame | None = None) -> DataFrame:
    curve = curve if curve is not None else score_curve(scored)
    flagged = F.col("threshold") >= F.lit(threshold)
    total = lambda keep, name: F.sum(F.when(keep, F.col(name)).otherwise(0))
    cm = curve.groupBy("model").agg(total(flagged, "p").alias("tp"), total(flagged, "q").alias("fp"),
                                    total(~flagged, "p").alias("fn"), total(~flagged, "q").alias("tn"))
    tp, fp, fn, tn = [F.col(c) for c in ("tp", "fp", "fn", "tn")]
    precision, recall, f1 = _prf(tp, fp, fn)
    n = tp + fp + fn + tn
    m = cm.select(
        "model", n.alias("n_users"), (tp + fn).alias("n_churners"),
        safe_div(tp + tn, n).alias("accuracy"), precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))
    rm = ranking_metrics(curve)
    return m.join(rm, "model", "left")


def classification_report(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    cm = confusion_matrix(scored, threshold)
    tp, fp, fn, tn = [F.col(c) for c in ("tp", "fp", "fn", "tn")]
    p1, r1, f1_1 = _prf(tp, fp, fn)
    p0, r0, f1_0 = _prf(tn, fn, fp)
    pos, neg = tp + fn, tn + fp
    n = pos + neg
    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("row_name"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("no_churn", p0, r0, f1_0, neg),
        row("churn", p1, r1, f1_1, pos),
        row("accuracy", none, none, safe_div(tp + tn, n), n),
        row("macro_avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted_avg", safe_div(p0 * neg + p1 * pos, n), safe_div(r0 * neg + r1 * pos, n),
            safe_div(f1_0 * neg + f1_1 * pos, n), n),
    )
    return cm.select("model", F.inline(rows)).select(
        "model", "row_name", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"))


def threshold_sweep(scored: DataFrame, thresholds: tuple[float, ...] = SWEEP) -> DataFrame:
    """Precision, recall, F1 and flagged users at each threshold, from one aggregation."""
    aggs = []
    for i, t in enumerate(thresholds):
        tp, fp, fn, _ = _counts_at(scored, t)
        aggs += [tp.alias(f"tp{i}"), fp.alias(f"fp{i}"), fn.alias(f"fn{i}")]
    wide = scored.groupBy("model").agg(*aggs)
    structs = []
    for i, t in enumerate(thresholds):
        tp, fp, fn = F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}")
        p, r, f1 = _prf(tp, fp, fn)
        structs.append(F.struct(F.lit(float(t)).alias("threshold"), (tp + fp).alias("flagged"),
                                p.alias("precision"), r.alias("recall"), f1.alias("f1")))
    return wide.select("model", F.inline(F.array(*structs)))


def user_ranking(scored: DataFrame) -> DataFrame:
    """Users ranked 1..N per model by score descending, ties by msno; running churner count."""
    return ranked(scored, ["model"], [F.desc("score"), F.asc("msno")], rank_col="rank", sums={"hits": F.col("is_churn")})


def _model_totals(scored: DataFrame) -> DataFrame:
    return scored.groupBy("model").agg(F.count(F.lit(1)).alias("n_all"), F.sum("is_churn").cast("bigint").alias("n_pos"))


def budget_grid(totals: DataFrame, budgets: tuple[int, ...] = BUDGETS, divisors: tuple[int, ...] = BUDGET_DIVISORS) -> DataFrame:
    """Per model, the distinct budgets K: fixed ones and N // d, capped at N, K = 0 skipped."""
    ks = [F.lit(int(k)).cast("bigint") for k in budgets] + [F.greatest(F.lit(1).cast("bigint"), F.floor(F.col("n_all") / d).cast("bigint")) for d in divisors]
    g = totals.select("model", "n_all", "n_pos", F.explode(F.array(*ks)).alias("k"))
    return g.select("model", "n_all", "n_pos", F.least("k", "n_all").alias("k")).filter(F.col("k") > 0).distinct()


def recall_precision_at_k(scored: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    ranking = ranking if ranking is not None else user_ranking(scored)
    grid = budget_grid(_model_totals(ranking))
    hit = ranking.select("model", F.col("rank").alias("k"), F.col("hits").cast("bigint").alias("hits"))
    j = hit.join(F.broadcast(grid), ["model", "k"])
    return j.select(
        "model", "k", "hits",
        F.when(F.col("n_pos") > 0, F.col("hits") / F.col("n_pos")).alias("recall"),
        (F.col("hits") / F.col("k")).alias("precision"),
        (F.col("k") / F.col("n_all")).alias("share_of_users"))


def gains_curve(scored: DataFrame, step: int = GAINS_STEP, ranking: DataFrame | None = None) -> DataFrame:
    ranking = ranking if ranking is not None else user_ranking(scored)
    totals = _model_totals(ranking)
    g = ranking.filter(F.col("rank") % step == 0).join(F.broadcast(totals), "model")
    return g.select(
        "model", F.col("rank").alias("k"), F.col("hits").cast("bigint").alias("hits"),
        F.when(F.col("n_pos") > 0, F.col("hits") / F.col("n_pos")).alias("recall"),
        (F.col("rank") / F.col("n_all")).alias("random_recall"))


def at_k_pivot(at_k: DataFrame, models: list[str]) -> DataFrame:
    """Recall and precision at each K, one column per model, rounded half up to 4 decimals."""
    long = at_k.select("model", "k", F.inline(F.array(
        F.struct(F.lit("recall").alias("metric"), F.col("recall").alias("value")),
        F.struct(F.lit("precision").alias("metric"), F.col("precision").alias("value")))))
    return long.groupBy("metric", "k").pivot("model", models).agg(F.first(round_half_up("value", 4)))


def model_leaderboard(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Current and stored results ranked by ROC AUC; the first is the best."""
    cur = current.select(
        F.lit("current").alias("source"), "model", F.lit(None).cast("string").alias("feature_set"),
        "roc_auc", "average_precision", "precision", "recall", "f1")
    old = stored.select(
        F.lit("stored").alias("source"), "model", "feature_set", "roc_auc", "average_precision",
        F.col("precision_at_half").alias("precision"), F.col("recall_at_half").alias("recall"),
        F.col("f1_at_half").alias("f1"))
    both = cur.unionByName(old)
    order = [F.desc_nulls_last("roc_auc"), F.desc_nulls_last("average_precision"),
             F.asc_nulls_first("source"), F.asc_nulls_first("model"), F.asc_nulls_first("feature_set")]
    pos = F.col("position").cast("int")
    return ranked(both, [], order, rank_col="position").withColumn("position", pos).withColumn("is_best", pos == 1)


def metrics_record(scored: DataFrame, at_k: DataFrame | None = None, budgets: tuple[int, ...] = BUDGETS) -> DataFrame:
    """One metrics record per model: ranking and threshold metrics, churn rate, counts, recall at K."""
    bm = binary_metrics(scored)
    at_k = at_k if at_k is not None else recall_precision_at_k(scored)
    fixed = at_k.filter(F.col("k").isin(*budgets)).join(bm.select("model", "n_users"), "model").filter(F.col("k") <= F.col("n_users"))
    rec = fixed.groupBy("model").agg(F.map_from_entries(F.collect_list(F.struct("k", round_half_up("recall", 4)))).alias("recall_at_k"))
    out = bm.join(rec, "model", "left").select(
        "model",
        *[round_half_up(c, 4).alias(c) for c in ("roc_auc", "average_precision", "precision", "recall", "f1")],
        round_half_up(safe_div("n_churners", "n_users"), 4).alias("churn_rate"),
        F.col("n_users").alias("n_val"), F.col("n_churners").alias("n_val_churners"),
        F.coalesce("recall_at_k", F.create_map().cast("map<bigint,double>")).alias("recall_at_k"))
    return out
