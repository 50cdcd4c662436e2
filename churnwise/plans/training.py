"""Model training, scoring and model reports.

A `ModelLab` holds, for one session and one state of a data folder, the
feature tables, the stratified split, class weights and the persisted training
frames, and fits each preset at most once.  Jobs share it until a file of the
folder changes.
"""

from __future__ import annotations

import logging
import math
import threading

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators import evaluation as E
from churnwise.operators import models as MD
from churnwise.operators import ranking as R
from churnwise.operators import sampling as S
from churnwise.operators.explanations import explain
from churnwise.plans import features as FT
from churnwise.sources import RawTables, output_dir, write_table

log = logging.getLogger("churnwise")

TXN15 = FT.BASE_FEATURES + FT.TXN_FEATURES

PARTITIONS_CONF = "spark.churnwise.training.partitions"
"""Session setting: partitions of a training frame, instead of a number that follows the labelled users.

MLlib draws its samples per partition, so the number and content of
partitions are part of a model's definition and don't follow the cluster.
"""

LEAST_PARTITIONS = 4
USERS_PER_PARTITION = 100_000

FEATURE_GROUPS = {
    "logs": FT.L.LOG_FEATURES_V1,
    "txn-new": FT.TXN_FEATURES,
    "baseline": FT.BASE_FEATURES,
}
"""Feature tags of the 26-feature table."""

_LABS: dict[tuple[str, str], "ModelLab"] = {}
_LOCK = threading.Lock()


def lab(spark: SparkSession, data_dir: str) -> "ModelLab":
    """The lab for the folder's present files; one for earlier files is closed."""
    key = (spark.sparkContext.applicationId, data_dir)
    fresh = ModelLab(spark, data_dir)
    with _LOCK:
        known = _LABS.get(key)
        if known is None or known.version != fresh.version:
            if known is not None:
                known.close()
            fresh.tables.check_keys("churn_labels", "member_profiles", "payment_events")
            FT.assert_unique({"churn_labels": fresh.tables.labels, "member_profiles": fresh.tables.members})
            _LABS[key] = fresh
        return _LABS[key]


class ModelLab:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = RawTables(spark, data_dir)
        self.version = self.tables.version()
        self._frames: dict[str, DataFrame] = {}
        self._fits: dict[str, object] = {}
        self._pending: dict[str, threading.Event] = {}
        self._lock = threading.RLock()

    def close(self) -> None:
        """Release the persisted frames."""
        with self._lock:
            for df in self._frames.values():
                df.unpersist()

    # data --------------------------------------------------------------------------------
    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        with self._lock:
            if name not in self._frames:
                self._frames[name] = df.persist(StorageLevel.MEMORY_AND_DISK)
            return self._frames[name]

    @property
    def split(self) -> DataFrame:
        return self._keep("split", S.stratified_split(self.tables.labels))

    @property
    def weights(self) -> DataFrame:
        return self._keep("weights", S.class_weights(self.split))

    @property
    def features_txn(self) -> DataFrame:
        t = self.tables
        return self._keep("txn", FT.features_txn(t.labels, t.members, t.payments))

    def _logs(self) -> DataFrame:
        self.tables.check_keys("listening_logs")
        return self.tables.logs

    @property
    def features_v1(self) -> DataFrame:
        t = self.tables
        return self._keep("v1", FT.features_v1(t.labels, t.members, t.payments, self._logs()))

    @property
    def features_v2(self) -> DataFrame:
        t = self.tables
        return self._keep("v2", FT.features_v2(t.labels, t.members, t.payments, self._logs()))

    def _partitions(self) -> int:
        chosen = self.spark.conf.get(PARTITIONS_CONF, None)
        return int(chosen) if chosen else max(LEAST_PARTITIONS, math.ceil(self.split.count() / USERS_PER_PARTITION))

    def frame(self, feature_set: str) -> DataFrame:
        """The persisted training frame of a feature set.

        Users are dealt by `msno` to partitions whose number depends on the
        users alone, and sorted there, so that seeded fits agree on any cluster.
        """
        key = f"frame_{feature_set}"
        with self._lock:
            if key in self._frames:
                return self._frames[key]
            cols = FT.FEATURE_SETS[feature_set]
            source = {"v2_44": "features_v2", "v1_26": "features_v1"}.get(feature_set, "features_txn")
            df = MD.training_frame(getattr(self, source), self.split, self.weights, cols)
            self._frames[key] = df.repartition(self._partitions(), "msno").sortWithinPartitions("msno").persist(StorageLevel.MEMORY_AND_DISK)
            return self._frames[key]

    def train(self, feature_set: str) -> DataFrame:
        return self.frame(feature_set).filter(F.col("split") == "train")

    def holdout(self, feature_set: str) -> DataFrame:
        return self.frame(feature_set).filter(F.col("split") == "holdout")

    # fits --------------------------------------------------------------------------------
    def _fit(self, key: str, make):
        """Fit once per key; a caller arriving while another thread fits it waits for that fit."""
        with self._lock:
            if key in self._fits:
                return self._fits[key]
            done = self._pending.get(key)
            owner = done is None
            if owner:
                done = self._pending[key] = threading.Event()
        if not owner:
            done.wait()
            if key not in self._fits:
                raise RuntimeError(f"fitting {key} failed in another thread")
            return self._fits[key]
        try:
            log.info("fitting %s on %s", key, self.data_dir)
            self._fits[key] = make()
            return self._fits[key]
        finally:
            with self._lock:
                self._pending.pop(key, None)
            done.set()

    def parallel(self, *fits) -> None:
        """Run independent fits side by side.

        Boosting and tree fits are chains of small Spark jobs; submitting
        several from separate threads lets the scheduler overlap them.
        """
        errors: list[BaseException] = []

        def run(f):
            try:
                f()
            except BaseException as e:
                errors.append(e)

        threads = [threading.Thread(target=run, args=(f,), daemon=True) for f in fits]
        for t in threads:
            t.start()
        for t in threads:
            t.join()
        if errors:
            raise errors[0]

    def logistic(self, feature_set: str = "base9"):
        def make():
            train = self.train(feature_set)
            return MD.fit_logistic(train, train.count())
        return self._fit(f"logit_{feature_set}", make)

    def plain(self, preset: str, feature_set: str):
        return self._fit(f"{preset}_{feature_set}", lambda: MD.fit(MD.PRESETS[preset], self.train(feature_set)))

    def subsampled(self):
        def make():
            sub = S.stratified_subsample(self.split).select("msno")
            return MD.fit(MD.PRESETS["gbt_subsampled"], self.train("v2_44").join(sub, "msno", "left_semi"))
        return self._fit("gbt_subsampled_v2_44", make)

    def binned(self):
        def make():
            train = self.train("v2_44")
            inner = S.inner_validation_slice(train.select("msno", "is_churn")).select("msno", "is_inner")
            marked = train.join(inner, "msno")
            fitted = MD.fit_with_patience(MD.PRESETS["gbt_binned"], marked.filter(~F.col("is_inner")), marked.filter(F.col("is_inner")))
            return fitted.model
        return self._fit("gbt_binned_v2_44", make)

    def early_stopped(self, preset: str) -> MD.EarlyStopped:
        """The 'selection' or 'final' boosting preset, stopped on the holdout users."""
        return self._fit(f"{preset}_v2_44", lambda: MD.fit_with_patience(MD.PRESETS[preset], self.train("v2_44"), self.holdout("v2_44")))

    # scoring -----------------------------------------------------------------------------
    def holdout_scores(self, model, feature_set: str, name: str | None = None) -> DataFrame:
        s = MD.positive_probability(model, self.holdout(feature_set))
        return s if name is None else s.select(F.lit(name).alias("model"), "*")


def _importance_frame(spark: SparkSession, model, cols: tuple[str, ...]) -> DataFrame:
    rows = MD.importances(model, cols)
    df = spark.createDataFrame(rows, "feature string, importance double")
    # One row per feature: a tiny window.
    return df.select("feature", "importance", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int").alias("rank"))


# Jobs ------------------------------------------------------------------------------------

def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the baseline L2 logistic regression on the nine base features, ranked."""
    m = lab(spark, data_dir).logistic("base9")
    rows = [(f, float(c)) for f, c in zip(FT.BASE_FEATURES, m.coefficients.toArray())]
    df = spark.createDataFrame(rows + [("intercept", float(m.intercept))], "term string, coefficient double")
    rank = F.row_number().over(Window.orderBy(F.desc("coefficient"), F.asc("term")))
    terms = df.filter(F.col("term") != "intercept").select("term", "coefficient", rank.cast("int").alias("coef_rank"))
    return terms.unionByName(df.filter(F.col("term") == "intercept").select("term", "coefficient", F.lit(None).cast("int").alias("coef_rank")))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    lb = lab(spark, data_dir)
    return lb.holdout_scores(lb.plain("tree_d5", "txn15"), "txn15")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    lb = lab(spark, data_dir)
    lb.frame("txn15")
    lb.frame("v2_44")
    lb.parallel(lambda: lb.plain("forest_d10", "txn15"), lambda: lb.plain("forest_d15", "v2_44"))
    a = lb.holdout_scores(lb.plain("forest_d10", "txn15"), "txn15", "forest_d10")
    b = lb.holdout_scores(lb.plain("forest_d15", "v2_44"), "v2_44", "forest_d15")
    return a.unionByName(b)


def train_gbt_subsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    lb = lab(spark, data_dir)
    return lb.holdout_scores(lb.subsampled(), "v2_44")


def train_gbt_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    lb = lab(spark, data_dir)
    return lb.holdout_scores(lb.binned(), "v2_44")


def train_gbt_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    lb = lab(spark, data_dir)
    lb.frame("v2_44")
    lb.parallel(lambda: lb.early_stopped("selection"), lambda: lb.early_stopped("final"))
    parts = [lb.holdout_scores(lb.early_stopped(p).model, "v2_44", p) for p in ("selection", "final")]
    return parts[0].unionByName(parts[1])


def train_gbt_pos_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    lb = lab(spark, data_dir)
    return lb.holdout_scores(lb.plain("gbt_pos_weighted", "v2_44"), "v2_44")


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation log loss per round of the final preset, and the best round."""
    fitted = lab(spark, data_dir).early_stopped("final")
    rows = [(r, float(loss), r == fitted.best_round) for r, loss in enumerate(fitted.losses, start=1)]
    return spark.createDataFrame(rows, "round int, validation_logloss double, is_best boolean")


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model churn probability of every labelled user, and the 0.5 decision."""
    lb = lab(spark, data_dir)
    s = MD.positive_probability(lb.early_stopped("final").model, lb.frame("v2_44"))
    return s.select("msno", "is_churn", F.col("score").alias("churn_proba"),
                    F.when(F.col("score") >= E.THRESHOLD, 1).otherwise(0).alias("predicted"))


def save_final_model(spark: SparkSession, data_dir: str) -> str:
    """Train the final preset and save it with the labelled users' reference values; returns its folder."""
    lb, folder = lab(spark, data_dir), output_dir(spark, "final_model")
    t = lb.tables
    MD.save_boosted(lb.early_stopped("final").model, FT.reference_values(t.labels, t.payments, lb._logs()), folder)
    return folder


def score_members(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Members without a churn label, ranked by a saved model; nothing is trained."""
    t = RawTables(spark, data_dir)
    model, facts = MD.load_boosted(spark, model_dir)
    new = t.members.select("msno").join(t.labels, "msno", "left_anti").withColumn("is_churn", F.lit(None).cast("int"))
    features = FT.features_v2(new, t.members, t.payments, t.logs, reference=facts)
    vector = VectorAssembler(inputCols=list(FT.FEATURES_V2), outputCol="features").transform(features)
    scored = MD.positive_probability(model, vector).withColumn("model", F.lit("final")).persist(StorageLevel.MEMORY_AND_DISK)
    return R.churn_ranking(scored).select("msno", "churn_proba", "risk_tier", "rank")


def score_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the final model, then rank the members who have no churn label yet with the saved one."""
    ranking = score_members(spark, data_dir, save_final_model(spark, data_dir))
    path = output_dir(spark, "score_new_members")
    write_table(ranking, path, name="ranking of new members")
    return spark.read.parquet(path)


def explain_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled user and feature, how much it raises or lowers the final model's log-odds of churn."""
    leaves = MD.saved_leaves(spark, save_final_model(spark, data_dir))
    lb = lab(spark, data_dir)
    frame = lb.frame("v2_44")
    scores = MD.positive_probability(lb.early_stopped("final").model, frame).select("msno", "score")
    return explain(frame.select("msno", "features").join(scores, "msno"), leaves, FT.FEATURES_V2)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _importance_frame(spark, lab(spark, data_dir).early_stopped("final").model, FT.FEATURES_V2)


def _group_importance(spark: SparkSession, model) -> DataFrame:
    imp = dict(MD.importances(model, FT.FEATURES_V1))
    rows = [(g, float(sum(imp[f] for f in cols))) for g, cols in FEATURE_GROUPS.items()]
    return spark.createDataFrame(rows, "feature_group string, importance double")


def importance_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed importances of log, new payment and baseline features in the deep 26-feature forest."""
    return _group_importance(spark, lab(spark, data_dir).plain("forest_d15", "v1_26"))


def final_model_and_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: features, early-stopped final model, holdout metrics, ranking of every user, exports."""
    lb = lab(spark, data_dir)
    base = output_dir(spark, "final_model_and_ranking")
    write_table(lb.features_v2, f"{base}/features_v2", name="features_v2")
    fitted = lb.early_stopped("final")
    write_table(early_stopping_rounds(spark, data_dir), f"{base}/rounds", name="rounds")
    holdout = lb.holdout_scores(fitted.model, "v2_44", "final")
    write_table(E.metrics_record(holdout), f"{base}/metrics", fmt="json", name="holdout metrics")
    scored = MD.positive_probability(fitted.model, lb.frame("v2_44")).select(F.lit("final").alias("model"), "*")
    ranking = R.churn_ranking(scored)
    write_table(ranking.drop("model"), f"{base}/ranking", name="ranking")
    ranking = spark.read.parquet(f"{base}/ranking").withColumn("model", F.lit("final"))
    write_table(R.top_percent_lists(ranking).drop("model"), f"{base}/top_percent", partition_by=["pct"], name="top lists")
    write_table(feature_importance(spark, data_dir), f"{base}/importances", name="importances")
    return spark.read.parquet(f"{base}/ranking")


def _report(spark: SparkSession, job: str, scores: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Write metrics, curves and budgets of several models' holdout scores; return the leaderboard."""
    base = output_dir(spark, job)
    scores = scores.persist(StorageLevel.MEMORY_AND_DISK)
    curve = E.score_curve(scores)
    metrics = E.binary_metrics(scores, curve=curve)
    board = E.model_leaderboard(metrics, stored) if stored is not None else E.model_leaderboard(
        metrics, spark.createDataFrame([], "model string, feature_set string, roc_auc double, average_precision double, "
                                           "precision_at_half double, recall_at_half double, f1_at_half double"))
    write_table(board, f"{base}/leaderboard", name="leaderboard")
    write_table(E.threshold_sweep(scores), f"{base}/threshold_sweep", name="threshold sweep")
    write_table(E.roc_curve(curve), f"{base}/roc_curve", name="roc curve")
    write_table(E.pr_curve(curve), f"{base}/pr_curve", name="pr curve")
    write_table(E.recall_precision_at_k(scores), f"{base}/at_k", name="recall and precision at k")
    write_table(E.confusion_matrix(scores), f"{base}/confusion_matrix", name="confusion matrix")
    write_table(E.classification_report(scores), f"{base}/classification_report", name="classification report")
    return spark.read.parquet(f"{base}/leaderboard")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five learners on the 44 features, one split: leaderboard, curves and budgets."""
    lb = lab(spark, data_dir)
    lb.frame("v2_44")
    lb.parallel(lambda: lb.plain("forest_d15", "v2_44"), lb.binned, lambda: lb.early_stopped("selection"),
                lambda: lb.plain("gbt_pos_weighted", "v2_44"), lb.subsampled)
    scores = [
        lb.holdout_scores(lb.plain("forest_d15", "v2_44"), "v2_44", "forest_d15"),
        lb.holdout_scores(lb.binned(), "v2_44", "gbt_binned"),
        lb.holdout_scores(lb.early_stopped("selection").model, "v2_44", "gbt_balanced"),
        lb.holdout_scores(lb.plain("gbt_pos_weighted", "v2_44"), "v2_44", "gbt_pos_weighted"),
        lb.holdout_scores(lb.subsampled(), "v2_44", "gbt_subsampled"),
    ]
    allscores = scores[0]
    for s in scores[1:]:
        allscores = allscores.unionByName(s)
    return _report(spark, "compare_models", allscores)


def baseline_logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline logistic model on nine features: coefficients, AUC, confusion matrix, class report, sweep."""
    lb = lab(spark, data_dir)
    write_table(train_logistic(spark, data_dir), f"{output_dir(spark, 'baseline_logistic_report')}/coefficients", name="coefficients")
    return _report(spark, "baseline_logistic_report", lb.holdout_scores(lb.logistic("base9"), "base9", "logit_base9"))


def tree_models_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic, depth-5 tree and balanced forest on 15 features, against stored results."""
    lb = lab(spark, data_dir)
    lb.frame("txn15")
    lb.parallel(lambda: lb.logistic("txn15"), lambda: lb.plain("tree_d5", "txn15"), lambda: lb.plain("forest_d10", "txn15"))
    scores = (lb.holdout_scores(lb.logistic("txn15"), "txn15", "logit_txn15")
              .unionByName(lb.holdout_scores(lb.plain("tree_d5", "txn15"), "txn15", "tree_d5"))
              .unionByName(lb.holdout_scores(lb.plain("forest_d10", "txn15"), "txn15", "forest_d10")))
    write_table(_importance_frame(spark, lb.plain("forest_d10", "txn15"), TXN15),
                f"{output_dir(spark, 'tree_models_report')}/forest_importances", name="forest importances")
    return _report(spark, "tree_models_report", scores, lb.tables.past_results)


def log_features_forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests on 26 features against stored results, importances by feature group, threshold sweep."""
    lb = lab(spark, data_dir)
    lb.frame("v1_26")
    lb.parallel(lambda: lb.plain("forest_d10", "v1_26"), lambda: lb.plain("forest_d15", "v1_26"))
    scores = (lb.holdout_scores(lb.plain("forest_d10", "v1_26"), "v1_26", "forest_d10_v1")
              .unionByName(lb.holdout_scores(lb.plain("forest_d15", "v1_26"), "v1_26", "forest_d15_v1")))
    write_table(_group_importance(spark, lb.plain("forest_d15", "v1_26")),
                f"{output_dir(spark, 'log_features_forest_report')}/importance_by_group", name="importance by group")
    return _report(spark, "log_features_forest_report", scores, lb.tables.past_results)
