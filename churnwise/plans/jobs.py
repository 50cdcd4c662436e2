"""Runnable jobs: each takes a session and the folder holding the raw tables.

These are the entry points a scheduler or notebook calls.  Each returns a
DataFrame; jobs that publish outputs also write them (replacing earlier
ones) under `sources.sinks.output_dir`, and log the written row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import CUTOFF
from churnwise.operators import approx as A
from churnwise.operators import drift as D
from churnwise.operators import evaluation as E
from churnwise.operators import logs as L
from churnwise.operators import members as M
from churnwise.operators import payments as P
from churnwise.operators import profile as PR
from churnwise.operators import ranking as R
from churnwise.operators import sampling as S
from churnwise.operators import spells as SP
from churnwise.operators import validation as V
from churnwise.plans import features as FT
from churnwise.sources import RawTables, output_dir, write_table


def _tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


def _publish(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = output_dir(spark, job)
    write_table(df, path, name=job)
    return spark.read.parquet(path)


# Members and payments ---------------------------------------------------------------------

def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return M.clean_members(t.labels, t.members)


def underage_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.underage_members(_tables(spark, data_dir).members)


def payments_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.payments_before_cutoff(t.labels, t.payments)


def txn_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.txn_aggregates(t.labels, t.payments)


def txn_last_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.txn_last_snapshot(t.labels, t.payments)


def txn_latest_snapshot_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.txn_last_snapshot(t.labels, t.payments, by_date=True)


def txn_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.txn_medians(t.labels, t.payments)


def txn_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.txn_recency(t.labels, t.payments)


def txn_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.txn_derived_features(t.labels, t.payments)


def last_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.last_expiry(t.labels, t.payments)


def txn_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.txn_history_counts(_tables(spark, data_dir).payments)


def valid_txn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.valid_txn_features(t.labels, t.payments)


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payer's membership history, for labelling later cohorts."""
    return SP.membership_spells(_tables(spark, data_dir).payments)


def member_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.member_payment_profile(t.labels, t.members, t.payments)


# Logs -------------------------------------------------------------------------------------

def log_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.log_aggregates(_tables(spark, data_dir).logs)


def log_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.log_engagement(_tables(spark, data_dir).logs)


def log_engagement_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.log_engagement_v2(_tables(spark, data_dir).logs)


def head_tail_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.head_tail_windows(_tables(spark, data_dir).logs)


def tail_head_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.tail_head_ratios(_tables(spark, data_dir).logs)


# Samples ----------------------------------------------------------------------------------

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stratified_split(_tables(spark, data_dir).labels)


def calibration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.calibration_sample(_tables(spark, data_dir).labels)


def stratified_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stratified_subsample(S.stratified_split(_tables(spark, data_dir).labels))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_weights(S.stratified_split(_tables(spark, data_dir).labels))


def usage_calibration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return FT.usage_median(t.labels, t.logs)


def log_features_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return FT.log_features_with_nulls(t.labels, t.logs)


def interaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return FT.interaction_flags(t.labels, t.payments, t.logs)


# Feature tables ---------------------------------------------------------------------------

def one_to_one_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users held more than once by a user-level side of the feature join."""
    t = _tables(spark, data_dir)
    sides = [("churn_labels", t.labels), ("member_profiles", t.members)]
    parts = [FT.duplicate_keys(df).select(F.lit(name).alias("table_name"), "msno", "copies") for name, df in sides]
    return parts[0].unionByName(parts[1])


def _checked(t: RawTables) -> None:
    t.check_keys("churn_labels", "member_profiles", "payment_events", "listening_logs")
    FT.assert_unique({"churn_labels": t.labels, "member_profiles": t.members})


def build_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _publish(spark, FT.baseline_table(t.labels, t.members, t.payments), "baseline_table")


def build_log_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _publish(spark, L.cohort_log_features(t.labels, t.logs), "log_feature_table")


def build_features_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    _checked(t)
    return _publish(spark, FT.features_v1(t.labels, t.members, t.payments, t.logs), "features_v1")


def build_features_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    _checked(t)
    return _publish(spark, FT.features_v2(t.labels, t.members, t.payments, t.logs), "features_v2")


EARLIER_CUTOFF = "2017-01-31"
"""The payment cutoff one month before the default one."""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each feature's mean and quantiles between two payment cutoffs, to watch before retraining."""
    t = _tables(spark, data_dir)
    _checked(t)
    tables = FT.features_v2_at(t.labels, t.members, t.payments, t.logs, (EARLIER_CUTOFF, CUTOFF))
    return D.feature_drift(tables[EARLIER_CUTOFF], tables[CUTOFF], FT.FEATURES_V2, FT.LOG_FEATURES_V2)


# Scores: evaluation and ranking ----------------------------------------------------------


SCORED_MODELS = ["gbt_v2", "forest_v1", "logit_v0"]
"""Models present in the stored scores table, in report column order."""


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return E.scored_users(t.scores, t.labels)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.binary_metrics(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.ranking_metrics(E.score_curve(_scored(spark, data_dir))).select("model", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.ranking_metrics(E.score_curve(_scored(spark, data_dir))).select("model", "average_precision")


def model_auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model's ROC AUC is really better than another's."""
    return E.auc_differences(_scored(spark, data_dir))


def contact_threshold_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest score threshold per model, by how much a missed churner costs."""
    return E.cheapest_thresholds(E.score_curve(_scored(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(E.score_curve(_scored(spark, data_dir)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pr_curve(E.score_curve(_scored(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_report(_scored(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_sweep(_scored(spark, data_dir))


def recall_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.recall_precision_at_k(_scored(spark, data_dir))


def gains_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.gains_curve(_scored(spark, data_dir))


def at_k_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.at_k_pivot(E.recall_precision_at_k(_scored(spark, data_dir)), SCORED_MODELS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return E.model_leaderboard(E.binary_metrics(E.scored_users(t.scores, t.labels)), t.past_results)


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metrics record per model, written as JSON lines."""
    rec = E.metrics_record(_scored(spark, data_dir))
    path = output_dir(spark, "metrics_report")
    write_table(rec, path, fmt="json", name="metrics_report")
    return rec


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_tiers(_scored(spark, data_dir))


def churn_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.churn_ranking(_scored(spark, data_dir))


def top_percent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_percent_lists(R.churn_ranking(_scored(spark, data_dir)))


def risk_ranking_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking, one list per top percentage and the tier counts; return the ranking."""
    scored = _scored(spark, data_dir)
    cutoffs = R.tier_cutoffs(scored)
    ranking = R.churn_ranking(scored, cutoffs)
    base = output_dir(spark, "risk_ranking_export")
    write_table(ranking, f"{base}/ranking", name="ranking")
    ranking = spark.read.parquet(f"{base}/ranking")
    lists = R.top_percent_lists(ranking)
    write_table(lists, f"{base}/top_percent", partition_by=["pct"], name="top_percent_lists")
    write_table(R.risk_tiers(scored, cutoffs), f"{base}/tier_counts", name="tier_counts")
    return ranking


# Profiles and audits ---------------------------------------------------------------------

PROFILED = ("churn_labels", "member_profiles", "payment_events", "listening_logs", "model_scores")
"""Raw tables covered by the column profiles."""

CATEGORICAL = {
    "churn_labels": ["is_churn"],
    "member_profiles": ["city", "gender", "registered_via"],
    "payment_events": ["payment_method_id", "payment_plan_days", "is_auto_renew", "is_cancel"],
}
"""Categorical columns whose value frequencies are profiled."""

TOP_LISTS = {"expiry": ("membership_expire_date", 40), "amount": ("actual_amount_paid", 10), "plan_days": ("payment_plan_days", 30)}
"""Top payment lists: name → (column, rows)."""


def _profiled(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = _tables(spark, data_dir)
    return {name: t.table(name) for name in PROFILED}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.null_profile(_profiled(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.describe_columns(_profiled(spark, data_dir))


def describe_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.describe_date_columns(_profiled(spark, data_dir))


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.describe_text_columns(_profiled(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.distinct_counts(_profiled(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return PR.value_counts({name: (t.table(name), cols) for name, cols in CATEGORICAL.items()})


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    pay = [c for c in t.payments.columns if c != "txn_seq"]
    return PR.duplicate_audit({"payment_events": (t.payments, pay), "listening_logs": (t.logs, t.logs.columns)})


def duplicate_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _tables(spark, data_dir).payments
    return PR.duplicate_rows(p, [c for c in p.columns if c != "txn_seq"])


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return PR.key_overlap(t.labels, {"member_profiles": t.members, "payment_events": t.payments,
                                     "listening_logs": t.logs, "model_scores": t.scores})


def plan_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.plan_duration_audit(_tables(spark, data_dir).payments)


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return PR.temporal_coverage({"payment_events": (t.payments, "transaction_date"), "listening_logs": (t.logs, "date")})


def top_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.top_rows(_tables(spark, data_dir).payments, TOP_LISTS)


def _features_v2_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return FT.features_v2(t.labels, t.members, t.payments, t.logs)


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.class_means(_features_v2_frame(spark, data_dir), FT.FEATURES_V2)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.target_correlation(_features_v2_frame(spark, data_dir), FT.FEATURES_V2)


def churn_by_log_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return PR.churn_by_presence(t.labels, t.logs)


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    feats = FT.materialize(L.cohort_log_features(t.labels, t.logs).join(t.labels.select("msno", "is_churn"), "msno"))
    return PR.class_histograms(feats, L.LOG_FEATURES_V1)


# Approximate statistics ------------------------------------------------------------------

def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_listeners(_tables(spark, data_dir).logs)


def approx_log_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.log_quantiles(_tables(spark, data_dir).logs)


def approx_risk_tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.tier_cutoffs(_scored(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.binned_roc_auc(_scored(spark, data_dir))


# Ingest validation -----------------------------------------------------------------------

def _validate(spark: SparkSession, classified: DataFrame, clean: DataFrame, job: str) -> DataFrame:
    base = output_dir(spark, job)
    write_table(clean, f"{base}/clean", name=f"{job} clean rows")
    write_table(classified.filter(F.col("reason") != V.OK), f"{base}/quarantine", name=f"{job} quarantine")
    ok = spark.read.parquet(f"{base}/clean").select("msno", F.lit(V.OK).alias("reason"))
    bad = spark.read.parquet(f"{base}/quarantine").select("msno", "reason")
    return V.reason_counts(ok.unionByName(bad))


def payment_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean payments and quarantined rows; return rows and users per reason."""
    c = V.classify_payments(_tables(spark, data_dir).payments)
    return _validate(spark, c, V.clean_payments(c), "payment_ingest_validation")


def log_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean log rows and quarantined rows; return rows and users per reason."""
    c = V.classify_logs(_tables(spark, data_dir).logs)
    return _validate(spark, c, V.clean_logs(c), "log_ingest_validation")


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift per value of member and last-payment attributes of the labelled users."""
    t = _tables(spark, data_dir)
    return PR.churn_by_segment(FT.baseline_table(t.labels, t.members, t.payments))
