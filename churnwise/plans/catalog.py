"""Registry of the runnable jobs: name → (session, data folder) function, and result keys.

Used by tests and tools that iterate over every job.  Keys name the columns
that identify a result row.
"""

from __future__ import annotations

from pyspark.errors import PySparkException

from churnwise.plans import jobs
from churnwise.plans.features import DuplicateKeyError

KEYS: dict[str, list[str]] = {
    "clean_members": ["msno"],
    "underage_members": ["msno"],
    "payments_before_cutoff": ["txn_seq"],
    "txn_aggregates": ["msno"],
    "txn_last_snapshot": ["msno"],
    "txn_latest_snapshot_by_date": ["msno"],
    "txn_medians": ["msno"],
    "txn_recency": ["msno"],
    "txn_derived_features": ["msno"],
    "last_expiry": ["msno"],
    "txn_history_counts": ["msno"],
    "valid_txn_features": ["msno"],
    "member_payment_profile": ["msno"],
    "membership_spells": ["msno", "spell_no"],
    "one_to_one_key_check": ["table_name", "msno"],
    "log_aggregates": ["msno"],
    "log_engagement": ["msno"],
    "log_engagement_v2": ["msno"],
    "head_tail_windows": ["msno"],
    "tail_head_ratios": ["msno"],
    "log_features_with_nulls": ["msno"],
    "stratified_split": ["msno"],
    "calibration_sample": ["msno"],
    "stratified_subsample": ["msno"],
    "class_weights": ["is_churn"],
    "usage_calibration_median": [],
    "interaction_flags": ["msno"],
    "build_baseline_table": ["msno"],
    "build_log_feature_table": ["msno"],
    "build_features_v1": ["msno"],
    "build_features_v2": ["msno"],
    "feature_drift": ["feature", "statistic"],
    "binary_metrics": ["model"],
    "roc_auc": ["model"],
    "model_auc_difference": ["model_a", "model_b"],
    "average_precision": ["model"],
    "roc_curve": ["model", "point"],
    "pr_curve": ["model", "point"],
    "confusion_matrix": ["model"],
    "classification_report": ["model", "row_name"],
    "threshold_sweep": ["model", "threshold"],
    "contact_threshold_by_cost": ["model", "loss_ratio"],
    "recall_precision_at_k": ["model", "k"],
    "gains_curve": ["model", "k"],
    "at_k_pivot": ["metric", "k"],
    "model_leaderboard": ["source", "model", "feature_set"],
    "metrics_report": ["model"],
    "risk_tiers": ["model", "risk_tier"],
    "churn_ranking": ["model", "msno"],
    "top_percent_lists": ["model", "pct", "msno"],
    "risk_ranking_export": ["model", "msno"],
    "null_profile": ["table_name", "column_name"],
    "describe_columns": ["table_name", "column_name"],
    "describe_date_columns": ["table_name", "column_name"],
    "describe_text_columns": ["table_name", "column_name"],
    "distinct_counts": ["table_name", "column_name"],
    "value_counts": ["table_name", "column_name", "value"],
    "duplicate_audit": ["table_name"],
    "duplicate_payment_rows": ["txn_seq"],
    "key_overlap": ["table_name"],
    "plan_duration_audit": [],
    "temporal_coverage": ["table_name"],
    "top_payments": ["list_name", "position"],
    "class_means": ["feature"],
    "target_correlation": ["feature"],
    "churn_by_log_presence": ["group"],
    "class_histograms": ["feature", "is_churn", "bin"],
    "approx_daily_listeners": ["log_date"],
    "approx_log_quantiles": ["column_name"],
    "approx_risk_tier_cutoffs": ["model"],
    "approx_roc_auc": ["model"],
    "payment_ingest_validation": ["reason"],
    "log_ingest_validation": ["reason"],
    "churn_rate_by_segment": ["segment", "value"],
}

QUERIES = {name: getattr(jobs, name) for name in KEYS}

TOLERANCE: dict[str, dict] = {}

REJECTIONS = (DuplicateKeyError, PySparkException)
"""Errors a job raises by design on inputs that break its key promises."""
