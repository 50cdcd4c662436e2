"""Point-in-time feature tables, one row per labelled user.

The plans join user-level sides only: payments and logs are aggregated per
user first (`operators.payments`, `operators.logs`), then meet the labelled
cohort.  Both user-level sides of the join are checked to hold each user
once before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import CUTOFF, SEED
from churnwise.operators import logs as L
from churnwise.operators import payments as P
from churnwise.operators.members import clean_members
from churnwise.operators.prefix import exact_quantiles
from churnwise.operators.sampling import calibration_sample
from churnwise.session import work_dir

BASE_FEATURES = (
    "txn_count", "has_txn_history", "auto_renew_last", "payment_plan_days_last", "plan_list_price_last",
    "actual_amount_paid_last", "cancel_count", "has_cancelled", "days_since_registration",
)
"""The nine member and payment features of the baseline model, in order."""

TXN_FEATURES = ("days_since_last_txn", "has_recent_txn", "txn_per_day", "avg_payment", "price_discount", "plan_consistency")
"""Six payment features added on top of the baseline, in order."""

FEATURES_V1 = BASE_FEATURES + TXN_FEATURES + L.LOG_FEATURES_V1
"""The 26 features of the first feature table, in order."""

EXTRA_LOG_FEATURES = (
    "completion_ratio", "avg_secs_per_active_day", "std_usage",
    "secs_first_10d", "secs_last_10d", "secs_10d_tail_head_ratio",
    "plays_first_10d", "plays_last_10d", "plays_10d_tail_head_ratio",
    "secs_first_30d", "secs_last_30d", "secs_30d_tail_head_ratio",
    "plays_first_30d", "plays_last_30d", "plays_30d_tail_head_ratio",
)
"""Fifteen further log features of the second table, in order."""

INTERACTION_FEATURES = ("low_usage_no_autorenew", "high_usage_autorenew", "recent_activity_recent_txn", "low_usage_no_recent_txn")
"""Four 0/1 interaction flags, in order."""

LOG_FEATURES_V2 = tuple(f for f in L.LOG_FEATURES_V1 if f != "completion_rate") + EXTRA_LOG_FEATURES
"""The 25 log features of the second table, in order."""

FEATURES_V2 = BASE_FEATURES + TXN_FEATURES + LOG_FEATURES_V2 + INTERACTION_FEATURES
"""The 44 features of the second table: v1 without `completion_rate`, plus 19."""

FEATURE_SETS = {"base9": BASE_FEATURES, "txn15": BASE_FEATURES + TXN_FEATURES, "v1_26": FEATURES_V1, "v2_44": FEATURES_V2}


class DuplicateKeyError(ValueError):
    """A user-level side of a join holds a user more than once."""


def duplicate_keys(df: DataFrame, key: str = "msno") -> DataFrame:
    """Keys occurring more than once, with their number of rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def assert_unique(tables: dict[str, DataFrame], key: str = "msno", show: int = 5) -> None:
    """Raise `DuplicateKeyError` if any table repeats a key; one job checks all tables.

    Only a few offending keys reach the driver, for the message.
    """
    tagged = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("_table"), key)
        tagged = part if tagged is None else tagged.unionByName(part)
    bad = (tagged.groupBy("_table", key).agg(F.count(F.lit(1)).alias("copies"))
           .filter(F.col("copies") > 1).limit(show).collect())
    if bad:
        keys = ", ".join(f"{r['_table']}: {r[key]!r} x{r['copies']}" for r in bad)
        raise DuplicateKeyError(f"repeated {key}: {keys}")


def baseline_table(labels: DataFrame, members: DataFrame, payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Members and payment aggregates per labelled user, NULLs kept.

    Only `txn_count`, `cancel_count` and `has_cancelled` are filled (with 0)
    for users without kept payments; `has_txn_history` marks the others.
    """
    return _with_payment_stats(clean_members(labels, members, cutoff), P.user_payment_stats(payments, cutoff))


def _with_payment_stats(users: DataFrame, stats: DataFrame) -> DataFrame:
    j = users.join(stats.withColumn("_has", F.lit(1)), "msno", "left")
    return j.select(
        "msno", "is_churn", "city", "bd", "gender", "registered_via", "days_since_registration",
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        "txn_first_date", "txn_last_date",
        F.coalesce("cancel_count", F.lit(0)).cast("bigint").alias("cancel_count"),
        F.when(F.col("_has").isNull(), F.lit(0)).otherwise(F.col("has_cancelled")).cast("int").alias("has_cancelled"),
        "days_between_first_last_txn",
        *P.SNAPSHOT_COLUMNS.values(),
        "payment_plan_days_median", "actual_amount_paid_median",
        F.coalesce("_has", F.lit(0)).cast("int").alias("has_txn_history"),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a user-level table to the shared checkpoint folder and read it back.

    Used where a table feeds both a global scalar (a sentinel, a median) and
    the final join: the scalar then scans the small user-level table instead
    of recomputing it from the raw events, and the lineage is cut.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _user_table(labels: DataFrame, members: DataFrame, payments: DataFrame, log_features: DataFrame, cutoff: str,
                gap: DataFrame | None = None) -> DataFrame:
    base = materialize(baseline_table(labels, members, payments, cutoff))
    users = P.with_txn_derived(P.with_txn_recency(base, cutoff, gap))
    return users.join(log_features, "msno", "left")


def usage_median(labels: DataFrame, logs: DataFrame, sample: DataFrame | None = None,
                 train_fraction: float = 0.8, seed: int = SEED, log_stats: DataFrame | None = None) -> DataFrame:
    """One row: the median `total_secs_sum` (0 without logs) over the calibration sample.

    The median is an exact order statistic read through `prefix`, so the
    sample is never gathered into one buffer.  0 when the sample is empty.
    """
    sample = sample if sample is not None else calibration_sample(labels, train_fraction, seed)
    secs = (log_stats if log_stats is not None else L.user_log_totals(logs)).select("msno", "total_secs_sum")
    vals = sample.select("msno").join(secs, "msno", "left").select(
        F.coalesce("total_secs_sum", F.lit(0.0)).alias("v"))
    q = exact_quantiles(vals, [], "v", {"median": 0.5})
    return q.agg(F.coalesce(F.max("median"), F.lit(0.0)).alias("usage_median"))


def with_interaction_flags(users: DataFrame, median: DataFrame) -> DataFrame:
    """Add the four flags crossing low usage with renewal, activity and payment recency."""
    low = F.coalesce(F.col("total_secs_sum"), F.lit(0.0)) <= F.col("usage_median")
    renew = F.coalesce(F.col("auto_renew_last"), F.lit(0)) >= 0.5
    act = F.coalesce(F.col("has_recent_activity"), F.lit(0)) == 1
    pay = F.col("has_recent_txn") == 1
    return users.crossJoin(F.broadcast(median)).select(
        "*",
        flag(low & ~renew).alias("low_usage_no_autorenew"),
        flag(~low & renew).alias("high_usage_autorenew"),
        flag(act & pay).alias("recent_activity_recent_txn"),
        flag(low & ~pay).alias("low_usage_no_recent_txn"),
    ).drop("usage_median")


def flag(condition: "F.Column") -> "F.Column":
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(condition, 1).otherwise(0)


def _feature_matrix(users: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Key, label and the named features in order, NULL filled with 0, as doubles."""
    missing = [f for f in features if f not in users.columns]
    if missing:
        raise KeyError(f"feature columns missing: {missing}")
    return users.select("msno", "is_churn", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])


def features_txn(labels: DataFrame, members: DataFrame, payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """The 15 payment and member features; needs no listening logs."""
    base = materialize(baseline_table(labels, members, payments, cutoff))
    return _feature_matrix(P.with_txn_derived(P.with_txn_recency(base, cutoff)), BASE_FEATURES + TXN_FEATURES)


def features_v1(labels: DataFrame, members: DataFrame, payments: DataFrame, logs: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """The 26-feature training table."""
    return _feature_matrix(_user_table(labels, members, payments, L.user_log_features(logs, ()), cutoff), FEATURES_V1)


def features_v2(labels: DataFrame, members: DataFrame, payments: DataFrame, logs: DataFrame, cutoff: str = CUTOFF,
                train_fraction: float = 0.8, seed: int = SEED, reference: DataFrame | None = None) -> DataFrame:
    """The 44-feature table with windowed usage and interaction flags.

    Two features compare a user with the labelled ones.  For users who are
    scored later, pass what `reference_values` gave for those the model was
    trained on; then no user's features depend on who else is in the table.
    """
    log_features = materialize(L.user_log_features(logs))
    users = _user_table(labels, members, payments, log_features, cutoff, reference)
    median = reference.select("usage_median") if reference is not None else usage_median(
        labels, logs, train_fraction=train_fraction, seed=seed, log_stats=log_features)
    return _feature_matrix(with_interaction_flags(users, median), FEATURES_V2)


def features_v2_at(labels: DataFrame, members: DataFrame, payments: DataFrame, logs: DataFrame,
                   cutoffs: tuple[str, ...]) -> dict[str, DataFrame]:
    """The 44-feature table at several payment cutoffs; payments and logs are each aggregated once."""
    log_features = materialize(L.user_log_features(logs))
    median = usage_median(labels, logs, log_stats=log_features)
    stats = materialize(P.payment_stats_at(payments, cutoffs))
    tables = {}
    for cutoff in cutoffs:
        paid = stats.filter(F.col("cutoff") == F.lit(cutoff).cast("date")).drop("cutoff")
        base = materialize(_with_payment_stats(clean_members(labels, members, cutoff), paid))
        users = P.with_txn_derived(P.with_txn_recency(base, cutoff)).join(log_features, "msno", "left")
        tables[cutoff] = _feature_matrix(with_interaction_flags(users, median), FEATURES_V2)
    return tables


def reference_values(labels: DataFrame, payments: DataFrame, logs: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row with the labelled users' `usage_median` and `missing_gap`."""
    stats = labels.select("msno").join(P.user_payment_stats(payments, cutoff).select("msno", "txn_last_date"), "msno")
    return usage_median(labels, logs).crossJoin(P.missing_gap(stats, cutoff))


def log_features_with_nulls(labels: DataFrame, logs: DataFrame) -> DataFrame:
    """The log features of the 44-feature table per labelled user, NULL where nothing is known.

    In the feature tables silent users hold 0 everywhere, as if they had
    listened on the last day; here they can be told apart.
    """
    joined = labels.select("msno").join(L.user_log_features(logs), "msno", "left")
    return joined.select("msno", *[F.col(f).cast("double").alias(f) for f in LOG_FEATURES_V2])


def interaction_flags(labels: DataFrame, payments: DataFrame, logs: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    pay = P.cohort_payment_table(labels, payments, cutoff).select("msno", "auto_renew_last", "has_recent_txn")
    log_features = materialize(L.user_log_features(logs, ()).select("msno", "total_secs_sum", "has_recent_activity"))
    users = pay.join(log_features, "msno", "left")
    return with_interaction_flags(users, usage_median(labels, logs, log_stats=log_features)).select("msno", *INTERACTION_FEATURES)
