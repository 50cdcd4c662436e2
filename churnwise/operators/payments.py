"""Per-user payment features.

Payments are aggregated per user *before* they meet the labelled cohort:
the partial (map-side) aggregation shrinks each task's rows to one row per
user before the shuffle, which also defuses a user holding a large share of
all events.  The cohort join then moves one row per user instead of every
payment event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import CUTOFF
from churnwise.functions import c, parse_ymd

SNAPSHOT_COLUMNS = {
    "is_auto_renew": "auto_renew_last",
    "payment_plan_days": "payment_plan_days_last",
    "plan_list_price": "plan_list_price_last",
    "actual_amount_paid": "actual_amount_paid_last",
}
"""Raw payment column → name of its last-known value per user."""


def parsed_payments(payments: DataFrame) -> DataFrame:
    """Payment rows with both dates parsed; invalid dates become NULL."""
    return payments.select(
        "txn_seq", "msno", "payment_method_id", "payment_plan_days", "plan_list_price",
        "actual_amount_paid", "is_auto_renew",
        parse_ymd("transaction_date").alias("transaction_date"),
        parse_ymd("membership_expire_date").alias("membership_expire_date"),
        "is_cancel",
    )


def payments_to_cutoff(payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Parsed payments made on or before the cutoff; invalid or NULL dates drop out.

    For valid `yyyyMMdd` text, string order is date order, so the raw-text
    comparison is implied by the exact one and changes no result; unlike a
    filter on the parsed date it reaches the Parquet reader, whose row-group
    statistics can then skip payments made after the cutoff.
    """
    raw_cutoff = cutoff.replace("-", "")
    early = payments.filter(F.col("transaction_date") <= F.lit(raw_cutoff))
    return parsed_payments(early).filter(F.col("transaction_date") <= F.lit(cutoff).cast("date"))


def payments_before_cutoff(labels: DataFrame, payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Kept payments: rows of labelled users dated on or before the cutoff.

    Rows delivered twice stay twice; they differ in `txn_seq`.
    """
    return payments_to_cutoff(payments, cutoff).join(labels.select("msno"), "msno", "left_semi").select(
        "txn_seq", "msno", "payment_method_id", "payment_plan_days", "plan_list_price",
        "actual_amount_paid", "is_auto_renew", "transaction_date", "membership_expire_date", "is_cancel")


def _last_non_null(col: str, order: Column) -> Column:
    """Value of `col` on the row with the greatest `order` among rows where `col` is set."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), order))


def _flag_max(col: str) -> Column:
    """1 if any row has `col` = 1, 0 if none does but one is set, NULL if all are NULL."""
    x = F.col(col)
    return F.max(F.when(x == 1, 1).when(x.isNotNull(), 0))


def user_payment_stats(payments: DataFrame, cutoff: str = CUTOFF, by_date: bool = False) -> DataFrame:
    """One row per user with kept payments: counts, span, last values and medians.

    `by_date` chooses what "last" means: delivery order (`txn_seq`, the
    default) or the latest payment date with `txn_seq` breaking ties.  Each
    last value is chosen on its own among rows where that column is set.
    """
    return _payment_stats(payments_to_cutoff(payments, cutoff), ["msno"], by_date)


def payment_stats_at(payments: DataFrame, cutoffs: tuple[str, ...]) -> DataFrame:
    """The rows of `user_payment_stats` at several cutoffs, told apart by `cutoff`, from one scan of payments.

    A payment is counted at each cutoff that it precedes, combined map-side,
    so the shuffle carries one row per task, user and cutoff.
    """
    at = [F.lit(x).cast("date") for x in cutoffs]
    kept = payments_to_cutoff(payments, max(cutoffs))
    known = F.filter(F.array(*at), lambda x: x >= F.col("transaction_date"))
    return _payment_stats(kept.withColumn("cutoff", F.explode(known)), ["cutoff", "msno"])


def _payment_stats(kept: DataFrame, keys: list[str], by_date: bool = False) -> DataFrame:
    order = F.struct("transaction_date", "txn_seq") if by_date else F.col("txn_seq")
    agg = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.min("transaction_date").alias("txn_first_date"),
        F.max("transaction_date").alias("txn_last_date"),
        F.coalesce(F.sum("is_cancel"), F.lit(0)).cast("bigint").alias("cancel_count"),
        _flag_max("is_cancel").alias("has_cancelled"),
        *[_last_non_null(src, order).alias(dst) for src, dst in SNAPSHOT_COLUMNS.items()],
        F.median("payment_plan_days").alias("payment_plan_days_median"),
        F.median("actual_amount_paid").alias("actual_amount_paid_median"),
    )
    return agg.withColumn("days_between_first_last_txn", F.datediff("txn_last_date", "txn_first_date"))


def _cohort(stats: DataFrame, labels: DataFrame) -> DataFrame:
    # Inner join with the unique label keys: keeps the aggregate below the join.
    return stats.join(labels.select("msno"), "msno")


def txn_aggregates(labels: DataFrame, payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return _cohort(user_payment_stats(payments, cutoff), labels).select(
        "msno", "txn_count", "txn_first_date", "txn_last_date", "cancel_count", "has_cancelled",
        "days_between_first_last_txn")


def txn_last_snapshot(labels: DataFrame, payments: DataFrame, cutoff: str = CUTOFF, by_date: bool = False) -> DataFrame:
    return _cohort(user_payment_stats(payments, cutoff, by_date=by_date), labels).select(
        "msno", *SNAPSHOT_COLUMNS.values())


def txn_medians(labels: DataFrame, payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return _cohort(user_payment_stats(payments, cutoff), labels).select(
        "msno", "payment_plan_days_median", "actual_amount_paid_median")


def _days_since(cutoff: str) -> Column:
    return F.datediff(F.lit(cutoff).cast("date"), F.col("txn_last_date"))


def missing_gap(users: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row: the gap that stands for "never paid", one day above the largest observed (1 when nobody has one)."""
    return users.agg(F.coalesce(F.max(_days_since(cutoff)) + 1, F.lit(1)).alias("missing_gap"))


def with_txn_recency(users: DataFrame, cutoff: str = CUTOFF, gap: DataFrame | None = None) -> DataFrame:
    """Add `days_since_last_txn` and `has_recent_txn` to a user table.

    `users` holds one row per user with `txn_last_date` (NULL when the user
    has no kept payment).  Users without payments get the `missing_gap` of
    these users, or the given one; the recent flag is taken after that fill,
    so they count as recent when the gap is under 30 days.
    """
    gap = gap if gap is not None else missing_gap(users, cutoff)
    return (users.crossJoin(F.broadcast(gap.select("missing_gap")))
            .withColumn("days_since_last_txn", F.coalesce(_days_since(cutoff), F.col("missing_gap")).cast("int"))
            .withColumn("has_recent_txn", F.when(F.col("days_since_last_txn") < 30, 1).otherwise(0))
            .drop("missing_gap"))


def with_txn_derived(users: DataFrame) -> DataFrame:
    """Add payment frequency, typical payment, discount and plan consistency."""
    plan_last, plan_median = F.col("payment_plan_days_last"), F.col("payment_plan_days_median")
    return users.select(
        "*",
        (c("txn_count").cast("double") / (c("days_between_first_last_txn") + 1)).alias("txn_per_day"),
        c("actual_amount_paid_median").cast("double").alias("avg_payment"),
        F.greatest(F.lit(0), c("plan_list_price_last") - c("actual_amount_paid_last")).cast("double").alias("price_discount"),
        F.when(plan_last.isNotNull() & plan_median.isNotNull() & (plan_last.cast("double") == plan_median), 1)
        .otherwise(0).alias("plan_consistency"),
    )


def cohort_payment_table(labels: DataFrame, payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Every labelled user with payment stats (NULL when none), recency and derived features."""
    stats = user_payment_stats(payments, cutoff)
    users = labels.select("msno", "is_churn").join(stats, "msno", "left")
    return with_txn_derived(with_txn_recency(users, cutoff))


def txn_recency(labels: DataFrame, payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return cohort_payment_table(labels, payments, cutoff).select("msno", "days_since_last_txn", "has_recent_txn")


def txn_derived_features(labels: DataFrame, payments: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    return cohort_payment_table(labels, payments, cutoff).select(
        "msno", "txn_per_day", "avg_payment", "price_discount", "plan_consistency")


# Whole-history payment profiles (no cutoff) ------------------------------------------------

def _history_stats(payments: DataFrame) -> DataFrame:
    """Per paying user over all rows: counts, expiry and non-cancelled payment features."""
    p = parsed_payments(payments)
    valid = F.col("is_cancel") == 0
    plan = F.col("payment_plan_days")
    return p.groupBy("msno").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("is_cancel") == 1).alias("cancel_count"),
        F.count_if(F.col("is_auto_renew") == 1).alias("auto_renew_count"),
        F.max("membership_expire_date").alias("cutoff_date"),
        F.count_if(valid).alias("valid_txn_count"),
        F.max(F.when(valid, F.col("transaction_date"))).alias("_last_valid_date"),
        F.median(F.when(valid, plan)).alias("plan_days_median"),
        F.max_by(plan, F.when(valid & plan.isNotNull() & F.col("transaction_date").isNotNull(),
                              F.struct("transaction_date", "txn_seq"))).alias("last_plan_days"),
        F.avg(F.when(valid, F.col("plan_list_price"))).alias("avg_plan_price"),
    )


def txn_history_counts(payments: DataFrame) -> DataFrame:
    """Per paying user: payments, cancellations and auto-renewals over all history."""
    s = _history_stats(payments)
    return s.select(
        "msno", "txn_count", "cancel_count",
        (F.col("cancel_count") > 0).cast("int").alias("has_cancelled"),
        (F.col("cancel_count") / F.col("txn_count")).alias("cancel_ratio"),
        "auto_renew_count",
        (F.col("auto_renew_count") > 0).cast("int").alias("has_auto_renew"),
    )


def last_expiry(labels: DataFrame, payments: DataFrame) -> DataFrame:
    """Latest valid membership expiry per labelled user, over all payments."""
    s = payments.select("msno", parse_ymd("membership_expire_date").alias("d")).groupBy("msno").agg(
        F.max("d").alias("cutoff_date"))
    return _cohort(s.filter(F.col("cutoff_date").isNotNull()), labels)


def valid_txn_features(labels: DataFrame, payments: DataFrame) -> DataFrame:
    """Per labelled payer, features over non-cancelled payments.

    Recency is measured from the user's own latest expiry (`last_expiry`) to
    the latest non-cancelled payment date.
    """
    s = _history_stats(payments)
    return _cohort(s, labels).select(
        "msno", "valid_txn_count",
        F.datediff("cutoff_date", "_last_valid_date").alias("txn_recency_days"),
        "plan_days_median", "last_plan_days", "avg_plan_price")


def member_payment_profile(labels: DataFrame, members: DataFrame, payments: DataFrame) -> DataFrame:
    """Raw member attributes beside whole-history payment counts and valid-payment features."""
    s = _history_stats(payments)
    hist = s.select(
        "msno", "txn_count", "cancel_count",
        (F.col("cancel_count") > 0).cast("int").alias("has_cancelled"),
        "auto_renew_count",
        (F.col("auto_renew_count") > 0).cast("int").alias("has_auto_renew"),
        "valid_txn_count",
        F.datediff("cutoff_date", "_last_valid_date").alias("txn_recency_days"),
        "plan_days_median", "last_plan_days", "avg_plan_price")
    return (labels.select("msno", "is_churn")
            .join(members.select("msno", "city", "bd", "gender", "registered_via"), "msno", "left")
            .join(hist, "msno", "left"))
