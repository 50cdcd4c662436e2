"""Declared schemas of the raw tables.

Tables are read with these schemas instead of inferring types, so a file
whose columns drift fails at the scan rather than deep inside a job.  Dates
stay text here: they are parsed, and invalid ones detected, by
`churnwise.functions.dates.parse_ymd`.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "churn_labels": _schema(("msno", S), ("is_churn", I)),
    "member_profiles": _schema(
        ("msno", S), ("city", I), ("bd", I), ("gender", S), ("registered_via", I),
        ("registration_init_time", S),
    ),
    "payment_events": _schema(
        ("txn_seq", L), ("msno", S), ("payment_method_id", I), ("payment_plan_days", I),
        ("plan_list_price", I), ("actual_amount_paid", I), ("is_auto_renew", I),
        ("transaction_date", S), ("membership_expire_date", S), ("is_cancel", I),
    ),
    "listening_logs": _schema(
        ("msno", S), ("date", S), ("num_25", I), ("num_50", I), ("num_75", I), ("num_985", I),
        ("num_100", I), ("num_unq", I), ("total_secs", D), ("loaded_at", T.TimestampNTZType()),
    ),
    "model_scores": _schema(("model", S), ("msno", S), ("score", D)),
    "past_results": _schema(
        ("run_id", L), ("model", S), ("feature_set", S), ("n_features", I), ("roc_auc", D),
        ("average_precision", D), ("precision_at_half", D), ("recall_at_half", D),
        ("f1_at_half", D), ("recorded_on", T.DateType()),
    ),
}

TABLES = tuple(SCHEMAS)

KEYED_BY_USER = ("churn_labels", "member_profiles", "payment_events", "listening_logs", "model_scores")
"""Tables whose rows belong to a user; a NULL `msno` in them is rejected at the read."""

LOG_COUNTS = ("num_25", "num_50", "num_75", "num_985", "num_100")
"""Play-count buckets of a log row, by how much of each song was played."""
