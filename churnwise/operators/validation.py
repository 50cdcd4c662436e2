"""Row validation for raw deliveries: clean rows out, bad rows quarantined with a reason.

Each row gets the first reason that applies; rows delivered twice are
validated separately.  Clean rows carry parsed dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions import parse_ymd
from churnwise.sources.schemas import LOG_COUNTS

OK = "ok"


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, bad in checks:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr.otherwise(F.lit(OK))


def classify_payments(payments: DataFrame) -> DataFrame:
    d, e = parse_ymd("transaction_date"), parse_ymd("membership_expire_date")
    others = [c for c in payments.columns if c not in ("transaction_date", "membership_expire_date")]
    any_null = F.lit(False)
    for c in others:
        any_null = any_null | F.col(c).isNull()
    reason = _first_reason([
        ("bad_transaction_date", d.isNull()),
        ("bad_expire_date", e.isNull()),
        ("expire_before_payment", e < d),
        ("null_field", any_null),
    ])
    return payments.select("*", reason.alias("reason"))


def clean_payments(classified: DataFrame) -> DataFrame:
    cols = [parse_ymd(c).alias(c) if c in ("transaction_date", "membership_expire_date") else F.col(c)
            for c in classified.columns if c != "reason"]
    return classified.filter(F.col("reason") == OK).select(*cols)


def classify_logs(logs: DataFrame) -> DataFrame:
    counts = [*LOG_COUNTS, "num_unq"]
    null_count, neg_count = F.lit(False), F.lit(False)
    for c in counts:
        null_count = null_count | F.col(c).isNull()
        neg_count = neg_count | (F.col(c) < 0)
    reason = _first_reason([
        ("bad_date", parse_ymd("date").isNull()),
        ("null_secs", F.col("total_secs").isNull()),
        ("negative_secs", F.col("total_secs") < 0),
        ("null_count", null_count),
        ("negative_count", neg_count),
    ])
    return logs.select("*", reason.alias("reason"))


def clean_logs(classified: DataFrame) -> DataFrame:
    cols = [parse_ymd(c).alias(c) if c == "date" else F.col(c) for c in classified.columns if c != "reason"]
    return classified.filter(F.col("reason") == OK).select(*cols)


def reason_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("msno").alias("users"))
