"""Small hand-built tables for edge cases; every row is made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from churnwise.sources.schemas import SCHEMAS

LABELS = [("a", 0), ("b", 1), ("c", 0), ("d", 1)]

MEMBERS = [
    ("a", 1, 0, "male", 7, "20170131"),
    ("b", 1, 101, None, 7, "20170305"),
    ("c", 1, 100, "female", 7, "20171340"),
    ("z", 1, 30, "male", 7, "20150101"),
]

# txn_seq, msno, method, plan days, list, paid, auto-renew, date, expiry, cancel
PAYMENTS = [
    (1, "a", 1, 30, 149, 149, 1, "20170220", "20170322", 0),
    (2, "a", 1, 90, 447, 400, 0, "20170101", "20170401", 0),
    (3, "a", 1, 30, 149, 149, 1, "20170301", "20170331", 1),
    (4, "b", 1, 30, 99, 120, 1, "20170228", "20170330", 1),
    (5, "c", 1, 30, 149, 149, 1, "20170129", "20170228", 0),
    (6, "c", 1, 7, 35, None, None, "20170129", "20170205", 0),
    (7, "d", 1, 30, 149, 149, 1, "20170230", "20170330", 0),
    (8, "z", 1, 30, 149, 149, 1, "20150101", "20150131", 0),
]

# msno, date, num_25, num_50, num_75, num_985, num_100, num_unq, total_secs, loaded_at
LOGS = [
    ("a", "20170301", 1, 0, 0, 0, 3, 4, 100.0),
    ("a", "20170310", 0, 1, 1, 0, 2, 3, 200.0),
    ("a", "20170311", 0, 0, 0, 1, 1, 2, 300.0),
    ("a", "20170331", 0, 0, 0, 0, 10, 7, 400.0),
    ("b", "20170325", 2, 0, 0, 0, 0, 2, 50.0),
    ("c", "20170301", 0, 0, 0, 0, 0, 0, 0.0),
    ("c", "20170324", 0, 0, 0, 0, 5, 5, 600.0),
    ("z", "20170401", 1, 0, 0, 0, 0, 1, 10.0),
]

# Tied scores with a known ROC AUC of 0.875 and average precision of 0.770833.
METRIC_SCORES = [("u0", 0.9, 1), ("u1", 0.8, 1), ("u2", 0.8, 0), ("u3", 0.6, 1), ("u4", 0.5, 0),
                 ("u5", 0.5, 1), ("u6", 0.3, 0), ("u7", 0.2, 0), ("u8", 0.1, 0), ("u9", 0.1, 0)]


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[tuple]]) -> str:
    import datetime

    for name, rows in tables.items():
        schema = SCHEMAS[name]
        if name == "listening_logs":
            rows = [r + (datetime.datetime(2017, 4, 2, 0, 0, i),) if len(r) == 9 else r for i, r in enumerate(rows)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def edge_tables(spark: SparkSession, root: str, **overrides) -> str:
    tables = {"churn_labels": LABELS, "member_profiles": MEMBERS, "payment_events": PAYMENTS, "listening_logs": LOGS}
    tables.update(overrides)
    return write_tables(spark, root, tables)


def metric_tables(spark: SparkSession, root: str) -> str:
    return write_tables(spark, root, {
        "churn_labels": [(m, y) for m, _, y in METRIC_SCORES],
        "model_scores": [("m", m, s) for m, s, _ in METRIC_SCORES],
    })
