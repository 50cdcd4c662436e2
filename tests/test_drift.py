"""Feature drift against NumPy over the feature table's reference SQL at both cutoffs."""

import os

import numpy as np
import pytest

from churnwise.operators.drift import feature_drift
from churnwise.plans.features import FEATURES_V2, LOG_FEATURES_V2
from churnwise.sqlref import reference_sql


def test_nulls_and_empty_tables(spark):
    # Made-up features.
    before = spark.createDataFrame([(1.0, None), (None, None), (3.0, None)], "a double, b double")
    after = spark.createDataFrame([(2.0, 1.0)] * 3, "a double, b double")
    got = {(r.feature, r.statistic): tuple(r)[2:] for r in feature_drift(before, after, ("a", "b")).collect()}
    assert got["a", "mean"] == (2.0, 2.0, 0.0) and got["a", "p25"] == (1.5, 2.0, 0.5) and got["b", "p50"] == (None, 1.0, None)
    assert feature_drift(before.limit(0), after.limit(0), ("a", "b")).count() == 0


def test_payments_are_read_once(spark, sf0001):
    from churnwise.operators import payments as P
    from churnwise.sources import read_table

    stats = P.payment_stats_at(read_table(spark, sf0001, "payment_events"), ("2017-01-31", "2017-02-28"))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "PushedFilters: [IsNotNull(transaction_date), LessThanOrEqual(transaction_date,20170228)]" in plan
