"""Raw table readers: missing inputs, CSV deliveries, NULL keys."""

import os

import pytest
from pyspark.errors import PySparkException

from churnwise.plans import jobs
from churnwise.sources import read_table, write_table
from churnwise.sources.tables import MissingInputError

import fixtures


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path), "churn_labels")


def test_csv_delivery_gives_the_same_features(spark, tmp_path):
    pq = fixtures.edge_tables(spark, str(tmp_path / "pq"))
    csv_dir = str(tmp_path / "csv")
    for name in ("churn_labels", "member_profiles", "payment_events", "listening_logs"):
        rows = write_table(read_table(spark, pq, name).coalesce(1), os.path.join(csv_dir, f"{name}.csv"), fmt="csv")
        assert rows == read_table(spark, pq, name).count()
    a = {r.msno: r for r in jobs.build_features_v2(spark, pq).collect()}
    b = {r.msno: r for r in jobs.build_features_v2(spark, csv_dir).collect()}
    assert a == b


def test_null_key_is_rejected_at_the_read(spark, tmp_path):
    # A made-up label row without a user id.
    d = fixtures.write_tables(spark, str(tmp_path), {"churn_labels": fixtures.LABELS + [(None, 1)]})
    with pytest.raises(PySparkException):
        read_table(spark, d, "churn_labels").collect()
