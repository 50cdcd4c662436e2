"""Model jobs follow their input tables."""

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from churnwise.plans import jobs, training
from churnwise.plans.features import DuplicateKeyError
from churnwise.sources.tables import NullKeyError

TABLES = ("churn_labels", "member_profiles", "payment_events")


@pytest.fixture
def folder(tmp_path, sf0001):
    """A copy without listening logs."""
    for name in TABLES:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    return tmp_path


def replace(spark, folder, name, change):
    path = str(folder / f"{name}.parquet")
    change(spark.read.parquet(path)).coalesce(1).write.mode("overwrite").parquet(str(folder / "new"))
    part = next(p for p in (folder / "new").iterdir() if p.suffix == ".parquet")
    os.replace(part, path)


def test_tree_and_logistic_need_no_logs_and_see_new_labels(spark, folder):
    before = training.train_decision_tree(spark, str(folder))
    assert {r.term for r in training.train_logistic(spark, str(folder)).collect()} >= {"intercept", "txn_count"}
    assert before.filter("score NOT BETWEEN 0 AND 1").isEmpty()
    users = before.count()
    replace(spark, folder, "churn_labels", lambda df: df.orderBy("msno").limit(60))
    after = training.train_decision_tree(spark, str(folder))
    kept = spark.read.parquet(str(folder / "churn_labels.parquet"))
    assert after.count() == 12 < users and after.join(kept, "msno", "left_anti").isEmpty()


def test_repeated_and_missing_keys_are_refused(spark, folder, sf0001):
    replace(spark, folder, "churn_labels", lambda df: df.union(df.limit(1)))
    with pytest.raises(DuplicateKeyError):
        training.train_logistic(spark, str(folder))
    shutil.copy(os.path.join(sf0001, "churn_labels.parquet"), folder)
    shutil.copy(os.path.join(sf0001, "listening_logs.parquet"), folder)
    late = lambda df: df.union(df.limit(1).withColumn("msno", F.lit(None)).withColumn("transaction_date", F.lit("20170330")).select(df.columns))
    replace(spark, folder, "payment_events", late)
    for job in (jobs.build_features_v1, training.train_logistic):
        with pytest.raises(NullKeyError):
            job(spark, str(folder))


def test_training_partitions_follow_the_users(spark, folder, monkeypatch):
    users = spark.read.parquet(str(folder / "churn_labels.parquet")).count()
    for per_partition, expected in ((users, 4), (10, math.ceil(users / 10))):
        monkeypatch.setattr(training, "USERS_PER_PARTITION", per_partition)
        lab = training.ModelLab(spark, str(folder))
        assert lab.frame("base9").rdd.getNumPartitions() == expected > 3
        lab.close()
