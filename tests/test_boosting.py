"""Boosting with trees that grow at the same time.  All rows are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from churnwise.operators import boosting
from churnwise.operators import models as MD

NAMES = ("signal", "level", "noise", "constant")
PRESET = MD.Preset("t", "gbt", {"stepSize": 0.1, "maxDepth": 3, "minInstancesPerNode": 20, "seed": 42}, weight="w", max_rounds=40, patience=5)


@pytest.fixture(scope="module")
def users(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=1500), rng.integers(0, 3, 1500), rng.exponential(size=1500), np.ones(1500)])
    x[::50, 2] = np.nan
    y = (x[:, 0] + x[:, 1] + rng.normal(scale=0.5, size=1500) > 1.5).astype(int)
    df = spark.createDataFrame([(f"u{i}", int(c), float(c), float(1 + c), v.tolist()) for i, (c, v) in enumerate(zip(y, x))],
                               "msno string, is_churn int, label double, w double, x array<double>")
    return df.withColumn("features", array_to_vector("x")).repartition(3, "msno").sortWithinPartitions("msno").cache()


@pytest.fixture(scope="module")
def fitted(users):
    return MD.fit_with_patience(PRESET, users, users)


def test_all_levels_of_a_round_are_counted_in_one_pass(users, monkeypatch):
    passes, submit = [], boosting.ThreadPoolExecutor.submit
    monkeypatch.setattr(boosting.ThreadPoolExecutor, "submit", lambda *a: passes.append(1) or submit(*a))
    rounds, depth, abreast = 20, 3, 2
    model, losses = boosting.fit(MD._estimator(PRESET, maxIter=rounds), users, users, lambda _: False)
    assert model.rounds == len(losses) == rounds
    assert len(passes) <= rounds + abreast * (depth - 1)


def test_losses_and_leaf_sizes_are_those_of_the_model(users, fitted):
    rows = MD.positive_probability(fitted.model, users).collect()
    loss = -np.mean([math.log(r.score if r.is_churn else 1 - r.score) for r in rows])
    assert len(rows) == 1500 and loss == pytest.approx(fitted.losses[fitted.best_round - 1], rel=1e-9) and loss < 0.4
    for tree in range(fitted.model.rounds):
        assert all(n["rawCount"] * 1500 > 19.9 for n in fitted.model.nodes(tree))
    found = dict(MD.importances(fitted.model, NAMES))
    assert found["constant"] == 0 and found["signal"] + found["level"] > 0.8 and sum(found.values()) == pytest.approx(1)


def test_partitions_do_not_change_the_model(users, fitted, monkeypatch):
    cuts = boosting.cut_points(users, 32)
    monkeypatch.setattr(boosting, "cut_points", lambda *_: cuts)
    again = MD.fit_with_patience(PRESET, users.coalesce(1), users)
    assert (again.model.feature == fitted.model.feature).all() and np.allclose(again.model.value, fitted.model.value, atol=1e-12)
