"""Forests: all ways to grow a tree agree, with a plain search too.  All rows are made up for the test."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from churnwise.operators import forests
from churnwise.operators import models as MD


@pytest.fixture(scope="module")
def users(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=1200), rng.integers(0, 3, 1200), rng.exponential(size=1200), np.ones(1200)])
    x[::50, 2] = np.nan
    y = (x[:, 0] + x[:, 1] + rng.normal(scale=0.5, size=1200) > 1.5).astype(int)
    df = spark.createDataFrame([(f"u{i}", int(c), float(c), float(1 + c), v.tolist()) for i, (c, v) in enumerate(zip(y, x))],
                               "msno string, is_churn int, label double, w double, x array<double>")
    return df.withColumn("features", array_to_vector("x")).repartition(3, "msno").sortWithinPartitions("msno").cache()


def scores(model, users):
    return {r.msno: r.score for r in MD.positive_probability(model, users).collect()}


def test_trees_do_not_depend_on_where_they_grow(users):
    how = {"numTrees": 6, "maxDepth": 6, "minInstancesPerNode": 5, "seed": 42}
    together, apart = (forests.fit(users, "w", node_rows=n, **how) for n in (10 ** 6, 0))
    for a, b in zip(together.trees, apart.trees):
        assert a.nodes[["id", "feature", "bin"]].tolist() == b.nodes[["id", "feature", "bin"]].tolist()
    a, b = scores(together, users), scores(apart, users)
    assert len(a) == 1200 and max(abs(a[k] - b[k]) for k in a) < 1e-6
    assert together.importances[3] == 0 and abs(together.importances.sum() - 1) < 1e-9
    assert together.importances[:2].sum() > 0.8


def test_best_split_equals_a_plain_search():
    rng = np.random.default_rng(5)
    x, y = rng.integers(0, 6, (3, 200)).astype("uint8"), rng.integers(0, 2, 200)
    w, times = rng.random(200).astype("float32"), rng.integers(1, 3, 200).astype("uint8")
    growth = forests.Growth(3, 3, 1, 20, 1)
    root = forests.grow(0, 1, x, y, w, times, growth)[0]

    def impurity(rows):
        one, all_ = w[rows & (y == 1)].sum(dtype="float64"), w[rows].sum(dtype="float64")
        return 2 * one * (all_ - one) / all_

    every = np.ones(200, dtype=bool)
    gains = {(f, b): impurity(every) - impurity(x[f] <= b) - impurity(x[f] > b) for f in range(3) for b in range(5)
             if min(times[x[f] <= b].sum(), times[x[f] > b].sum()) >= 20}
    best = max(gains, key=gains.get)
    assert (root["feature"], root["bin"]) == best and root["gain"] == pytest.approx(gains[best], rel=1e-4)


def test_a_preset_names_its_importances(users):
    preset = MD.Preset("f", "forest", {"numTrees": 3, "maxDepth": 3, "featureSubsetStrategy": "sqrt", "seed": 42}, weight="w")
    found = dict(MD.importances(MD.fit(preset, users), ("signal", "level", "noise", "constant")))
    assert found["constant"] == 0 and sum(found.values()) == pytest.approx(1)
    assert found["signal"] + found["level"] > found["noise"]
