"""Shapley values of boosted trees against their definition over all sets of features."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnwise.operators import models as MD

NAMES = ("a", "b", "c", "unused")


@pytest.fixture(scope="module")
def users(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        a, b, c = rng.random(), rng.randint(0, 3), rng.random()
        rows.append((f"u{i}", float(rng.random() < (0.8 if a > 0.5 and b > 1 else 0.2 + 0.3 * c)), Vectors.dense([a, b, c, 1.0])))
    return spark.createDataFrame(rows, ["msno", "label", "features"]).withColumn("is_churn", F.col("label").cast("int"))


@pytest.fixture(scope="module")
def saved(spark, users, tmp_path_factory):
    """A model of eight rounds, saved as cut to its first six."""
    folder = str(tmp_path_factory.mktemp("model"))
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=3).fit(users)
    MD.save_boosted(MD.BoostedPrefix(model, 6), spark.createDataFrame([(1.5,)], "usage_median double"), folder)
    return model, folder


def expected_margin(nodes, at, x, known):
    """A tree's mean prediction when only the `known` features of `x` are."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right = node["leftChild"], node["rightChild"]
    if node["split"]["featureIndex"] in known:
        return expected_margin(nodes, left if x[node["split"]["featureIndex"]] <= node["split"]["leftCategoriesOrThreshold"][0] else right, x, known)
    return sum(nodes[c]["rawCount"] / node["rawCount"] * expected_margin(nodes, c, x, known) for c in (left, right))


def test_saving_again_replaces_the_model(spark, saved):
    model, folder = saved
    MD.save_boosted(model, spark.createDataFrame([(2.5,)], "usage_median double"), f"{folder}/other")
    MD.save_boosted(MD.BoostedPrefix(model, 3), spark.createDataFrame([(3.5,)], "usage_median double"), f"{folder}/other")
    loaded, facts = MD.load_boosted(spark, f"{folder}/other")
    assert loaded.rounds == 3 and [r.usage_median for r in facts.collect()] == [3.5]
