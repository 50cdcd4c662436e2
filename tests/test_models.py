"""Model layer: stopping rule, logistic optimum, and recovery of a planted signal."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnwise.operators import evaluation as E
from churnwise.operators import models as MD


def test_stop_round_and_best_round():
    losses = [5, 4, 3, 3.5, 3.2, 3.1, 3.0, 3.3]
    assert MD.stop_round(losses, 3) == 6
    assert MD.stop_round(losses, 6) is None
    assert MD.stop_round(losses, 2) == 5
    assert MD.best_round([2, 1, 1, 3]) == 2


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: the label depends on f0 and f1 only.
    rng = np.random.default_rng(7)
    n = 3000
    x = rng.normal(size=(n, 4))
    y = ((1.5 * x[:, 0] - x[:, 1] + rng.normal(scale=0.7, size=n)) > 1.0).astype(int)
    rows = [(f"u{i}", int(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "msno string, is_churn int, f0 double, f1 double, f2 double, f3 double")
    vec = VectorAssembler(inputCols=["f0", "f1", "f2", "f3"], outputCol="features")
    return vec.transform(df).select("msno", "is_churn", F.col("is_churn").cast("double").alias("label"),
                                    F.lit(1.0).alias("w_balanced"), "features",
                                    (F.abs(F.hash("msno")) % 5 == 0).alias("is_valid")).cache()


def _auc(spark, scores):
    s = scores.select(F.lit("m").alias("model"), "msno", "is_churn", "score")
    return E.ranking_metrics(E.score_curve(s)).collect()[0].roc_auc


def test_logistic_reaches_the_penalised_optimum(spark, planted):
    train = planted.filter(~F.col("is_valid"))
    n = train.count()
    m = MD.fit_logistic(train, n)
    pdf = train.select("label", "features").toPandas()
    X = np.vstack([v.toArray() for v in pdf.features])
    y = pdf.label.to_numpy()
    w, b = m.coefficients.toArray(), m.intercept
    p = 1 / (1 + np.exp(-(X @ w + b)))
    grad_w = X.T @ (p - y) + w
    grad_b = np.sum(p - y)
    assert np.max(np.abs(grad_w)) < 1e-2 * n ** 0.5 and abs(grad_b) < 1e-2 * n ** 0.5
    assert w[0] > 0 > w[1]


def test_boosting_with_patience_recovers_signal(spark, planted):
    p = MD.Preset("t", "gbt", {"stepSize": 0.3, "maxDepth": 3, "seed": 42}, weight="w_balanced", max_rounds=16, patience=2)
    fitted = MD.fit_with_patience(p, planted.filter(~F.col("is_valid")), planted.filter(F.col("is_valid")))
    assert 1 <= fitted.best_round <= len(fitted.losses) <= 16
    assert fitted.losses[fitted.best_round - 1] == min(fitted.losses)
    auc = _auc(spark, MD.positive_probability(fitted.model, planted.filter(F.col("is_valid"))))
    assert auc > 0.85
    imp = dict(MD.importances(fitted.model, ("f0", "f1", "f2", "f3")))
    assert imp["f0"] + imp["f1"] > imp["f2"] + imp["f3"]


def test_boosting_that_goes_on_is_fitted_twice_at_most(spark, planted, monkeypatch):
    fits, estimator = [], MD._estimator
    monkeypatch.setattr(MD, "_estimator", lambda p, **k: fits.append(k["maxIter"]) or estimator(p, **k))
    p = MD.Preset("t", "gbt", {"stepSize": 0.05, "maxDepth": 2, "seed": 42}, weight="w_balanced", max_rounds=12, patience=1)
    fitted = MD.fit_with_patience(p, planted.filter(~F.col("is_valid")), planted.filter(F.col("is_valid")))
    assert fits == [12] and fitted.best_round == len(fitted.losses) == 12


def test_forest_scores_are_probabilities(spark, planted):
    m = MD.fit(MD.Preset("f", "forest", {"numTrees": 10, "maxDepth": 4, "featureSubsetStrategy": "sqrt", "seed": 42},
                         weight="w_balanced"), planted)
    s = MD.positive_probability(m, planted)
    lo, hi = s.agg(F.min("score"), F.max("score")).collect()[0]
    assert 0.0 <= lo <= hi <= 1.0
    assert _auc(spark, s) > 0.85


def test_boosted_prefix_scores_equal_a_shorter_fit(spark, planted):
    p = MD.Preset("t", "gbt", {"stepSize": 0.2, "maxDepth": 3, "seed": 42}, weight="w_balanced")
    train = planted.filter(~F.col("is_valid"))
    long_fit = MD._estimator(p, maxIter=12).fit(train)
    short_fit = MD._estimator(p, maxIter=7).fit(train)
    a = {r.msno: r.score for r in MD.positive_probability(MD.BoostedPrefix(long_fit, 7, chunk=3), planted).collect()}
    b = {r.msno: r.score for r in MD.positive_probability(short_fit, planted).collect()}
    assert a.keys() == b.keys()
    assert max(abs(a[k] - b[k]) for k in a) < 1e-9
    imp = MD.importances(MD.BoostedPrefix(long_fit, 7), ("f0", "f1", "f2", "f3"))
    assert abs(sum(v for _, v in imp) - 1.0) < 1e-9
