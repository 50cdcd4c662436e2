"""Churn classifiers on Spark MLlib.

Feature tables become a `features` vector only at the model boundary.
Training sets are joined with their split and class weights once, persisted
and reused by every fit.  Only model parameters, per-round losses and the
chosen round reach the Spark driver; scores stay distributed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import SEED
from churnwise.operators import boosting, forests
from churnwise.operators.explanations import Leaf, leaves


def training_frame(features: DataFrame, split: DataFrame, weights: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
    """msno, label, feature vector, split and both class weights per labelled user."""
    vec = VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="keep")
    w = weights.select("is_churn", F.col("balanced_weight").alias("w_balanced"), F.col("positive_weight").alias("w_positive"))
    j = (features.join(split.select("msno", "split"), "msno")
         .join(F.broadcast(w), "is_churn", "left")
         .select("msno", "is_churn", "split", F.col("is_churn").cast("double").alias("label"),
                 F.coalesce("w_balanced", F.lit(1.0)).alias("w_balanced"),
                 F.coalesce("w_positive", F.lit(1.0)).alias("w_positive"),
                 F.lit(1.0).alias("w_one"), *feature_cols))
    return vec.transform(j).select("msno", "is_churn", "split", "label", "w_balanced", "w_positive", "w_one", "features")


def positive_probability(model, df: DataFrame) -> DataFrame:
    """Churn probability per row (the positive class of the model's probability vector)."""
    if isinstance(model, (BoostedPrefix, boosting.Boosted, forests.Forest)):
        return model.score(df).select("msno", "is_churn", "score")
    return model.transform(df).select("msno", "is_churn", vector_to_array("probability")[1].alias("score"))


@dataclass(frozen=True)
class BoostedPrefix:
    """The first `rounds` trees of a fitted boosting model, used as a model of its own.

    A boosted classifier's margin is the weighted sum of its trees'
    predictions and its probability is 1 / (1 + exp(-2 × margin)), so the
    first rounds of a longer fit are scored directly from its trees instead
    of refitting them.  Trees are applied in chunks so plans stay small.
    """

    model: GBTClassificationModel
    rounds: int
    chunk: int = 25

    def score(self, df: DataFrame) -> DataFrame:
        trees = self.model.trees[: self.rounds]
        weights = self.model.treeWeights[: self.rounds]
        out = df.withColumn("_margin", F.lit(0.0))
        for start in range(0, len(trees), self.chunk):
            names = []
            for i in range(start, min(start + self.chunk, len(trees))):
                name = f"_tree{i}"
                t = trees[i]
                out = t.transform(out, {t.featuresCol: "features", t.predictionCol: name})
                names.append((name, weights[i]))
            total = F.col("_margin")
            for name, w in names:
                total = total + F.lit(float(w)) * F.col(name)
            out = out.withColumn("_margin", total).drop(*[n for n, _ in names])
        return out.withColumn("score", 1.0 / (1.0 + F.exp(-2.0 * F.col("_margin")))).drop("_margin")

    @property
    def featureImportances(self):
        """Impurity importances summed over the kept trees (each tree's own importances normalised)."""
        total = None
        for t in self.model.trees[: self.rounds]:
            v = t.featureImportances.toArray()
            total = v if total is None else total + v
        s = total.sum() if total is not None else 0.0
        return _DenseImportances(total / s if s > 0 else total)


@dataclass(frozen=True)
class _DenseImportances:
    values: object

    def toArray(self):
        return self.values


def save_boosted(model: GBTClassificationModel | BoostedPrefix | boosting.Boosted, facts: DataFrame, folder: str) -> None:
    """Save a boosted model, whole or cut, with a one-row table of whatever scoring needs; replaces an earlier one."""
    if isinstance(model, boosting.Boosted):
        model.save(facts.sparkSession, f"{folder}/trees")
        facts.withColumn("rounds", F.lit(None).cast("int")).write.option("ignoreNullFields", False).mode("overwrite").json(f"{folder}/facts")
        return
    whole, rounds = (model.model, model.rounds) if isinstance(model, BoostedPrefix) else (model, len(model.trees))
    whole.write().overwrite().save(f"{folder}/model")
    facts.withColumn("rounds", F.lit(rounds)).write.mode("overwrite").json(f"{folder}/facts")


def load_boosted(spark: SparkSession, folder: str) -> tuple[BoostedPrefix | boosting.Boosted, DataFrame]:
    """A saved model, cut as it was when saved, and its facts."""
    facts = spark.read.json(f"{folder}/facts")
    rounds = facts.first()["rounds"]  # NULL unless an MLlib model has to be cut
    if rounds is None:
        return boosting.Boosted.load(spark, f"{folder}/trees"), facts
    return BoostedPrefix(GBTClassificationModel.load(f"{folder}/model"), rounds), facts


def saved_leaves(spark: SparkSession, folder: str) -> list[Leaf]:
    """Leaves of a saved model's trees, with values in log-odds (twice the margin)."""
    model, _ = load_boosted(spark, folder)
    if isinstance(model, boosting.Boosted):
        return [leaf for i in range(model.rounds) for leaf in leaves(model.nodes(i), 1)]
    nodes = spark.read.parquet(f"{folder}/model/data").filter(F.col("treeID") < model.rounds).collect()  # bounded by rounds and depth
    trees: dict[int, list] = {}
    for node in nodes:
        trees.setdefault(node["treeID"], []).append(node["nodeData"])
    return [leaf for i, tree in sorted(trees.items()) for leaf in leaves(tree, 2 * model.model.treeWeights[i])]


# Presets ---------------------------------------------------------------------------------

@dataclass(frozen=True)
class Preset:
    """A named learner configuration; `weight` names the weight column, or None."""

    name: str
    kind: str
    params: dict = field(default_factory=dict)
    weight: str | None = None
    max_rounds: int | None = None
    patience: int | None = None


PRESETS = {
    "tree_d5": Preset("tree_d5", "tree", {"maxDepth": 5, "impurity": "gini", "seed": SEED}),
    "forest_d10": Preset("forest_d10", "forest", {"numTrees": 100, "maxDepth": 10, "featureSubsetStrategy": "sqrt", "seed": SEED},
                         weight="w_balanced"),
    "forest_d15": Preset("forest_d15", "forest", {"numTrees": 200, "maxDepth": 15, "minInstancesPerNode": 50,
                                                  "featureSubsetStrategy": "sqrt", "seed": SEED}, weight="w_balanced"),
    "gbt_subsampled": Preset("gbt_subsampled", "gbt", {"maxIter": 120, "stepSize": 0.08, "maxDepth": 4, "subsamplingRate": 0.5,
                                                       "seed": SEED}),
    "gbt_binned": Preset("gbt_binned", "gbt", {"stepSize": 0.06, "maxDepth": 10, "minInstancesPerNode": 50, "maxBins": 255,
                                               "seed": SEED}, weight="w_balanced", max_rounds=300, patience=20),
    "selection": Preset("selection", "gbt", {"stepSize": 0.05, "maxDepth": 6, "seed": SEED}, weight="w_balanced",
                        max_rounds=500, patience=50),
    "final": Preset("final", "gbt", {"stepSize": 0.05, "maxDepth": 8, "seed": SEED}, weight="w_balanced",
                    max_rounds=1000, patience=50),
    "gbt_pos_weighted": Preset("gbt_pos_weighted", "gbt", {"maxIter": 400, "stepSize": 0.05, "maxDepth": 6, "subsamplingRate": 0.8,
                                                           "featureSubsetStrategy": "0.8", "seed": SEED}, weight="w_positive"),
}
"""Learner settings by name.  Boosting presets with `patience` stop early on a validation set."""


def _estimator(p: Preset, **overrides):
    params = {**p.params, **overrides}
    if p.weight:
        params["weightCol"] = p.weight
    cls = {"tree": DecisionTreeClassifier, "gbt": GBTClassifier}[p.kind]
    return cls(featuresCol="features", labelCol="label", **params)


def fit(p: Preset, train: DataFrame):
    """Fit a preset without early stopping."""
    if p.kind == "forest":
        return forests.fit(train, p.weight, **p.params)
    return _estimator(p).fit(train)


def fit_logistic(train: DataFrame, n_rows: int, max_iter: int = 1000):
    """L2 logistic regression minimising 0.5 × |coefficients|² + Σ log loss (intercept unpenalised).

    Spark minimises mean log loss + regParam / 2 × |coefficients|², so
    regParam = 1 / n gives the same optimum; standardisation is off so the
    penalty applies to the raw coefficients.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=1.0 / max(1, n_rows),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-10)
    return lr.fit(train)


# Early stopping --------------------------------------------------------------------------

def stop_round(losses: list[float], patience: int) -> int | None:
    """First round s (1-based) after which `patience` rounds brought no new best; None if never."""
    best, best_round = float("inf"), 0
    for r, loss in enumerate(losses, start=1):
        if loss < best:
            best, best_round = loss, r
        if r - best_round >= patience:
            return r
    return None


def best_round(losses: list[float]) -> int:
    """Round with the smallest loss, the earliest on ties (1-based)."""
    return min(range(len(losses)), key=lambda i: (losses[i], i)) + 1


@dataclass
class EarlyStopped:
    model: boosting.Boosted
    losses: list[float]
    best_round: int


def fit_with_patience(p: Preset, train: DataFrame, valid: DataFrame, max_rounds: int | None = None,
                      patience: int | None = None) -> EarlyStopped:
    """Boost until `patience` rounds bring no lower validation log loss, then keep the best round.

    MLlib boosting has neither patience-based stopping nor a warm start, and
    exchanges counts for each level of each tree, so these presets grow in
    `operators.boosting`.  The loss on validation users is unweighted.
    """
    max_rounds = max_rounds or p.max_rounds
    patience = patience or p.patience
    model, losses = boosting.fit(_estimator(p, maxIter=max_rounds), train, valid, lambda found: stop_round(found, patience) is not None)
    kept = losses[:stop_round(losses, patience)]
    best = best_round(kept)
    return EarlyStopped(model.first(best), kept, best)


def importances(model, feature_cols: tuple[str, ...]) -> list[tuple[str, float]]:
    """Impurity-based importances by feature name (they sum to 1 unless the model never splits).

    A boosted model's are always averaged over its trees, each tree's summing
    to 1, whether or not early stopping has shortened it.
    """
    if isinstance(model, GBTClassificationModel):
        model = BoostedPrefix(model, len(model.trees))
    if isinstance(model, boosting.Boosted):
        return [*zip(feature_cols, model.importances(len(feature_cols)).tolist())]
    v = model.importances if isinstance(model, forests.Forest) else model.featureImportances.toArray()
    return [(f, float(v[i])) for i, f in enumerate(feature_cols)]
