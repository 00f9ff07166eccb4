"""Boosted-tree learners on Spark ML, their presets and early stopping.

Three presets describe the learners a forecast can use:

* ``squared``: shallow trees (depth 5, at most 32 leaves), squared loss,
  rate 0.05, up to 2000 rounds, row sampling 0.9, feature sampling 0.7,
  at least 5 rows per leaf, early stopping with a patience of 100 rounds;
* ``gamma``: gamma deviance with a log link, depth 5, rate 0.05, up to 2000
  rounds, row sampling 0.9, feature sampling 0.7, early stopping on the
  validation RMSE, categories as string-sorted codes;
* ``deep``: 675 trees of depth 10, rate 0.01, squared loss boosted from
  the mean label, no stopping.

Every tree level is one distributed aggregation of per-node histograms, so
training scales with the cluster. Spark's own gradient boosting adds its first
tree at full weight; the presets start from the mean label instead and add every
tree at the learning rate, as single-machine boosting libraries do. That loop,
and gamma loss, which has no Spark ML implementation, are boosting written with
Spark ML trees: each round fits one regression tree (``RandomForestRegressor``
with a single tree, which gives row and feature sampling) to the residuals or to
the Newton target of the gamma deviance.

Early stopping follows the patience rule: the best round is the first round
with the lowest validation loss such that ``patience`` further rounds bring
no lower loss. Scores are carried from round to round, so boosting ends exactly
there and no tree is grown twice.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoostingPreset:
    name: str
    loss: str
    max_rounds: int
    learning_rate: float
    max_depth: int
    subsample: float = 1.0
    feature_fraction: float | None = None
    min_rows_per_leaf: int = 1
    seed: int = 2019
    patience: int | None = None
    refit_extra: int = 100
    category_coding: str = "unordered"
    max_bins: int = 32
    # Rounds between checkpoints of the boosting state: bounds the lineage a
    # lost executor forces Spark to recompute, at the price of one write.
    checkpoint_every: int = 10
    # Start from the mean label and add every tree at the learning rate, as
    # single-machine boosting libraries do; Spark's GBT adds its first tree
    # at full weight instead.
    from_mean: bool = False

    def with_rounds(self, n: int) -> "BoostingPreset":
        return replace(self, max_rounds=n)


# All presets split on Spark's 32 histogram bins. The histogram of every node is
# aggregated at each level, and more bins make a round several times slower.
SQUARED = BoostingPreset("squared", "squared", 2000, 0.05, 5, subsample=0.9, feature_fraction=0.7,
                         min_rows_per_leaf=5, seed=2019, patience=100, from_mean=True)
GAMMA = BoostingPreset("gamma", "gamma", 2000, 0.05, 5, subsample=0.9, feature_fraction=0.7,
                       seed=2019, patience=100, category_coding="string_sorted")
DEEP = BoostingPreset("deep", "squared", 675, 0.01, 10, seed=2019, from_mean=True)

PRESETS = {p.name: p for p in (SQUARED, GAMMA, DEEP)}


def best_round(losses: list[float], patience: int | None) -> tuple[int, int]:
    """(best round, rounds run) under the patience rule; rounds are counted from 1.

    Without patience every round runs and the best is the last one, as a
    fixed budget implies.
    """
    if not losses:
        raise ValueError("empty loss curve")
    if patience is None:
        return len(losses), len(losses)
    best, best_loss = 1, losses[0]
    for r, loss in enumerate(losses, start=1):
        if loss < best_loss:
            best, best_loss = r, loss
        if r - best >= patience:
            return best, r
    return best, len(losses)


def _gbt(preset: BoostingPreset, n_rounds: int, features: str, label: str,
         categorical_bins: int) -> GBTRegressor:
    strategy = "all" if preset.feature_fraction is None else str(preset.feature_fraction)
    return GBTRegressor(
        featuresCol=features, labelCol=label, predictionCol="pred", lossType="squared",
        # Spark fits each tree to twice the residual, so half the step gives the stated rate.
        maxIter=n_rounds, stepSize=preset.learning_rate / 2, maxDepth=preset.max_depth,
        subsamplingRate=preset.subsample, featureSubsetStrategy=strategy,
        minInstancesPerNode=preset.min_rows_per_leaf, seed=preset.seed,
        maxBins=max(preset.max_bins, categorical_bins), cacheNodeIds=False,
        checkpointInterval=preset.checkpoint_every)


@dataclass
class FitResult:
    model: object
    rounds: int
    best_round: int
    rounds_run: int
    valid_losses: list[float]
    train_losses: list[float] = field(default_factory=list)


def fit_squared(train: DataFrame, valid: DataFrame | None, preset: BoostingPreset,
                features: str = "features", label: str = "label",
                categorical_bins: int = 0, n_rounds: int | None = None) -> FitResult:
    """Fit a squared-loss GBT; with patience and validation rows, stop by the patience rule.

    ``valid_losses`` is the mean squared validation error after each round.
    """
    if n_rounds is not None or preset.patience is None or valid is None:
        n = n_rounds or preset.max_rounds
        model = _gbt(preset, n, features, label, categorical_bins).fit(train)
        losses = (model.evaluateEachIteration(valid, "squared") if valid is not None else [])
        b = n if not losses or preset.patience is None else best_round(list(losses), preset.patience)[0]
        return FitResult(model, n, b if n_rounds is None else n, n, list(losses))
    # Start with room for the best round to lie three patience windows in;
    # the result does not depend on the starting budget, only the work does.
    n = min(preset.max_rounds, 4 * preset.patience + 1)
    while True:
        model = _gbt(preset, n, features, label, categorical_bins).fit(train)
        losses = list(model.evaluateEachIteration(valid, "squared"))
        b, run = best_round(losses, preset.patience)
        if run < n or n >= preset.max_rounds:
            return FitResult(model, n, b, run, losses)
        n = min(preset.max_rounds, 4 * n)


def weighted_trees(trees: list, weights: list[float], features: str) -> GBTRegressionModel:
    """One model that adds up ``trees`` by ``weights``, scoring a row in a single pass."""
    context = SparkSession.getActiveSession().sparkContext
    ml = context._jvm.org.apache.spark.ml.regression
    held = context._gateway.new_array(ml.DecisionTreeRegressionModel, len(trees))
    shares = context._gateway.new_array(context._jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights, strict=True)):
        held[i], shares[i] = tree._java_obj, float(weight)
    return GBTRegressionModel(ml.GBTRegressionModel(f"trees_{uuid.uuid4().hex[:12]}", held, shares)) \
        .setFeaturesCol(features)


class TreeSumModel:
    """Additive model s(x) = init + rate * sum of trees.

    The ``log`` link predicts exp(s) (gamma loss); the ``identity`` link
    predicts s itself (squared loss boosted from the mean label).
    """

    def __init__(self, init: float, rate: float, trees: list, features: str = "features",
                 link: str = "log"):
        self.init, self.rate, self.trees, self.features, self.link = init, rate, trees, features, link

    def truncated(self, n: int) -> "TreeSumModel":
        return TreeSumModel(self.init, self.rate, self.trees[:n], self.features, self.link)

    def transform(self, df: DataFrame, pred: str = "pred") -> DataFrame:
        trees = [t.trees[0] for t in self.trees]
        total = weighted_trees(trees, [self.rate] * len(trees), self.features).setPredictionCol("_t")
        score = F.lit(self.init) + F.col("_t")
        return total.transform(df).withColumn(pred, F.exp(score) if self.link == "log" else score).drop("_t")

    def save(self, path: str) -> None:
        """Trees as one Spark ML pipeline, constants as a one-row JSON table beside it."""
        spark = SparkSession.getActiveSession()
        PipelineModel(self.trees).write().save(f"{path}/trees")
        spark.createDataFrame([(self.init, self.rate, self.features, self.link)],
                              "init double, rate double, features string, link string") \
             .coalesce(1).write.json(f"{path}/constants")

    @staticmethod
    def load(path: str) -> "TreeSumModel":
        spark = SparkSession.getActiveSession()
        c = spark.read.schema("init double, rate double, features string, link string") \
                 .json(f"{path}/constants").first()
        trees = PipelineModel.load(f"{path}/trees").stages
        return TreeSumModel(c["init"], c["rate"], list(trees), c["features"], c["link"])


def load_model(path: str):
    """A stored fit: a tree-sum model if its constants are there, otherwise a Spark GBT model."""
    spark = SparkSession.getActiveSession()
    try:
        spark.read.schema("init double").json(f"{path}/constants").first()
    except AnalysisException:
        return GBTRegressionModel.load(path)
    return TreeSumModel.load(path)


def fit_tree_sum(train: DataFrame, valid: DataFrame | None, preset: BoostingPreset,
                 features: str = "features", label: str = "label", categorical_bins: int = 0,
                 n_rounds: int | None = None) -> FitResult:
    """Boosting written with Spark ML trees, one distributed tree fit per round.

    Squared loss starts from the mean label and adds every tree, the first
    included, at the learning rate; round r fits one tree to the residuals
    y - s. Gamma loss (log link, positive labels only) starts from the log of
    the mean label; round r fits one tree to z = 1 - 1/w with weight
    w = y * exp(-s), whose weighted leaf means are the Newton steps of the
    deviance. The training and validation scores are carried as columns and
    checkpointed every few rounds, so the plan stays small however many
    rounds run. Losses are recorded after every round: mean squared error
    for squared loss, RMSE of the predicted counts for gamma loss.
    """
    gamma = preset.loss == "gamma"
    fit_src = train.where(F.col(label) > 0) if gamma else train.where(F.col(label).isNotNull())
    mean_y = fit_src.agg(F.avg(label)).first()[0]
    if mean_y is None:
        raise ValueError("no rows to fit" if not gamma else "gamma loss needs rows with a positive label")
    init = math.log(mean_y) if gamma else float(mean_y)
    limit = n_rounds or preset.max_rounds
    patience = None if n_rounds is not None else preset.patience
    rows = fit_src.select(features, F.col(label).cast("double").alias("_y"), F.lit(True).alias("_fit"))
    if valid is not None:
        rows = rows.unionByName(valid.select(features, F.col(label).cast("double").alias("_y"),
                                             F.lit(False).alias("_fit")))
    rows = rows.withColumn("_s", F.lit(init)).checkpoint(eager=True)
    strategy = "all" if preset.feature_fraction is None else str(preset.feature_fraction)
    pred = F.exp("_s") if gamma else F.col("_s")
    err2 = F.pow(pred - F.col("_y"), 2)
    trees, losses, train_losses = [], [], []
    best, best_loss = 0, float("inf")
    cached = None
    for r in range(1, limit + 1):
        if gamma:
            fit_rows = rows.where("_fit").withColumn("_w", F.col("_y") * F.exp(-F.col("_s"))) \
                           .withColumn("_z", F.lit(1.0) - F.lit(1.0) / F.col("_w"))
        else:
            fit_rows = rows.where("_fit").withColumn("_z", F.col("_y") - F.col("_s"))
        rf = RandomForestRegressor(
            featuresCol=features, labelCol="_z", predictionCol="_t", numTrees=1,
            bootstrap=False, subsamplingRate=preset.subsample, featureSubsetStrategy=strategy,
            maxDepth=preset.max_depth, minInstancesPerNode=preset.min_rows_per_leaf,
            maxBins=max(preset.max_bins, categorical_bins), seed=preset.seed + r)
        if gamma:
            rf.setWeightCol("_w")
        tree = rf.fit(fit_rows)
        trees.append(tree)
        rows = tree.transform(rows).withColumn(
            "_s", F.col("_s") + F.lit(preset.learning_rate) * F.col("_t")).drop("_t")
        if r % preset.checkpoint_every == 0:
            rows = rows.checkpoint(eager=True)
        else:
            rows = rows.cache()
        # One pass gives both losses and materialises this round's scores,
        # after which the previous round's cached copy can go.
        agg = {row["_fit"]: row["e"] for row in rows.groupBy("_fit").agg(F.avg(err2).alias("e")).collect()}
        if cached is not None:
            cached.unpersist()
        cached = rows if r % preset.checkpoint_every else None
        tr = agg.get(True)
        train_losses.append(float(math.sqrt(tr) if gamma else tr))
        if valid is not None and agg.get(False) is not None:
            err = math.sqrt(agg[False]) if gamma else agg[False]
            losses.append(float(err))
            if err < best_loss:
                best, best_loss = r, err
            if patience is not None and r - best >= patience:
                break
    if cached is not None:
        cached.unpersist()
    run = len(trees)
    if not losses or patience is None:
        best = run
    model = TreeSumModel(init, preset.learning_rate, trees, features, "log" if gamma else "identity")
    return FitResult(model, run, best, run, losses, train_losses)


def fit_gamma(train: DataFrame, valid: DataFrame | None, preset: BoostingPreset,
              features: str = "features", label: str = "label",
              n_rounds: int | None = None) -> FitResult:
    """Newton boosting of the gamma deviance with a log link (see ``fit_tree_sum``)."""
    return fit_tree_sum(train, valid, preset, features, label, n_rounds=n_rounds)


def fit(train: DataFrame, valid: DataFrame | None, preset: BoostingPreset,
        categorical_bins: int = 0, n_rounds: int | None = None) -> FitResult:
    if preset.loss == "gamma" or preset.from_mean:
        return fit_tree_sum(train, valid, preset, categorical_bins=categorical_bins, n_rounds=n_rounds)
    return fit_squared(train, valid, preset, categorical_bins=categorical_bins, n_rounds=n_rounds)


def predict(result_or_model, df: DataFrame, rounds: int | None = None, pred: str = "pred") -> DataFrame:
    """Raw predictions of a fitted learner (optionally of its first ``rounds`` trees)."""
    model = getattr(result_or_model, "model", result_or_model)
    if isinstance(model, TreeSumModel):
        m = model if rounds is None else model.truncated(rounds)
        return m.transform(df, pred)
    if rounds is not None and rounds < model.getNumTrees:
        model = weighted_trees(model.trees[:rounds], model.treeWeights[:rounds], model.getFeaturesCol())
    m = model.copy()
    m.setPredictionCol(pred)
    return m.transform(df)
