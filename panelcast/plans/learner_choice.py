"""Learners that finish in a few passes, and the choice between them on one time split.

Rows and inputs are those of the feature matrix. They are stored once per state
of the feeds and shared by all fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import clip_round
from panelcast.functions.metrics import forecast_score
from panelcast.operators.features import feature_names
from panelcast.operators.forest import BINS, grow_forest
from panelcast.operators.gamma import fit_gamma
from panelcast.operators.joins import lookup_join
from panelcast.operators.series import SeriesBlock, predicted_rows
from panelcast.operators.split import role_bounds
from panelcast.plans.panel_jobs import feature_matrix
from panelcast.plans.ridge_forecast import RidgeRun
from panelcast.sources.store import StepLog, job_dir, stored_step
from panelcast.sources.tables import feeds_signature, read_feed

LEARNERS = ("naive", "ridge", "gamma", "forest")


class Split:
    """The labelled rows of one target's training months and validation month."""

    def __init__(self, spark: SparkSession, data_dir: str, target: int, spec: PanelSpec):
        self.spark, self.target, self.spec = spark, target, spec
        self.bounds = role_bounds(target, spec)
        told = (data_dir, feeds_signature(spark, data_dir), target, spec)
        self.log = StepLog(spark, job_dir(spark, "learner_choice", *told))
        self.data_dir = data_dir

    def series(self) -> DataFrame:
        """The history with a row per series, from which the learners take their inputs."""
        return RidgeRun(self.spark, self.data_dir, self.spec).series()

    @cached_property
    def rows(self) -> DataFrame:
        """The same rows as they stand in the feature matrix."""
        first, last = self.bounds["train"][0], self.bounds["valid"][1]
        return stored_step(self.spark, self.log, "rows", lambda: feature_matrix(
            self.spark, self.data_dir, self.spec).where(F.col("id").isNull() & F.col("mt").between(first, last)))

    def part(self, role: str) -> DataFrame:
        return self.rows.where(F.col("mt").between(*self.bounds[role]))

    def fit(self, name: str, predict) -> DataFrame:
        """Series keys, label and ``pred`` of the validation month; the fit is stored, and its score beside it."""
        keys = [F.col(k) for k in self.spec.series_keys]
        out = stored_step(self.spark, self.log, name, lambda: predict().select(
            *keys, F.col("label").cast("long").alias("label"), "pred"))
        stored_step(self.spark, self.log, f"{name}_score", lambda: forecast_score(
            out.withColumn("pred", clip_round("pred")), "model"))
        return out


def gamma_regression_fit(spark: SparkSession, data_dir: str, target: int = DEFAULT_SPEC.targets[0],
                         spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The validation month predicted by a gamma regression: always positive, errors in proportion to sales."""
    split = Split(spark, data_dir, target, spec)

    def predict() -> DataFrame:
        first, last = split.bounds["train"]
        model = fit_gamma(split.series(), range(first, last + 1), spec=spec)
        unknown = lambda block, mt: np.full(block.size, np.nan)
        return predicted_rows(split.series(), split.bounds["valid"][0], model.predict if model else unknown, spec)

    return split.fit("gamma", predict)


def coded_series(series: DataFrame, sales: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """``series`` with its categories as numbers: car models by their first sales line, body types by their text."""
    lines = sales.groupBy("model").agg(F.min("line_no").alias("first"), F.min_by("bodyType", "line_no").alias("body"))
    codes = lines.select("model", F.row_number().over(Window.orderBy("first")).alias("model_code"),
                         F.dense_rank().over(Window.orderBy("body")).alias("body_code"))  # one row per model
    return lookup_join(series, codes, "model").withColumn("series_key", F.xxhash64(*spec.series_keys))


@dataclass(frozen=True)
class InputBins:
    """Puts the inputs of the feature matrix into bins, whose edges are quantiles of all months."""

    edges: dict[str, np.ndarray]
    spec: PanelSpec

    @classmethod
    def fitted(cls, series: DataFrame, spec: PanelSpec) -> InputBins:
        places = [i / (BINS - 1) for i in range(1, BINS - 1)]
        columns = [*(c for c, _ in spec.lags), "adcode", "model_code"]
        told = series.select("adcode", "model_code", F.inline("months")).agg(
            *[F.percentile_approx(c, places).alias(c) for c in columns]).first()
        return cls({c: np.unique([spec.missing_fill, *(told[c] or [])]) for c in columns}, spec)

    def of(self, block: SeriesBlock, mt: int) -> np.ndarray:
        """The bins of month ``mt``, in the order of ``feature_names``."""
        lags = block.past(block.derived("lag", lambda held: np.nan_to_num(held, nan=self.spec.missing_fill)), mt)
        names = [c for c, n in self.spec.lags for _ in range(n)]
        binned = [np.searchsorted(self.edges[c], lags[:, i]) for i, c in enumerate(names)]
        held = {c: block.batch.column(c).to_numpy(zero_copy_only=False) for c in ("adcode", "model_code", "body_code")}
        year, month = divmod(mt - 1, 12)
        return np.column_stack([
            np.full(block.size, year), *binned, np.searchsorted(self.edges["adcode"], held["adcode"]),
            np.minimum(held["body_code"], BINS - 1), np.searchsorted(self.edges["model_code"], held["model_code"]),
            np.full(block.size, month)]).astype(np.uint8)


def binned_rows(series: DataFrame, bins: InputBins, months: range) -> DataFrame:
    """(key, label, bins) of every row with a label in ``months``."""
    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, key = SeriesBlock(batch, bins.spec), batch.column("series_key").to_numpy()
            for mt in months:
                some = ~np.isnan(block.label(mt))
                held = [row.tobytes() for row in bins.of(block, mt)[some]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[some] ^ mt), pa.array(block.label(mt)[some]), pa.array(held, pa.binary())],
                    ["key", "label", "bins"])

    return series.mapInArrow(told, "key long, label double, bins binary")


def forest_fit(spark: SparkSession, data_dir: str, target: int = DEFAULT_SPEC.targets[0], trees: int = 50,
               depth: int = 10, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The validation month predicted by a forest whose trees grow together, level by level.

    The number of jobs follows the depth and not the number of trees. Each
    input's share in the gain of all splits is stored beside the predictions.
    """
    split = Split(spark, data_dir, target, spec)

    def predict() -> DataFrame:
        first, last = split.bounds["train"]
        series = coded_series(split.series(), read_feed(spark, data_dir, "monthly_sales"), spec)
        bins = InputBins.fitted(series, spec)
        rows = stored_step(spark, split.log, "binned", lambda: binned_rows(series, bins, range(first, last + 1)))
        names = feature_names(spec)
        mean = rows.agg(F.avg("label")).first()[0]
        forest, shares = grow_forest(rows, np.nan if mean is None else mean, len(names), trees, depth)
        stored_step(spark, split.log, "importance", lambda: spark.createDataFrame(
            list(zip(names, shares.tolist(), strict=True)), "input string, importance double"))
        return predicted_rows(series, split.bounds["valid"][0],
                              lambda block, mt: forest.predict(bins.of(block, mt)), spec)

    return split.fit("forest", predict)


def learner_choice(spark: SparkSession, data_dir: str, target: int = DEFAULT_SPEC.targets[0],
                   spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per learner: its grouped score on the validation month, and whether it is the one to use."""
    keys = list(spec.series_keys)
    split = Split(spark, data_dir, target, spec)

    def scored() -> DataFrame:
        rows = RidgeRun(spark, data_dir, spec).validation_rows().where(F.col("target") == target).select(
            *keys, "label", F.col("year_ago").cast("double").alias("naive"), F.col("pred").alias("ridge"))
        for name, fit in (("gamma", gamma_regression_fit), ("forest", forest_fit)):
            pred = fit(spark, data_dir, target, spec=spec).select(*keys, F.col("pred").alias(name))
            rows = rows.join(pred, keys, "left")
        return rows

    rows = stored_step(spark, split.log, "scored_rows", scored)
    long = rows.select("model", "label", F.inline(F.array(*[
        F.struct(F.lit(i).alias("place"), F.lit(name).alias("learner"), clip_round(name).alias("pred"))
        for i, name in enumerate(LEARNERS)])))
    scores = forecast_score(long, "model", by=["place", "learner"]).select(
        "place", "learner", F.col("n_groups").alias("n_models"), "n_skipped", "score")
    place = F.row_number().over(Window.orderBy(F.desc("score"), "place"))  # one row per learner
    return scores.select("learner", "n_models", "n_skipped", "score",
                         ((place == 1) & F.col("score").isNotNull()).alias("chosen"))
