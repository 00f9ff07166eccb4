"""Learner jobs: single fits, loss curves, comparisons and the recursive forecasts.

All of them are views of a :class:`ForecastRun`, so fits are shared: the
validation fit of month 25 with the deep preset, for instance, serves the
deep-tree fit, the loss curve, the learner comparison, the one-month
forecast and the recursive forecast alike.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import clip_round
from panelcast.functions.metrics import forecast_score
from panelcast.operators import boosting
from panelcast.operators.split import role_bounds
from panelcast.plans.forecast import ForecastRun
from panelcast.plans.ingest import validate_feeds
from panelcast.plans.panel_jobs import write_joined_panel
from panelcast.sources.csv_io import export_forecasts
from panelcast.sources.store import new_run_dir

log = logging.getLogger(__name__)


def _fit_output(run: ForecastRun, m: int) -> DataFrame:
    rows = run.spark.read.parquet(run.valid_result(m)["path"])
    return rows.select(*run.spec.series_keys, F.col("label").cast("long"), "pred",
                       F.col("pred_count").cast("long"))


def _report(run: ForecastRun, name: str, df: DataFrame) -> None:
    path = new_run_dir(f"{run.log.base}/report_{name}")
    df.coalesce(1).write.parquet(path)


def _single_fit(spark, data_dir, preset, target, spec) -> DataFrame:
    run = ForecastRun(spark, data_dir, preset, spec)
    out = _fit_output(run, target)
    score = forecast_score(out.withColumnRenamed("pred_count", "p"), "model", pred="p", label="label")
    _report(run, f"valid_score_{target}", score)
    return out


def squared_loss_boosting_fit(spark: SparkSession, data_dir: str, target: int = 25,
                              spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Shallow squared-loss preset fitted on the training months, predicting the validation month."""
    return _single_fit(spark, data_dir, boosting.SQUARED, target, spec)


def gamma_loss_boosting_fit(spark: SparkSession, data_dir: str, target: int = 25,
                            spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Gamma-loss preset on string-sorted codes, predicting the validation month (all > 0)."""
    return _single_fit(spark, data_dir, boosting.GAMMA, target, spec)


def deep_tree_boosting_fit(spark: SparkSession, data_dir: str, target: int = 25,
                           spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Deep-tree preset (675 depth-10 trees) fitted on the training months, scoring validation."""
    return _single_fit(spark, data_dir, boosting.DEEP, target, spec)


def early_stopping_round(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per target month: the best round under patience 100, rounds grown and the refit budget."""
    run = ForecastRun(spark, data_dir, boosting.SQUARED, spec)
    run.base_panel()
    run.start_valid_fits(list(spec.targets))
    rows = []
    for m in spec.targets:
        r = run.valid_result(m)
        losses = r["valid_losses"]
        rows.append((m, r["best_round"], r["rounds_run"], r["best_round"] + boosting.SQUARED.refit_extra,
                     float(losses[r["best_round"] - 1])))
    return spark.createDataFrame(
        rows, "target int, best_round int, rounds_run int, refit_trees int, best_valid_loss double")


def validation_loss_curve(spark: SparkSession, data_dir: str, target: int = 25,
                          spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Train and validation RMSE after each round of the deep-tree fit, as data."""
    run = ForecastRun(spark, data_dir, boosting.DEEP, spec)
    r = run.valid_result(target)
    if r.get("train_losses"):
        # The boosting loop recorded both curves (mean squared errors) as it ran.
        tr, va = r["train_losses"], r["valid_losses"]
    else:
        model = boosting.load_model(r["model"])
        lo, hi = role_bounds(target, spec)["train"]
        fp = run.features(run.step_panel(None), F.col("mt").between(lo, hi))
        train = run._fit_input(run._rows(fp, target, "train"))
        valid = run._fit_input(run._rows(fp, target, "valid"))
        tr = model.evaluateEachIteration(train, "squared")
        va = model.evaluateEachIteration(valid, "squared")
        train.unpersist()
        valid.unpersist()
    rows = [(i + 1, float(a) ** 0.5, float(b) ** 0.5) for i, (a, b) in enumerate(zip(tr, va))]
    return spark.createDataFrame(rows, "round int, train_rmse double, valid_rmse double")


def batch_prediction(spark: SparkSession, data_dir: str, target: int = 25,
                     spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The deep-tree refit on months 13-24 applied to every panel row, raw and rounded."""
    run = ForecastRun(spark, data_dir, boosting.DEEP, spec, targets=(target,))
    run.refit_step(target, None)
    note = json.loads(run.log.finished()[run.refit_name(target)][1])
    model = boosting.load_model(note["model"])
    lo, hi = role_bounds(target, spec)["refit"]
    fp = run.features(run.step_panel(None), F.col("mt").between(lo, hi))
    pred = boosting.predict(model, fp)
    return pred.select("id", *spec.series_keys, "mt", "pred", clip_round("pred").alias("pred_count"))


def learner_comparison(spark: SparkSession, data_dir: str, target: int = 25,
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Grouped validation score of the three presets on the same time split."""
    parts = []
    for preset in (boosting.SQUARED, boosting.GAMMA, boosting.DEEP):
        run = ForecastRun(spark, data_dir, preset, spec)
        r = run.valid_result(target)
        rows = spark.read.parquet(r["path"])
        s = forecast_score(rows, "model", pred="pred_count", label="label")
        parts.append(s.select(F.lit(preset.name).alias("preset"), F.col("n_groups").alias("n_models"),
                              "score", F.lit(int(r["best_round"])).cast("int").alias("trees_used")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recursive_validation_scores(spark: SparkSession, data_dir: str,
                                spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The grouped validation score of every target month of the deep-tree forecast."""
    return ForecastRun(spark, data_dir, boosting.DEEP, spec).validation_scores()


def one_month_forecast(spark: SparkSession, data_dir: str, target: int = 25,
                       preset: boosting.BoostingPreset = boosting.DEEP,
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Forecast one target month from real history: fit, score, refit, predict, clip and round."""
    run = ForecastRun(spark, data_dir, preset, spec, targets=(target,))
    scores = run.validation_scores()
    out = run.refit_step(target, None)
    means = out.agg(F.avg("pred").alias("test_pred_mean"), F.count(F.lit(1)).alias("n_test"))
    _report(run, f"one_month_{target}_scores", scores)
    _report(run, f"one_month_{target}_forecast_means", means)
    return out.select("id", F.col("value").cast("long").alias("forecastVolum"))


def _recursive(spark, data_dir, preset, spec, job: str) -> DataFrame:
    run = ForecastRun(spark, data_dir, preset, spec)
    inp = run.inputs
    if "inputs_checked" not in run.log.finished():
        qpath = new_run_dir(f"{run.log.base}/quarantine")
        validate_feeds(inp, qpath)
        write_joined_panel(inp.joined, new_run_dir(f"{run.log.base}/joined_panel"))
        run.log.record("inputs_checked", qpath)
    rows = run.run()
    scores = run.validation_scores()
    stops = [(m, run.valid_result(m)["best_round"]) for m in run.targets]
    _report(run, "validation_scores", scores)
    _report(run, "stopping_rounds", spark.createDataFrame(stops, "target int, best_round int"))
    out = rows.select("id", F.col("value").cast("long").alias("forecastVolum"))
    path = new_run_dir(f"{run.log.base}/output")
    out.write.parquet(path)
    stored = spark.read.parquet(path)
    export_forecasts(stored, f"{path}_csv")
    log.info("%s forecasts written to %s", job, path)
    return stored


def recursive_sales_forecast(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The whole job: recursive deep boosted-tree forecasts for every request of months 25-28."""
    return _recursive(spark, data_dir, boosting.DEEP, spec, "recursive_sales_forecast")


def recursive_forecast_squared_loss(spark: SparkSession, data_dir: str,
                                    spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The whole forecast with the shallow squared-loss preset and early stopping."""
    return _recursive(spark, data_dir, boosting.SQUARED, spec, "recursive_forecast_squared_loss")


def recursive_forecast_gamma_loss(spark: SparkSession, data_dir: str,
                                  spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The whole forecast with the gamma-loss preset on string-sorted codes."""
    return _recursive(spark, data_dir, boosting.GAMMA, spec, "recursive_forecast_gamma_loss")


def recursive_forecast_backtest(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The deep-tree recursion with the origin moved back four months, scored against real sales."""
    targets = tuple(m - 4 for m in spec.targets)
    run = ForecastRun(spark, data_dir, boosting.DEEP, spec, targets=targets, hide_from=targets[0])
    rows = run.run().where(F.col("truth").isNotNull())
    s = forecast_score(rows, "model", pred="value", label="truth", by=["mt"])
    return s.select(F.col("mt").cast("int").alias("month_index"), F.col("n_groups").alias("n_models"),
                    "score")

