"""Recursive multi-month forecasting with boosted trees.

For each target month m in turn: build the label lags on the current panel,
fit on months start..m-offset-1, score the validation month m-offset, refit
on start..m-1 and predict month m. The clipped, rounded forecasts are merged
into the panel by series-month, so they serve as sales and labels for the
months after m. Covariates are never extended past the history.

Work is organised as steps of one *forecast run* (data folder, preset and
origin). Each finished step is stored in the shared checkpoint folder and
logged, with its fitted model, so that

* a stopped run resumes from its last finished month with the same output;
* every query over the same run (validation scores, one-month forecast,
  loss curves, batch predictions, learner comparison) reuses the same fits
  instead of training again;
* the validation fits, which depend only on real history, can run in
  parallel threads while the refits proceed month by month.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import clip_round
from panelcast.operators import boosting
from panelcast.operators.encoding import apply_codes, natural_order_codes, string_sorted_codes
from panelcast.operators.features import with_feature_vector
from panelcast.operators.joins import lookup_join
from panelcast.operators.lags import add_lags
from panelcast.operators.split import role_bounds
from panelcast.plans.common import Inputs
from panelcast.sources.store import StepLog, job_dir, new_run_dir, write_step
from panelcast.sources.tables import feeds_signature

log = logging.getLogger(__name__)

CATEGORIES = ("adcode", "bodyType", "model", "regMonth")


def apply_forecasts(panel: DataFrame, forecasts: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                    value: str = "value") -> DataFrame:
    """Write forecasts into sales and label of the matching future rows, by series-month.

    ``forecasts`` holds one row per (series keys, mt). Rows that are not
    future rows, or have no forecast, keep their values; repeated requests
    for one series-month all receive the value. Applying the same forecasts
    twice gives the same panel.
    """
    keys = [*spec.series_keys, "mt"]
    f = forecasts.select(*keys, F.col(value).cast("long").alias("_fc"))
    hit = F.col("is_future") & F.col("_fc").isNotNull()
    return (panel.join(f, keys, "left")
            .withColumn(spec.target_col, F.when(hit, F.col("_fc")).otherwise(F.col(spec.target_col)))
            .withColumn(spec.label_col, F.when(hit, F.col("_fc")).otherwise(F.col(spec.label_col)))
            .drop("_fc"))


def hide_months(panel: DataFrame, first_hidden: int, horizon: int = 4,
                spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Turn history rows from ``first_hidden`` on into requests: labels and covariates hidden.

    The true values stay in ``truth`` for scoring a backtest; rows past the
    moved horizon are dropped.
    """
    hidden = (F.col("mt") >= first_hidden) & ~F.col("is_future")
    out = panel.withColumn("truth", F.when(hidden, F.col(spec.target_col)))
    for c in (spec.target_col, spec.label_col, "popularity", "carCommentVolum", "newsReplyVolum"):
        out = out.withColumn(c, F.when(hidden, F.lit(None)).otherwise(F.col(c)))
    return out.where(F.col("mt") < first_hidden + horizon).withColumn(
        "is_future", F.col("is_future") | hidden)


@dataclass
class ForecastRun:
    """One recursive forecast over a data folder with one preset; steps are stored and reused."""

    spark: SparkSession
    data_dir: str
    preset: boosting.BoostingPreset
    spec: PanelSpec = DEFAULT_SPEC
    targets: tuple[int, ...] = DEFAULT_SPEC.targets
    hide_from: int | None = None
    parallel_fits: int = 4
    _base: DataFrame | None = field(default=None, init=False, repr=False)
    _futures: dict = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self):
        self.inputs = Inputs(self.spark, self.data_dir, self.spec)
        # Validation fits never see feedback, so they are shared by every run
        # over the same data, preset and origin; refits are named by the month
        # their feedback chain starts from.
        key = (self.data_dir, feeds_signature(self.spark, self.data_dir), self.preset, self.hide_from, self.spec)
        self.log = StepLog(self.spark, job_dir(self.spark, "forecast_run", *key))

    # ---- panel and features -------------------------------------------------
    def base_panel(self) -> DataFrame:
        """Feature panel with covariate lags, computed once and stored for the whole run."""
        if self._base is None:
            done = self.log.finished()
            if "base" in done:
                self._base = self.spark.read.parquet(done["base"][0])
            else:
                p = self.inputs.feature_panel
                if self.hide_from is not None:
                    p = hide_months(p, self.hide_from, len(self.targets), self.spec)
                else:
                    p = p.withColumn("truth", F.lit(None).cast("long"))
                cov_lags = tuple((c, n) for c, n in self.spec.lags if c != self.spec.label_col)
                p = add_lags(p, cov_lags, self.spec).withColumn("is_train_value", ~F.col("is_future"))
                p = self._encode(p)
                path = new_run_dir(f"{self.log.base}/base")
                p.write.parquet(path)
                self.log.record("base", path)
                self._base = self.spark.read.parquet(path)
        return self._base

    def _encode(self, p: DataFrame) -> DataFrame:
        if self.preset.category_coding == "string_sorted":
            codes = string_sorted_codes(p, CATEGORIES)
            return apply_codes(p, codes, CATEGORIES, suffix="_code", null_text="nan")
        codes = natural_order_codes(p, "is_train_value", CATEGORIES)
        return apply_codes(p, codes, CATEGORIES, suffix="_code")

    def step_panel(self, forecasts: DataFrame | None) -> DataFrame:
        """Base panel with earlier forecasts fed back and label lags rebuilt."""
        p = self.base_panel()
        if forecasts is not None:
            p = apply_forecasts(p, forecasts, self.spec)
        label_lags = tuple((c, n) for c, n in self.spec.lags if c == self.spec.label_col)
        return add_lags(p, label_lags, self.spec)

    def features(self, panel: DataFrame, fit_filter) -> DataFrame:
        """Vectorised panel for one fit.

        Under the unordered coding every category becomes the mean label of its
        value over the fit rows of earlier months, whatever its number of
        values: no row sees its own label, and histograms stay small.
        """
        out, cols = panel, [self.spec.year_col, *self.spec.lag_names()]
        if self.preset.category_coding != "unordered":
            return with_feature_vector(out, [*cols, *(f"{c}_code" for c in CATEGORIES)], {}, self.spec.missing_fill)
        label = F.when(fit_filter, F.col(self.spec.label_col).cast("double"))
        prior = panel.agg(F.avg(label)).first()[0] or 0.0
        for c in CATEGORIES:
            code = f"{c}_code"
            earlier = Window.partitionBy(code).orderBy("mt").rangeBetween(Window.unboundedPreceding, -1)
            cells = panel.groupBy(code, "mt").agg(F.sum(label).alias("_sum"), F.count(label).alias("_n"))
            known = F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0))
            mean = (known + F.lit(prior)) / (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1)
            out = lookup_join(out, cells.select(code, "mt", mean.alias(f"{c}_mean")), [code, "mt"])
            out = out.withColumn(f"{c}_mean", F.coalesce(f"{c}_mean", F.lit(prior)))
        return with_feature_vector(out, [*cols, *(f"{c}_mean" for c in CATEGORIES)], {}, self.spec.missing_fill)

    # ---- fits ---------------------------------------------------------------
    def _rows(self, fp: DataFrame, m: int, role: str) -> DataFrame:
        lo, hi = role_bounds(m, self.spec)[role]
        rows = fp.where(F.col("mt").between(lo, hi))
        if role in ("train", "refit", "valid"):
            rows = rows.where(F.col(self.spec.label_col).isNotNull())
            if self.preset.loss == "gamma" and role != "valid":
                rows = rows.where(F.col(self.spec.label_col) > 0)
        return rows

    def _fit_input(self, rows: DataFrame, rows_per_partition: int = 200_000) -> DataFrame:
        """Fit rows, cached, in as many partitions as their count needs."""
        sel = rows.select("features", F.col(self.spec.label_col).cast("double").alias("label"))
        n = sel.count()
        return sel.repartition(max(1, -(-n // rows_per_partition))).cache()

    def _save_model(self, result: boosting.FitResult, step: str) -> str:
        path = new_run_dir(f"{self.log.base}/{step}_model")
        if isinstance(result.model, GBTRegressionModel):
            result.model.write().save(path)
        else:
            result.model.save(path)
        return path

    def valid_step(self, m: int) -> dict:
        """Fit on train months, predict the validation month; stored as step ``valid_m``."""
        step = f"valid_{m}"
        done = self.log.finished()
        if step in done:
            return {"path": done[step][0], **json.loads(done[step][1])}
        lo, hi = role_bounds(m, self.spec)["train"]
        panel = self.step_panel(None)
        fp = self.features(panel, F.col("mt").between(lo, hi))
        fp = fp.cache()
        train = self._fit_input(self._rows(fp, m, "train"))
        valid_rows = self._rows(fp, m, "valid")
        valid = self._fit_input(valid_rows)
        result = boosting.fit(train, valid, self.preset)
        pred = boosting.predict(result, valid_rows.select(
            "id", *self.spec.series_keys, "mt", self.spec.label_col, "features"), rounds=result.best_round)
        out = pred.select(*self.spec.series_keys, "mt", F.col(self.spec.label_col).alias("label"),
                          "pred", clip_round("pred").alias("pred_count"))
        path = new_run_dir(f"{self.log.base}/{step}")
        out.write.parquet(path)
        model_path = self._save_model(result, step)
        note = {"best_round": result.best_round, "rounds_run": result.rounds_run,
                "rounds": result.rounds, "valid_losses": result.valid_losses,
                "train_losses": result.train_losses,
                "model": model_path}
        self.log.record(step, path, json.dumps(note))
        for df in (train, valid, fp):
            df.unpersist()
        log.info("%s %s: best round %s", self.preset.name, step, result.best_round)
        return {"path": path, **note}

    def start_valid_fits(self, targets: list[int]) -> None:
        """Start the validation fits of ``targets`` in background threads (once each)."""
        pending = [m for m in targets if m not in self._futures]
        if not pending:
            return
        pool = ThreadPoolExecutor(max(1, self.parallel_fits))
        for m in pending:
            self._futures[m] = pool.submit(self.valid_step, m)
        pool.shutdown(wait=False)

    def valid_result(self, m: int) -> dict:
        if m in self._futures:
            return self._futures[m].result()
        return self.valid_step(m)

    def refit_rounds(self, m: int) -> int:
        if self.preset.patience is None:
            return self.preset.max_rounds
        return self.valid_result(m)["best_round"] + self.preset.refit_extra

    def refit_name(self, m: int) -> str:
        return f"refit_{m}_from_{self.targets[0]}"

    def refit_step(self, m: int, forecasts: DataFrame | None) -> DataFrame:
        """Refit on start..m-1 with earlier forecasts fed back, predict month m; stored as ``refit_m``."""
        step = self.refit_name(m)
        done = self.log.finished()
        if step in done:
            return self.spark.read.parquet(done[step][0])
        rounds = self.refit_rounds(m)
        lo, hi = role_bounds(m, self.spec)["refit"]
        panel = self.step_panel(forecasts)
        fp = self.features(panel, F.col("mt").between(lo, hi))
        fp = fp.cache()
        refit = self._fit_input(self._rows(fp, m, "refit"))
        result = boosting.fit(refit, None, self.preset, n_rounds=rounds)
        test = fp.where((F.col("mt") == m) & F.col("is_future"))
        pred = boosting.predict(result, test)
        out = pred.select("id", *self.spec.series_keys, "mt", "truth", "pred",
                          clip_round("pred").alias("value"))
        path = new_run_dir(f"{self.log.base}/{step}")
        out.write.parquet(path)
        model_path = self._save_model(result, step)
        self.log.record(step, path, json.dumps({"rounds": rounds, "model": model_path}))
        refit.unpersist()
        fp.unpersist()
        return self.spark.read.parquet(path)

    def run(self, through: int | None = None) -> DataFrame:
        """Run (or resume) the recursion through month ``through``; returns all forecast rows."""
        targets = [m for m in self.targets if through is None or m <= through]
        self.base_panel()
        if self.parallel_fits > 1:
            self.start_valid_fits(targets)
        forecasts = None
        outputs = []
        for m in targets:
            out = self.refit_step(m, forecasts)
            outputs.append(out)
            month = out.groupBy(*self.spec.series_keys, "mt").agg(F.max("value").alias("value"))
            forecasts = month if forecasts is None else forecasts.unionByName(month)
        for m in targets:
            self.valid_result(m)
        result = outputs[0]
        for o in outputs[1:]:
            result = result.unionByName(o)
        return result

    def validation_scores(self) -> DataFrame:
        """One grouped score per target month on its validation month, with raw means."""
        self.base_panel()
        if self.parallel_fits > 1:
            self.start_valid_fits(list(self.targets))
        parts = []
        for m in self.targets:
            rows = self.spark.read.parquet(self.valid_result(m)["path"])
            parts.append(rows.withColumn("target", F.lit(m).cast("int")))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return score_with_means(rows, "target", self.spec.valid_offset)


def score_with_means(rows: DataFrame, by: str, valid_offset: int) -> DataFrame:
    """Grouped score of pred_count per ``by`` value, with the raw prediction and label means."""
    err = F.col("pred_count").cast("double") - F.col("label").cast("double")
    per_model = rows.groupBy(by, "model").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("pred").alias("_sp"),
        F.sum(F.col("label").cast("double")).alias("_sl"),
        F.sqrt(F.avg(err * err)).alias("_rmse"), F.avg(F.col("label").cast("double")).alias("_ml"))
    nrmse = F.when(F.col("_ml") != 0, F.col("_rmse") / F.col("_ml"))
    return per_model.groupBy(by).agg(
        F.count(nrmse).alias("n_models"), F.count_if(nrmse.isNull()).alias("n_skipped"),
        (F.lit(1.0) - F.avg(nrmse)).alias("score"),
        (F.sum("_sp") / F.sum("_n")).alias("pred_mean"),
        (F.sum("_sl") / F.sum("_n")).alias("label_mean")).select(
        F.col(by), (F.col(by) - valid_offset).cast("int").alias("valid_month"),
        "n_models", "n_skipped", "score", "pred_mean", "label_mean")


PANEL_STORE_COLUMNS = ["id", "province", "adcode", "model", "bodyType", "regYear", "regMonth",
                       "salesVolume", "label", "is_future", "seq", "mt"]
_PANEL_STORE = ("id long, province string, adcode int, model string, bodyType string, regYear int, regMonth int, "
                "salesVolume long, label long, is_future boolean, seq long, mt int")


def store_panel(panel: DataFrame, path: str) -> DataFrame:
    """Store a panel under ``path`` by month, so that one month can be replaced alone."""
    spark = panel.sparkSession
    run = new_run_dir(path)
    # The folder's month is a column of its own; ``mt`` stays in the files, which are read one month at a time.
    panel.select(*PANEL_STORE_COLUMNS, F.col("mt").alias("month")).write.partitionBy("month").parquet(run)
    months = [r["month"] for r in spark.read.parquet(run).select("month").distinct().collect()]
    StepLog(spark, path).record_together({f"month_{m}": f"{run}/month={m}" for m in months})
    return read_panel(spark, path)


def read_panel(spark: SparkSession, path: str, months: list[int] | None = None) -> DataFrame:
    """The panel stored at ``path``, or some of its months, each as it was last committed."""
    held = StepLog(spark, path).finished()
    steps = held if months is None else [f"month_{m}" for m in months if f"month_{m}" in held]
    files = [held[step][0] for step in steps]
    return spark.read.schema(_PANEL_STORE).parquet(*files) if files else spark.createDataFrame([], _PANEL_STORE)


def write_back_month(spark: SparkSession, path: str, forecasts: DataFrame, m: int,
                     spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Merge month ``m``'s forecasts into the stored panel, writing that month anew and no other.

    The new month counts from its record on; a write that stops before leaves
    the old one in place. Merging the same forecasts again changes nothing.
    """
    updated = apply_forecasts(read_panel(spark, path, [m]), forecasts.where(F.col("mt") == m), spec)
    write_step(spark, StepLog(spark, path), f"month_{m}", updated.select(*PANEL_STORE_COLUMNS))
    return read_panel(spark, path)
