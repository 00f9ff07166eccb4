"""Backtests of the baseline forecasts on the last months of the history.

They answer two questions before a learner is trusted: for which series is a
year-old value a better guess than the recent level, and how wide is the band
that the real sales will fall into.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.plans.baselines import naive_scored_rows
from panelcast.plans.common import Inputs

BACKTEST_MONTHS = (21, 22, 23, 24)


def _mean_of_known(values: list[Column]) -> Column:
    """The rounded mean of the values that are not null, 0 if all are."""
    total = reduce(add, [F.coalesce(v, F.lit(0)) for v in values])
    known = reduce(add, [v.isNotNull().cast("int") for v in values])
    return F.when(known > 0, F.bround(total / known, 0)).otherwise(0).cast("long")


def series_errors(history: DataFrame, months: tuple[int, ...] = BACKTEST_MONTHS, window: int = 3,
                  spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series, the error of two baselines over ``months``, which follow one another.

    The moving average starts before the first of them and feeds its own
    forecasts back. A series has one value per month, so a single aggregation
    lays its months out as columns and no join is needed.
    """
    first, last = min(months), max(months)
    value = lambda m: F.max(F.when(F.col("mt") == m, F.col(spec.target_col)))
    needed = sorted({*range(first - window, last + 1), *[m - 12 for m in months]})
    wide = history.where(F.col("mt").isin(needed)).groupBy(*spec.series_keys).agg(
        *[value(m).alias(f"v{m}") for m in needed])
    for m in months:
        recent = [F.col(f"{'v' if k < first else 'f'}{k}") for k in range(m - window, m)]
        wide = wide.withColumn(f"f{m}", _mean_of_known(recent))

    scored = F.filter(F.array(*[F.struct(
        F.col(f"v{m}").alias("label"), F.col(f"f{m}").alias("average"),
        F.coalesce(f"v{m - 12}", F.lit(0)).alias("naive")) for m in months]), lambda r: r["label"].isNotNull())
    mean = lambda of: F.aggregate("_r", F.lit(0.0), lambda s, r: s + of(r)) / F.size("_r")
    squared = lambda name: lambda r: F.pow((r["label"] - r[name]).cast("double"), F.lit(2.0))
    return (wide.withColumn("_r", scored).where(F.size("_r") > 0)
            .select(*spec.series_keys, F.size("_r").cast("long").alias("n_months"),
                    mean(lambda r: r["label"].cast("double")).alias("label_mean"),
                    F.sqrt(mean(squared("average"))).alias("average_rmse"),
                    F.sqrt(mean(squared("naive"))).alias("naive_rmse"))
            .withColumn("naive_loses", F.col("naive_rmse") > F.col("average_rmse")))


def series_baseline_errors(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series, the backtest error of the moving average beside that of the seasonal naive forecast."""
    return series_errors(Inputs(spark, data_dir, spec).history, spec=spec)


def band_coverage(rows: DataFrame, low_percent: int = 10, high_percent: int = 90,
                  months: tuple[int, ...] = BACKTEST_MONTHS) -> DataFrame:
    """Per car model, how often an error lies in the quantile band of its errors in the other months.

    ``rows`` has model, mt, label and pred. Errors are whole numbers, so they
    are counted by value first; quantiles are then read off running counts,
    and a model with a large share of the rows costs as much as its distinct
    errors. The q-percent quantile of n errors has rank ceil(q * n / 100).
    """
    counts = (rows.groupBy("model", "mt", (F.col("label") - F.col("pred")).alias("error"))
              .agg(F.count(F.lit(1)).alias("n")))
    others = F.filter(F.array(*map(F.lit, months)), lambda m: m != F.col("mt"))
    pooled = (counts.select("model", "error", "n", F.explode(others).alias("judged"))
              .groupBy("model", "judged", "error").agg(F.sum("n").alias("n")))
    month = Window.partitionBy("model", "judged")
    up_to = F.sum("n").over(month.orderBy("error").rowsBetween(Window.unboundedPreceding, 0))
    ranked = pooled.select("model", "judged", "error", up_to.alias("up_to"), F.sum("n").over(month).alias("total"))
    quantile = lambda q: F.min(F.when(F.col("up_to") * 100 >= F.col("total") * q, F.col("error")))
    bands = (ranked.groupBy(F.col("model").alias("_model"), "judged")
             .agg(quantile(low_percent).alias("low"), quantile(high_percent).alias("high")))
    judged = counts.join(bands, F.col("model").eqNullSafe(F.col("_model")) & (F.col("mt") == F.col("judged")), "left")
    has_band = F.col("low").isNotNull()
    n_judged = F.sum(F.when(has_band, F.col("n")))
    return judged.groupBy("model").agg(
        F.sum("n").alias("n_rows"), F.coalesce(n_judged, F.lit(0)).alias("n_judged"),
        (F.sum(F.when(has_band, F.when(F.col("error").between(F.col("low"), F.col("high")), F.col("n")).otherwise(0)))
         / n_judged).alias("coverage"),
        (F.sum((F.col("high") - F.col("low")) * F.col("n")) / n_judged).alias("mean_width"))


def naive_band_coverage(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """How far the seasonal naive forecast's error bands can be trusted, per car model."""
    return band_coverage(naive_scored_rows(Inputs(spark, data_dir, spec).history, list(BACKTEST_MONTHS), spec))
