"""Forecasting a car model's national registrations and splitting them over the requested regions.

All numbers are whole, and every division is one of whole numbers, so regional
forecasts add up to their national total exactly, at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import month_index
from panelcast.operators.joins import lookup_join
from panelcast.plans.common import Inputs
from panelcast.sources.csv_io import export_forecasts
from panelcast.sources.store import job_dir, new_run_dir


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(18,0)")


def _divided(value: Column, by: Column) -> tuple[Column, Column]:
    """(whole part, remainder) of a product of two counts divided by a count; null for a division by 0."""
    by = F.when(by != 0, by)
    rest = (value % by).cast("decimal(18,0)")
    return ((value - rest) / by).cast("decimal(18,0)"), rest


def _half_even(value: Column, by: Column) -> Column:
    whole, rest = _divided(value, by)
    return whole + F.when((2 * rest > by) | ((2 * rest == by) & (whole % 2 == 1)), 1).otherwise(0)


def series_sums(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Sales per series and target: last quarter, the same quarter a year before, last year, the month a year ago."""
    last = spec.history_months
    within = lambda low, high: F.sum(F.when(F.col("mt").between(low, high), F.col(spec.target_col)))
    ago = [F.struct(F.lit(m).alias("mt"), F.coalesce(within(m - 12, m - 12), F.lit(0)).alias("year_ago"))
           for m in spec.targets]
    return history.groupBy(*spec.series_keys).agg(
        within(last - 2, last).alias("recent"), within(last - 14, last - 12).alias("recent_before"),
        within(last - 11, last).alias("own_year"), F.array(*ago).alias("ago")
    ).select(*spec.series_keys, "recent", "recent_before", "own_year", F.inline("ago"))


def split_totals(asked: DataFrame, sums: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """``asked`` (series keys, mt) with model_total and the region's whole share of it, ``value``.

    The total is last year's month times the growth of the last quarter on the
    same quarter a year before, or a third of the last quarter where that is
    unknown. Units that whole shares leave over go to the largest fractions.
    """
    region = [k for k in spec.series_keys if k != "model"]
    parts = ["year_ago", "recent", "recent_before", "own_year"]
    rows = asked.join(sums, [*spec.series_keys, "mt"], "left").fillna(0, parts)
    totals = rows.groupBy("model", "mt").agg(*[F.sum(c).alias(c) for c in parts])
    totals = totals.select("model", "mt", F.col("own_year").alias("year"), F.when(
        F.col("recent_before") == 0, _half_even(_exact("recent"), F.lit(3).cast("decimal(18,0)"))).otherwise(
        _half_even(_exact("year_ago") * _exact("recent"), _exact("recent_before"))).alias("model_total"))
    share, rest = _divided(_exact("model_total") * _exact("own_year"), _exact("year"))
    shared = lookup_join(rows, totals, ["model", "mt"]).withColumns(
        {"share": F.coalesce(share, F.lit(0)), "rest": F.coalesce(rest, F.lit(0))})
    given = lookup_join(shared, shared.groupBy("model", "mt").agg(F.sum("share").alias("given")), ["model", "mt"])
    place = F.row_number().over(Window.partitionBy("model", "mt").orderBy(F.desc("rest"), *region))
    value = F.col("share") + F.when(place <= F.col("model_total") - F.col("given"), 1).otherwise(0)
    return given.select(*spec.series_keys, "mt", F.col("model_total").cast("long"), value.cast("long").alias("value"))


def check_totals(forecasts: DataFrame) -> None:
    """Fail when the regional values of a model and month do not add up to its total."""
    wrong = (forecasts.groupBy("model", "mt").agg(F.sum("value").alias("sum"), F.max("model_total").alias("total"))
             .where(F.col("sum") != F.col("total")).count())
    if wrong:
        raise ValueError(f"regional forecasts of {wrong} models and months do not add up to their total")


def top_down_forecast(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each request with its car model's national forecast and the region's part of it, delivered as CSV too."""
    inp = Inputs(spark, data_dir, spec)
    requests = (inp.feeds.requests.withColumn("mt", month_index(spec.year_col, spec.month_col, spec.base_year))
                .where(F.col("mt").isin(list(spec.targets))).select("id", *spec.series_keys, "mt"))
    out = new_run_dir(job_dir(spark, "top_down_forecast", data_dir))
    split = split_totals(requests.drop("id").distinct(), series_sums(inp.history, spec), spec)
    split.write.parquet(f"{out}/regions")
    split = spark.read.schema(split.schema).parquet(f"{out}/regions")
    check_totals(split)
    forecasts = requests.join(split, [*spec.series_keys, "mt"]).select(
        "id", "model_total", F.col("value").alias("forecastVolum"))
    export_forecasts(forecasts, f"{out}/delivery")
    return forecasts
