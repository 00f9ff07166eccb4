"""Data-quality and coverage profiles of the sales panel.

Everything here is a grouped aggregation with a map-side partial step. Where
a per-series list is built, its length is bounded by the calendar (one entry
per history month), never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import delay_days, month_index, valid_sales_line
from panelcast.operators.dealing import PART
from panelcast.operators.lags import calendar_lag


def month_axis(spark: SparkSession, months: int) -> DataFrame:
    """One row per month index 1..months: the calendar every monthly report is laid on."""
    return spark.range(1, months + 1).select(F.col("id").cast("int").alias("mt"))


def series_spans(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: first_mt, last_mt, n_months and the sorted months present."""
    return history.groupBy(*spec.series_keys).agg(
        F.min("mt").alias("first_mt"), F.max("mt").alias("last_mt"),
        F.count(F.lit(1)).alias("n_months"),
        F.sort_array(F.collect_list("mt")).alias("_months"))


def series_gaps(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: span, months present, months missing inside the span and the longest gap."""
    spans = series_spans(history, spec)
    months = F.col("_months")
    gaps = F.transform(F.sequence(F.lit(1), F.greatest(F.size(months) - 1, F.lit(1))),
                       lambda i: F.when(i < F.size(months),
                                        F.element_at(months, i + 1) - F.element_at(months, i) - 1))
    return spans.select(
        *spec.series_keys, "first_mt", "last_mt", "n_months",
        (F.col("last_mt") - F.col("first_mt") + 1 - F.col("n_months")).cast("long").alias("n_missing"),
        F.coalesce(F.array_max(gaps), F.lit(0)).cast("int").alias("longest_gap"))


def panel_completeness(history: DataFrame, months: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per month: series running (inside their first..last span), series present, and the share."""
    spark = history.sparkSession
    spans = history.groupBy(*spec.series_keys).agg(F.min("mt").alias("a"), F.max("mt").alias("b"))
    running = (spans.select(F.explode(F.sequence("a", "b")).alias("mt"))
               .groupBy("mt").agg(F.count(F.lit(1)).alias("n_running")))
    present = history.groupBy("mt").agg(F.count(F.lit(1)).alias("n_present"))
    out = (month_axis(spark, months).join(running, "mt", "left").join(present, "mt", "left")
           .select("mt", F.coalesce("n_running", F.lit(0)).cast("long").alias("n_running"),
                   F.coalesce("n_present", F.lit(0)).cast("long").alias("n_present")))
    return out.withColumn("share_present", F.when(F.col("n_running") > 0,
                                                  F.col("n_present") / F.col("n_running")))


def covariate_coverage(with_covariates: DataFrame) -> DataFrame:
    """Per month: history rows and the shares that found popularity, comments and replies."""
    return with_covariates.groupBy("mt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("popularity").isNotNull().cast("double")).alias("share_popularity"),
        F.avg(F.col("carCommentVolum").isNotNull().cast("double")).alias("share_comment"),
        F.avg(F.col("newsReplyVolum").isNotNull().cast("double")).alias("share_reply"))


def year_over_year(history: DataFrame, year: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of ``year`` with the same series' value 12 months earlier and the growth ratio."""
    with_prev = history.select(
        *spec.series_keys, spec.year_col, spec.month_col, spec.target_col,
        calendar_lag(spec.target_col, 12, spec, dealt=PART in history.columns).alias("prev_volume"))
    return with_prev.where(F.col(spec.year_col) == year).select(
        *spec.series_keys, spec.month_col, spec.target_col, "prev_volume",
        F.when(F.col("prev_volume") != 0,
               F.col(spec.target_col) / F.col("prev_volume") - 1).alias("growth"))


def national_totals(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (model, mt): total volume, reporting regions and the model's share of the month.

    A history row is unique per (region, model, month), so counting rows
    counts distinct regions without a distinct aggregation.
    """
    per_model = history.groupBy("model", "mt").agg(
        F.sum(spec.target_col).cast("long").alias("total_volume"),
        F.count(F.lit(1)).alias("n_regions"))
    per_month = history.groupBy("mt").agg(F.sum(spec.target_col).alias("_month_total"))
    return per_model.join(per_month, "mt").select(
        "model", "mt", "total_volume", "n_regions",
        F.when(F.col("_month_total") != 0,
               F.col("total_volume") / F.col("_month_total")).alias("share"))


def launch_calendar(history: DataFrame, last_month: int) -> DataFrame:
    """Per model: launch month, regions at launch, regions in the last month and in all history."""
    per_month = history.groupBy("model", "mt").agg(F.count(F.lit(1)).alias("n"))
    timing = per_month.groupBy("model").agg(
        F.min("mt").alias("launch_mt"),
        F.min_by("n", "mt").alias("launch_regions"),
        F.coalesce(F.max(F.when(F.col("mt") == last_month, F.col("n"))), F.lit(0)).alias("final_regions"))
    total = history.groupBy("model").agg(F.count_distinct("adcode").alias("total_regions"))
    return timing.join(total, "model").select(
        "model", F.col("launch_mt").cast("int"), F.col("launch_regions").cast("long"),
        F.col("final_regions").cast("long"), F.col("total_regions").cast("long"))


def late_arrivals(sales: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per month over valid lines: line count, min and max delay in days, lines over 30 and 60 days."""
    valid = sales.where(valid_sales_line(spec)).withColumn(
        "delay_days", delay_days("loaded_at", spec.year_col, spec.month_col))
    return valid.groupBy(spec.year_col, spec.month_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("delay_days").alias("min_delay_days"), F.max("delay_days").alias("max_delay_days"),
        F.count_if(F.col("delay_days") > 30).alias("n_over_30"),
        F.count_if(F.col("delay_days") > 60).alias("n_over_60"))


def spelling_conflicts(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Keys written with two or more distinct non-null texts: count, canonical text, other rows, nulls."""
    counts = rows.groupBy(key, text).agg(F.count(F.lit(1)).alias("_n"))
    valued = F.col(text).isNotNull()
    per_key = counts.groupBy(key).agg(
        F.count(text).alias("n_spellings"),
        F.min_by(F.col(text), F.when(valued, F.struct((-F.col("_n")).alias("n"), F.col(text).alias("t"))))
         .alias("canonical"),
        F.max(F.when(valued, F.col("_n"))).alias("_top"),
        F.coalesce(F.sum(F.when(valued, F.col("_n"))), F.lit(0)).alias("_valued"),
        F.coalesce(F.sum(F.when(~valued, F.col("_n"))), F.lit(0)).alias("n_null"))
    return per_key.where(F.col("n_spellings") >= 2).select(
        key, F.col("n_spellings").cast("long"), "canonical",
        (F.col("_valued") - F.col("_top")).cast("long").alias("n_rows_other"),
        F.col("n_null").cast("long"))


def body_type_conflicts(sales: DataFrame) -> DataFrame:
    """Models whose lines disagree on body type: distinct types, kept value, majority, null lines."""
    counts = sales.groupBy("model", "bodyType").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"))
    valued = F.col("bodyType").isNotNull()
    per_model = counts.groupBy("model").agg(
        F.count("bodyType").alias("n_types"),
        F.min_by("bodyType", "_first").alias("kept"),
        F.min_by(F.col("bodyType"), F.when(valued, F.struct((-F.col("_n")).alias("n"),
                                                            F.col("bodyType").alias("t"))))
         .alias("majority"),
        F.coalesce(F.sum(F.when(~valued, F.col("_n"))), F.lit(0)).alias("n_null"))
    return per_model.where(F.col("n_types") >= 2).select(
        "model", F.col("n_types").cast("long"), "kept", "majority", F.col("n_null").cast("long"))


def horizon_coverage(requests: DataFrame, history: DataFrame, sales: DataFrame,
                     spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per requested month: requests, with any history, with a year-ago value, known body, new model."""
    keys = list(spec.series_keys)
    req = requests.withColumn("mt", month_index(spec.year_col, spec.month_col, spec.base_year))
    series = history.select(*keys).distinct().withColumn("_has_hist", F.lit(True))
    year_ago = history.select(*keys, (F.col("mt") + 12).alias("mt"), F.lit(True).alias("_has_ya"))
    first = sales.groupBy("model").agg(F.min_by("bodyType", "line_no").alias("_body"),
                                       F.lit(True).alias("_sold"))
    j = (req.join(series, keys, "left").join(year_ago, [*keys, "mt"], "left")
         .join(first, "model", "left"))
    return j.groupBy(spec.year_col, spec.month_col).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.coalesce("_has_hist", F.lit(False))).alias("n_with_history"),
        F.count_if(F.coalesce("_has_ya", F.lit(False))).alias("n_with_year_ago"),
        F.count_if(F.col("_body").isNotNull()).alias("n_known_body"),
        F.count_if(F.col("_sold").isNull()).alias("n_new_model"))


def seasonality_index(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per car model and calendar month: national volume against the model's mean month.

    index = mean national volume of the model in that calendar month over the
    history years / mean national volume of the model over all its history
    months. Values above 1 mark a strong month. Two partial aggregations and
    one join on the model; no per-row state.
    """
    national = history.groupBy("model", spec.year_col, spec.month_col).agg(
        F.sum(spec.target_col).alias("_v"))
    by_month = national.groupBy("model", spec.month_col).agg(
        F.avg("_v").alias("mean_volume"), F.count(F.lit(1)).alias("n_years"))
    overall = national.groupBy("model").agg(F.avg("_v").alias("_mean_all"))
    return by_month.join(overall, "model").select(
        "model", spec.month_col, "n_years", "mean_volume",
        F.when(F.col("_mean_all") != 0, F.col("mean_volume") / F.col("_mean_all")).alias("index"))


def region_share_shift(history: DataFrame, years: tuple[int, int],
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per region: its share of national volume in each of two years, and the change."""
    a, b = years
    per = history.where(F.col(spec.year_col).isin(a, b)).groupBy("adcode").agg(
        F.sum(F.when(F.col(spec.year_col) == a, F.col(spec.target_col))).alias("_a"),
        F.sum(F.when(F.col(spec.year_col) == b, F.col(spec.target_col))).alias("_b"))
    totals = history.where(F.col(spec.year_col).isin(a, b)).agg(
        F.sum(F.when(F.col(spec.year_col) == a, F.col(spec.target_col))).alias("_ta"),
        F.sum(F.when(F.col(spec.year_col) == b, F.col(spec.target_col))).alias("_tb")).first()
    ta, tb = totals["_ta"] or 0, totals["_tb"] or 0
    share_a = F.coalesce(F.col("_a"), F.lit(0)) / F.lit(float(ta)) if ta else F.lit(None).cast("double")
    share_b = F.coalesce(F.col("_b"), F.lit(0)) / F.lit(float(tb)) if tb else F.lit(None).cast("double")
    return per.select("adcode", share_a.alias("share_first"), share_b.alias("share_second"),
                      (share_b - share_a).alias("share_change"))
