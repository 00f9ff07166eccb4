"""Report jobs over the feeds: coverage, gaps, conflicts, arrival delays and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import valid_sales_line
from panelcast.operators import profiles
from panelcast.operators.dealing import PART
from panelcast.operators.history import history_as_of as known_history
from panelcast.operators.history import series_month_conflicts as month_conflicts
from panelcast.operators.joins import stored_lookup
from panelcast.operators.lags import add_lags, calendar_lag
from panelcast.plans.common import Inputs


def series_gap_report(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: first and last history month, months present, missing and the longest gap."""
    return profiles.series_gaps(Inputs(spark, data_dir, spec).history, spec)


def panel_completeness(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per history month: series running, series reporting and the share reporting."""
    inp = Inputs(spark, data_dir, spec)
    return profiles.panel_completeness(inp.history, spec.history_months, spec)


def covariate_coverage(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per history month: sales rows and the shares matched to popularity, comments and replies."""
    inp = Inputs(spark, data_dir, spec)
    joined = inp.joined_history
    return profiles.covariate_coverage(joined)


def year_over_year_growth(spark: SparkSession, data_dir: str, year: int = 2017,
                          spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each series-month of ``year`` against the same month one year earlier."""
    return profiles.year_over_year(Inputs(spark, data_dir, spec).history, year, spec)


def national_model_totals(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """National volume per car model and month, reporting regions and share of the month."""
    return profiles.national_totals(Inputs(spark, data_dir, spec).history, spec)


def model_launch_calendar(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """When each car model first sold, in how many regions, and its reach at the end of history."""
    return profiles.launch_calendar(Inputs(spark, data_dir, spec).history, spec.history_months)


def late_arrival_profile(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """How many days after its month ends each month's sales lines arrive."""
    return profiles.late_arrivals(Inputs(spark, data_dir, spec).feeds.sales, spec)


def series_month_conflicts(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Series-months delivered more than once, how their values differ and which line is kept."""
    return month_conflicts(Inputs(spark, data_dir, spec).feeds.sales, spec)


def province_code_consistency(spark: SparkSession, data_dir: str,
                              spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Region codes written with more than one province spelling across the region-level feeds."""
    f = Inputs(spark, data_dir, spec).feeds
    rows = (f.sales.select("adcode", "province")
            .unionByName(f.search.select("adcode", "province"))
            .unionByName(f.requests.select("adcode", "province")))
    return profiles.spelling_conflicts(rows, "adcode", "province")


def model_body_type_conflicts(spark: SparkSession, data_dir: str,
                              spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Car models whose lines disagree on body type, and the value the backfill keeps."""
    return profiles.body_type_conflicts(Inputs(spark, data_dir, spec).feeds.sales)


def forecast_horizon_coverage(spark: SparkSession, data_dir: str,
                              spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per requested month: requests with history, a year-ago value, a known body, a new model."""
    inp = Inputs(spark, data_dir, spec)
    return profiles.horizon_coverage(inp.feeds.requests, inp.history, inp.feeds.sales, spec)


def history_as_of(spark: SparkSession, data_dir: str, as_of: str = "2018-01-20 00:00:00",
                  spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The sales history as known at load time ``as_of``, for honest backtests."""
    return known_history(Inputs(spark, data_dir, spec).feeds.sales, as_of, spec)


def approx_distinct_series(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                           spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Estimated distinct selling series per month and body type (HyperLogLog++ sketches)."""
    sales = Inputs(spark, data_dir, spec).feeds.sales.where(valid_sales_line(spec))
    return sales.groupBy(spec.year_col, spec.month_col, "bodyType").agg(
        F.approx_count_distinct(F.struct(*spec.series_keys), rsd).cast("double").alias("approx_series"))


def approx_volume_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000,
                            spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Approximate median and 90th percentile of monthly volume per car model.

    ``percentile_approx`` keeps a bounded quantile summary per group, merged
    across tasks; its rank error is at most n / accuracy.
    """
    hist = Inputs(spark, data_dir, spec).history
    q = F.percentile_approx(spec.target_col, [0.5, 0.9], accuracy)
    return hist.groupBy("model").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "model", "n", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))


def approx_heavy_models(spark: SparkSession, data_dir: str, min_share: float = 0.01,
                        spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Car models drawing at least ``min_share`` of all searches.

    Per-model sums are exact and partially aggregated in every task, so the
    shuffle carries one row per model per task; the total is one scalar
    aggregate. The reported shares are exact, well inside any error bound.
    """
    search = Inputs(spark, data_dir, spec).feeds.search.where(F.col("popularity").isNotNull())
    per_model = search.groupBy("model").agg(F.sum("popularity").alias("_p"))
    total = search.agg(F.sum("popularity")).first()[0]
    if not total:
        return per_model.select("model", F.lit(None).cast("double").alias("approx_share")).where(F.lit(False))
    return (per_model.withColumn("approx_share", F.col("_p") / F.lit(float(total)))
            .where(F.col("approx_share") >= min_share).select("model", "approx_share"))


def seasonality_index(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per car model and calendar month, how strong that month is against the model's mean month."""
    return profiles.seasonality_index(Inputs(spark, data_dir, spec).history, spec)


def region_share_shift(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per region, its share of national registrations in the first and second history year."""
    return profiles.region_share_shift(Inputs(spark, data_dir, spec).history, spec.history_years, spec)


def horizon_feature_drift(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Null share and mean of each lag in every target month, beside those of the rows a learner is fitted on.

    Label lags that reach into earlier target months are left out: earlier
    forecasts fill them.
    """
    lags = add_lags(Inputs(spark, data_dir, spec).joined, spec=spec)
    part = F.when(F.col("is_future"), F.col("mt")).when(F.col("mt") >= spec.split_start, 0)
    # One pass over the lags gives one wide row per target month and one for the fit rows.
    stats = lags.groupBy(part.alias("part")).agg(*[
        F.struct((1 - F.count(c) / F.count(F.lit(1))).alias("null_share"), F.avg(c).alias("mean")).alias(c)
        for c in spec.lag_names()]).where(F.col("part").isNotNull())
    stats = stored_lookup(stats)  # a few rows, read twice below
    told = stats.unpivot("part", spec.lag_names(), "feature", "told")
    fit = (told.where(F.col("part") == 0)
           .select("feature", F.col("told").alias("fit"), F.explode(F.array(*map(F.lit, spec.targets))).alias("target")))
    own = told.select("feature", F.col("part").alias("target"), F.col("told").alias("own"))
    fed_back = [F.struct(F.lit(m).alias("target"), F.lit(f"shift_{spec.label_col}_{k}").alias("feature"))
                for m in spec.targets for k in range(1, m - spec.history_months)]
    return (fit.join(own, ["target", "feature"], "left")
            .where(~F.struct("target", "feature").isin(fed_back))
            .select("target", "feature", F.col("fit.null_share").alias("fit_null_share"),
                    F.col("fit.mean").alias("fit_mean"), F.col("own.null_share").alias("target_null_share"),
                    F.col("own.mean").alias("target_mean")))


def search_lead_profile(spark: SparkSession, data_dir: str, max_lead: int = 12,
                        spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per car model and lead: how changes in searches go along with changes in sales that many months later.

    Only changes between calendar months that a series really has are paired.
    All leads come from one window pass and one aggregation.
    """
    inp = Inputs(spark, data_dir, spec)
    rows = inp.joined_history.select(
        PART, *spec.series_keys, "mt", spec.target_col, "popularity")
    changes = rows.select(PART, *spec.series_keys, "mt", *[
        (F.col(c) - calendar_lag(c, 1, spec, dealt=True)).cast("double").alias(name)
        for c, name in ((spec.target_col, "sales"), ("popularity", "searches"))])
    leads = [F.struct(F.lit(k).alias("lead"), (F.col("searches") if k == 0 else calendar_lag("searches", k, spec, dealt=True))
                      .alias("searches")) for k in range(max_lead + 1)]
    first = spec.history_months - max_lead + 2
    sales = F.when(F.col("mt") >= first, F.col("sales")).alias("sales")
    pairs = changes.select("model", sales, F.array(*leads).alias("leads")).select("model", "sales", F.inline("leads"))
    paired = F.col("sales").isNotNull() & F.col("searches").isNotNull()
    sales, searches = (F.when(paired, F.col(c)) for c in ("sales", "searches"))
    varies = (F.min(sales) < F.max(sales)) & (F.min(searches) < F.max(searches))
    # Not ``corr``: it fails for changes that are all the same, before any condition on its result is looked at.
    spread = F.stddev_pop(sales) * F.stddev_pop(searches)
    return pairs.groupBy("model", "lead").agg(
        F.count(sales).alias("n_pairs"), F.when(varies, F.covar_pop(sales, searches) / spread).alias("correlation"))
