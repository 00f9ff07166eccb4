"""Structured Streaming jobs over the sales feed.

The feed is read as a file stream with its declared schema. Every job keeps
its progress in a streaming checkpoint and writes with ``foreachBatch`` into
tables that only grow (the current line of a series-month is decided by
``line_no`` when they are read), or into a file sink, which commits each
micro-batch exactly once. A micro-batch replayed after a failure therefore
changes nothing, and a restarted query continues from its checkpoint with no
line lost or applied twice.

State lives in tables, not in the streaming state store: history grows with
the number of series-months, which a table partitioned by month handles at any
size, while a state store would keep it all on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import month_end_micros, valid_sales_line
from panelcast.operators.dealing import PART, deal_out, sized_for
from panelcast.operators.history import SALES_COLUMNS, latest_lines
from panelcast.operators.lags import add_lags, series_window
from panelcast.operators.panel import attach_covariates
from panelcast.operators.upsert import (STORED_LINES, append_partitioned, merge_lines, overwrite_partitions,
                                        read_history_table, read_lines, with_month)
from panelcast.sources.schemas import SALES
from panelcast.sources.store import job_dir, try_read_parquet
from panelcast.sources.tables import feed_path, read_feed


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream source needs a folder or a glob; this lets one Parquet
    file, or a folder of them, be streamed alike. A path that already is a
    glob is returned unchanged.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales feed at ``path`` (a Parquet file or folder) as a stream, with its declared schema."""
    reader = spark.readStream.schema(SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def run_available(stream: DataFrame, checkpoint: str, batch_fn=None, sink_path: str | None = None,
                  timeout_s: int | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        q = w.foreachBatch(batch_fn).start()
    else:
        q = w.format("parquet").outputMode("append").start(sink_path)
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()


class HistoryTables:
    """The folders of one streaming history: history, quarantine and progress."""

    def __init__(self, base: str, spec: PanelSpec = DEFAULT_SPEC):
        self.base, self.spec = base, spec
        self.history = f"{base}/history"
        self.quarantine = f"{base}/quarantine"
        self.checkpoint = f"{base}/_stream"

    def merge(self, batch: DataFrame) -> None:
        merge_lines(batch, self.history, self.quarantine, self.spec)


def ingest_stream(spark: SparkSession, source: str, tables: HistoryTables,
                  max_files_per_trigger: int | None = None, extra=None) -> None:
    """Upsert every micro-batch of the feed into the history table; ``extra`` runs after each merge."""
    def batch_fn(batch: DataFrame, epoch: int) -> None:
        tables.merge(batch)
        if extra is not None:
            extra(batch, epoch)
    run_available(sales_stream(spark, source, max_files_per_trigger), tables.checkpoint, batch_fn)


def streaming_sales_ingest(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Read the sales feed as a stream and keep the upserted history table current."""
    tables = HistoryTables(job_dir(spark, "streaming_sales_ingest", data_dir), spec=spec)
    ingest_stream(spark, feed_path(data_dir, "monthly_sales"), tables)
    return read_history_table(spark, tables.history, spec=spec).select(*SALES_COLUMNS)


def refresh_month_totals(spark: SparkSession, tables: HistoryTables, months: list[int],
                         totals_path: str) -> None:
    """Recompute national totals of ``months`` from the history table and replace their partitions."""
    if not months:
        return
    spec = tables.spec
    t = (read_history_table(spark, tables.history, months, spec)
         .groupBy("model", spec.year_col, spec.month_col, "mt")
         .agg(F.sum(spec.target_col).cast("long").alias("total_volume"),
              F.count(F.lit(1)).alias("n_regions")))
    overwrite_partitions(t, totals_path, ("mt",))


def _touched_months(batch: DataFrame, spec: PanelSpec) -> list[int]:
    v = batch.where(valid_sales_line(spec))
    mt = (F.col(spec.year_col) - spec.base_year) * 12 + F.col(spec.month_col)
    return [r[0] for r in v.select(mt.cast("int")).distinct().collect()]


def run_model_month_totals(spark: SparkSession, source: str, base: str,
                           max_files_per_trigger: int | None = None,
                           spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Stream ``source`` into the history and national totals kept under ``base``; return the totals."""
    tables = HistoryTables(base, spec=spec)
    totals = f"{base}/totals"

    def extra(batch: DataFrame, epoch: int) -> None:
        refresh_month_totals(spark, tables, _touched_months(batch, spec), totals)

    ingest_stream(spark, source, tables, max_files_per_trigger, extra=extra)
    out = try_read_parquet(spark, totals)
    if out is None:
        return spark.createDataFrame([], "model string, regYear int, regMonth int, "
                                         "total_volume long, n_regions long")
    return out.select("model", "regYear", "regMonth", "total_volume", "n_regions")


def streaming_model_month_totals(spark: SparkSession, data_dir: str,
                                 spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """National volume per car model and month, kept current as the sales stream arrives.

    A restated line replaces its series-month in the history table, and the
    totals of the months a batch touches are recomputed from that table, so
    restatements replace values instead of adding to them.
    """
    return run_model_month_totals(spark, feed_path(data_dir, "monthly_sales"),
                                  job_dir(spark, "streaming_model_month_totals", data_dir), spec=spec)


def late_flag(spec: PanelSpec = DEFAULT_SPEC, days: int = 60):
    """True when a line arrived more than ``days`` days after its month ended."""
    close = F.timestamp_micros(month_end_micros(spec.year_col, spec.month_col) + F.lit(days * 86_400_000_000))
    return F.col("loaded_at") > close


def run_watermarked_totals(spark: SparkSession, source: str, base: str, days: int = 60,
                           max_files_per_trigger: int | None = None,
                           spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Stream ``source`` into on-time history, late side table and closed totals under ``base``."""
    on_time = HistoryTables(f"{base}/on_time", spec=spec)
    late_path = f"{base}/late"
    totals = f"{base}/totals"

    def batch_fn(batch: DataFrame, epoch: int) -> None:
        months = _touched_months(batch, spec)
        if not months:
            return
        valid = batch.where(valid_sales_line(spec)).withColumn("_late", late_flag(spec, days))
        append_partitioned(with_month(valid.where("_late").drop("_late"), spec), late_path, "mt")
        merge_lines(valid.where(~F.col("_late")).drop("_late"), on_time.history, None, spec)
        kept = read_history_table(spark, on_time.history, months, spec).groupBy("mt").agg(
            F.sum(spec.target_col).alias("total_volume"), F.count(F.lit(1)).alias("n_series"))
        n_late = late_lines(spark, base, months).groupBy("mt").agg(F.count(F.lit(1)).alias("n_late"))
        t = (spark.createDataFrame([(m,) for m in months], "mt int")
             .join(kept, "mt", "left").join(n_late, "mt", "left"))
        overwrite_partitions(t.select("mt", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
            "total_volume", "n_series", "n_late")]), totals, ("mt",))

    run_available(sales_stream(spark, source, max_files_per_trigger), f"{base}/_stream", batch_fn)
    out = try_read_parquet(spark, totals)
    if out is None:
        return spark.createDataFrame([], "regYear int, regMonth int, total_volume long, "
                                         "n_series long, n_late long")
    year = (F.floor((F.col("mt") - 1) / 12) + spec.base_year).cast("int")
    month = (F.pmod(F.col("mt") - 1, F.lit(12)) + 1).cast("int")
    return out.select(year.alias("regYear"), month.alias("regMonth"), "total_volume", "n_series", "n_late")


def late_lines(spark: SparkSession, base: str, months: list[int] | None = None) -> DataFrame:
    """The late lines of a watermarked-totals run under ``base``, each once."""
    return read_lines(spark, f"{base}/late", months).dropDuplicates(["line_no"])


def streaming_watermarked_month_totals(spark: SparkSession, data_dir: str, days: int = 60,
                                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Monthly national totals that close ``days`` days after the month: later lines only counted.

    Lateness is decided per line from its own month and arrival time, so the
    result does not depend on how the stream is cut into micro-batches. Late
    lines go to a side table keyed by line_no; on-time lines are upserted and
    the totals of touched months recomputed.
    """
    base = job_dir(spark, "streaming_watermarked_month_totals", data_dir, days)
    return run_watermarked_totals(spark, feed_path(data_dir, "monthly_sales"), base, days, spec=spec)


def streaming_covariate_enrichment(spark: SparkSession, data_dir: str,
                                   spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each arriving valid sales line with its search popularity and discussion counts.

    A stream-static left join against the aggregated covariate lookups. The
    file sink commits every micro-batch once, so restarts never duplicate. A
    feed that is written anew is streamed again; its lines still count once.
    """
    base = job_dir(spark, "streaming_covariate_enrichment", data_dir)
    search = read_feed(spark, data_dir, "search_volume")
    replies = read_feed(spark, data_dir, "user_replies")
    stream = sales_stream(spark, feed_path(data_dir, "monthly_sales")).where(valid_sales_line(spec))
    enriched = attach_covariates(stream, search, replies).select(
        "line_no", "adcode", "model", "regYear", "regMonth", "salesVolume",
        "popularity", "carCommentVolum", "newsReplyVolum")
    run_available(enriched, f"{base}/_stream", sink_path=f"{base}/enriched")
    return spark.read.schema(enriched.schema).parquet(f"{base}/enriched").dropDuplicates(["line_no"])


def refresh_lags(spark: SparkSession, tables: HistoryTables, batch: DataFrame, version: int, lag_path: str,
                 max_lag: int = 12) -> None:
    """Recompute the label lags that the lines of ``batch`` affect, and append them as ``version``.

    A line changes its own month and the lags of the ``max_lag`` months after
    it. So each series of the batch is recomputed from its first changed month
    to ``max_lag`` months after its last one; no other series is touched.
    """
    lines = with_month(batch.where(valid_sales_line(tables.spec)), tables.spec)
    first, last = lines.agg(F.min("mt"), F.max("mt")).first()
    if first is None:
        return
    spec = sized_for(tables.spec, spark, tables.history)
    keys = list(spec.series_keys)
    changed = deal_out(lines.groupBy(*keys).agg(F.min("mt").alias("_first"), F.max("mt").alias("_last")), spec)
    stored = read_lines(spark, tables.history, range(first - max_lag, last + max_lag + 1)).select(
        "line_no", *spec.series_month_keys, "mt", spec.target_col)
    current = latest_lines(deal_out(stored, spec), spec).select(
        PART, *keys, "mt", F.col(spec.target_col).alias("label"))
    # The changed months are stacked on the lines of their series, which one sort then serves for the lags as well.
    series = series_window(spec, dealt=True).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (current.unionByName(changed, allowMissingColumns=True)
            .withColumns({c: F.max(c).over(series) for c in ("_first", "_last")})
            .where(F.col("mt").isNotNull() & F.col("_first").isNotNull()))
    lagged = (add_lags(rows, (("label", max_lag),), spec)
              .where(F.col("mt").between(F.col("_first"), F.col("_last") + max_lag))
              .withColumn("version", F.lit(version).cast("long")))
    append_partitioned(lagged.select(*_lag_schema(max_lag, spec).names), lag_path, "mt")


def _lag_schema(max_lag: int, spec: PanelSpec) -> StructType:
    schema = StructType([STORED_LINES[c] for c in (*spec.series_keys, "mt")])
    for c in ("label", *[f"shift_label_{k}" for k in range(1, max_lag + 1)], "version"):
        schema = schema.add(c, LongType())
    return schema


def read_lags(spark: SparkSession, lag_path: str, max_lag: int = 12, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The newest version of every series-month in the lag table."""
    schema = _lag_schema(max_lag, spec)
    stored = try_read_parquet(spark, lag_path, schema)
    if stored is None:
        return spark.createDataFrame([], schema).drop("version")
    keys = [*spec.series_keys, "mt"]
    values = [c for c in schema.names if c not in keys and c != "version"]
    newest = deal_out(stored, sized_for(spec, spark, lag_path)).groupBy(PART, *keys).agg(F.max_by(F.struct(*values), "version").alias("_row"))
    return newest.select(*keys, "_row.*")


def run_lag_refresh(spark: SparkSession, source: str, base: str, max_lag: int = 12,
                    max_files_per_trigger: int | None = None,
                    spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Stream ``source`` into the history and lag tables under ``base``; return the lag table.

    The number of the micro-batch is the version of the lags it recomputes, so
    a replayed batch writes the same version again.
    """
    tables = HistoryTables(base, spec=spec)
    lag_path = f"{base}/lags"

    def extra(batch: DataFrame, epoch: int) -> None:
        refresh_lags(spark, tables, batch, epoch, lag_path, max_lag)

    ingest_stream(spark, source, tables, max_files_per_trigger, extra=extra)
    return read_lags(spark, lag_path, max_lag, spec)


def incremental_lag_refresh(spark: SparkSession, data_dir: str, max_lag: int = 12,
                            spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep sales lag features current as lines stream in, recomputing only what new or restated months affect."""
    base = job_dir(spark, "incremental_lag_refresh", data_dir, max_lag)
    return run_lag_refresh(spark, feed_path(data_dir, "monthly_sales"), base, max_lag, spec=spec)
