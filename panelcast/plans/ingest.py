"""Ingest jobs: validate each feed, quarantine what cannot be used, store the clean tables.

Every job reads with the declared schema, writes its clean and quarantine
tables into a new folder of the job's workspace and returns the clean table
as stored. Counts are kept in a small report table beside them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructType

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import month_index, valid_sales_line
from panelcast.operators.history import SALES_COLUMNS, split_valid
from panelcast.operators.upsert import arrival_batches, merge_lines, read_history_table
from panelcast.plans.common import Inputs
from panelcast.sources.csv_folder import read_in_order, with_first_seen_code
from panelcast.sources.csv_io import missing_rows, read_csv, write_csv
from panelcast.sources.schemas import REPLIES, REQUESTS, SALES, SEARCH
from panelcast.sources.store import job_dir, new_run_dir

log = logging.getLogger(__name__)


def _write_report(spark: SparkSession, path: str, counts: dict[str, int]) -> None:
    rows = [(k, int(v)) for k, v in counts.items()]
    spark.createDataFrame(rows, "measure string, value long").coalesce(1).write.parquet(path)
    log.info("%s", counts)


def sales_feed_ingest(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Split the sales feed into valid lines (with ``mt``) and quarantined lines with a reason."""
    sales = Inputs(spark, data_dir, spec).feeds.sales
    valid, bad = split_valid(sales, spec)
    run = new_run_dir(job_dir(spark, "sales_feed_ingest", data_dir))
    clean = valid.withColumn("mt", month_index(spec.year_col, spec.month_col, spec.base_year))
    clean.write.parquet(f"{run}/clean")
    bad.write.parquet(f"{run}/quarantine")
    stored = spark.read.schema(clean.schema).parquet(f"{run}/clean")
    n_bad = spark.read.schema(bad.schema).parquet(f"{run}/quarantine").count()
    _write_report(spark, f"{run}/report", {"valid": stored.count(), "quarantined": n_bad})
    return stored


def validate_keyed_feed(df: DataFrame, keys: list[str], values: list[str],
                        spec: PanelSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) for a feed that must hold one row per key.

    Exact repeats collapse; a key whose remaining rows differ in any value
    (null counting as a value) is quarantined as ``conflict``; rows outside
    the history months as ``month``. Both checks are one aggregation by key,
    joined back only for the quarantined keys.
    """
    lo, hi = spec.history_years
    month_ok = F.coalesce(F.col(spec.month_col).between(1, 12)
                          & F.col(spec.year_col).between(lo, hi), F.lit(False))
    aggs = [F.count(F.lit(1)).alias("_n")]
    single = F.lit(True)
    for v in values:
        aggs += [F.min(v).alias(f"_min_{v}"), F.max(v).alias(f"_max_{v}"), F.count(v).alias(f"_nn_{v}")]
        nn = F.col(f"_nn_{v}")
        single = single & ((nn == 0) | ((nn == F.col("_n")) & (F.col(f"_min_{v}") == F.col(f"_max_{v}"))))
    per_key = df.groupBy(*keys).agg(*aggs).withColumn("_single", single)
    per_key = per_key.withColumn(
        "_reason", F.when(~month_ok, F.lit("month")).when(~F.col("_single"), F.lit("conflict")))
    clean = per_key.where(F.col("_reason").isNull()).select(
        *keys, *[F.col(f"_min_{v}").alias(v) for v in values])
    bad_keys = per_key.where(F.col("_reason").isNotNull()).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_reason").alias("reason"))
    cond = [df[k].eqNullSafe(bad_keys[f"_k_{k}"]) for k in keys]
    quarantine = df.join(bad_keys, cond, "inner").drop(*[f"_k_{k}" for k in keys])
    return clean, quarantine


def _keyed_ingest(spark: SparkSession, data_dir: str, job: str, df: DataFrame, keys: list[str],
                  values: list[str], schema, spec: PanelSpec) -> DataFrame:
    clean, bad = validate_keyed_feed(df, keys, values, spec)
    run = new_run_dir(job_dir(spark, job, data_dir))
    clean.select(*schema.fieldNames()).write.parquet(f"{run}/clean")
    bad.write.parquet(f"{run}/quarantine")
    stored = spark.read.schema(schema).parquet(f"{run}/clean")
    n_bad = spark.read.schema(bad.schema).parquet(f"{run}/quarantine").count()
    _write_report(spark, f"{run}/report", {"clean": stored.count(), "quarantined": n_bad})
    return stored


def search_feed_ingest(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (province, adcode, model, year, month) search key; conflicts quarantined."""
    df = Inputs(spark, data_dir, spec).feeds.search
    return _keyed_ingest(spark, data_dir, "search_feed_ingest", df, SEARCH_KEYS, ["popularity"],
                         SEARCH, spec)


def reply_feed_ingest(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (model, year, month) of discussion counts; conflicts quarantined."""
    df = Inputs(spark, data_dir, spec).feeds.replies
    return _keyed_ingest(spark, data_dir, "reply_feed_ingest", df, REPLY_KEYS,
                         ["carCommentVolum", "newsReplyVolum"], REPLIES, spec)


def flag_requests(requests: DataFrame, sales: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Requests with ``mt``, ``has_history`` and ``repeat_of`` (the first id of a repeated series-month)."""
    keys = list(spec.series_keys)
    sold = sales.where(valid_sales_line(spec)).select(*keys).distinct().withColumn("has_history", F.lit(True))
    w = Window.partitionBy(*spec.series_month_keys)
    first_id = F.min("id").over(w)
    out = (requests.withColumn("mt", month_index(spec.year_col, spec.month_col, spec.base_year))
           .withColumn("repeat_of", F.when(first_id < F.col("id"), first_id))
           .join(sold, keys, "left")
           .withColumn("has_history", F.coalesce("has_history", F.lit(False))))
    return out.select("id", "province", "adcode", "model", "regYear", "regMonth", "mt",
                      "has_history", "repeat_of")


def check_request_ids(requests: DataFrame) -> None:
    """Fail when a request id is null or used twice: forecasts are delivered by id."""
    ids = requests.agg(F.count_if(F.col("id").isNull()).alias("null_ids"),
                       (F.count("id") - F.count_distinct("id")).alias("repeated_ids")).first()
    if ids["null_ids"] or ids["repeated_ids"]:
        raise ValueError(f"forecast requests: {ids['null_ids']} null and "
                         f"{ids['repeated_ids']} repeated ids")


SEARCH_KEYS = ["province", "adcode", "model", "regYear", "regMonth"]
REPLY_KEYS = ["model", "regYear", "regMonth"]


def validate_feeds(inp: Inputs, out_dir: str) -> dict[str, int]:
    """Check all four feeds and write each one's quarantined rows under ``out_dir``."""
    spec = inp.spec
    check_request_ids(inp.feeds.requests)
    _, bad_sales = split_valid(inp.feeds.sales, spec)
    _, bad_search = validate_keyed_feed(inp.feeds.search, SEARCH_KEYS, ["popularity"], spec)
    _, bad_replies = validate_keyed_feed(inp.feeds.replies, REPLY_KEYS,
                                         ["carCommentVolum", "newsReplyVolum"], spec)
    counts = {}
    for name, bad in (("sales", bad_sales), ("search", bad_search), ("replies", bad_replies)):
        bad.write.parquet(f"{out_dir}/{name}")
        counts[name] = inp.spark.read.schema(bad.schema).parquet(f"{out_dir}/{name}").count()
    log.info("quarantined %s", counts)
    return counts


def request_feed_ingest(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Validate forecast requests: ids must be present and unique; flag history and repeats."""
    inp = Inputs(spark, data_dir, spec)
    req = inp.feeds.requests
    check_request_ids(req)
    flagged = flag_requests(req, inp.feeds.sales, spec)
    lo, hi = min(spec.targets), max(spec.targets)
    outside = flagged.where(~F.coalesce(F.col("mt").between(lo, hi), F.lit(False))).count()
    run = new_run_dir(job_dir(spark, "request_feed_ingest", data_dir))
    flagged.write.parquet(f"{run}/clean")
    _write_report(spark, f"{run}/report", {"requests": flagged.count(), "outside_horizon": outside})
    return spark.read.schema(flagged.schema).parquet(f"{run}/clean")


def sales_history_upsert(spark: SparkSession, data_dir: str, unit: str = "quarter",
                         spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Replay the sales feed in arrival batches, merging each into the stored history table."""
    sales = Inputs(spark, data_dir, spec).feeds.sales
    run = new_run_dir(job_dir(spark, "sales_history_upsert", data_dir))
    tagged, periods = arrival_batches(sales, unit)
    for p in periods:
        merge_lines(tagged.where(F.col("_arrival") == F.lit(p)).drop("_arrival"),
                    f"{run}/history", f"{run}/quarantine", spec)
    return read_history_table(spark, f"{run}/history", spec=spec).select(*SALES_COLUMNS)


def csv_roundtrip(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the four feeds as CSV with a header, read them back with their schemas, count losses."""
    f = Inputs(spark, data_dir, spec).feeds
    run = new_run_dir(job_dir(spark, "csv_roundtrip", data_dir))
    parts = []
    for name, df, schema in [("monthly_sales", f.sales, SALES), ("search_volume", f.search, SEARCH),
                             ("user_replies", f.replies, REPLIES),
                             ("forecast_requests", f.requests, REQUESTS)]:
        path = f"{run}/{name}"
        write_csv(df, path)
        parts.append((name, *missing_rows(df, read_csv(spark, path, schema))))
    return spark.createDataFrame(parts, "table_name string, n_written long, n_read long, n_mismatched long")


def import_sales_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Import a sales feed delivered as a folder of CSV files, in the order of file names and lines.

    Adds ``position``, counted from 1, and ``model_code``, which numbers car
    models by their first line. Returns the imported table as stored.
    """
    schema = StructType([field for field in SALES if field.name != "line_no"])
    run = new_run_dir(job_dir(spark, "sales_folder_import", folder))
    lines = read_in_order(spark, folder, schema, f"{run}/lines")
    coded = with_first_seen_code(lines, "model", "model_code").select("position", *schema.fieldNames(), "model_code")
    coded.write.parquet(f"{run}/imported")
    return spark.read.schema(coded.schema).parquet(f"{run}/imported")
