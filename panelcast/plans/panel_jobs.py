"""Jobs that build the panel, its encodings and its features.

Each job takes a Spark session and the folder holding the four feeds, and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import valid_sales_line
from panelcast.operators.dealing import PART
from panelcast.operators.encoding import (
    category_cardinality as cardinality_of,
    first_seen_codes,
    natural_order_codes,
    string_sorted_codes,
    apply_codes,
)
from panelcast.operators.features import feature_array, feature_names
from panelcast.operators.group_lags import add_group_lags
from panelcast.operators.lags import add_lags, write_lags, calendar_lag as lag_expr
from panelcast.operators.panel import backfill_body_type
from panelcast.operators.split import add_split_flags, role_bounds, role_filter
from panelcast.operators.upsert import overwrite_partitions
from panelcast.plans.common import Inputs
from panelcast.sources.csv_io import read_csv, write_csv
from panelcast.sources.store import job_dir, new_run_dir

CATEGORIES = ("adcode", "bodyType", "model", "regMonth")


def history_horizon_union(spark: SparkSession, data_dir: str,
                          spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """History rows and forecast requests stacked by column name.

    History rows get request id 0; ``label`` copies the sales measure;
    ``row_ord`` orders history by line_no and then requests by id, offset
    past the largest line_no so it stays one bigint. The largest line_no of
    the history is that of all valid lines, so the offset is one scan-side
    aggregate with pushed filters, not a second history aggregation.
    """
    inp = Inputs(spark, data_dir, spec)
    valid = inp.feeds.sales.where(valid_sales_line(spec))
    offset = valid.agg(F.coalesce(F.max("line_no"), F.lit(0))).first()[0]
    min_id = inp.feeds.requests.agg(F.coalesce(F.min("id"), F.lit(0))).first()[0]
    shift = int(offset) - int(min_id) + 1
    p = inp.panel
    row_ord = F.when(F.col("is_future"), F.col("seq") + F.lit(shift)).otherwise(F.col("seq"))
    return p.select(
        F.coalesce("id", F.lit(0).cast("long")).alias("id"), "province", "adcode", "model",
        "bodyType", "regYear", "regMonth", "salesVolume", "label", "is_future",
        row_ord.cast("long").alias("row_ord"))


def covariate_join(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each history row with its search popularity and its car model's discussion counts."""
    inp = Inputs(spark, data_dir, spec)
    out = inp.joined_history
    return out.select("line_no", "adcode", "model", "regYear", "regMonth", "salesVolume",
                      "popularity", "carCommentVolum", "newsReplyVolum",
                      "has_search", "has_replies")


def bodytype_backfill(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every panel row with its car model's body type, from the model's first sales line."""
    inp = Inputs(spark, data_dir, spec)
    return inp.backfilled.select("id", "adcode", "model", "regYear", "regMonth", "bodyType")


def first_seen_encoding(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Codes 0..n-1 for car models and body types in order of first appearance in the panel."""
    inp = Inputs(spark, data_dir, spec)
    return first_seen_codes(inp.backfilled, ("model", "bodyType"))


def string_sorted_encoding(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Codes of the four categories by ascending text order (null coded as the text nan)."""
    inp = Inputs(spark, data_dir, spec)
    return string_sorted_codes(inp.backfilled, CATEGORIES)


def natural_order_category_codes(spark: SparkSession, data_dir: str,
                                 spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Unordered-category codes in natural order; values unseen in history share one extra code."""
    inp = Inputs(spark, data_dir, spec)
    p = inp.backfilled.withColumn("is_train_value", ~F.col("is_future"))
    return natural_order_codes(p, "is_train_value", CATEGORIES)


def category_cardinality(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact distinct non-null count of each categorical column, and whether it holds nulls."""
    inp = Inputs(spark, data_dir, spec)
    return cardinality_of(inp.backfilled, (*CATEGORIES, "province"))


def month_index(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every panel row with its month number, 2016-01 being 1."""
    inp = Inputs(spark, data_dir, spec)
    return inp.panel.select("id", "adcode", "model", "regYear", "regMonth", "mt")


def calendar_lag(spark: SparkSession, data_dir: str, column: str = "label", k: int = 1,
                 spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every panel row with the value of ``column`` in the same series k calendar months earlier."""
    inp = Inputs(spark, data_dir, spec)
    p = inp.joined if column not in inp.panel.columns else inp.panel
    return p.select("id", "adcode", "model", "mt", "label",
                    lag_expr(column, k, spec, dealt=True).cast("long").alias("lag_value"))


def lag_table(inp: Inputs) -> DataFrame:
    """The feature panel with all lag features of the spec."""
    return add_lags(inp.feature_panel, spec=inp.spec)


def lag_feature_table(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The 36 calendar lag features of every panel row, in one window pass, stored as a table."""
    inp = Inputs(spark, data_dir, spec)
    keep = ["id", PART, "adcode", "model", "mt", *[c for c, _ in spec.lags]]
    lags = write_lags(inp.joined.select(*keep), new_run_dir(job_dir(spark, "lag_feature_table", data_dir)), spec)
    return lags.select("id", "adcode", "model", "mt",
                       *[F.col(c).cast("long").alias(c) for c in spec.lag_names()])


def feature_matrix(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The 41 learner inputs of every panel row as an array of doubles, missing values as -1.

    Car model and body type enter as first-seen codes.
    """
    inp = Inputs(spark, data_dir, spec)
    # Where each car model first appears also tells where its body type does: the codes need no other panel rows.
    firsts = inp.panel.groupBy("model").agg(F.min(F.struct("is_future", "seq")).alias("first")).select(
        "model", F.lit(None).cast("string").alias("bodyType"), "first.*")
    codes = first_seen_codes(backfill_body_type(firsts, inp.feeds.sales), ("model", "bodyType"))
    coded = apply_codes(lag_table(inp), codes, ("bodyType", "model"))
    cols = [c if c not in ("bodyType", "model") else f"{c}_code" for c in feature_names(spec)]
    return coded.select("id", "adcode", "model", "mt",
                        F.col("label").cast("double").alias("label"),
                        feature_array(cols, spec.missing_fill).alias("features"))


def group_lag_features(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every panel row with the past year's monthly sales of its car model, region and body type."""
    groupings = {"model_totals": "model", "region_totals": "adcode", "body_totals": "bodyType"}
    lags = add_group_lags(Inputs(spark, data_dir, spec).backfilled, groupings, spec=spec)
    return lags.select("id", "adcode", "model", "mt", *groupings)


def temporal_split(spark: SparkSession, data_dir: str, target: int = 25,
                   spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every panel row with its train, validation, refit and test flags for one target month."""
    inp = Inputs(spark, data_dir, spec)
    return add_split_flags(inp.panel, target, spec).select(
        "id", "adcode", "model", "mt", "is_train", "is_valid", "is_refit", "is_test")


PANEL_DUMP_COLUMNS = ["id", "province", "adcode", "model", "bodyType", "regYear", "regMonth",
                      "salesVolume", "popularity", "carCommentVolum", "newsReplyVolum", "label"]


def write_joined_panel(joined: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write the joined panel and return the stored copy.

    Parquet is partitioned by month index; ``fmt="csv"`` writes a CSV folder
    with a header instead, carrying ``is_future`` and ``seq``, which give the
    panel order (history by line_no, then requests by id).
    """
    if fmt == "csv":
        out = joined.select(*PANEL_DUMP_COLUMNS, "is_future", "seq")
        write_csv(out, path)
        return read_csv(joined.sparkSession, path, out.schema)
    out = joined.select(*PANEL_DUMP_COLUMNS, "mt")
    # Each month's rows meet before the write, so a task writes one month and not a file for each.
    out.hint("rebalance", "mt").write.mode("errorifexists").partitionBy("mt").parquet(path)
    return out.sparkSession.read.parquet(path).select(*PANEL_DUMP_COLUMNS)


def joined_panel_dump(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Stack history and requests, attach covariates, copy sales into label and store the panel."""
    inp = Inputs(spark, data_dir, spec)
    path = new_run_dir(job_dir(spark, "joined_panel_dump", data_dir))
    return write_joined_panel(inp.joined, path)


EXPORT_FEATURES = ("regYear", "regMonth", "adcode", "bodyType", "model")


def write_feature_sets(features: DataFrame, path: str, targets: tuple[int, ...],
                       spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Write every (target, role) feature set under its own ``target=/role=`` partition.

    A row belongs to several sets (a training month is also a refit month). The
    refit and test sets of the last target hold every row that any set needs, so
    they are written first and the others are filtered from them: no copies of a
    row are made in memory, sorted or exchanged. Writing a target again replaces
    its partitions whole and leaves the others as they are.
    """
    last = max(targets)
    role = F.when(role_filter(last, "refit", spec), "refit").when(role_filter(last, "test", spec), "test")
    widest = features.select("*", F.lit(last).alias("target"), role.alias("role")).where(F.col("role").isNotNull())
    overwrite_partitions(widest, path, ("target", "role"), compression="zstd")
    stored = features.sparkSession.read.schema(widest.schema).parquet(path).where(
        (F.col("target") == last) & F.col("role").isin("refit", "test")).drop("target", "role")
    for m in targets:
        for role in role_bounds(m, spec):
            if (m, role) not in ((last, "refit"), (last, "test")):
                stored.where(role_filter(m, role, spec)).write.mode("overwrite").option("compression", "zstd").parquet(
                    f"{path}/target={m}/role={role}")


def feature_set_export(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Store train, validation, refit and test feature sets of every target month; summarise them."""
    inp = Inputs(spark, data_dir, spec)
    cols = ["id", "mt", "label", *EXPORT_FEATURES, *spec.lag_names()]
    path = new_run_dir(job_dir(spark, "feature_set_export", data_dir))
    write_feature_sets(lag_table(inp).select(*cols), path, spec.targets, spec)
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("target").cast("int").alias("target"), "role").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("label").alias("n_labelled"))
