"""The panel: history rows and forecast requests in one table, with covariates.

Each key meets at most one covariate row, so panel rows are never multiplied.
Search rows grow with series-months; they are dealt out by series like the
history and meet its rows in place. The per-model lookups (discussion counts, body types)
are stored first, so their size is known and the panel is not shuffled to
meet small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import month_index
from panelcast.operators.dealing import PART, deal_out, join_by_model
from panelcast.operators.history import current_lines, valid_lines
from panelcast.operators.joins import lookup_join

SEARCH_KEYS = ("province", "adcode", "model", "regYear", "regMonth")
REPLY_KEYS = ("model", "regYear", "regMonth")
REPLY_VALUES = ("carCommentVolum", "newsReplyVolum")


def _consistent(col: str) -> tuple[Column, ...]:
    """Partial aggregates from which one can tell whether a column has one value per key."""
    return (F.min(col).alias(f"_min_{col}"), F.max(col).alias(f"_max_{col}"),
            F.count(col).alias(f"_nn_{col}"))


def _single_value(col: str) -> Column:
    """True when every row of the key holds the same value of ``col`` (null counting as a value)."""
    nn, n = F.col(f"_nn_{col}"), F.col("_n")
    return (nn == 0) | ((nn == n) & (F.col(f"_min_{col}") == F.col(f"_max_{col}")))


def unique_key_values(df: DataFrame, keys: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """One row per key with its values and ``_single``.

    Rows repeated exactly count once; when the remaining rows of a key still
    differ in any value (null included) the key keeps ``_single`` false and
    null values. Computed with min/max/count in one aggregation, which has a
    map-side partial step, instead of a ``distinct`` followed by a second
    shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for v in values:
        aggs.extend(_consistent(v))
    grouped = df.groupBy(*keys).agg(*aggs)
    single = F.lit(True)
    for v in values:
        single = single & _single_value(v)
    out = grouped.select(*keys, single.alias("_single"),
                         *[F.when(single, F.col(f"_min_{v}")).alias(v) for v in values])
    return out


def search_lookup(search: DataFrame) -> DataFrame:
    """Search popularity per (province, adcode, model, year, month)."""
    return unique_key_values(search, SEARCH_KEYS, ("popularity",))


def reply_lookup(replies: DataFrame) -> DataFrame:
    """Discussion counts per (model, year, month), shared by every region."""
    return unique_key_values(replies, REPLY_KEYS, REPLY_VALUES)


def replies_by_model(replies: DataFrame) -> DataFrame:
    """What :func:`reply_lookup` has, with all months of a car model in one row, as the map ``_months``."""
    month = F.struct(F.struct("regYear", "regMonth").alias("month"), F.struct(*REPLY_VALUES, "_single").alias("told"))
    dated = reply_lookup(replies).where(F.col("regYear").isNotNull() & F.col("regMonth").isNotNull())
    return dated.groupBy("model").agg(F.map_from_entries(F.collect_list(month)).alias("_months"))


def join_search(rows: DataFrame, search: DataFrame) -> DataFrame:
    """``rows`` with popularity and has_search, by a join that also serves streams."""
    s = search_lookup(search).select(
        *[F.col(k).alias(f"_s_{k}") for k in SEARCH_KEYS], "popularity",
        F.col("_single").alias("has_search"))
    # Null-safe equality is still planned as an equi-join.
    s_cond = [rows[k].eqNullSafe(s[f"_s_{k}"]) if k == "province" else rows[k] == s[f"_s_{k}"]
              for k in SEARCH_KEYS]
    return rows.join(s, s_cond, "left").drop(*[f"_s_{k}" for k in SEARCH_KEYS])


def meet_search(rows: DataFrame, search: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """What :func:`join_search` gives, with the search rows stacked on ``rows`` and compared within their key.

    Both are dealt out by series, which a join on more columns would not make
    use of: rows that already are, such as the history, stay where they are.
    The key begins with the series and ``mt``, so that its one sort also serves
    all later windows over the months of a series.
    """
    months = ["mt"] if "mt" in rows.columns else []
    found = deal_out(search.select(*SEARCH_KEYS, "popularity"), spec).select("*", F.lit(1).alias("_n"), *[
        month_index(spec.year_col, spec.month_col, spec.base_year).alias(c) for c in months])
    key = Window.partitionBy(PART, "adcode", "model", *months, "regYear", "regMonth", "province")
    met = rows.unionByName(found, allowMissingColumns=True).select(
        *rows.columns, F.col("_n").alias("_found"), F.count("_n").over(key).alias("_n"),
        *[c.over(key).alias(name) for c, name in (
            (F.min("popularity"), "_min_popularity"), (F.max("popularity"), "_max_popularity"),
            (F.count("popularity"), "_nn_popularity"))]).where(F.col("_found").isNull())
    single = (F.col("_n") > 0) & _single_value("popularity")
    for k in SEARCH_KEYS:
        if k != "province":
            single = single & F.col(k).isNotNull()
    return met.select(*rows.columns, F.when(single, F.col("_min_popularity")).alias("popularity"),
                      single.alias("has_search"))


def attach_covariates(rows: DataFrame, search: DataFrame, replies: DataFrame,
                      spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Add popularity and discussion counts to ``rows``, with has_search and has_replies.

    Province text is matched exactly and a null province matches a null province.
    """
    by_model = replies_by_model(replies)
    if rows.isStreaming:
        met = lookup_join(join_search(rows, search), by_model, "model")
    else:
        met = join_by_model(meet_search(deal_out(rows, spec), search, spec), by_model)
    month = F.col("_months")[F.struct("regYear", "regMonth")]
    return met.select(
        *rows.columns, "popularity", F.coalesce("has_search", F.lit(False)).alias("has_search"),
        *[month[v].alias(v) for v in REPLY_VALUES], F.coalesce(month["_single"], F.lit(False)).alias("has_replies"))


def model_body_types(sales: DataFrame) -> DataFrame:
    """Each car model's body type: that of its first line in the feed (valid or not, even null)."""
    return sales.groupBy("model").agg(F.min_by("bodyType", "line_no").alias("bodyType"))


def backfill_body_type(panel: DataFrame, sales: DataFrame) -> DataFrame:
    """Replace every row's bodyType by its model's; models never sold get null."""
    bt = model_body_types(sales)
    join = join_by_model if PART in panel.columns else lambda rows, lookup: lookup_join(rows, lookup, "model")
    return join(panel.drop("bodyType"), bt).select(*panel.columns)


def stack_panel(history: DataFrame, requests: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """History rows followed by request rows, matched by column name.

    Adds ``label`` (a copy of the sales measure, null for requests),
    ``is_future``, ``mt`` and ``seq`` (``line_no`` for history, ``id`` for
    requests). Panel order is (is_future, seq): history by line_no, then
    requests by id.
    """
    h = deal_out(history, spec).select(
        PART,
        F.lit(None).cast("long").alias("id"), "province", "adcode", "model", "bodyType",
        spec.year_col, spec.month_col, spec.target_col,
        F.col(spec.target_col).alias(spec.label_col),
        F.lit(False).alias("is_future"), F.col("line_no").alias("seq"))
    r = requests.select(
        "id", "province", "adcode", "model", F.lit(None).cast("string").alias("bodyType"),
        spec.year_col, spec.month_col, F.lit(None).cast("long").alias(spec.target_col),
        F.lit(None).cast("long").alias(spec.label_col),
        F.lit(True).alias("is_future"), F.col("id").alias("seq"))
    return h.unionByName(deal_out(r, spec)).withColumn("mt", month_index(spec.year_col, spec.month_col,
                                                          spec.base_year))


def joined_history(sales: DataFrame, search: DataFrame, replies: DataFrame,
                   spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The sales history with covariates attached.

    All valid lines meet their covariates before the current ones are picked:
    both then need one sort.
    """
    return current_lines(attach_covariates(deal_out(valid_lines(sales, spec), spec), search, replies, spec), spec)


def joined_panel(sales: DataFrame, requests: DataFrame, search: DataFrame,
                 replies: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The panel of history and requests with covariates attached, before any encoding."""
    lines = stack_panel(valid_lines(sales, spec), requests, spec)
    return current_lines(attach_covariates(lines, search, replies, spec), spec, "seq", ~F.col("is_future"))


def feature_panel(sales: DataFrame, requests: DataFrame, search: DataFrame,
                  replies: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Joined panel with body types backfilled from each model's first line."""
    return backfill_body_type(joined_panel(sales, requests, search, replies, spec), sales)
