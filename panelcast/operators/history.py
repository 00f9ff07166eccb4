"""Sales history: one current line per series-month.

The sales feed re-delivers and restates lines. The current value of a
series-month is its valid line with the largest ``line_no``; that rule makes
the result independent of batch order and of repeated deliveries.

Lines are dealt out by series, once: finding the latest line, meeting the
covariates of the same series and building lags then all happen in place.
Stored tables, where a line may stand twice, pick the line by ``max_by`` instead.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import invalid_reason, is_valid_line, month_index, valid_sales_line
from panelcast.operators.dealing import PART, deal_out

SALES_COLUMNS = ["line_no", "province", "adcode", "model", "bodyType",
                 "regYear", "regMonth", "salesVolume", "loaded_at"]


def split_valid(sales: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantined lines with a ``reason`` column). Together they are the input."""
    reason = invalid_reason(spec)
    valid = sales.where(valid_sales_line(spec))
    quarantine = sales.where(~is_valid_line(spec)).withColumn("reason", reason)
    return valid, quarantine


def latest_lines(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                 order_col: str = "line_no") -> DataFrame:
    """Keep, per series-month, the line with the largest ``order_col``; columns unchanged."""
    keys = [*([PART] if PART in lines.columns else []), *spec.series_month_keys]
    cols = [c for c in lines.columns if c not in keys]
    picked = (lines.groupBy(*keys)
              .agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_line")))
    return picked.select(*keys, *[F.col(f"_line.{c}").alias(c) for c in cols]).select(*lines.columns)


def valid_lines(sales: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The valid lines of the feed with their month index ``mt``."""
    return sales.where(valid_sales_line(spec)).withColumn("mt", month_index(spec.year_col, spec.month_col, spec.base_year))


def current_lines(dealt: DataFrame, spec: PanelSpec = DEFAULT_SPEC, order_col: str = "line_no",
                  among: Column | None = None) -> DataFrame:
    """The rows of ``dealt`` without lines that a later line of their series-month replaces.

    ``order_col`` must be unique, as line numbers are in a feed. With ``among``
    only the rows for which it is true are such lines; the others stay.
    """
    order = F.col(order_col)
    key = Window.partitionBy(PART, *spec.series_keys, "mt")
    last = F.max(order if among is None else F.when(among, order)).over(key)
    stays = F.coalesce(order >= F.col("_last"), F.lit(True))
    return dealt.withColumn("_last", last).where(stays if among is None else ~among | stays).drop("_last")


def sales_history(sales: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Current valid line of every series-month, plus its month index ``mt``.

    ``line_no`` must be unique, as it is in a feed.
    """
    return current_lines(deal_out(valid_lines(sales, spec), spec), spec)


def history_as_of(sales: DataFrame, as_of, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The history as it was known at load time ``as_of``: later arrivals are not applied.

    ``as_of`` is a column, or an ISO date or time in UTC. The filter reaches the Parquet
    scan as a pushed predicate on ``loaded_at``.
    """
    as_of_col = F.lit(datetime.fromisoformat(as_of).replace(tzinfo=UTC)) if isinstance(as_of, str) else as_of
    known = sales.where(F.col("loaded_at") <= as_of_col).where(valid_sales_line(spec))
    return latest_lines(known, spec)


def series_month_conflicts(sales: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Series-months delivered more than once among valid lines, and which line wins."""
    keys = list(spec.series_month_keys)
    valid = sales.where(valid_sales_line(spec))
    return (valid.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct(spec.target_col).alias("n_values"),
                 F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no"),
                 F.max_by(spec.target_col, "line_no").alias("kept_volume"))
            .where(F.col("n_lines") >= 2))
