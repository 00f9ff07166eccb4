"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec


def month_index(year: str | Column = "regYear", month: str | Column = "regMonth",
                base_year: int = DEFAULT_SPEC.base_year) -> Column:
    """Months since the base year: (year - base_year) * 12 + month, so base-01 is 1."""
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    return ((year - F.lit(base_year)) * F.lit(12) + month).cast("int")


def valid_sales_line(spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """A sales line counts when its month is a history month and its volume is a count.

    A plain conjunction of comparisons, so a ``where`` on it reaches the
    Parquet scan as pushed filters. It is null when a compared column is
    null; use :func:`is_valid_line` where a strict boolean is needed.
    """
    lo, hi = spec.history_years
    return (
        F.col(spec.month_col).between(1, 12)
        & F.col(spec.year_col).between(lo, hi)
        & F.col(spec.target_col).isNotNull()
        & (F.col(spec.target_col) >= 0)
    )


def is_valid_line(spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """:func:`valid_sales_line` as a strict boolean (null comparisons count as invalid)."""
    return F.coalesce(valid_sales_line(spec), F.lit(False))


def invalid_reason(spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """Why a sales line is rejected: month, volume_null or volume_negative, checked in that order."""
    lo, hi = spec.history_years
    month_ok = F.coalesce(
        F.col(spec.month_col).between(1, 12) & F.col(spec.year_col).between(lo, hi), F.lit(False))
    vol = F.col(spec.target_col)
    return (F.when(~month_ok, F.lit("month"))
            .when(vol.isNull(), F.lit("volume_null"))
            .when(vol < 0, F.lit("volume_negative")))


def clip_round(x: str | Column) -> Column:
    """Whole non-negative count from a raw prediction: clip below at 0, round half to even.

    A null stays null (``greatest`` would turn it into 0) and NaN becomes
    null, because casting NaN to an integer fails.
    """
    x = F.col(x) if isinstance(x, str) else x
    clipped = F.when(F.isnan(x), F.lit(None)).when(x < 0, F.lit(0.0)).otherwise(x)
    return F.bround(clipped, 0).cast("long")


def month_end_micros(year: str | Column = "regYear", month: str | Column = "regMonth") -> Column:
    """First instant (UTC) of the month after (year, month), in microseconds since 1970."""
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    first = F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))
    return F.unix_date(F.add_months(first, 1)).cast("long") * F.lit(86_400_000_000)


def delay_days(loaded_at: str | Column, year: str | Column = "regYear",
               month: str | Column = "regMonth") -> Column:
    """Fractional days from the end of a line's month (UTC) to its arrival, in any session time zone."""
    loaded_at = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    return (F.unix_micros(loaded_at) - month_end_micros(year, month)).cast("double") / F.lit(86_400_000_000.0)
