"""Calendar-exact lag features.

A lag is by calendar month: the value ``k`` months earlier in the same series,
null when that month is missing or its value is null. ``F.lag`` counts rows
and would read across gaps, so each lag is a range frame of width zero at
offset ``-k`` over the month index. All frames share one partitioning and
ordering, so Catalyst evaluates every lag in a single Window operator: one
shuffle by series and one sort, whatever the number of lags. A series holds
one row per month, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.operators.dealing import PART, with_part


def series_window(spec: PanelSpec = DEFAULT_SPEC, dealt: bool = False):
    """The months of a series; ``dealt`` if the table has its region part and so need not move."""
    return Window.partitionBy(*([PART] if dealt else []), *spec.series_keys).orderBy("mt")


def calendar_lag(col: str, k: int, spec: PanelSpec = DEFAULT_SPEC, dealt: bool = False) -> Column:
    """The non-null ``col`` of the same series exactly ``k`` months earlier, else null."""
    if k < 1:
        raise ValueError("lag must be at least 1 month")
    return F.max(col).over(series_window(spec, dealt).rangeBetween(-k, -k))


def add_lags(panel: DataFrame, lags: tuple[tuple[str, int], ...] | None = None,
             spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``shift_{col}_{k}`` for every (col, n) in ``lags`` and k = 1..n, in one select."""
    lags = spec.lags if lags is None else lags
    exprs = [calendar_lag(c, k, spec, dealt=True).alias(f"shift_{c}_{k}")
             for c, n in lags for k in range(1, n + 1)]
    return with_part(panel).select(*panel.columns, *exprs)


def lag_names(lags: tuple[tuple[str, int], ...]) -> list[str]:
    return [f"shift_{c}_{k}" for c, n in lags for k in range(1, n + 1)]


def write_lags(panel: DataFrame, path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Store ``panel`` with its lag features at ``path`` and return the stored table.

    Fails when a series-month has more than one labelled row, of which a lag
    could show only one. Such rows are counted while the table is written.
    """
    clashing = F.count(spec.label_col).over(series_window(spec, dealt=True).rangeBetween(0, 0)) > 1
    found = Observation("labelled series-months")
    lagged = (add_lags(with_part(panel), spec=spec).withColumn("_clashing", clashing & F.col(spec.label_col).isNotNull())
              .observe(found, F.count_if("_clashing").alias("rows")).drop("_clashing", PART))
    lagged.write.parquet(path)
    if found.get["rows"]:
        raise ValueError(f"{found.get['rows']} labelled rows share their series-month with another")
    return panel.sparkSession.read.schema(lagged.schema).parquet(path)
