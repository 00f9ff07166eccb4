"""The panel specification: keys, calendar, lags and categories.

One frozen object carries every constant the operators share, so a job over
another panel (other keys, another base year, more lags) changes one value
instead of code. The defaults describe the monthly car-sales panel: a series
is one car model in one region, history runs 2016-01..2017-12 and forecasts
are requested for 2018-01..2018-04.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelSpec:
    # Columns that identify one series and one month of it.
    series_keys: tuple[str, ...] = ("adcode", "model")
    year_col: str = "regYear"
    month_col: str = "regMonth"
    # Month index: mt = (year - base_year) * 12 + month, so 2016-01 is 1.
    base_year: int = 2016
    # Years whose lines count as history.
    history_years: tuple[int, int] = (2016, 2017)
    # The sales measure and the label copied from it.
    target_col: str = "salesVolume"
    label_col: str = "label"
    # Lags per column, as (column, max lag): lags 1..max are built.
    lags: tuple[tuple[str, int], ...] = (
        ("label", 12),
        ("popularity", 12),
        ("carCommentVolum", 6),
        ("newsReplyVolum", 6),
    )
    # Categorical learner inputs, in feature order.
    categories: tuple[str, ...] = ("adcode", "bodyType", "model", "regMonth")
    # Time split: train start..m-valid_offset-1, validate m-valid_offset,
    # refit start..m-1, test m.
    split_start: int = 13
    valid_offset: int = 4
    # Forecast horizon: target months, in the order they are forecast.
    targets: tuple[int, ...] = (25, 26, 27, 28)
    # Fill value for missing lags and codes in the learner matrix.
    missing_fill: float = -1.0
    # Tasks that tables are dealt out to by series; None leaves their number to the session.
    tasks: int | None = field(default=None, compare=False, repr=False)
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def series_month_keys(self) -> tuple[str, ...]:
        return (*self.series_keys, self.year_col, self.month_col)

    @property
    def history_months(self) -> int:
        return (self.history_years[1] - self.base_year + 1) * 12

    def lag_names(self) -> list[str]:
        return [f"shift_{c}_{k}" for c, n in self.lags for k in range(1, n + 1)]


DEFAULT_SPEC = PanelSpec()
