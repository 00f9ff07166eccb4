"""panelcast: forecasting many related monthly time series at once on Spark.

The library turns raw monthly sales feeds, covariate feeds and forecast
requests into a panel of series-months, builds calendar-exact lag features,
fits gradient-boosted trees on time-based splits, scores forecasts with a
grouped normalised RMSE and forecasts several months ahead by feeding each
month's forecast back in as history.

Every operator is a function from DataFrames to DataFrames; the jobs in
``panelcast.plans`` and ``panelcast.streaming`` wire them to tables on disk.
"""

from panelcast.config import PanelSpec, DEFAULT_SPEC

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
