"""Tables that keep order, old months or single lines whatever happens around them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.plans import forecast
from panelcast.plans.common import Inputs
from panelcast.sources import store
from panelcast.streaming.sales_stream import streaming_covariate_enrichment


def test_month_stays_readable_when_its_write_stops(spark, data_root, scratch_dir, monkeypatch):
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    path = f"{scratch_dir}/panel"
    before = forecast.store_panel(inputs.panel, path)
    assert before.count() == inputs.panel.count()
    values = inputs.panel.where("mt = 25").select("adcode", "model", "mt", F.lit(7).alias("value")).distinct()
    monkeypatch.setattr(store.StepLog, "record_together", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        forecast.write_back_month(spark, path, values, 25)
    monkeypatch.undo()
    assert forecast.read_panel(spark, path).exceptAll(before).isEmpty()
    assert forecast.read_panel(spark, path, [25]).where("label IS NOT NULL").isEmpty()
    after = forecast.write_back_month(spark, path, values, 25)
    assert after.where("mt = 25 AND label = 7").count() == inputs.panel.where("mt = 25").count()
    assert after.where("mt <> 25").exceptAll(before.where("mt <> 25")).isEmpty()


def test_lines_of_a_rewritten_feed_are_enriched_once(spark, data_root, scratch_dir):
    for name in ("monthly_sales", "search_volume", "user_replies"):
        spark.read.parquet(str(data_root / f"sf0.001/{name}.parquet")).write.parquet(f"{scratch_dir}/{name}.parquet")
    first = streaming_covariate_enrichment(spark, scratch_dir)
    n = first.count()
    lines = spark.read.parquet(str(data_root / "sf0.001/monthly_sales.parquet"))
    lines.repartition(3).write.mode("overwrite").parquet(f"{scratch_dir}/monthly_sales.parquet")
    again = streaming_covariate_enrichment(spark, scratch_dir)
    assert again.count() == again.select("line_no").distinct().count() == n
