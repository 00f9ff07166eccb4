"""Tables are dealt out to as many tasks as their size needs, whatever the session's number of partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.operators import dealing
from panelcast.operators.history import sales_history
from panelcast.operators.lags import add_lags
from panelcast.plans.common import Inputs
from panelcast.plans.panel_jobs import joined_panel_dump
from panelcast.streaming.sales_stream import run_lag_refresh


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "TASK_BYTES", 2_000)


def test_panel_has_as_many_tasks_as_its_feeds_need(spark, data_root, small_tasks):
    folder = str(data_root / "sf0.001")
    inputs = Inputs(spark, folder)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert inputs.joined.rdd.getNumPartitions() == inputs.sized.tasks > usual
    dealt = joined_panel_dump(spark, folder)
    plain = Inputs(spark, folder)
    plain.__dict__["sized"] = plain.spec
    assert dealt.exceptAll(plain.joined.select(*dealt.columns)).isEmpty() and dealt.count() == plain.joined.count()


def test_stored_lags_are_read_by_as_many_tasks_as_they_need(spark, data_root, scratch_dir, small_tasks):
    source = str(data_root / "sf0.001" / "monthly_sales.parquet")
    lags = run_lag_refresh(spark, source, scratch_dir)
    assert lags.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    history = sales_history(spark.read.parquet(source)).withColumn("label", F.col("salesVolume"))
    expected = add_lags(history, (("label", 12),)).select(*lags.columns)
    assert lags.exceptAll(expected).isEmpty() and lags.count() == expected.count()
