"""Results that must not depend on the session's time zone, nor on an earlier run over other data."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors

from panelcast.operators import boosting
from panelcast.plans import reports


@pytest.mark.parametrize("job", [reports.late_arrival_profile, reports.history_as_of])
def test_results_do_not_follow_the_session_time_zone(spark, data_root, job):
    found = []
    for zone in ("UTC", "Asia/Shanghai"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(sorted(map(str, job(spark, str(data_root / "sf0.001")).drop("loaded_at").collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_squared_boosting_shrinks_by_the_stated_rate(spark):
    rows = [(Vectors.dense([float(i % 4)]), float(10 * (i % 4))) for i in range(400)]
    data = spark.createDataFrame(rows, ["features", "label"])
    preset = boosting.BoostingPreset("small", "squared", 3, 0.05, 1)
    model = boosting.fit(data, None, preset).model
    row = data.where("label = 30").limit(1)
    value = lambda rounds: boosting.predict(model, row, rounds=rounds).first()["pred"]
    first = value(1)  # a tree of one split: its right leaf holds the labels 20 and 30
    residual = boosting.predict(model, data, rounds=1).selectExpr("label - pred AS r", "label").groupBy("label").avg("r")
    gaps = {r["label"]: r["avg(r)"] for r in residual.collect()}
    assert value(3) == pytest.approx(boosting.predict(model, row).first()["pred"])
    assert abs(value(2) - first) <= 0.05 * max(map(abs, gaps.values())) + 1e-9
