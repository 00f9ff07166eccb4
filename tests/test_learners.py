"""Learners on a synthetic panel with a known seasonal signal."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from panelcast.operators import boosting
from panelcast.plans.forecast import ForecastRun


@pytest.fixture(scope="module")
def signal_dir(spark, tmp_path_factory):
    """Four feeds made up for the test: 6 regions x 12 car models x 28 months, seasonal sales."""
    root = str(tmp_path_factory.mktemp("signal"))
    grid = (spark.range(6).withColumnRenamed("id", "p")
            .join(spark.range(12).withColumnRenamed("id", "k"), how="cross")
            .join(spark.range(1, 29).withColumnRenamed("id", "mt"), how="cross"))
    g = grid.select(
        F.col("p").cast("int").alias("p"), F.col("k").cast("int").alias("k"), F.col("mt").cast("int").alias("mt"),
        F.concat(F.lit("region_"), F.col("p")).alias("province"),
        ((F.col("p") + 11) * 10000).cast("int").alias("adcode"),
        F.concat(F.lit("model_"), F.col("k")).alias("model"),
        F.concat(F.lit("body_"), F.col("k") % 4).alias("bodyType"),
        (F.lit(2016) + F.floor((F.col("mt") - 1) / 12)).cast("int").alias("regYear"),
        (F.pmod(F.col("mt") - 1, F.lit(12)) + 1).cast("int").alias("regMonth"),
        F.bround((50 + 20 * F.col("k")) * (1 + 0.2 * F.col("p"))
                 * (1 + 0.3 * F.sin(2 * math.pi * F.col("mt") / 12)), 0).cast("long").alias("salesVolume"))
    hist = g.where("mt <= 24")
    (hist.select(F.monotonically_increasing_id().alias("line_no"), "province", "adcode", "model", "bodyType",
                 "regYear", "regMonth", "salesVolume",
                 F.to_timestamp(F.lit("2018-01-01 00:00:00")).alias("loaded_at"))
     .write.parquet(f"{root}/monthly_sales.parquet"))
    hist.select("province", "adcode", "model", "regYear", "regMonth",
                (F.col("salesVolume") * 10).alias("popularity")).write.parquet(f"{root}/search_volume.parquet")
    (hist.select("model", "regYear", "regMonth", "k", "mt").distinct()
     .select("model", "regYear", "regMonth", (5 * F.col("k") + F.col("mt")).cast("long").alias("carCommentVolum"),
             (3 * F.col("k") + F.col("mt")).cast("long").alias("newsReplyVolum"))
     .write.parquet(f"{root}/user_replies.parquet"))
    (g.where("mt > 24").select((F.col("mt") * 1000 + F.col("p") * 100 + F.col("k")).cast("long").alias("id"),
                               "province", "adcode", "model", "regYear", "regMonth")
     .write.parquet(f"{root}/forecast_requests.parquet"))
    return root, hist


def test_gamma_boosting_lowers_deviance_and_stays_positive(spark):
    data = spark.range(400).select(
        (F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("b"))
    data = data.withColumn("label", F.exp(1 + 0.3 * F.col("a") - 0.2 * F.col("b")))
    data = data.withColumn("features", array_to_vector(F.array("a", "b"))).select("features", "label")
    preset = boosting.GAMMA

    def deviance(n):
        res = boosting.fit_gamma(data, None, preset, n_rounds=n)
        pred = boosting.predict(res, data)
        assert pred.where("pred <= 0").count() == 0
        dev = pred.select(F.avg(F.col("label") / F.col("pred") - F.log(F.col("label") / F.col("pred")) - 1))
        return dev.first()[0]

    assert deviance(12) < 0.7 * deviance(2)


def test_recursion_forecasts_every_request(spark, signal_dir):
    root, _ = signal_dir
    small = boosting.BoostingPreset("probe", "squared", 3, 0.3, 3, seed=2019)
    out = ForecastRun(spark, root, small, parallel_fits=1).run()
    req = spark.read.parquet(f"{root}/forecast_requests.parquet")
    assert out.select("id").distinct().count() == req.count()
    assert out.where("value IS NULL OR value < 0").count() == 0


def _step_data(spark):
    """Made-up rows: eight feature values, each with its own label, 20 rows apiece."""
    data = spark.range(160).select((F.col("id") % 8).cast("double").alias("a"))
    data = data.withColumn("label", F.col("a") * F.col("a") + 3)
    return data.withColumn("features", array_to_vector(F.array("a"))).select("features", "label")


def test_mean_start_boosting_shrinks_every_tree(spark):
    data = _step_data(spark)
    preset = boosting.BoostingPreset("probe", "squared", 20, 0.1, 5, seed=2019, from_mean=True)
    res = boosting.fit(data, data, preset)
    mean = data.agg(F.avg("label")).first()[0]
    var = data.agg(F.avg(F.pow(F.col("label") - F.lit(mean), 2))).first()[0]
    assert res.model.init == pytest.approx(mean)
    # Pure leaves fit the residuals exactly, so each round keeps 90% of them.
    for r, loss in enumerate(res.train_losses, start=1):
        assert loss == pytest.approx(var * 0.9 ** (2 * r), rel=1e-6)
    assert res.valid_losses == pytest.approx(res.train_losses)
    one = boosting.predict(res.model.truncated(1), data).select(
        (F.col("pred") - F.lit(mean) - F.lit(0.1) * (F.col("label") - F.lit(mean))).alias("d"))
    assert one.agg(F.max(F.abs("d"))).first()[0] < 1e-9


def test_stored_fits_predict_the_same(spark, tmp_path):
    data = _step_data(spark)
    deep = boosting.BoostingPreset("probe", "squared", 4, 0.1, 3, seed=2019, from_mean=True)
    shallow = boosting.BoostingPreset("probe", "squared", 4, 0.1, 3, seed=2019)
    for i, preset in enumerate((deep, shallow)):
        res = boosting.fit(data, None, preset)
        path = str(tmp_path / f"fit_{i}")
        if isinstance(res.model, boosting.TreeSumModel):
            res.model.save(path)
        else:
            res.model.write().save(path)
        again = boosting.load_model(path)
        assert type(again) is type(res.model)
        a = boosting.predict(res, data).select("pred").collect()
        b = boosting.predict(again, data).select("pred").collect()
        assert [r[0] for r in a] == pytest.approx([r[0] for r in b])
