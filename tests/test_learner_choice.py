"""Gamma regression, forest and the choice of a learner on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.plans import learner_choice
from panelcast.sources.store import read_step


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def split(spark, folder):
    return learner_choice.Split(spark, folder, 25, learner_choice.DEFAULT_SPEC)


def gamma_by_newton(split) -> dict:
    """The regression solved by damped Newton steps on the whole matrix."""
    def inputs(rows):
        lags = np.array(rows["features"].tolist())[:, 1:37]
        return np.hstack([np.log1p(np.where(lags == -1, 0, lags)), lags == -1])

    train, valid = split.part("train").where("label > 0").toPandas(), split.part("valid").toPandas()
    x, y = inputs(train), train["label"].to_numpy()
    used, scale = x.std(axis=0) > 0, x.std(axis=0)
    design = lambda rows: np.column_stack([np.ones(len(rows)), inputs(rows)[:, used] / scale[used]])
    x, ridge = design(train), np.r_[0, np.full(used.sum(), 0.002)]
    loss = lambda w: np.mean(y * np.exp(-x @ w) + x @ w) + w @ (ridge * w) / 2
    w = np.r_[np.log(y.mean()), np.zeros(used.sum())]
    for _ in range(200):
        held = y * np.exp(-x @ w)
        step = np.linalg.solve((x.T * held) @ x / len(y) + np.diag(ridge), x.T @ (1 - held) / len(y) + ridge * w)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-9:
            size /= 2
        w = w - size * step
        if np.abs(step).max() < 1e-11:
            break
    return dict(zip(zip(valid["adcode"], valid["model"], strict=True), np.exp(design(valid) @ w), strict=True))


def test_gamma_regression_reaches_the_minimum(spark, folder, split):
    found = {(r.adcode, r.model): r.pred for r in learner_choice.gamma_regression_fit(spark, folder).collect()}
    expected = gamma_by_newton(split)
    assert found == pytest.approx(expected, rel=1e-5) and min(found.values()) > 0


def test_forest_beats_the_mean_and_tells_its_inputs(spark, folder, split):
    rows = learner_choice.forest_fit(spark, folder).toPandas()
    labels = split.part("train").agg(F.min("label"), F.max("label"), F.avg("label")).first()
    assert labels[0] <= rows["pred"].min() and rows["pred"].max() <= labels[1]
    assert len(rows) == split.part("valid").count()
    assert ((rows["pred"] - rows["label"]) ** 2).mean() < ((labels[2] - rows["label"]) ** 2).mean()
    shares = [r.importance for r in read_step(spark, split.log, "importance").collect()]
    assert len(shares) == 41 and min(shares) >= 0 and sum(shares) == pytest.approx(1)
