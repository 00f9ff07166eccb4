"""Hand-computed edge cases of the panel operators, on small rows each test builds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.config import PanelSpec
from panelcast.functions.columns import clip_round, month_index
from panelcast.operators import boosting, dealing
from panelcast.operators.encoding import first_seen_codes, string_sorted_codes
from panelcast.operators.history import latest_lines, sales_history, split_valid
from panelcast.operators.lags import add_lags, calendar_lag, write_lags
from panelcast.operators.panel import attach_covariates, backfill_body_type, unique_key_values
from panelcast.operators.split import add_split_flags, role_bounds
from panelcast.operators.upsert import overwrite_partitions
from panelcast.plans import panel_jobs, reports
from panelcast.plans.common import Inputs
from panelcast.plans.forecast import apply_forecasts
from panelcast.sources.schemas import REPLIES, REQUESTS, SALES, SEARCH

T0 = dt.datetime(2018, 1, 1)


def sales_rows(spark, rows):
    """Sales lines from (line_no, adcode, model, bodyType, year, month, volume) tuples."""
    full = [(n, "Prov", a, m, b, y, mo, v, T0) for n, a, m, b, y, mo, v in rows]
    return spark.createDataFrame(full, SALES)


def lag_panel(spark, rows):
    return spark.createDataFrame(rows, "adcode int, model string, mt int, label long")


def test_calendar_lag_skips_gaps_and_nulls(spark):
    p = lag_panel(spark, [(1, "A", 1, 10), (1, "A", 2, 20), (1, "A", 4, 40), (1, "A", 5, None),
                          (1, "A", 6, 60)])
    out = p.select("mt", calendar_lag("label", 1).alias("l1"), calendar_lag("label", 2).alias("l2"))
    got = {r["mt"]: (r["l1"], r["l2"]) for r in out.collect()}
    assert got == {1: (None, None), 2: (10, None), 4: (None, 20), 5: (40, None), 6: (None, 40)}


def test_series_are_their_key_columns(spark):
    # (100, B) and (101, A) would collide under a summed key; model A at month 1 must
    # not see model B's far-away months either.
    p = lag_panel(spark, [(100, "B", 5, 1), (101, "A", 6, 2), (100, "A", 100, 3), (100, "B", 1, 4)])
    out = add_lags(p, (("label", 1),))
    got = {(r["adcode"], r["model"], r["mt"]): r["shift_label_1"] for r in out.collect()}
    assert got[(101, "A", 6)] is None
    assert got[(100, "B", 5)] is None
    assert got[(100, "A", 100)] is None


def test_lag_job_counts_clashing_series_months(spark, scratch_dir):
    spec = PanelSpec(lags=(("label", 2),))
    p = lag_panel(spark, [(1, "A", 3, 5), (1, "A", 3, 6), (1, "A", 3, None), (1, "A", 4, None), (1, "A", 4, None)])
    with pytest.raises(ValueError, match="^2 labelled rows"):
        write_lags(p, f"{scratch_dir}/clashing", spec)
    found = write_lags(p.where("label IS NULL OR label = 5"), f"{scratch_dir}/lags", spec)
    assert sorted((r.mt, r.shift_label_1 or 0) for r in found.collect()) == [(3, 0), (3, 0), (4, 5), (4, 5)]


def test_latest_valid_line_wins(spark):
    s = sales_rows(spark, [(1, 1, "A", "SUV", 2016, 3, 10), (2, 1, "A", "SUV", 2016, 3, 12),
                           (3, 1, "A", "SUV", 2016, 3, -1), (4, 1, "A", "SUV", 2016, 13, 9),
                           (5, 1, "A", "SUV", 2016, 4, None)])
    h = sales_history(s).collect()
    assert [(r["line_no"], r["salesVolume"], r["mt"]) for r in h] == [(2, 12, 3)]
    valid, bad = split_valid(s)
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {3: "volume_negative", 4: "month", 5: "volume_null"}
    assert valid.count() + bad.count() == s.count()


def test_first_line_decides_body_type(spark):
    s = sales_rows(spark, [(1, 1, "A", "SUV", 2016, 1, 1), (2, 1, "B", "MPV", 2016, 1, 1),
                           (3, 1, "A", "Sedan", 2016, 2, 1), (0, 2, "C", None, 2016, 1, 1),
                           (9, 2, "C", "SUV", 2016, 2, 1)])
    panel = spark.createDataFrame([("A", "x"), ("B", None), ("Z", "y"), ("C", "z")],
                                  "model string, bodyType string")
    got = {r["model"]: r["bodyType"] for r in backfill_body_type(panel, s).collect()}
    assert got == {"A": "SUV", "B": "MPV", "Z": None, "C": None}


def test_first_seen_codes_and_nulls(spark):
    p = spark.createDataFrame([("b", False, 1), ("a", False, 2), ("b", False, 3), ("c", True, 1),
                               (None, False, 0)], "model string, is_future boolean, seq long")
    codes = {r["value"]: r["code"] for r in first_seen_codes(p, ("model",)).collect()}
    assert codes == {"b": 0, "a": 1, "c": 2}


def test_string_sorted_codes_sort_text(spark):
    p = spark.createDataFrame([(1,), (2,), (10,), (12,)], "regMonth int")
    codes = {r["value"]: r["code"] for r in string_sorted_codes(p, ("regMonth",)).collect()}
    assert codes == {"1": 0, "10": 1, "12": 2, "2": 3}


def test_clip_round_halves_to_even(spark):
    df = spark.createDataFrame([(-3.2,), (0.5,), (1.5,), (2.5,), (2.6,), (None,), (float("nan"),)],
                               "x double")
    assert [r[0] for r in df.select(clip_round("x")).collect()] == [0, 0, 2, 2, 3, None, None]


def test_time_split_bounds(spark):
    p = spark.range(1, 29).select(F.col("id").cast("int").alias("mt"))
    flags = {r["mt"]: r for r in add_split_flags(p, 25).collect()}
    assert [m for m in flags if flags[m]["is_train"]] == list(range(13, 21))
    assert [m for m in flags if flags[m]["is_valid"]] == [21]
    assert [m for m in flags if flags[m]["is_refit"]] == list(range(13, 25))
    assert [m for m in flags if flags[m]["is_test"]] == [25]
    assert not any(flags[m][f] for m in range(1, 13) for f in ("is_train", "is_valid", "is_refit", "is_test"))


def test_recursion_feeds_rounded_forecasts_back(spark):
    """A stub learner (1.5 x last month) fed back month by month gives 150, 225, 338, 507."""
    base = spark.createDataFrame(
        [(1, "A", 24, 100, 100, False)] + [(1, "A", m, None, None, True) for m in (25, 26, 27, 28)],
        "adcode int, model string, mt int, salesVolume long, label long, is_future boolean")
    panel, got = base, []
    for m in (25, 26, 27, 28):
        lagged = add_lags(panel, (("label", 1),))
        fc = (lagged.where(F.col("mt") == m)
              .select("adcode", "model", "mt", clip_round(F.col("shift_label_1") * 1.5).alias("value")))
        got.append(fc.first()["value"])
        panel = apply_forecasts(panel, fc)
    assert got == [150, 225, 338, 507]


def test_covariates_stop_at_history(spark):
    rows = [(1, "A", m, m * 10) for m in range(1, 25)] + [(1, "A", 28, None)]
    p = spark.createDataFrame(rows, "adcode int, model string, mt int, popularity long")
    out = add_lags(p, (("popularity", 12),)).where("mt = 28").first()
    assert [out[f"shift_popularity_{k}"] for k in (1, 2, 3)] == [None, None, None]
    assert [out[f"shift_popularity_{k}"] for k in range(4, 13)] == [(28 - k) * 10 for k in range(4, 13)]


def test_patience_rule():
    assert boosting.best_round([9, 7, 8, 8, 5], 2) == (2, 4)
    assert boosting.best_round([9, 7, 8, 8, 5], None) == (5, 5)
    assert boosting.best_round([3.0], 100) == (1, 1)


def test_null_province_matches_and_conflicts_give_nulls(spark):
    rows = spark.createDataFrame([(None, 1, "A", 2016, 1), ("P", 1, "A", 2016, 2), ("P", 1, "A", 2016, 3)],
                                 "province string, adcode int, model string, regYear int, regMonth int")
    search = spark.createDataFrame([
        (None, 1, "A", 2016, 1, 7), (None, 1, "A", 2016, 1, 7),
        ("P", 1, "A", 2016, 2, 3), ("P", 1, "A", 2016, 2, 4),
        ("P", 1, "A", 2016, 3, None)], SEARCH)
    replies = spark.createDataFrame([("A", 2016, 1, 1, 2), ("A", 2016, 2, 1, None), ("A", 2016, 2, 1, 5)], REPLIES)
    got = {r["regMonth"]: r for r in attach_covariates(rows, search, replies).collect()}
    assert got[1]["popularity"] == 7 and got[1]["has_search"]
    assert got[2]["popularity"] is None and not got[2]["has_search"]
    assert got[3]["popularity"] is None and got[3]["has_search"]
    assert (got[1]["carCommentVolum"], got[1]["newsReplyVolum"]) == (1, 2)
    assert got[2]["carCommentVolum"] is None and not got[2]["has_replies"]


def test_unique_key_values_ignores_exact_repeats(spark):
    df = spark.createDataFrame([("k", 1), ("k", 1), ("j", 1), ("j", 2), ("n", None), ("n", None)],
                               "key string, v long")
    got = {r["key"]: (r["_single"], r["v"]) for r in unique_key_values(df, ("key",), ("v",)).collect()}
    assert got == {"k": (True, 1), "j": (False, None), "n": (True, None)}


def test_month_index_base_year(spark):
    df = spark.createDataFrame([(2016, 1), (2017, 12), (2018, 4)], "regYear int, regMonth int")
    assert [r[0] for r in df.select(month_index()).collect()] == [1, 24, 28]
    assert [r[0] for r in df.select(month_index(base_year=2017)).collect()] == [-11, 12, 16]


def test_latest_lines_is_order_independent(spark):
    s = sales_rows(spark, [(5, 1, "A", "SUV", 2016, 3, 1), (9, 1, "A", "SUV", 2016, 3, 2),
                           (7, 1, "A", "SUV", 2016, 3, 3)])
    assert latest_lines(s).first()["salesVolume"] == 2
    assert latest_lines(s.orderBy(F.desc("line_no"))).first()["salesVolume"] == 2


def test_request_ids_must_be_present_and_unique(spark):
    from panelcast.plans.ingest import check_request_ids
    from panelcast.sources.schemas import REQUESTS
    ok = spark.createDataFrame([(1, "P", 1, "A", 2018, 1), (2, "P", 1, "A", 2018, 1)], REQUESTS)
    check_request_ids(ok)
    for bad in ([(1, "P", 1, "A", 2018, 1), (1, "P", 1, "A", 2018, 2)],
                [(None, "P", 1, "A", 2018, 1)]):
        with pytest.raises(ValueError, match="repeated ids|null"):
            check_request_ids(spark.createDataFrame(bad, REQUESTS))


def test_lead_profile_of_changes_that_are_all_the_same(spark, scratch_dir):
    """Searches that rise by the same number each month tell nothing: no correlation, and no failure."""
    months = [(y, m) for y in (2016, 2017) for m in range(1, 13)]
    sales_rows(spark, [(i, 1, model, "SUV", y, m, i * i) for model in "AB" for i, (y, m) in enumerate(months)]
               ).write.parquet(f"{scratch_dir}/monthly_sales.parquet")
    found = {"A": lambda i: 5 * i, "B": lambda i: i * i}
    spark.createDataFrame([("Prov", 1, model, y, m, told(i)) for model, told in found.items()
                           for i, (y, m) in enumerate(months)], SEARCH).write.parquet(f"{scratch_dir}/search_volume.parquet")
    spark.createDataFrame([], REPLIES).write.parquet(f"{scratch_dir}/user_replies.parquet")
    spark.createDataFrame([], REQUESTS).write.parquet(f"{scratch_dir}/forecast_requests.parquet")
    out = {(r.model, r.lead): r for r in reports.search_lead_profile(spark, scratch_dir).collect()}
    assert len(out) == 26 and out["A", 0].n_pairs == out["B", 0].n_pairs == 11
    assert all(out["A", lead].correlation is None for lead in range(13))
    assert out["B", 0].correlation == pytest.approx(1.0)


def test_lags_of_the_joined_panel_exchange_each_feed_once(spark, data_root, capsys):
    """Latest lines, searches and lags all meet within a series, so no row travels twice."""
    add_lags(Inputs(spark, str(data_root / "sf0.001")).joined).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 3, plan
    assert plan.count("Sort [") == 1, plan  # all windows share one order, so rows wait in memory once


def test_lookups_too_large_to_broadcast_travel_to_the_panel(spark, data_root, capsys, monkeypatch):
    """With many car models the lookups are exchanged, each once, and the panel still is not."""
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    expected = add_lags(inputs.feature_panel)
    monkeypatch.setattr(dealing, "BROADCAST_ROWS", 0)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        got = add_lags(Inputs(spark, str(data_root / "sf0.001")).feature_panel)
        got.explain()
        assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 3 + 2, plan


def test_feature_sets_are_written_without_copying_rows(spark, scratch_dir, monkeypatch):
    """Only one copy of each row is dealt to partitions; every set holds the months of its role, also when rewritten."""
    rows = spark.createDataFrame([(mt, float(mt)) for mt in range(1, 29)], "mt int, label double")
    dealt = []
    monkeypatch.setattr(panel_jobs, "overwrite_partitions",
                        lambda df, *to, **kw: (dealt.append(df.count()), overwrite_partitions(df, *to, **kw)))
    for _ in range(2):
        panel_jobs.write_feature_sets(rows, f"{scratch_dir}/sets", (25, 28))
    assert dealt == [16, 16]
    found = spark.read.parquet(f"{scratch_dir}/sets").groupBy("target", "role").agg(F.sort_array(F.collect_list("mt")))
    assert {(r[0], r[1]): r[2] for r in found.collect()} == {
        (m, role): list(range(lo, hi + 1)) for m in (25, 28) for role, (lo, hi) in role_bounds(m).items()}
