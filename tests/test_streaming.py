"""Streaming jobs on small made-up feeds: restatements, late lines and restarts."""

from __future__ import annotations

import datetime as dt

from panelcast.sources.schemas import SALES
from panelcast.streaming.sales_stream import (late_lines, run_lag_refresh, run_model_month_totals,
                                              run_watermarked_totals)


def _line(no, adcode, model, year, month, volume, loaded):
    return (no, "Prov", adcode, model, "SUV", year, month, volume, loaded)


def _deliver(spark, folder, name, lines):
    """Drop one more file of sales lines into the stream's source folder."""
    spark.createDataFrame(lines, SALES).coalesce(1).write.parquet(f"{folder}/{name}")


T = dt.datetime(2016, 2, 10)


def test_restatements_replace_totals_and_older_lines_do_not(spark, scratch_dir):
    src, base = f"{scratch_dir}/src", f"{scratch_dir}/state"
    _deliver(spark, src, "b1", [_line(1, 1, "A", 2016, 3, 10, T), _line(2, 2, "A", 2016, 3, 5, T)])

    def totals():
        out = run_model_month_totals(spark, f"{src}/*", base, max_files_per_trigger=1)
        return {(r["model"], r["regMonth"]): (r["total_volume"], r["n_regions"]) for r in out.collect()}

    assert totals() == {("A", 3): (15, 2)}
    _deliver(spark, src, "b2", [_line(3, 1, "A", 2016, 3, 7, T)])
    assert totals() == {("A", 3): (12, 2)}
    _deliver(spark, src, "b3", [_line(0, 1, "A", 2016, 3, 100, T), _line(4, 1, "A", 2016, 13, 9, T)])
    assert totals() == {("A", 3): (12, 2)}
    assert totals() == {("A", 3): (12, 2)}


def test_restated_month_changes_later_lags(spark, scratch_dir):
    src, base = f"{scratch_dir}/src", f"{scratch_dir}/state"
    _deliver(spark, src, "b1", [_line(i, 1, "A", 2016, i, 10 * i, T) for i in (1, 2, 3)])

    def lag1():
        out = run_lag_refresh(spark, f"{src}/*", base, max_lag=2, max_files_per_trigger=1)
        return {r["mt"]: (r["label"], r["shift_label_1"], r["shift_label_2"]) for r in out.collect()}

    assert lag1() == {1: (10, None, None), 2: (20, 10, None), 3: (30, 20, 10)}
    _deliver(spark, src, "b2", [_line(9, 1, "A", 2016, 2, 25, T)])
    assert lag1() == {1: (10, None, None), 2: (25, 10, None), 3: (30, 25, 10)}


def test_only_affected_series_and_months_are_recomputed(spark, scratch_dir):
    src, base = f"{scratch_dir}/src", f"{scratch_dir}/state"
    _deliver(spark, src, "b1", [_line(10 * a + i, a, "A", 2016, i, i, T) for a in (1, 2) for i in range(1, 8)])
    run_lag_refresh(spark, f"{src}/*", base, max_lag=2)
    _deliver(spark, src, "b2", [_line(99, 1, "A", 2016, 3, 50, T)])
    out = run_lag_refresh(spark, f"{src}/*", base, max_lag=2)
    written = spark.read.parquet(f"{base}/lags").where("version = 1").select("adcode", "mt").collect()
    assert sorted(map(tuple, written)) == [(1, 3), (1, 4), (1, 5)]
    found = {r["mt"]: (r["label"], r["shift_label_1"], r["shift_label_2"]) for r in out.where("adcode = 1").collect()}
    assert found == {1: (1, None, None), 2: (2, 1, None), 3: (50, 2, 1), 4: (4, 50, 2), 5: (5, 4, 50), 6: (6, 5, 4),
                     7: (7, 6, 5)}


def test_late_lines_are_counted_not_applied(spark, scratch_dir):
    src, base = f"{scratch_dir}/src", f"{scratch_dir}/state"
    # January closes 60 days after 2016-02-01, that is on 2016-04-01.
    _deliver(spark, src, "b1", [_line(1, 1, "A", 2016, 1, 10, dt.datetime(2016, 2, 10)),
                                _line(2, 2, "A", 2016, 1, 4, dt.datetime(2016, 3, 31))])
    _deliver(spark, src, "b2", [_line(3, 1, "A", 2016, 1, 99, dt.datetime(2016, 4, 15))])

    def totals():
        out = run_watermarked_totals(spark, f"{src}/*", base, 60, max_files_per_trigger=1)
        return {(r["regYear"], r["regMonth"]): (r["total_volume"], r["n_series"], r["n_late"])
                for r in out.collect()}

    assert totals() == {(2016, 1): (14, 2, 1)}
    assert [r["line_no"] for r in late_lines(spark, base).collect()] == [3]
    assert totals() == {(2016, 1): (14, 2, 1)}
