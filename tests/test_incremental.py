"""Merges, restarts and properties that must hold whatever the batching."""

from __future__ import annotations

import random
from pathlib import Path

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from oracle import _norm
from panelcast.functions.columns import valid_sales_line
from panelcast.operators.history import SALES_COLUMNS, sales_history
from panelcast.operators.lags import add_lags
from panelcast.operators.upsert import merge_lines, read_history_table, read_quarantine
from panelcast.sources.schemas import SALES
from panelcast.streaming.sales_stream import HistoryTables, ingest_stream


def _rows(df, cols):
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def _feed(spark, data_root):
    return spark.read.schema(SALES).parquet(str(data_root / "sf0.001" / "monthly_sales.parquet"))


def test_merge_order_and_repeats_do_not_matter(spark, data_root, scratch_dir):
    sales = _feed(spark, data_root)
    expected = _rows(sales_history(sales), SALES_COLUMNS)
    parts = sales.randomSplit([1.0, 1.0, 1.0], seed=7)
    for name, order in (("fwd", [0, 1, 2]), ("rev", [2, 1, 0]), ("rep", [1, 0, 1, 2, 2])):
        path = f"{scratch_dir}/{name}"
        for i in order:
            merge_lines(parts[i], path, f"{path}_q")
        assert _rows(read_history_table(spark, path), SALES_COLUMNS) == expected


def test_stream_restart_loses_and_repeats_nothing(spark, data_root, scratch_dir):
    sales = _feed(spark, data_root)
    expected = _rows(sales_history(sales), SALES_COLUMNS)
    src = f"{scratch_dir}/feed"
    # The feed arrives as several files: half now, the rest after a restart.
    batches = sales.withColumn("_b", F.pmod(F.col("line_no"), F.lit(4)))
    for b in range(2):
        batches.where(F.col("_b") == b).drop("_b").write.parquet(f"{src}/part{b}")
    tables = HistoryTables(f"{scratch_dir}/tables")
    ingest_stream(spark, f"{src}/*", tables, max_files_per_trigger=1)
    first = read_history_table(spark, tables.history).count()
    for b in range(2, 4):
        batches.where(F.col("_b") == b).drop("_b").write.parquet(f"{src}/part{b}")
    ingest_stream(spark, f"{src}/*", tables, max_files_per_trigger=1)
    ingest_stream(spark, f"{src}/*", tables, max_files_per_trigger=1)
    assert 0 < first < len(expected)
    assert _rows(read_history_table(spark, tables.history), SALES_COLUMNS) == expected


def test_merge_keeps_every_stored_file_and_rejects_once(spark, data_root, scratch_dir):
    sales = _feed(spark, data_root)
    path = f"{scratch_dir}/history"
    early, late = sales.where("line_no % 2 = 0"), sales.where("line_no % 2 = 1")
    merge_lines(early, path, f"{path}_q")
    before = {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}
    # A merge that died half way leaves some of its lines behind; the replay brings them all again.
    merge_lines(late.where("line_no % 3 = 0"), path, f"{path}_q")
    merge_lines(late, path, f"{path}_q")
    assert before and all(p.stat().st_mtime_ns == t for p, t in before.items())
    assert _rows(read_history_table(spark, path), SALES_COLUMNS) == _rows(sales_history(sales), SALES_COLUMNS)
    rejected = sales.exceptAll(sales.where(valid_sales_line())).distinct()
    assert _rows(read_quarantine(spark, f"{path}_q"), SALES_COLUMNS) == _rows(rejected, SALES_COLUMNS)


def brute_force_lag(rows, k):
    index = {(a, m, t): v for a, m, t, v in rows if v is not None}
    return sorted((a, m, t, v, index.get((a, m, t - k))) for a, m, t, v in rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 2), st.sampled_from(["A", "B"]), st.integers(1, 15),
                          st.one_of(st.none(), st.integers(0, 50))),
                min_size=1, max_size=25, unique_by=lambda r: r[:3]),
       st.integers(1, 4))
def test_calendar_lag_equals_self_lookup(spark, rows, k):
    df = spark.createDataFrame(rows, "adcode int, model string, mt int, label long")
    out = add_lags(df.repartition(random.randint(1, 4)), (("label", k),))
    got = sorted(tuple(r) for r in out.select("adcode", "model", "mt", "label", f"shift_label_{k}").collect())
    assert got == brute_force_lag(rows, k)


def test_csv_panel_round_trip_keeps_nulls_and_order(spark, data_root, scratch_dir):
    from panelcast.plans.common import Inputs
    from panelcast.plans.panel_jobs import PANEL_DUMP_COLUMNS, write_joined_panel
    inp = Inputs(spark, str(data_root / "sf0.001"))
    cols = [*PANEL_DUMP_COLUMNS, "is_future", "seq"]
    back = write_joined_panel(inp.joined, f"{scratch_dir}/panel_csv", fmt="csv")
    assert _rows(back, cols) == _rows(inp.joined, cols)
