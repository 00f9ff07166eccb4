"""Compare a Spark job's result with a DuckDB query over the same Parquet feeds."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

FEED_NAMES = ("monthly_sales", "search_volume", "user_replies", "forecast_requests")


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
    except duckdb.Error:
        pass
    for name in FEED_NAMES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, sql: str, data_dir: str, columns: list[str] | None = None) -> None:
    """Assert that both sides hold the same rows, as multisets, on ``columns``."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_result(sql, data_dir)
    columns = columns or s_cols
    assert set(columns) <= set(d_cols), f"oracle lacks {set(columns) - set(d_cols)}"
    si = [s_cols.index(c) for c in columns]
    di = [d_cols.index(c) for c in columns]
    s = Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    d = Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"{sum(s.values())} spark rows vs {sum(d.values())} oracle rows; "
            f"only in spark: {only_s}; only in oracle: {only_d}")
