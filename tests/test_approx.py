"""Sketch-based reports stay inside their error bounds against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from oracle import duckdb_result
from panelcast.plans import reports

VALID = """WITH valid AS (SELECT * FROM monthly_sales WHERE regMonth BETWEEN 1 AND 12
  AND regYear BETWEEN 2016 AND 2017 AND salesVolume IS NOT NULL AND salesVolume >= 0)"""


def _dir(data_root, folder):
    d = data_root / folder
    return str(d if d.exists() else data_root.parent / folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_series_within_five_percent(spark, data_root, folder):
    d = _dir(data_root, folder)
    _, exact = duckdb_result(VALID + """ SELECT regYear, regMonth, bodyType,
        count(DISTINCT (adcode, model)) FROM valid GROUP BY ALL""", d)
    got = {(r[0], r[1], r[2]): r[3] for r in reports.approx_distinct_series(spark, d).collect()}
    assert len(got) == len(exact)
    for y, m, b, n in exact:
        assert abs(got[(y, m, b)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_members_with_bounded_rank(spark, data_root, folder):
    d = _dir(data_root, folder)
    _, rows = duckdb_result(VALID + """, h AS (SELECT *, row_number() OVER (PARTITION BY adcode, model,
        regYear, regMonth ORDER BY line_no DESC) AS rn FROM valid)
        SELECT model, salesVolume FROM h WHERE rn = 1""", d)
    values = defaultdict(list)
    for model, v in rows:
        values[model].append(v)
    got = {r["model"]: r for r in reports.approx_volume_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for model, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[model]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[model][col]
            assert v in vs
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_models_found_with_bounded_share_error(spark, data_root, folder):
    d = _dir(data_root, folder)
    _, rows = duckdb_result("""SELECT model, sum(popularity) / (SELECT sum(popularity) FROM search_volume
        WHERE popularity IS NOT NULL) FROM search_volume WHERE popularity IS NOT NULL GROUP BY model""", d)
    share = dict(rows)
    got = {r["model"]: r["approx_share"] for r in reports.approx_heavy_models(spark, d).collect()}
    assert {m for m, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[m] >= 0.005 for m in got)
    assert all(abs(got[m] - share[m]) <= 0.0025 for m in got)
