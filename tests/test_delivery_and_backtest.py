"""The delivered forecast file, and months hidden for a backtest."""

from __future__ import annotations

from pathlib import Path
from panelcast.plans.forecast import hide_months


def test_hidden_months_keep_only_their_truth(spark):
    columns = ("mt int, is_future boolean, salesVolume long, label long, popularity long, "
               "carCommentVolum long, newsReplyVolum long")
    panel = spark.createDataFrame([(20, False, 5, 5, 1, 2, 3), (21, False, 6, 6, 1, 2, 3), (24, False, 7, 7, 1, 2, 3),
                                   (25, True, None, None, None, None, None)], columns)
    found = {r["mt"]: r for r in hide_months(panel, first_hidden=21).collect()}
    assert sorted(found) == [20, 21, 24]
    assert (found[20]["label"], found[20]["truth"], found[20]["is_future"]) == (5, None, False)
    for month, truth in ((21, 6), (24, 7)):
        row = found[month].asDict()
        assert row.pop("truth") == truth and row.pop("is_future")
        assert {k for k, v in row.items() if v is not None} == {"mt"}
