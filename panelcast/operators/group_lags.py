"""Lags of whole groups of series: what a car model, region or body type sold lately.

A series with little history of its own still belongs to groups that have
some. The totals of every grouping come from one aggregation of the history.
Each group then keeps one map from month to total, bounded by the months of
history, so a panel row meets one lookup row per grouping and all its lags are
read from that map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.operators.joins import stored_lookup


def group_month_totals(history: DataFrame, groupings: dict[str, str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(grouping, member, totals): the summed label of each group by month index, as a map."""
    member = [F.struct(F.lit(name).alias("grouping"), F.col(c).cast("string").alias("member"))
              for name, c in groupings.items()]
    monthly = (history.select("mt", spec.label_col, F.inline(F.array(*member)))
               .groupBy("grouping", "member", "mt").agg(F.sum(spec.label_col).alias("total")))
    return (monthly.where(F.col("member").isNotNull()).groupBy("grouping", "member")
            .agg(F.map_from_entries(F.collect_list(F.struct("mt", "total"))).alias("totals")))


def add_group_lags(panel: DataFrame, groupings: dict[str, str], months: int = 12,
                   spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Add one array per grouping: element k is the group's total k months before the row.

    ``groupings`` maps each new column to the column that names the group. An
    element is null when the group has no history in that month; so is every
    element of a row without a group.
    """
    totals = stored_lookup(group_month_totals(panel.where(~F.col("is_future")), groupings, spec))
    out = panel
    for name, c in groupings.items():
        lookup = totals.where(F.col("grouping") == name).select(F.col("member").alias("_member"), "totals")
        lags = F.transform(F.sequence(F.lit(1), F.lit(months)),
                           lambda k: F.try_element_at("totals", F.col("mt") - k))
        out = (out.join(lookup, F.col(c).cast("string") == F.col("_member"), "left")
               .withColumn(name, lags).drop("_member", "totals"))
    return out
