"""Category encoders for the learners.

Each encoder first reduces the panel to its distinct values with a partially
aggregated ``groupBy``; only that dictionary, whose size is the category's
cardinality and not the row count, is ranked and joined back.

* first-seen codes: 0..n-1 in order of first appearance in the panel;
* string-sorted codes: rank of the value's text form in binary order, so
  10 sorts before 2 and a null is coded as the text ``nan``;
* natural-order codes: rank among training values in numeric or text order,
  with unseen values and null sharing one extra code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.joins import stored_lookup

NUMERIC_CATEGORIES = ("adcode", "regMonth")


def _rank_dictionary(dictionary: DataFrame, order_col: str) -> DataFrame:
    """Number a small dictionary 0..n-1 per ``column`` in ``order_col`` order.

    The window is partitioned by the category name, so each category's
    dictionary is ranked in one task; dictionaries are bounded by category
    cardinality.
    """
    w = Window.partitionBy("column").orderBy(order_col)
    return dictionary.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def _long_form(panel: DataFrame, columns: tuple[str, ...], extra: list | None = None) -> DataFrame:
    """(column, value, *extra) pairs of the panel's categorical columns, values as text.

    One pass over the panel: each row is exploded into one struct per
    category instead of a union that would scan the panel once per column.
    """
    extra = extra or []
    items = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                      *[e.alias(f"_x{i}") for i, e in enumerate(extra)])
             for c in columns]
    out = panel.select(F.explode(F.array(*items)).alias("_p")).select("_p.*")
    return out


def first_seen_codes(panel: DataFrame, columns: tuple[str, ...] = ("model", "bodyType"),
                     order_cols: tuple[str, ...] = ("is_future", "seq")) -> DataFrame:
    """(column, value, code): each non-null value coded by its first appearance in panel order."""
    order = F.struct(*order_cols)
    long = _long_form(panel, columns, [order]).where(F.col("value").isNotNull())
    firsts = long.groupBy("column", "value").agg(F.min("_x0").alias("_first"))
    return _rank_dictionary(firsts, "_first").select("column", "value", "code")


def string_sorted_codes(panel: DataFrame,
                        columns: tuple[str, ...] = ("adcode", "bodyType", "model", "regMonth"),
                        null_text: str = "nan") -> DataFrame:
    """(column, value, code): rank of each value's text in ascending binary order; null is ``nan``."""
    long = _long_form(panel, columns).select(
        "column", F.coalesce("value", F.lit(null_text)).alias("value"))
    distinct = long.select("column", "value").distinct()
    return _rank_dictionary(distinct, "value").select("column", "value", "code")


def natural_order_codes(panel: DataFrame, train_flag: str = "is_train_value",
                        columns: tuple[str, ...] = ("adcode", "bodyType", "model", "regMonth")) -> DataFrame:
    """(column, value, code, is_unseen) with training values ranked in natural order.

    Numeric categories rank by number, text ones by binary text order. Values
    absent from the training rows, and null, share code n, the number of
    training values.
    """
    items = []
    for c in columns:
        key = F.col(c).cast("double") if c in NUMERIC_CATEGORIES else F.lit(None).cast("double")
        items.append(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                              key.alias("_num"), F.col(train_flag).alias("_train")))
    long = panel.select(F.explode(F.array(*items)).alias("_p")).select("_p.*")
    values = long.groupBy("column", "value").agg(F.max("_num").alias("_num"),
                                                  F.max("_train").alias("_train"))
    seen = values.where(F.col("_train") & F.col("value").isNotNull())
    ranked = _rank_dictionary(seen, F.struct("_num", "value"))
    counts = seen.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    out = (values.join(ranked.select("column", "value", "code"), ["column", "value"], "left")
           .join(counts, "column", "left"))
    return out.select(
        "column", "value",
        F.coalesce("code", F.coalesce("_n", F.lit(0))).cast("int").alias("code"),
        F.col("code").isNull().alias("is_unseen"))


def apply_codes(panel: DataFrame, codes: DataFrame, columns: tuple[str, ...],
                suffix: str = "_code", null_text: str | None = None) -> DataFrame:
    """Add ``{col}{suffix}`` for each column by joining its dictionary.

    Values are matched in text form, a null value matching a null entry of
    the dictionary (as the natural-order codes have); with ``null_text`` a
    null value is matched as that text. Dictionaries are small, computed once
    and joined per column.
    """
    out, codes = panel, stored_lookup(codes)
    for c in columns:
        d = codes.where(F.col("column") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}"))
        v = F.col(c).cast("string")
        if null_text is not None:
            v = F.coalesce(v, F.lit(null_text))
        same = F.col(f"_k_{c}").eqNullSafe(F.col(f"_v_{c}"))
        out = out.withColumn(f"_k_{c}", v).join(d, same, "left").drop(f"_k_{c}", f"_v_{c}")
    return out


def category_cardinality(panel: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column, n_distinct, has_null): exact distinct non-null count per category.

    Distinct (column, value) pairs are found first with a partial
    aggregation, then counted per column; no per-row state grows with the
    data.
    """
    pairs = _long_form(panel, columns).select("column", "value").distinct()
    return pairs.groupBy("column").agg(
        F.count("value").cast("long").alias("n_distinct"),
        F.coalesce(F.max(F.col("value").isNull()), F.lit(False)).alias("has_null"))
