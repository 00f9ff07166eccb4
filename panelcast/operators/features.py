"""Learner inputs: the ordered feature list, its array form and its ML vector form.

Features are, in order: year, the lag features, then the categories
(adcode, bodyType, model, regMonth). The array form fills missing lags and
codes with ``spec.missing_fill``; the vector form additionally tags category
slots as nominal in the column metadata, which Spark's tree learners read to
split on category sets instead of thresholds.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec


def feature_names(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    """Numeric features then categories, in learner order."""
    return [spec.year_col, *spec.lag_names(), *spec.categories]


def feature_array(cols: list[str], fill: float | None = DEFAULT_SPEC.missing_fill) -> Column:
    """array<double> of ``cols``; nulls become ``fill`` when it is given."""
    items = []
    for c in cols:
        v = F.col(c).cast("double")
        items.append(F.coalesce(v, F.lit(float(fill))) if fill is not None else v)
    return F.array(*items)


def vector_metadata(cols: list[str], nominal: dict[str, int]) -> dict:
    """ML attribute metadata: slots named ``cols``; those in ``nominal`` carry their arity."""
    numeric, nom = [], []
    for i, c in enumerate(cols):
        if c in nominal:
            nom.append({"idx": i, "name": c, "num_vals": int(nominal[c])})
        else:
            numeric.append({"idx": i, "name": c})
    attrs = {}
    if numeric:
        attrs["numeric"] = numeric
    if nom:
        attrs["nominal"] = nom
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(cols)}}


def with_feature_vector(df: DataFrame, cols: list[str], nominal: dict[str, int] | None = None,
                        fill: float = DEFAULT_SPEC.missing_fill, out: str = "features") -> DataFrame:
    """Add a dense ML vector of ``cols`` with nominal metadata for category slots."""
    meta = vector_metadata(cols, nominal or {})
    vec = array_to_vector(feature_array(cols, fill))
    return df.withColumn(out, vec.alias(out, metadata=meta))
