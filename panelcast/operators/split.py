"""Time-based split for one target month.

For target m: train on start..m-offset-1, validate on m-offset, refit on
start..m-1 and test on m, all bounds inclusive. Earlier months carry no flag
but still feed the lags, which is why lags are always built before any split
filter is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec

ROLES = ("train", "valid", "refit", "test")


def role_bounds(m: int, spec: PanelSpec = DEFAULT_SPEC) -> dict[str, tuple[int, int]]:
    s, off = spec.split_start, spec.valid_offset
    return {
        "train": (s, m - off - 1),
        "valid": (m - off, m - off),
        "refit": (s, m - 1),
        "test": (m, m),
    }


def add_split_flags(panel: DataFrame, m: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Add is_train, is_valid, is_refit and is_test for target month ``m``."""
    b = role_bounds(m, spec)
    return panel.withColumns({
        f"is_{role}": F.coalesce(F.col("mt").between(lo, hi), F.lit(False))
        for role, (lo, hi) in b.items()
    })


def role_filter(m: int, role: str, spec: PanelSpec = DEFAULT_SPEC):
    lo, hi = role_bounds(m, spec)[role]
    return F.col("mt").between(lo, hi)
