"""Joining a lookup whose size is measured, not assumed.

Dictionaries and per-model lookups are usually tiny next to the panel, but
their size depends on the data (distinct values, models, regions). The lookup
is stored first. Spark then knows its size in bytes and broadcasts it below
``spark.sql.autoBroadcastJoinThreshold``; a larger one is shuffled. Nothing
stays in memory when the job is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.sources.store import checkpoint_root, new_run_dir


def stored_lookup(lookup: DataFrame) -> DataFrame:
    """``lookup`` computed once and read back, so that Spark knows its size."""
    spark = lookup.sparkSession
    path = new_run_dir(f"{checkpoint_root(spark)}/panelcast/lookups")
    lookup.write.parquet(path)
    return spark.read.schema(lookup.schema).parquet(path)


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    """``df`` joined to the stored ``lookup``; ``on`` names columns by text or ``F.col``."""
    return df.join(stored_lookup(lookup), on, how)
