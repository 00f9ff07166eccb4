"""Dealing tables out to tasks so that a series meets all that belongs to it in place.

Rows go by (region part, car model). The parts of a model's regions spread one
that is sold everywhere over many tasks. What is known per model is copied to
its parts and travels to the series, which are far more, whatever its size.

Tasks sort what they are dealt. Their number follows the size of the tables, so
that a task's rows fit into memory whatever the session's number of shuffle
partitions is.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.operators.joins import stored_lookup
from panelcast.sources.store import files_signature

REGION_PARTS = 32
#: Up to so many car models, a lookup goes whole to every executor.
BROADCAST_ROWS = 20_000
PART = "region_part"
#: Bytes of stored tables whose rows make up one task, some hundred thousand lines of sales.
TASK_BYTES = 8 << 20


def sized_for(spec: PanelSpec, spark: SparkSession, *paths: str) -> PanelSpec:
    """``spec`` with as many tasks as the tables at ``paths`` need, if the session has fewer shuffle partitions."""
    needed = sum(length for _, length, _ in files_signature(spark, *paths)) // TASK_BYTES
    return replace(spec, tasks=needed if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else None)


def with_part(rows: DataFrame) -> DataFrame:
    """``rows`` with the part of its region, which windows and groups of a dealt table name beside the series."""
    return rows if PART in rows.columns else rows.withColumn(PART, F.pmod(F.hash("adcode"), F.lit(REGION_PARTS)))


def deal_out(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """``rows`` dealt out by series; a table that already is stays as it is."""
    if PART in rows.columns:
        return rows
    return with_part(rows).repartition(*([spec.tasks] if spec.tasks else []), PART, "model")


def join_by_model(dealt: DataFrame, lookup: DataFrame) -> DataFrame:
    """``dealt`` with the columns of ``lookup``, which has a row per ``model``, without moving ``dealt``."""
    lookup = stored_lookup(lookup)
    if lookup.count() <= BROADCAST_ROWS:
        return dealt.join(F.broadcast(lookup), "model", "left")
    values = [c for c in lookup.columns if c != "model"]
    copies = lookup.select(F.col("model").alias("_model"), *values,
                           F.explode(F.sequence(F.lit(0), F.lit(REGION_PARTS - 1))).alias("_part"))
    here = (F.col(PART) == F.col("_part")) & (F.col("model") == F.col("_model"))
    return dealt.join(copies.hint("shuffle_hash"), here, "left").drop("_part", "_model")
