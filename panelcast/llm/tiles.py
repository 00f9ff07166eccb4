"""Comparing rows within groups of any size, in tasks of bounded size.

Candidate pairs come from groups of rows that share a key. A group within
``tile_rows`` is compared in one piece. A larger one is cut into tiles, and
every pair of tiles becomes a group of its own, so no task holds more than two
tiles and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, key: str, spread: Column, tile_rows: int) -> DataFrame:
    """``rows`` with columns own, lo and hi; compare rows that share ``key``, ``lo`` and ``hi``.

    ``own`` is a row's tile, chosen by ``spread``. Two rows meet in the group
    whose (lo, hi) are their tiles in order.
    """
    large = (rows.groupBy(key).count().where(F.col("count") > tile_rows)
             .select(key, F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles")))
    own = rows.join(large, key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))) \
              .withColumn("own", F.pmod(F.xxhash64(spread), "tiles").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (own.withColumn("other", other)
            .withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))
            .drop("tiles", "other"))


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with each group in one partition and in one piece there, for ``groups``."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """The groups of an ordered partition, one after another; only the current one is held."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        key = np.column_stack([batch.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(key)]):
            if a == b:
                continue
            if held and (key[a] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key[a]
    if held:
        yield pa.Table.from_batches(held)
