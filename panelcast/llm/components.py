"""Connected components of a large graph given as an edge table.

Alternating star contraction: each round links the neighbours of every node to
the smallest of them, first the larger neighbours, then the smaller ones. Paths
shrink to stars in about as many rounds as the logarithm of their length. Only
minima are aggregated, so a node with millions of links costs one row per task,
and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.workspace import checkpointed


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link one side of each node's neighbours, and the node, to its smallest neighbour."""
    both = (edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            if larger else edges)
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    joined = both.join(least.select("a", F.least("a", "m").alias("m")), "a")
    linked = joined.where(F.col("b") > F.col("a")) if larger else joined
    out = linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b) that is not its component's smallest, ``root``."""
    state = checkpointed(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    sign = None
    while True:
        told = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if told == sign or told[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        sign = told
        state = checkpointed(_star(_star(state, larger=True), larger=False))
