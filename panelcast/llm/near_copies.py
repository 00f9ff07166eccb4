"""Groups of texts that are copies of each other but for small edits.

Two texts are near copies if they share at least ``min_shared_percent`` of the
pairs of neighbouring words that either holds. The share is measured on the
``SKETCH`` smallest hashes of each text's pairs, which is exact for texts with
fewer pairs. For others it may err by a few points, so ``SLACK`` points less are
enough there. Links join texts into groups.

Texts are linked through candidates: ``BANDS`` keys, each drawn from a text's
sketch so that near copies agree on some of them. Every text is compared with
one other text of each key, so the work grows with the number of texts, however
large a group is. The texts of a key are dealt to ``PARTS`` parts, so a large
group is no single task.

Everything runs as DataFrame expressions; only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.text import let, whole, words
from panelcast.llm.workspace import stored

SKETCH = 64
SLACK = 7
BANDS = 8
BAND_HASHES = 3
PARTS = 256


def sketch(text: Column) -> Column:
    """The smallest hashes of the text's pairs of neighbouring words, in order and without case."""
    pairs = let(words(F.lower(text)), lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - 2, F.lit(0))),
        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))))
    return F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH)


def band_keys(hashes: Column) -> Column:
    """Keys that two sketches share the more likely, the more hashes they share."""
    drawn = lambda seed: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(seed))))
    return F.array(*[F.xxhash64(F.lit(band), *[drawn(band * BAND_HASHES + i) for i in range(BAND_HASHES)])
                     for band in range(BANDS)])


def shared_percent(a: Column, b: Column) -> Column:
    """How many in a hundred of the word pairs of two texts stand in both, by their sketches."""
    either = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return 100 * F.size(F.array_intersect(either, F.array_intersect(a, b))) / F.size(either)


def text_sketches(docs: DataFrame) -> DataFrame:
    """(text_hash, sketch) of each different text of ``docs``."""
    text = whole("text")
    return docs.select(F.xxhash64(text).alias("text_hash"), sketch(text).alias("sketch")).dropDuplicates(["text_hash"])


def near_copy_groups(sketches: DataFrame, min_shared_percent: int = 80) -> DataFrame:
    """(text_hash, first_copy) of each text that has near copies, but for ``first_copy``, which names their group."""
    sketches = stored(sketches, "text_sketches")
    keyed = (sketches.select("text_hash", F.explode(band_keys(F.col("sketch"))).alias("key"))
             .withColumn("part", F.pmod("text_hash", F.lit(PARTS)).cast("int")))
    firsts = keyed.groupBy("key", "part").agg(F.min("text_hash").alias("first"))
    firsts = firsts.select("key", "part", F.min("first").over(Window.partitionBy("key")).alias("first"))
    pairs = (keyed.join(firsts, ["key", "part"]).where(F.col("text_hash") != F.col("first"))
             .select("text_hash", "first").distinct())
    other = sketches.select(F.col("text_hash").alias("first"), F.col("sketch").alias("first_sketch"))
    links = (pairs.join(sketches, "text_hash").join(other, "first")
             .where(shared_percent(F.col("sketch"), F.col("first_sketch")) >= min_shared_percent - F.when(
                 F.greatest(F.size("sketch"), F.size("first_sketch")) == SKETCH, SLACK).otherwise(0))
             .select(F.col("text_hash").alias("a"), F.col("first").alias("b")))
    return connected_components(links).select(F.col("node").alias("text_hash"), F.col("root").alias("first_copy"))
