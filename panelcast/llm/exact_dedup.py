"""Exact deduplication of texts through an extendible-hash index on shared files.

Every text has a 64-bit key, and buckets own ranges of keys. The directory starts
with one bucket for all keys and doubles as long as a bucket is overfull, which
splits that bucket only. A bucket's texts meet in one task, which compares their
bytes; texts that differ but share a key are chained. Copies of one text share
every bit of their key, so no split parts them: their bucket gets overflow pages
instead, each a task of its own, and only the few different texts of each page
are merged. A text that a third of all rows hold is therefore no single task.

The index is a stored table: ``bucket``, ``key``, ``chain`` (the text's place
among those with its key), ``digest`` (the text's SHA-256), ``keep_id`` and
``group_size``.

Texts are equal when they are identical after lower-casing A-Z. Of equal texts,
the row with the largest document id stays.

Defined results for odd input: a null text is the empty text; rows repeated in
full count as often as they occur and stay together; rows without a document id
are counted, but only stay if no equal text has an id; an empty table gives no
rows. Extra columns are ignored, whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.text import lower_ascii, whole
from panelcast.llm.workspace import stored

#: Rows of a bucket or page; more only where the directory would outgrow 2 ** MAX_DEPTH entries.
BUCKET_ROWS = 1024
MAX_DEPTH = 20


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def directory(keys: DataFrame, bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, int]:
    """Which bucket owns each range of keys, and the number of key bits that tell the ranges apart.

    One row per range ``cell``: its ``bucket``, named by the bucket's first
    range, and the bucket's number of ``pages``. ``keys`` holds one ``key`` a row.
    """
    rows = keys.count()
    capacity = max(bucket_rows, rows >> (MAX_DEPTH - 3))
    # Three bits beyond an even spread: what is overfull even then holds copies of one text.
    depth = max(0, math.ceil(math.log2(max(rows, 1) / capacity))) + 3
    cells = keys.groupBy(cell_of(F.col("key"), depth).alias("cell")).agg(F.count("*").alias("n"))
    # Each range lies in one bucket at every depth from 0 to the directory's.
    levels = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(cell, {depth} - depth), {depth} - depth)"))
    sized = levels.withColumn("held", F.sum("n").over(Window.partitionBy("depth", "bucket")))
    settled = F.when((F.col("held") <= capacity) | (F.col("depth") == depth), F.struct("depth", "bucket", "held"))
    owner = sized.groupBy("cell").agg(F.min(settled).alias("owner"))
    return owner.select("cell", "owner.bucket", F.ceil(F.col("owner.held") / capacity).alias("pages")), depth


def cell_of(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a key."""
    return F.shiftrightunsigned(key, 64 - depth).cast("int")


def _dealt(rows: DataFrame, owners: DataFrame, depth: int) -> DataFrame:
    """``rows`` (doc_id, key, ...) with the bucket and page that own them."""
    # At most 2 ** MAX_DEPTH small rows.
    found = rows.withColumn("cell", cell_of(F.col("key"), depth)).join(F.broadcast(owners), "cell")
    return found.withColumn("page", F.pmod(F.xxhash64("doc_id"), "pages")).drop("cell", "pages")


def exact_duplicates(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and digest (SHA-256 of the normalised text)."""
    text = lower_ascii(whole("text"))
    keyed = docs.select("doc_id", text.alias("text")).select("doc_id", text_key(F.col("text")).alias("key"), "text")
    rows = stored(keyed.select("doc_id", "key", F.unhex(F.sha2("text", 256)).alias("digest")), "text_keys")
    owners, depth = directory(rows, bucket_rows)
    owners = stored(owners, "directory")

    place = ["bucket", "page"]
    pages = stored(
        _dealt(keyed, owners, depth).repartition(*place)
        .groupBy(*place, "key", "text").agg(F.max("doc_id").alias("newest"), F.count("*").alias("n"))
        .select(*place, "key", F.unhex(F.sha2("text", 256)).alias("digest"), "newest", "n"), "pages")

    entry = ["bucket", "key", "digest"]
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy(F.desc("keep_id"), "digest"))
    index = stored(
        pages.repartition("bucket").groupBy(*entry)
        .agg(F.max("newest").alias("keep_id"), F.sum("n").alias("group_size"))
        .withColumn("chain", chain), "exact_index")

    by_page = pages.select(*place, "key", "digest").join(index, entry)
    return (_dealt(rows, owners, depth).join(by_page, [*place, "key", "digest"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "digest"))
