"""Line deduplication across a corpus, returning keep bitmaps instead of text.

Every long line becomes a fixed-width row (hash, document, position). These
rows are range-partitioned by hash and sorted by document and position, so one
ordered stream per partition meets the first occurrence of each line before
its repeats. Only per-document bitmaps leave the operator; text is neither
sorted nor returned by it.

Documents that share a hash are streamed in blocks of at most
``2 ** BLOCK_BITS`` consecutive document ids. A line that stands in a third of
all documents therefore spreads over many partitions, both when its documents
are counted and when its repeats are marked; only one summary row per block is
combined across them.

Defined results for odd input: a null text is one empty line; rows without a
document id keep all their lines and count nowhere; rows repeated in full lose
the same lines; rows that share an id but differ in text are told apart by
their text. Extra columns are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.text import digest, let, lines, lower_ascii, trimmed, whole
from panelcast.llm.workspace import stored

BLOCK_BITS = 12
_DOC = ["doc_id", "text_hash"]


def line_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """One row per line: doc_id, text_hash, the given columns, pos and line."""
    text = whole("text")
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), *columns,
                       F.posexplode(lines(text)).alias("pos", "line"))


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """Compressed keep bitmaps of the documents that lose lines.

    ``dropped`` holds (doc_id, text_hash, pos). ``keep`` maps a word number to
    64 bits, one per line, set where the line stays; words in which every line
    stays are left out, and so are documents that lose nothing.
    """
    by_word = (dropped
               .groupBy(*_DOC, F.expr("cast(pos div 64 as int)").alias("word"))
               .agg(F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, pos % 64)"))).alias("bits")))
    return (by_word.groupBy(*_DOC)
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep")))


def _kept(all_lines: Column, keep: Column) -> Column:
    """The lines whose bits are set in the compressed bitmap ``keep``."""
    dense = F.transform(F.sequence(F.lit(0), F.array_max(F.map_keys(keep))),
                        lambda w: F.coalesce(F.try_element_at(keep, w), F.lit(-1).cast("long")))
    word = lambda bits, i: F.coalesce(F.get(bits, F.shiftright(i, 6)), F.lit(-1).cast("long"))
    return let(dense, lambda bits: F.filter(all_lines, lambda _, i: F.getbit(word(bits, i), i % 64) == 1))


def _with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its kept lines."""
    text = whole(F.col("row.text"))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    return rows.join(bitmaps, _DOC, "left").withColumn(
        "lines", F.when(F.col("keep").isNotNull(), _kept(lines(text), F.col("keep"))))


def remove_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the lines that their bitmaps clear taken out of ``text``."""
    text = F.coalesce(F.array_join("lines", "\n"), F.col("row.text")).alias("text")
    return _with_bitmaps(docs, bitmaps).select(
        *[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def describe_removal(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept_text of each row of ``docs``."""
    n_lines = F.size(lines(whole(F.col("row.text")))).cast("long")
    return _with_bitmaps(docs, bitmaps).select(
        "doc_id", n_lines.alias("n_lines"),
        F.coalesce(n_lines - F.size("lines"), F.lit(0).cast("long")).alias("n_dropped"),
        F.coalesce(F.array_join("lines", "\n"), whole(F.col("row.text"))).alias("kept_text"))


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The lines to drop, as (doc_id, text_hash, pos).

    A line's key is the line without white space at its ends and with A-Z in
    lower case. Keys of at least ``min_chars`` characters that stand in at
    least ``min_docs`` documents are dropped from all documents but the one
    with the largest id.
    """
    key = F.col("key")
    long_lines = (line_rows(docs.where(F.col("doc_id").isNotNull()))
                  .where(F.length("line") >= min_chars)
                  .withColumn("key", lower_ascii(trimmed(F.col("line"))))
                  .where(F.length(key) >= min_chars)
                  .select(*digest(key, "line"), *_DOC, "pos"))
    rows = stored(long_lines, "line_hashes")

    part = ["line_a", "line_b", "block"]
    blocked = rows.withColumn("block", F.shiftright("doc_id", BLOCK_BITS))
    stream = blocked.repartitionByRange(*part).sortWithinPartitions(*part, F.desc("doc_id"), "pos")
    before = F.lag("doc_id").over(Window.partitionBy(*part).orderBy(F.desc("doc_id"), "pos"))
    firsts = stream.withColumn("before", before).where(~F.col("doc_id").eqNullSafe(F.col("before")))
    heads = firsts.groupBy(*part).agg(F.max("doc_id").alias("newest"), F.count("*").alias("n_docs"))
    whole_line = Window.partitionBy("line_a", "line_b")
    repeated = (heads.select(*part, F.max("newest").over(whole_line).alias("holder"),
                             F.sum("n_docs").over(whole_line).alias("n_docs"))
                .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    return blocked.join(repeated, part).where(F.col("doc_id") < F.col("holder")).select(*_DOC, "pos")


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Keep bitmaps (doc_id, text_hash, keep) of the documents that lose repeated lines."""
    return keep_bitmaps(repeated_lines(docs, min_chars, min_docs))
