"""Document quality rules, with boilerplate judged by cross-document line frequency.

Two verdicts decide whether a document stays:

* base rules on its own text: too few words, or too many words inside passages
  that the text repeats;
* depletion: lines that many different documents of one host share (menus,
  notices, footers) are boilerplate; a document that is little else is
  rejected.

Copies of one document are a matter for deduplication, not for quality. A
line's frequency therefore counts different texts, not rows, and near copies of
a text count once. Lines of any length can be boilerplate, so long notices are
found as well as menus.

Everything runs as DataFrame expressions. Text is read in place and never
shuffled; hashes are combined inside each task before they are, so a host that
holds a third of all documents is no hot key. The texts that share a line are
dealt to ``LINE_PARTS`` parts, so neither is a line that stands in most texts.

Defined results for odd input: a null text has no words and fails the base
rules; a null host is a host of its own; rows repeated in full get the same
verdict each. Extra columns are ignored, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.line_dedup import keep_bitmaps, line_rows, remove_lines
from panelcast.llm.near_copies import near_copy_groups, text_sketches
from panelcast.llm.text import digest, let, lines, trimmed, whole, word_count, words
from panelcast.llm.workspace import stored

SYMBOLS = "[#*$%&|<>]+"
WINDOW = 8
LINE_PARTS = 256


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 20
    max_repeat_percent: int = 30
    #: A line in this many different texts of one host is boilerplate; near copies are one text.
    min_texts: int = 20
    #: A document that keeps less than this percentage of its words is depleted.
    min_own_percent: int = 20


def repeated_words(all_words: Column, window: int = WINDOW) -> Column:
    """Words covered by windows of ``window`` words that stand in the text more than once."""
    hashes = F.when(F.size(all_words) > window, F.transform(
        F.sequence(F.lit(1), F.size(all_words) - (window - 1)),
        lambda i: F.xxhash64(F.slice(all_words, i, window))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda o: total(F.sort_array(F.transform(
            F.filter(o, lambda x, k: (x["h"] == F.get(o, k + 1)["h"]).eqNullSafe(True)
                     | (x["h"] == F.get(o, k - 1)["h"]).eqNullSafe(True)),
            lambda x: x["i"]))))

    def total(starts: Column) -> Column:
        state = lambda n, end: F.struct(n.cast("long").alias("n"), end.cast("int").alias("end"))
        return F.aggregate(starts, state(F.lit(0), F.lit(0)),
                           lambda s, i: state(s["n"] + i + window - F.greatest(i, s["end"]), i + window),
                           lambda s: s["n"])

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))
               .otherwise(F.lit(0).cast("long")))


def base_measures(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and the measures that need nothing but the document's own text."""
    text = whole("text")
    filled = F.filter(lines(text), lambda line: trimmed(line) != "")
    measures = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    return (docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), measures.alias("m"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
        .select("doc_id", "text_hash", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines",
                "m.n_repeat_words"))


def boilerplate_lines(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Every occurrence of a boilerplate line: (doc_id, text_hash, pos, line_words)."""
    host = docs.select("doc_id", "text", F.col("source").alias("host"))
    filled = (line_rows(host, "host")
              .withColumn("line", trimmed(F.col("line"))).where(F.col("line") != "")
              .withColumn("line_words", word_count(F.col("line")))
              .select("doc_id", "text_hash", "pos", "line_words", *digest(F.struct("host", F.lower("line")), "line")))
    line = ["line_a", "line_b"]
    part = [*line, "part"]
    filled = filled.withColumn("part", F.pmod("text_hash", F.lit(LINE_PARTS)).cast("int"))
    counts = filled.select(*part, "text_hash").distinct().groupBy(*part).count()
    texts = F.sum("count").over(Window.partitionBy(*line))
    frequent = counts.select(*part, texts.alias("texts")).where(F.col("texts") >= limits.min_texts).drop("texts")
    shared = stored(filled.join(frequent, part), "shared_lines")

    # Only texts that hold such a line can change its count by being near copies.
    holders = shared.select("text_hash").distinct()
    copies = near_copy_groups(text_sketches(docs).join(holders, "text_hash", "left_semi"))
    different = (shared.select(*line, "text_hash").distinct().join(copies, "text_hash", "left")
                 .select(*line, F.coalesce("first_copy", "text_hash").alias("group")).distinct()
                 .groupBy(*line).count().where(F.col("count") >= limits.min_texts).select(*line))
    boilerplate = shared.select(*part).distinct().join(different, line)
    return shared.join(boilerplate, part).select("doc_id", "text_hash", "pos", "line_words")


def judge_documents(docs: DataFrame, limits: QualityLimits = QualityLimits(),
                    boilerplate: DataFrame | None = None) -> DataFrame:
    """Measures and verdict of each row of ``docs``, which has doc_id, text and source.

    ``boilerplate`` are the documents' boilerplate lines, if they are known already.
    """
    if boilerplate is None:
        boilerplate = boilerplate_lines(docs, limits)
    removed = (boilerplate.distinct().groupBy("doc_id", "text_hash")
               .agg(F.sum("line_words").alias("removed")))
    base = base_measures(docs).alias("b")
    same = (F.col("b.doc_id").eqNullSafe(F.col("r.doc_id"))) & (F.col("b.text_hash") == F.col("r.text_hash"))
    failed = ((F.col("n_words") < limits.min_words)
              | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))
    return (base.join(removed.alias("r"), same, "left")
            .withColumn("n_boilerplate_words", F.coalesce("removed", F.lit(0)).cast("long"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * (F.col("n_words") - F.col("n_boilerplate_words"))
                                           >= limits.min_own_percent * F.col("n_words")))
            .select("b.*", "n_boilerplate_words", "base_failed", "kept"))


def keep_good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits(),
                        boilerplate: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    judged = judge_documents(docs, limits, boilerplate)
    bad = judged.where(~F.col("kept")).select("doc_id", "text_hash").distinct().alias("bad")
    same = (F.col("d.doc_id").eqNullSafe(F.col("bad.doc_id"))
            & (F.xxhash64(whole(F.col("d.text"))) == F.col("bad.text_hash")))
    return docs.alias("d").join(bad, same, "left_anti")


def clean_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` that pass, with boilerplate lines taken out of ``text``."""
    boilerplate = stored(boilerplate_lines(docs, limits), "boilerplate_lines")
    return remove_lines(keep_good_documents(docs, limits, boilerplate), keep_bitmaps(boilerplate))
