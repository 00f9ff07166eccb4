"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept. Every result is written to the shared checkpoint folder and read back,
so a lost executor repeats one stage at most.

Odd rows pass as each stage's module states: documents without text fail the
quality rules, repeated rows are near duplicates of which one stays, and an empty
table gives no sequences. Extra columns are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import best_fit_packing, line_dedup, quality_rules, simhash_dedup, source_mixing
from panelcast.llm.jobs import table, word_vocabulary
from panelcast.llm.workspace import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail the quality rules go; the others lose the menus and notices of their host."""
    return quality_rules.clean_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Long lines that many documents share stay in one of them."""
    return line_dedup.remove_lines(docs, line_dedup.dedup_lines(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash_dedup.keep_one_of_each(docs, shingle_words=4, radius=4)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources reach their target weights; a document is repeated as often as the mix takes it."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return best_fit_packing.pack_documents(docs, word_vocabulary(), end_id=0, capacity=2048)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", deduplicate_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, applied to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
