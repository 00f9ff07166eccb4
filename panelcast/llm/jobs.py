"""Jobs that apply the corpus operators to the whole tables of a data folder.

Each job takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` and
returns one row per document, vector or piece, with digests of the real output
(texts, spans, token ids), which the operators' own modules return in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (best_fit_packing, embedding_dedup, exact_dedup, language_id, line_dedup,
                           quality_rules, secret_scan, simhash_dedup, source_mixing, token_files)
from panelcast.llm.workspace import new_table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_vocabulary() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat elsewhere, and the digest of what stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    removal = line_dedup.describe_removal(docs, line_dedup.dedup_lines(docs))
    return removal.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: quality measures and whether it stays in the corpus."""
    judged = quality_rules.judge_documents(table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_boilerplate_words")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the secrets found in its text, as counts, spans and a digest of the base kinds.

    Each call starts a ledger of its own, so a run never depends on an earlier one.
    """
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"), new_table_path(spark, "secret_ledger"))
    base = [r.name for r in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda name: F.size(F.filter("findings", lambda s: s["name"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", *[count(name) for name in base],
                        F.sha2(joined(F.filter("findings", lambda s: s["name"].isin(base))), 256).alias("base_sha256"),
                        joined(F.col("findings")).alias("spans"))


def token_file_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its place, length and checksum, read back from the token files of the corpus."""
    path = new_table_path(spark, "token_files")
    token_files.write_tokens(table(spark, data_dir, "documents"), path, vocabulary or word_vocabulary(), end_id=2)
    return token_files.with_checksum(token_files.read_tokens(spark, path))


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per piece of a document: the training sequence of 2048 tokens that holds it, and where."""
    return best_fit_packing.pack_documents(table(spark, data_dir, "documents"), vocabulary or word_vocabulary(),
                                           end_id=0, capacity=2048)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    mix = source_mixing.mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others of its label lie within a cosine of 0.93, its component, and whether it stays."""
    found = embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its predicted language; a fifth of the documents is held out from training."""
    docs = table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~language_id.held_out("doc_id")))
    found = language_id.identify(docs, model)
    return found.select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the one of all equal texts that stays, how many there are, and the digest of the text."""
    found = exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
