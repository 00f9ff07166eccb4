"""The pipeline as a whole, and how well near copies are told apart from shared lines."""

from __future__ import annotations

import corpus
import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from panelcast.llm import near_copies

MENU = "Home | News | About us"


def test_menus_never_reach_the_sequences(spark, scratch_dir):
    """Pages made up for the test: a host's menu goes, clean text stays, and copies are left once."""
    pages = [(i, f"{MENU}\n{corpus.prose(i, 60)}", "host") for i in range(40)]
    pages += [(100, pages[3][1], "host"), (101, MENU, "host"), (102, None, "host"), (103, corpus.prose(900, 50), None)]
    corpus.documents(spark, pages).write.parquet(f"{scratch_dir}/documents.parquet")
    docs, names = corpus_pipeline.table(spark, scratch_dir, "documents"), [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality rules", "line dedup", "near duplicates", "source mixing", "packing"]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert len(kept) == 41 and kept.keys() <= {*range(40), 100, 103}
    texts = {i: text.removeprefix(f"{MENU}\n") for i, text, _ in pages if text}
    assert all(text == texts[i] for i, text in kept.items())
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= kept.keys()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()


def test_pipeline_of_nothing(spark, scratch_dir):
    corpus.empty(spark).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_recall_of_near_copies(spark):
    """Texts made up for the test, each with copies in which up to one word in twenty differs."""
    rng = np.random.default_rng(8)
    rows, group = [], {}
    for base in range(150):
        words = corpus.prose(base, int(rng.integers(40, 400))).split()
        for copy in range(3):
            edited = [f"{w}{copy}" if copy and rng.random() < 0.04 else w for w in words]
            rows.append((base * 3 + copy, " ".join(edited), "host"))
            group[base * 3 + copy] = base
    docs = corpus.documents(spark, rows)
    pairs = {i: set(zip(t.split(), t.split()[1:], strict=False)) for i, t, _ in rows}
    alike = [i for i in pairs if i % 3 and len(pairs[i] & pairs[i - i % 3]) >= 0.8 * len(pairs[i] | pairs[i - i % 3])]
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    found = near_copies.near_copy_groups(near_copies.text_sketches(docs))
    first = {r.doc_id: r.first_copy or r.text_hash for r in named.join(found, "text_hash", "left").collect()}
    assert len(alike) > 200 and np.mean([first[i] == first[i - i % 3] for i in alike]) >= 0.9
    assert all(group[i] == group[j] for i in first for j in first if first[i] == first[j])
