"""Exact dedup, spelling variants and the prefix trie against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import corpus
import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import exact_dedup, prefix_trie, spelling_variants

_LOWER = {i: i + 32 for i in range(65, 91)}


def expected_duplicates(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[(text or "").translate(_LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = max(known) if known else None
        out += [(i, keep, len(ids), i == keep, corpus.sha(text)) for i in ids]
    return sorted(out, key=str)


def found_duplicates(docs, **settings) -> list[tuple]:
    found = exact_dedup.exact_duplicates(docs, **settings)
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in found.collect()), key=str)


def test_equal_texts_share_the_newest_row(spark):
    rows = corpus.rows() + [(i, "One Text that very many documents hold", "x") for i in range(1000, 1300)]
    rows += [(2000, "É", None), (2001, "é", None), (2002, "ONE text that very many documents hold", "y")]
    docs = corpus.documents(spark, rows).repartition(5)
    for size in (1024, 10):  # with 10 rows a bucket, the many copies need overflow pages
        assert found_duplicates(docs, bucket_rows=size) == expected_duplicates(rows)


def test_texts_with_one_key_are_chained(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_key", lambda text: F.shiftleft(F.xxhash64(text), 62))
    rows = corpus.rows()
    assert found_duplicates(corpus.documents(spark, rows), bucket_rows=10) == expected_duplicates(rows)


def test_directory_splits_overfull_buckets_only(spark):
    # 900 equal keys that start with a 1 bit, and 100 keys spread over the other half.
    keys = [(-1,)] * 900 + [(i * (1 << 56),) for i in range(100)]
    owners, depth = exact_dedup.directory(spark.createDataFrame(keys, "key long"), bucket_rows=100)
    buckets = {r.bucket: r.pages for r in owners.collect()}
    assert buckets == {0: 1, (1 << depth) - 1: 9}


def test_exact_dedup_of_nothing(spark):
    assert found_duplicates(corpus.empty(spark)) == []


# ---- spelling variants

def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_variants(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= ratio * counts[word]:
            form[word] = best
    out = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return out


def invented_words(seed: int, n: int) -> dict[str, int]:
    """Made-up words over few letters, so that many are near each other or are anagrams."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abéèÿ×t", k=rng.randint(6, 8))) for _ in range(n)}
    counts = {w: rng.choice([5, 6, 30, 200, 5000]) for w in sorted(words)}
    long = "ab" * 5000
    return counts | {long: 5, long + "a": 50, long[1:]: 300, "aaaaaaaaa": 7, "aaaaaaaa": 7}


@pytest.mark.parametrize("subtrie_words", [20_000, 50])
def test_variants_match_comparing_all_words(spark, subtrie_words):
    counts = invented_words(3, 700)
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, lives int")
    found = spelling_variants.group_variants(words, subtrie_words=subtrie_words)
    assert {tuple(r) for r in found.collect()} == expected_variants(counts)


def test_search_finds_each_pair_once():
    words = sorted(invented_words(4, 300))
    counts = spelling_variants.letter_counts(words)
    order = np.lexsort(counts.T[::-1])
    named = [words[i] for i in order]
    ordered = counts[order]
    pairs = np.concatenate([*spelling_variants.search_trie(ordered, ordered, np.arange(len(words)), block=8)], axis=1)
    near = pairs[:, spelling_variants.one_edit_apart(named, *pairs)]
    found = Counter(frozenset((named[i], named[j])) for i, j in near.T)
    assert found == Counter(frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b))


def test_words_of_documents(spark):
    texts = [None, "", "Straße STRASSE strasse", "É" * 7 + " " + "é" * 7, "short words only", "naïveté-naïveté " * 3]
    docs = corpus.documents(spark, [(i, t, "x") for i, t in enumerate(texts * 2)])
    expected = Counter(w for t in texts * 2 for w in re.findall("[a-zÀ-ÿ]{6,}", (t or "").translate(_LOWER)))
    found = spelling_variants.word_counts(docs, min_count=2)
    assert {r.word: r.n for r in found.collect()} == expected


def test_variants_of_nothing(spark):
    assert spelling_variants.spelling_variants(corpus.empty(spark)).count() == 0


# ---- prefix trie

def expected_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(o) == len(m) + 1 and o[:-1] == m for o in members)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        told = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                 len(leaves), saved, hashlib.sha256(told.encode()).hexdigest()))
    return out


def found_trie(spark, talks) -> set[tuple]:
    rows = [(c, [{"role": r, "text": t} for r, t in turns], 1, 2) for c, turns in talks.items()]
    given = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, block int, a long")
    found = prefix_trie.prefix_trie(given).collect()
    assert len({tuple(r) for r in found}) == len(found)
    return {tuple(r) for r in found}


def test_trie_matches_listing_all_prefixes(spark):
    """Made-up talks that branch at every depth, among them empty, equal and very long ones."""
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "ü", "<b>"]))
    talks = {c: [turn() for _ in range(rng.randint(0, 4))] for c in range(-3, 120)}
    long = [turn() for _ in range(35)]
    talks |= {200: long, 201: long, 202: [*long[:16], ("user", "other")], 203: long[:16], 204: long[:8]}
    talks |= {9000: long[:17]}
    assert found_trie(spark, talks) == expected_trie(talks)


def test_ends_of_a_common_conversation_are_listed_in_order(spark):
    talks = {c * 37: [("user", "same")] for c in range(-200, 600)}
    assert found_trie(spark, talks) == expected_trie(talks)


def test_turns_are_ordered_with_nulls_first(spark):
    rows = [(1, 2, "user", None), (1, None, None, "first"), *[(1, 1, "user", "b")] * 2, (None, 1, "user", "x")]
    found = prefix_trie.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found.collect()] == [
        (1, [("", "first"), ("user", "b"), ("user", "b"), ("user", "")])]


def test_trie_of_nothing(spark):
    assert found_trie(spark, {}) == set()
