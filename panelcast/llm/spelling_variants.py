"""Grouping spelling variants: words that differ by one inserted, deleted or replaced letter.

A word is described by how often each group of letters stands in it. One edit
adds at most one to one count and takes at most one from another. Words are
arranged in a trie by these counts, one group a level. A depth-first search
carries all words that may still have a near word below a node, each with its
budget: one surplus and one deficit. Words that reach a leaf are candidates, and
only those that really are one edit apart remain.

The trie is cut into subtries, which are searched in parallel. The cut lies at
the first level where no subtrie holds more than ``SUBTRIE_WORDS`` words, or else
at the last. Each word visits the few subtries that its budget can reach.

A word's *form* is its most frequent near word, if that is at least ``ratio``
times as frequent. Forms lead to a word without one, the *root* of the variants.

Defined results for odd input: a null text has no words; rows repeated in full
count as often as they occur; very long words are words like any other; an empty
table gives no words. Extra columns are ignored, whatever their names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import whole
from panelcast.llm.workspace import checkpointed, stored

#: Letters with a group of their own, frequent ones first so that the trie branches early.
LETTERS = "etnihaosrcdulgmpbfvwykxjqz"
#: Accented letters share the remaining groups.
GROUPS = len(LETTERS) + 6
SUBTRIE_WORDS = 8_000
#: A task hands on counted words, verifies candidates and compares letters in portions of these sizes.
HELD_WORDS, HELD_PAIRS, BLOCK_CELLS = 200_000, 200_000, 1 << 19

_GROUP_OF = np.array([LETTERS.index(chr(c)) if chr(c) in LETTERS else len(LETTERS) + c % 6 for c in range(256)])


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that few texts are Python objects at a time."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def word_counts(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters, with A-Z in lower case, and how often they occur in all texts."""
    run = re.compile(f"[a-zÀ-ÿ]{{{min_chars},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in in_slices(batches):
            for text in batch.column("text").to_pylist():
                # Lower-casing bytes leaves all but A-Z as they are.
                counts.update(run.findall(text.encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    return (docs.select(whole("text").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: how often each group of letters stands in it, 255 at most."""
    sizes = np.fromiter(map(len, words), "i8", len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), "u1")
    cells = np.repeat(np.arange(len(words)), sizes) * GROUPS + _GROUP_OF[letters]
    return np.minimum(np.bincount(cells, minlength=len(words) * GROUPS), 255).astype("i2").reshape(-1, GROUPS)


def one_edit_apart(words: list[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs of different words, given by their indices, are one edit apart.

    They are when what they share at the front and at the back covers all but one letter of the longer.
    """
    sizes = np.fromiter(map(len, words), "i8", len(words))
    letters = np.frombuffer("".join(words).encode("latin-1") or b"\0", "u1")
    starts = np.cumsum(sizes) - sizes
    longer, shorter = np.maximum(sizes[a], sizes[b]), np.minimum(sizes[a], sizes[b])
    near = np.zeros(len(a), bool)
    order = np.argsort(longer, kind="stable")
    order = order[(longer - shorter)[order] <= 1]
    while len(order):
        # The pairs of a block have words of similar length, whatever the longest word is.
        width = int(longer[order[0]]) * 2
        block = order[:max(1, BLOCK_CELLS // width)]
        block = block[longer[block] <= width]
        order = order[len(block):]
        at = np.arange(int(longer[block[-1]]) + 1)
        inside = at < shorter[block][:, None]
        letter = lambda place: letters[np.clip(place, 0, len(letters) - 1)]
        x, y = starts[a[block]][:, None], starts[b[block]][:, None]
        front = (inside & (letter(x + at) == letter(y + at))).argmin(1)
        x, y = x + sizes[a[block]][:, None] - 1, y + sizes[b[block]][:, None] - 1
        back = (inside & (letter(x - at) == letter(y - at))).argmin(1)
        near[block] = front + back >= longer[block] - 1
    return near


def search_trie(trie: np.ndarray, seekers: np.ndarray, rank: np.ndarray, block: int = 4096) -> Iterator[np.ndarray]:
    """Candidate pairs (seeker, row of ``trie``) whose counts differ by a surplus and a deficit of one at most.

    ``trie`` is sorted by all its columns. A seeker meets only rows beyond its
    ``rank``, so each pair is found once: by the word that spends its surplus first.
    """
    none = np.zeros(0, "i8")
    found, held = [], 0
    # Node: its rows, its level, and the seekers that have spent nothing, the surplus, or both.
    stack = [(0, len(trie), 0, np.arange(len(seekers)), none, none)]
    while stack:
        low, high, level, fresh, surplus, spent = stack.pop()
        alive = len(fresh) + len(surplus) + len(spent)
        if not alive or low == high:
            continue
        if level == GROUPS or alive * (high - low) <= block:
            here = np.concatenate([fresh, surplus, spent])
            step = max(1, BLOCK_CELLS // GROUPS // (high - low))
            for some in (here[i:i + step] for i in range(0, alive, step)):
                gap = trie[None, low:high, level:] - seekers[some][:, None, level:]
                close = (np.abs(gap).sum(2) <= 2) & (rank[some][:, None] < np.arange(low, high))
                i, j = np.nonzero(close)
                found.append(np.stack([some[i], j + low]))
                held += len(i)
            if held > HELD_PAIRS:
                yield np.concatenate(found, axis=1)
                found, held = [], 0
            continue
        counts = trie[low:high, level]
        cuts = [0, *(np.flatnonzero(np.diff(counts)) + 1), high - low]
        own_fresh, own_surplus, own_spent = (seekers[s, level] for s in (fresh, surplus, spent))
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            count = counts[start]
            stack.append((low + start, low + end, level + 1, fresh[own_fresh == count],
                          np.concatenate([surplus[own_surplus == count], fresh[own_fresh == count - 1]]),
                          np.concatenate([spent[own_spent == count], surplus[own_surplus == count + 1]])))
    if held:
        yield np.concatenate(found, axis=1)


def near_in_subtrie(group: pa.Table) -> pa.Table:
    """Near pairs (a, b) of the words that live in a subtrie, and of these with its visitors."""
    words = group.column("word").to_pylist()
    counts, lives = letter_counts(words), np.array(group.column("lives").to_pylist(), bool)
    order = np.lexsort(counts.T[::-1])
    trie, guests = order[lives[order]], np.flatnonzero(~lives)
    seekers = np.concatenate([trie, guests])
    rank = np.concatenate([np.arange(len(trie)), np.full(len(guests), -1)])
    pairs = [np.zeros((2, 0), "i8")]
    for i, j in search_trie(counts[trie], counts[seekers], rank):
        found = np.stack([seekers[i], trie[j]])
        pairs.append(found[:, one_edit_apart(words, *found)])
    a, b = np.concatenate(pairs, axis=1)
    named = group.column("word").combine_chunks().cast(pa.string())
    return pa.table({"a": named.take(pa.array(a)), "b": named.take(pa.array(b))})


def _reach(levels: int) -> np.ndarray:
    """What the budget can change in the first ``levels`` counts: nothing, then changes that begin with a surplus."""
    one = np.eye(levels, dtype="i2")
    steps = [np.zeros(levels, "i2")]
    for up in range(levels):
        steps += [one[up], *(one[up] - one[down] for down in range(up + 1, levels))]
    return np.array(steps)


def _visits(levels: int):
    """Each word in the subtrie where it lives and in those that it can reach, named by their first counts."""
    steps = _reach(levels)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column("word").to_pylist())[:, :levels]
            for number, step in enumerate(steps):
                there = counts + step
                real = np.flatnonzero(((there >= 0) & (there <= 255)).all(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word").take(pa.array(real)), pa.array(np.full(len(real), number == 0)),
                     _paths(there[real])], ["word", "lives", "subtrie"])

    return visit


def _paths(counts: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in counts.astype("u1")], pa.binary())


def _with_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([_paths(letter_counts(batch.column("word").to_pylist()))], ["path"])


def _cut_level(words: DataFrame, most: int) -> int:
    """The first level of the trie where no subtrie holds more than ``most`` words."""
    paths = checkpointed(words.select("word").mapInArrow(_with_path, "path binary"))
    for level in range(GROUPS):
        largest = paths.groupBy(F.substring("path", 1, level)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= most:
            return level
    return GROUPS


def near_words(words: DataFrame, subtrie_words: int = SUBTRIE_WORDS) -> DataFrame:
    """Pairs (a, b) of the different words in ``words`` that are one edit apart, each pair once."""
    visits = words.select("word").mapInArrow(_visits(_cut_level(words, subtrie_words)),
                                             "word string, lives boolean, subtrie binary")
    return visits.groupBy("subtrie").applyInArrow(near_in_subtrie, "a string, b string")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): where the forms lead in the end."""
    links = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = checkpointed(links.join(further, "root", "left"))
        links = ahead.select("word", F.coalesce("further", "root").alias("root"))
        if ahead.where(F.col("further").isNotNull()).isEmpty():
            return links


def group_variants(words: DataFrame, ratio: int = 5, subtrie_words: int = SUBTRIE_WORDS) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near and form_n."""
    words = stored(words.select("word", "n"), "words")
    pairs = stored(near_words(words, subtrie_words), "near_words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
            .groupBy("a").agg(F.count("*").alias("n_near"),
                              F.min(F.struct((-F.col("near_n")).alias("minus_n"), "b")).alias("best"))
            .select(F.col("a").alias("word"), "n_near", F.col("best.b").alias("form"),
                    "best.minus_n"))
    judged = words.join(best, "word", "left")
    leads = -F.col("minus_n") >= ratio * F.col("n")
    judged = stored(judged.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                  F.when(leads, F.col("form")).alias("form"),
                                  F.when(leads, -F.col("minus_n")).alias("form_n")), "word_forms")
    roots = follow_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The frequent words of all texts with their near words, forms and roots."""
    return group_variants(word_counts(docs, min_chars, min_count), ratio)
