"""Near-duplicate detection by SimHash fingerprints, compared exactly.

Each text gets a 64-bit fingerprint: bit ``i`` is set if it is set in more than
half of the hashes of the text's word shingles. Texts whose fingerprints differ
in at most ``radius`` bits are linked, and links join texts into groups.

Equal fingerprints are merged before anything is compared, so exact copies cost
one row. Two fingerprints within ``radius`` bits agree on at least one of
``radius + 1`` bit blocks, so comparing within equal blocks misses no link.
There the comparison is exact: tiles of fingerprints, sorted by population
count, are compared with exclusive-or and bit counts; a pair of tiles whose
population counts lie further apart than the radius is skipped.

Defined results for odd input: texts without words have fingerprint zero and
are linked like any other; a null text is the empty text; rows without a
document id get fingerprints and the smallest id of their group, null if it has
none; rows repeated in full share a group. Extra
columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.text import lower_ascii, whole
from panelcast.llm.tiles import groups, in_order, tiled
from panelcast.llm.workspace import looked_up, stored

SEED = 42
BITS = 64
TILE = 512
TILE_ROWS = 4096


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """The fingerprint of a text's words."""
    if not words:
        return 0
    text = b" ".join(words)
    sizes = np.fromiter(map(len, words), "i8", len(words))
    ends = np.cumsum(sizes + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    first = (ends - sizes)[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)),
                         "<u8", len(last))
    ones = np.zeros(BITS, "i8")
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view("u1"), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) of every row; ``fp`` holds the 64 bits as a signed integer."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py().encode().split(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, "u8").view("i8"))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), lower_ascii(whole("text")).alias("text")) \
               .mapInArrow(scan, "doc_id long, fp long")


def nearest_roots(fps: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of its group's first member, linking within ``radius`` bits.

    ``fps`` is sorted by population count.
    """
    ones = np.bitwise_count(fps).astype("i8")
    cuts = [(a, min(a + TILE, len(fps))) for a in range(0, len(fps), TILE)]
    close = [(x, y) for i, x in enumerate(cuts) for y in cuts[i:] if ones[y[0]] - ones[x[1] - 1] <= radius]
    roots = np.arange(len(fps))
    while close:
        before, linked = roots.copy(), []
        for (a, b), (c, d) in close:
            near = np.bitwise_count(fps[a:b, None] ^ fps[None, c:d]) <= radius
            if near.sum() > (b - a if a == c else 0):
                linked.append(((a, b), (c, d)))
                left = np.where(near, roots[None, c:d], len(fps)).min(axis=1)
                right = np.where(near, roots[a:b, None], len(fps)).min(axis=0)
                roots[a:b] = np.minimum(roots[a:b], left)
                roots[c:d] = np.minimum(roots[c:d], right)
        roots = roots[roots]
        close = linked
        if (roots == before).all():
            break
    return roots


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect the distinct fingerprints ``fp`` which lie within ``radius`` bits."""
    bounds = np.linspace(0, BITS, radius + 2).astype(int)
    blocks = F.array(*[F.shiftrightunsigned(F.shiftleft("fp", int(BITS - hi)), int(BITS - hi + lo))
                       * F.lit(radius + 1) + F.lit(i) for i, (lo, hi) in enumerate(zip(bounds, bounds[1:]))])
    keyed = distinct.select("fp", F.explode(blocks).alias("block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "block", "lo", "hi"):
            if len(group) > 1:
                fps = group.column("fp").to_numpy().view("u8")
                fps = fps[np.argsort(np.bitwise_count(fps), kind="stable")]
                roots = nearest_roots(fps, radius)
                joined = roots != np.arange(len(fps))
                if joined.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(fps[joined].view("i8")), pa.array(fps[roots[joined]].view("i8"))], ["a", "b"])

    return in_order(tiled(keyed, "block", F.col("fp"), TILE_ROWS), "block", "lo", "hi") \
        .mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fp and component_id, the smallest document id that links reach, for every row of ``docs``."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprint_classes")
    roots = connected_components(near_links(classes.select("fp"), radius))
    rooted = classes.join(roots, F.col("fp") == F.col("node"), "left") \
                    .select("fp", F.coalesce("root", "fp").alias("root"), "least")
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return looked_up(prints, named, ["fp"], by="doc_id").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: the document with the smallest id.

    Rows without a document id all stay, since nothing tells them apart.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    kept = (near_duplicates(named, shingle_words, radius)
            .where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct())
    return (named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where(F.col("doc_id").isNull())))
