"""Packing documents into training sequences of fixed length, with few gaps.

A document's ids are cut only where it is longer than a sequence. What is left
to pack are pieces, known by their lengths. They are dealt at random to blocks
of bounded size; each block packs its own pieces in one task:

1. best fit, longest piece first, opens the sequences;
2. a local search then works on the sequences that are not full. It moves a
   piece, exchanges one for one, or two for one, whenever that increases the
   sum of squared fills, which drains the emptiest sequences into the fuller
   ones until they vanish.

A block loses at most about one sequence against a packing of all pieces at
once, so the loss is one in tens of thousands and does not grow.

Defined results for odd input: a null text is the empty text and holds the end
id alone; rows repeated in full are packed as often as they occur; an empty
table gives no pieces. Extra columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import whole
from panelcast.llm.word_ids import ID_BYTES, crc32, id_bytes, word_encoder
from panelcast.llm.workspace import stored

BLOCK_PIECES = 50_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = f"{_PIECES}, sequence_id long, offset long"


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and the CRC-32 of the piece's ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, size = word_encoder(vocabulary), id_bytes(end_id), capacity * ID_BYTES
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), size)):
                    held = ids[at:at + size]
                    rows.append((doc_id, piece, at // ID_BYTES, len(held) // ID_BYTES, crc32(held)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3], strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), whole("text").alias("text")).mapInArrow(cut, _PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of indices into ``lengths``: each piece, longest first, goes where it leaves the smallest gap."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps = 0  # bit g is set if a bin has a gap of g
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            b = by_gap[gap].pop()
            if not by_gap[gap]:
                open_gaps &= ~(1 << gap)
            bins[b].append(i)
        else:
            gap, b = capacity, len(bins)
            bins.append([i])
        by_gap[gap - size].append(b)
        if gap > size:
            open_gaps |= 1 << (gap - size)
    return bins


def drain(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search that empties underfull bins, until all of them were tried and none vanished.

    It ends early once there are as few bins as any packing needs.
    """
    fewest = max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))
    fill = np.array([int(lengths[b].sum()) for b in bins], "i8")
    alive = len(bins)
    # The pieces of underfull bins; full bins have nothing to gain.
    items = np.array([i for b, f in zip(bins, fill, strict=True) if f < capacity for i in b], "i8")
    owner = np.full(len(lengths), -1, "i8")
    for b, held in enumerate(bins):
        owner[held] = b
    before, resisted = None, set()  # bins of the same lengths resist alike until something moves
    while alive > fewest and alive != before:
        before = alive
        for source in np.argsort(fill, kind="stable").tolist():
            if alive == fewest or fill[source] == capacity:
                break
            told = tuple(sorted(lengths[bins[source]].tolist()))
            if told in resisted:
                continue
            resisted.add(told)
            while bins[source] and (best := _best_exchange(source, bins, items, owner, lengths, fill, capacity)):
                given, taken, target = best
                resisted.clear()
                for moved, a, b in ((given, source, target), (taken, target, source)):
                    for i in moved:
                        bins[a].remove(i)
                        bins[b].append(i)
                        owner[i] = b
                        fill[a] -= lengths[i]
                        fill[b] += lengths[i]
            alive -= bool(told) and not bins[source]
    return [b for b in bins if b]


def _best_exchange(source, bins, items, owner, lengths, fill, capacity):
    """The exchange that moves most tokens out of ``source`` into one fuller bin, or None.

    One or two pieces go, and none or one comes back. A piece of another bin, and
    the bin's gap, bound the size that can take its place; the largest such size
    is looked up among all that ``source`` can give.
    """
    held = bins[source]
    kinds, first, count = np.unique(lengths[held], return_index=True, return_counts=True)
    i, j = np.triu_indices(len(kinds))
    twice = (i != j) | (count[i] > 1)
    i, j = np.r_[np.arange(len(kinds)), i[twice]], np.r_[np.full(len(kinds), -1), j[twice]]
    sizes = kinds[i] + np.where(j < 0, 0, kinds[j])
    order = np.argsort(sizes, kind="stable")

    others = items[owner[items] != source]
    gaps = np.flatnonzero((fill > 0) & (fill < capacity))
    gaps = gaps[gaps != source]
    target = np.r_[gaps, owner[others]]
    back = np.r_[np.zeros(len(gaps), "i8"), lengths[others]]
    largest = np.searchsorted(sizes[order], back + capacity - fill[target], side="right") - 1
    net = np.where(largest < 0, 0, sizes[order][largest] - back)
    net[fill[target] + net <= fill[source]] = 0
    if not len(net) or net.max() <= 0:
        return None
    best = int(np.argmax(net))
    way = order[largest[best]]
    given = [held[first[i[way]]]]
    if j[way] >= 0:
        given.append(next(p for p in held if lengths[p] == kinds[j[way]] and p != given[0]))
    return given, [int(others[best - len(gaps)])] if best >= len(gaps) else [], int(target[best])


def pack_pieces(pieces: DataFrame, capacity: int, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset; ``pieces`` must be a stored table."""
    blocks = -(-pieces.count() // block_pieces) or 1

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        lengths = block["length"].to_numpy("i8")
        bins = drain(best_fit(lengths, capacity), lengths, capacity)
        order = np.array([i for b in bins for i in b], "i8")
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(lengths[order])
        first = np.r_[True, number[1:] != number[:-1]]
        begun = np.maximum.accumulate(np.where(first, ends - lengths[order], 0))
        return block.iloc[order].drop(columns="block").assign(
            sequence_id=(int(key[0]) << 32) + number, offset=ends - lengths[order] - begun)

    # The row's own number keeps repeated rows apart; the stored table makes it the same in a rerun.
    dealt = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(blocks)).alias("block")
    return pieces.select("*", dealt).groupBy("block").applyInPandas(pack, _PACKED)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of every document, with its sequence and its place there."""
    return pack_pieces(stored(document_pieces(docs, vocabulary, end_id, capacity), "pieces"), capacity)
