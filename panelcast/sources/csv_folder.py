"""Importing a feed delivered as a folder of CSV files whose line order matters.

Large files are read in pieces by many tasks. A piece may begin within a quoted
value, which only the quotes before it tell. So the pieces are read twice: first
to count quotes and records, which gives each piece's place and state from those
before it, then to put records together. A record that runs over the end of a
piece is stored in parts and joined at the end. No rows are sorted for that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.joins import lookup_join
from panelcast.sources.csv_io import READ_OPTIONS

PIECE = ("file", "start", "length")


@contextmanager
def _steady_pieces(spark: SparkSession) -> Iterator[None]:
    """Files are cut alike within the block, even if executors join or leave."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)


def _by_piece(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Array]]:
    """(piece, lines) in order of reading; a piece comes in several portions."""
    for batch in batches:
        piece = [batch.column(c) for c in PIECE]
        changes = np.zeros(max(batch.num_rows - 1, 0), bool)
        for c in piece:
            changes |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
        ends = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for a, b in zip(ends, ends[1:]):
            if a < b:
                yield tuple(c[a].as_py() for c in piece), batch.column("value")[a:b]


def _quoted(lines: pa.Array, inside: int) -> tuple[np.ndarray, int]:
    """Whether each line begins within a quoted value, and whether the line after them does."""
    quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
    state = (inside + np.concatenate([[0], np.cumsum(quotes)])) % 2
    return state[:-1].astype(bool), int(state[-1])


def _blank(lines: pa.Array) -> np.ndarray:
    return pc.is_in(lines, value_set=pa.array(["", "\r"])).to_numpy(zero_copy_only=False)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per portion of a piece: whether it changes the state, and its records if it begins outside or inside quotes."""
    told: dict[tuple, list[int]] = {}
    for piece, lines in _by_piece(batches):
        held = told.setdefault(piece, [0, 0, 0])
        within, after = _quoted(lines, held[0])
        blank = _blank(lines)
        held[1] += int((~within & ~blank).sum())
        held[2] += int((within & ~blank).sum())
        held[0] = after
    rows = [(*piece, *held) for piece, held in told.items()]
    names = [*PIECE, "odd", "outside", "inside"]
    yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], pa.schema(
        [("file", pa.string()), *((n, pa.int64()) for n in names[1:])]))


def _places(pieces: list[tuple]) -> dict[tuple, tuple[int, int]]:
    """For each piece, whether it begins within quotes and the position of the first record that begins in it."""
    places, position, inside = {}, 1, 0
    for *piece, odd, outside, within in sorted(pieces):
        if piece[1] == 0:
            inside, position = 0, position - bool(outside)  # the header takes no position
        places[tuple(piece)] = (inside, position)
        position += within if inside else outside
        inside = (inside + odd) % 2
    return places


def _put_together(places: dict[tuple, tuple[int, int]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(position, part, record): ``part`` is null for whole records, else the order of the parts."""
    def told(positions, part, records) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(positions, pa.int64()), pa.array(part, pa.int64()),
                                           pa.array(records, pa.string())], ["position", "part", "record"])

    now, inside, position, held, open_before = None, 0, 0, [], False

    def last() -> Iterator[pa.RecordBatch]:
        """The record that is held back, since more lines of it could follow."""
        if held and not (now[1] == 0 and position == places[now][1] + 1):
            yield told([position - 1], [now[1] if open_before or inside else None], ["\n".join(held)])

    for piece, lines in _by_piece(batches):
        if piece != now:
            yield from last()
            now, held = piece, []
            inside, position = places[piece]
            open_before = bool(inside)
        within, after = _quoted(lines, inside)
        used = within | ~_blank(lines)
        lines, begins = lines.filter(pa.array(used)), np.flatnonzero(~within[used])
        if not len(begins):
            held += lines.to_pylist()
            inside = after
            continue
        held += lines[:begins[0]].to_pylist()
        inside = 0  # a record begins here, so the one before it is complete
        yield from last()
        open_before, inside = False, after
        lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), lines)
        first = 1 if piece[1] == 0 and position == places[piece][1] else 0  # without the header
        whole = pc.binary_join(lists, "\n")[first:]
        yield told(np.arange(position + first, position + len(begins) - 1), np.full(len(whole), None), whole)
        position += len(begins)
        held = lines[begins[-1]:].to_pylist()
    yield from last()


def read_in_order(spark: SparkSession, folder: str, schema: T.StructType, stored_at: str) -> DataFrame:
    """The lines of all CSV files in ``folder`` with ``position``, from 1 in order of file names.

    Each file has a header. Quoted values may contain line breaks. The lines are
    stored at ``stored_at``.
    """
    text = spark.read.option("lineSep", "\n").text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("length"))

    def parsed(rows: DataFrame) -> DataFrame:
        record = F.when(F.col("part").isNull(), F.regexp_replace("record", "\r\\z", ""))
        options = {**READ_OPTIONS, "mode": "FAILFAST", "multiLine": "true", "lineSep": "\n"}
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        return rows.withColumn("_line", F.from_csv(record, fields, options)).select(
            "position", "part", F.when(F.col("part").isNotNull(), F.col("record")).alias("record"), "_line.*")

    with _steady_pieces(spark):
        names = ", ".join(f"{c} long" for c in ("start", "length", "odd", "outside", "inside"))
        # One row for each piece of a file, however many lines it has.
        places = _places([tuple(r) for r in text.mapInArrow(_count, f"file string, {names}").collect()])
        records = text.mapInArrow(lambda batches: _put_together(places, batches), "position long, part long, record string")
        parsed(records).write.parquet(stored_at)
    stored = spark.read.parquet(stored_at)
    parts = stored.where(F.col("part").isNotNull()).groupBy("position").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "record"))), lambda p: p["record"]), "\n")
        .alias("record")).withColumn("part", F.lit(None).cast("long"))
    return stored.where(F.col("part").isNull()).unionByName(parsed(parts)).select("position", *schema.fieldNames())


def with_first_seen_code(lines: DataFrame, column: str, code: str) -> DataFrame:
    """``lines`` with ``code``: 0, 1, ... for the values of ``column`` in order of their first position."""
    firsts = lines.groupBy(column).agg(F.min("position").alias("_first"))
    place = F.row_number().over(Window.orderBy("_first"))  # one row per value
    codes = firsts.select(F.col(column).alias("_value"), (place - 1).alias(code))
    return lookup_join(lines, codes, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")
