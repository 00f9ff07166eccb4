"""Token files: a corpus as token ids in Parquet, read selectively.

Documents are range-partitioned by id, encoded in the workers and written in
id order, one file per range. The layout serves two readers:

* token ids are a list column with dictionary encoding, which stores an id of
  a 49,000-word vocabulary in two bytes;
* ids, offsets and lengths are delta-encoded columns beside it, in small pages
  with a page index, so a reader of metadata or of a few documents touches
  neither the other columns nor the other pages.

Offsets are kept relative to their file. A reader adds the tokens of the files
before it, one row per file, so no step numbers the whole corpus in one task.

Defined results for odd input: a null text is the empty text and holds the end
id alone; a null document id sorts first; rows that share an id stand next to
each other in the order of their texts; an empty table gives a readable table
without rows. Extra columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.text import whole
from panelcast.llm.word_ids import crc32, id_bytes, word_encoder

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("start_in_part", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)),
])
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding for columns without a dictionary
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "5000",
    "compression": "zstd",
}
_ROWS = 500


def _encoder(path: str, end_id: int):
    arrow = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()),
                       ("n_tokens", pa.int64()), ("token_ids", pa.list_(pa.field("element", pa.int32(), False)))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, start = word_encoder(path), id_bytes(end_id), 0
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, _ROWS):
                batch = whole_batch.slice(at, _ROWS)
                ids = [encoder.encode(text) + end for text in batch.column("text").to_pylist()]
                sizes = np.array([len(x) // len(end) for x in ids], "i8")
                ends = np.cumsum(sizes)
                tokens = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")), type=arrow.field("token_ids").type)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("part"), pa.array(start + ends - sizes),
                     pa.array(sizes), tokens], schema=arrow)
                start += int(ends[-1])

    return encode


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode the whole texts of ``docs`` and write them to the new folder ``path``."""
    ordered = (docs.select(F.col("doc_id").cast("long"), whole("text").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .select("doc_id", "text", F.spark_partition_id().alias("part")))
    ordered.mapInArrow(_encoder(vocabulary, end_id), SCHEMA).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder with ``start``, the tokens of all documents before each.

    Only the columns that a query uses are read, and a filter on ``doc_id``
    skips pages by their index.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per file, so its size is the number of files, not of documents.
    offsets = F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start")))
    return (rows.join(offsets, "part")
            .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32`` in place of ``token_ids``: the CRC-32 of the ids as little-endian uint32."""
    schema = T.StructType([f for f in tokens.schema if f.name != "token_ids"]).add("ids_crc32", "long")

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            ends = ids.offsets.to_numpy()
            values = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [crc32(values[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            kept = [name for name in batch.schema.names if name != "token_ids"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(sums, pa.int64())],
                                             [*kept, "ids_crc32"])

    return tokens.mapInArrow(checked, schema)
