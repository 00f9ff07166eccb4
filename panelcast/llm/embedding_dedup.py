"""Near-duplicate vectors by cross-polytope hashing, with every link verified.

A vector is rotated at random (three rounds of random signs and a fast Hadamard
transform) and hashed to the axis it lies closest to. A bucket is a pair of
such axes from two rotations, and there are several independent tables of
buckets. Near vectors share most buckets; a vector close to a border would miss
one, so it also probes the buckets of its second-best axes.

Vectors that share a bucket are compared by their cosine in double precision,
so no link below the threshold is ever reported. A pair that meets in several
buckets counts in the first of them only, which gives exact link counts
without listing pairs: each bucket returns counts and a spanning forest.

Equal vectors are merged first; the copies of a vector cost one row in the
buckets, whatever their number.

Defined results for odd input: vectors that are null, zero, or hold null or
non-finite components link with nothing, nor do vectors without a label;
vectors of different length are never compared; rows repeated in full count as
other vectors with the same content. Extra columns are ignored, whatever their
names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.tiles import groups, in_order, tiled
from panelcast.llm.workspace import looked_up, stored

TABLES = 8
SEED = 11
TILE_ROWS = 2048
_BLOCK = 512


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, width // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x


def nearest_axes(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The best and second-best signed axis of each row after a random rotation."""
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], x.shape[1]))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
    size = np.abs(x)
    row = np.arange(len(x))
    best = size.argmax(axis=1)
    size[row, best] = -1
    second = size.argmax(axis=1)
    signed = lambda axis: 2 * axis + (x[row, axis] < 0)
    return signed(best), signed(second)


def bucket_codes(vectors: np.ndarray, tables: int = TABLES, seed: int = SEED) -> np.ndarray:
    """Three bucket numbers for each vector and table: its own and the two nearest probes."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    codes = []
    for t in range(tables):
        (a, a2), (b, b2) = nearest_axes(x, rng), nearest_axes(x, rng)
        codes += [(t * 2 * width + p) * 2 * width + q for p, q in ((a, b), (a2, b), (a, b2))]
    return np.stack(codes, axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _hashed(classes: DataFrame, tables: int) -> DataFrame:
    """``classes`` with ``codes``; vectors of each length are hashed together."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("width").to_numpy()
            for width in np.unique(size):
                part = batch.filter(pa.array(size == width))
                codes = bucket_codes(_matrix(part.column("vector")).astype("f8"), tables)
                codes = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), codes.shape[1]).cast(
                    pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, codes], [*part.schema.names, "codes"])

    return classes.mapInArrow(scan, classes.schema.simpleString()[7:-1] + ",codes:array<bigint>")


def verified_links(x: np.ndarray, codes: np.ndarray, code: int, own: np.ndarray, crossing: bool,
                   threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of one bucket with a cosine of at least ``threshold`` that meet here first."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    table = codes.shape[1]
    for a in range(0, len(x), _BLOCK):
        for b in range(a, len(x), _BLOCK):
            i, j = np.nonzero(unit[a:a + _BLOCK] @ unit[b:b + _BLOCK].T >= threshold)
            i, j = i + a, j + b
            wanted = (i < j) & ((own[i] != own[j]) == crossing)
            i, j = i[wanted], j[wanted]
            for k in range(0, len(i), 65536):
                p, q = i[k:k + 65536], j[k:k + 65536]
                # The smallest common code decides where the pair counts.
                first = np.full(len(p), np.iinfo("i8").max)
                for c in range(table):
                    t = c // 3 * 3
                    shared = (codes[q, t:t + 3] == codes[p, c, None]).any(axis=1)
                    first = np.where(shared, np.minimum(first, codes[p, c]), first)
                here = first == code
                yield p[here], q[here]


def bucket_links(classes: DataFrame, threshold: float, tables: int) -> DataFrame:
    """Rows (id, links, root): vectors linked to class ``id`` in one bucket, and one edge of its forest."""
    coded = _hashed(classes, tables)
    keyed = coded.withColumn("code", F.explode("codes")).withColumn("bucket", F.xxhash64("label", "width", "code"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket", "lo", "hi"):
            if len(group) == 1:
                continue
            ids, copies, own, code, lo, hi = (group.column(c).to_numpy() for c in (
                "id", "copies", "own", "code", "lo", "hi"))
            links, root = np.zeros(len(ids), "i8"), np.arange(len(ids))
            for p, q in verified_links(_matrix(group.column("vector")).astype("f8"), _matrix(group.column("codes")),
                                       int(code[0]), own, bool(lo[0] != hi[0]), threshold):
                np.add.at(links, p, copies[q])
                np.add.at(links, q, copies[p])
                _join(root, p, q)
            found = links > 0
            if found.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found]), pa.array(links[found]), pa.array(ids[root[found]])], ["id", "links", "root"])

    return in_order(tiled(keyed, "bucket", F.col("id"), TILE_ROWS), "bucket", "lo", "hi") \
        .mapInArrow(compare, "id long, links long, root long")


def _join(root: np.ndarray, p: np.ndarray, q: np.ndarray) -> None:
    """Merge the groups of each pair in ``root``, which maps every member to a member of its group."""
    while True:
        a, b = root[p], root[q]
        apart = a != b
        if not apart.any():
            return
        p, q = p[apart], q[apart]
        low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, tables: int = TABLES) -> DataFrame:
    """vec_id, n_links and component_id for every row of ``vectors`` (vec_id, embedding, label)."""
    vector = F.col("embedding").cast("array<double>")
    sound = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) \
        & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Adding 0.0 turns -0.0 into 0.0, so equal vectors have equal hashes. Rows travel in the column's own precision.
    plain = F.transform(vector, lambda x: x + F.lit(0.0)).cast(vectors.schema["embedding"].dataType)
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), plain.alias("vector"),
                          F.coalesce(sound, F.lit(False)).alias("sound"))
    key = [F.xxhash64("label", "vector").alias("key_a"), F.xxhash64(F.lit(1), "label", "vector").alias("key_b")]
    keyed = rows.where("sound").select("vec_id", "label", "vector", *key)
    classes = stored(keyed.groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("width", F.size("vector")), "vector_classes")
    found = stored(bucket_links(classes.select("id", "copies", "label", "width", "vector"), threshold, tables), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (classes.select("key_a", "key_b", "id", "copies").join(links, "id", "left")
             .join(roots, F.col("id") == F.col("node"), "left")
             .select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "id").alias("component_id")))
    alone = rows.where(~F.col("sound")).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                               F.col("vec_id").alias("component_id"))
    return (looked_up(keyed.select("vec_id", "key_a", "key_b"), named, ["key_a", "key_b"], by="vec_id")
            .select("vec_id", "n_links", "component_id").unionByName(alone))
