"""A forest of regression trees for squared error, all grown together, a level at a time.

Inputs are binned first, so a row is a few dozen bytes. For each level, every
task adds up the labels of its rows by tree, node, input and bin; the sums are
then brought together by tree and part of the level, where the best split of each
node is found. What a task holds and sends depends on the size of the level and
not on the number of rows, and no row is exchanged or kept in memory.

Each tree draws as many rows as there are, with repeats. How often a tree draws a
row follows from the row's key, so every level sees the same draw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BINS = 32
_ROWS = 1 << 16  # rows that are counted at once
_NODES = 64  # nodes whose sums travel together
_SPLIT = "tree int, node int, input int, cut int, gain double, left double, right double"

# Of 2^16 equally likely numbers, how many mean that a row is drawn 0, 1, 2, ... times.
_DRAWS = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(8)]), (np.arange(1 << 16) + 0.5) / (1 << 16))


@dataclass
class Forest:
    """Trees as arrays (tree, node); the children of node i are 2i + 1 and 2i + 2."""

    input: np.ndarray  # -1 for a leaf
    cut: np.ndarray  # larger bins go right
    value: np.ndarray

    def nodes(self, tree: int, bins: np.ndarray, steps: int) -> np.ndarray:
        """The node that each row reaches in ``steps`` steps, or the leaf before."""
        at, flat, start = np.zeros(len(bins), np.intp), bins.ravel(), np.arange(len(bins)) * bins.shape[1]
        for _ in range(steps):
            used = self.input[tree].take(at)
            right = flat.take(start + used, mode="wrap") > self.cut[tree].take(at)
            at = np.where(used < 0, at, 2 * at + 1 + right)
        return at

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """The plain mean over the trees."""
        depth = int(np.log2(self.input.shape[1] + 1)) - 1
        trees = range(len(self.input))
        return sum(self.value[t][self.nodes(t, bins, depth)] for t in trees) / len(self.input)


def _draws(key: np.ndarray, tree: int) -> np.ndarray:
    """How often ``tree`` draws each row."""
    mixed = key.view(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return _DRAWS[mixed >> np.uint64(48)]


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches put together to at least ``_ROWS`` rows each, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= _ROWS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _level_splits(rows: DataFrame, forest: Forest, level: int, tried: np.ndarray) -> DataFrame:
    """The best split of each node of ``level`` among the inputs ``tried`` (tree, node of the level, place)."""
    trees, width, places = tried.shape
    first = width - 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((trees, 2, places, width * BINS))
        for table in _tables(batches):
            bins = np.frombuffer(b"".join(table["bins"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
            label, key = table["label"].to_numpy(), table["key"].to_numpy()
            for tree in range(trees):
                drawn = _draws(key, tree)
                some = np.flatnonzero(drawn)
                here = forest.nodes(tree, bins[some], level) - first
                some, here = some[here >= 0], here[here >= 0]
                times = drawn.take(some).astype(float)
                told, start = times * label.take(some), some * bins.shape[1]
                for place in range(places):  # one input of each node
                    cell = here * BINS + bins.ravel().take(start + tried[tree, :, place].take(here))
                    sums[tree, 0, place] += np.bincount(cell, times, width * BINS)
                    sums[tree, 1, place] += np.bincount(cell, told, width * BINS)
        sums = sums.reshape(trees, 2, places, width, BINS)
        for tree in range(trees):
            for start in range(0, width, _NODES):
                part = sums[tree, :, :, start:start + _NODES].swapaxes(1, 2)
                if part[0].any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tree], pa.int32()), pa.array([start], pa.int32()), pa.array([part.tobytes()])],
                        ["tree", "start", "sums"])

    def best(parts: pa.Table) -> pa.Table:
        tree, start = parts["tree"][0].as_py(), parts["start"][0].as_py()
        n, total = sum(np.frombuffer(part.as_py()) for part in parts["sums"]).reshape(2, -1, places, BINS)
        left_n, left = n.cumsum(axis=2), total.cumsum(axis=2)
        all_n, whole = left_n[..., -1:], left[..., -1:]
        right_n, right = all_n - left_n, whole - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left ** 2 / left_n + right ** 2 / right_n - whole ** 2 / all_n
        gain = np.where((left_n > 0) & (right_n > 0), gain, 0).reshape(len(n), -1)
        at = gain.argmax(axis=1)
        node, (place, cut) = np.arange(len(n)), np.divmod(at, BINS)
        # Less than rounding could make of equal labels is no gain.
        split = gain[node, at] > 1e-9 * (1 + np.abs(whole[:, 0, 0]))
        node, place, cut = node[split], place[split], cut[split]
        pick = (node, place, cut)
        return pa.table({
            "tree": pa.array(np.full(len(node), tree, "i4")), "node": pa.array((node + start + first).astype("i4")),
            "input": pa.array(tried[tree][node + start, place].astype("i4")), "cut": pa.array(cut.astype("i4")),
            "gain": pa.array(gain[split, at[split]]), "left": pa.array(left[pick] / left_n[pick]),
            "right": pa.array(right[pick] / right_n[pick])})

    return rows.mapInArrow(add_up, "tree int, start int, sums binary").groupBy("tree", "start").applyInArrow(best, _SPLIT)


def grow_forest(rows: DataFrame, mean: float, inputs: int, trees: int = 50, depth: int = 10,
                seed: int = 2019) -> tuple[Forest, np.ndarray]:
    """The forest of ``rows`` (key long, label double, bins binary) and each input's share in the gain of all splits.

    A node tries a third of the inputs. ``mean`` is the prediction of a tree that has no split.
    """
    shape, random = (trees, 2 ** (depth + 1) - 1), np.random.default_rng(seed)
    forest = Forest(np.full(shape, -1), np.zeros(shape, int), np.full(shape, float(mean)))
    gains = np.zeros((trees, inputs))
    # One set of sums a core: more tasks would send more of them.
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    for level in range(depth):
        tried = random.random((trees, 2 ** level, inputs)).argsort(axis=2)[:, :, :-(-inputs // 3)]
        splits = _level_splits(rows, forest, level, tried).toPandas()  # at most one row a node
        if splits.empty:
            break
        tree, node = splits["tree"].to_numpy(), splits["node"].to_numpy()
        forest.input[tree, node], forest.cut[tree, node] = splits["input"], splits["cut"]
        forest.value[tree, 2 * node + 1], forest.value[tree, 2 * node + 2] = splits["left"], splits["right"]
        np.add.at(gains, (tree, splits["input"].to_numpy()), splits["gain"].to_numpy())
    gains = gains[gains.sum(axis=1) > 0]
    shares = (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0) if len(gains) else np.full(inputs, 1 / inputs)
    return forest, shares / shares.sum()
