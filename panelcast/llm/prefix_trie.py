"""The prefixes that conversations share, as a trie with totals for every node.

Every distinct sequence of first turns is a node. Each conversation becomes a row
with one turn-id column a position, and one ``ROLLUP`` over these columns
aggregates all prefixes together; the grouping id tells how long a prefix is.
A conversation longer than ``BLOCK`` turns continues in further rows, whose
leading key is the node where the row before it ended. Work and memory follow
the number of turns, however long a conversation is, and a first turn that many
conversations share is aggregated within tasks before rows are exchanged.

Totals over a subtree need no walk over the trie. Of the conversations that share
a node, the smallest counts as its first; the turns that a conversation shares
with a smaller one are what storing the trie saves, and one sum over a node's
conversations adds them up.

Defined results for odd input: a null role or text is the empty text; turns
without a number come first, equal numbers are ordered by role, then text; rows
repeated in full are turns of their own; rows without a conversation id are left
out; a conversation may have no turns and then ends at the root; without
conversations there are no nodes. Extra columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.workspace import stored

BLOCK = 8
#: Conversations listed together when the ends of a node are digested: 2 ** LIST_BITS ids.
LIST_BITS = 12
PARENT_PARTS = 64

_TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
_NODE = ["depth", "a", "b"]
_ABOVE = ["block", "above_a", "above_b", "bytes_above"]


def ordered_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row a turn; ``turns`` holds role and text in order."""
    told = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return (rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(told)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def _xor(values: Column, part: str) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda all_, t: all_.bitwiseXOR(F.coalesce(t[part], F.lit(0))))


def _bytes(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda all_, t: all_ + F.coalesce(t["bytes"], F.lit(0)))


def turn_columns(conversations: DataFrame) -> DataFrame:
    """One row per conversation and block of turns: turn ids by position, and the node above.

    A turn id is a 128-bit digest of position, role and text. A prefix is named
    by the exclusive or of its turns' ids, which a running aggregate carries on.
    """
    turn_id = lambda t, i: F.struct(
        F.xxhash64(i, t["role"], t["text"]).alias("a"), F.xxhash64(t["text"], i, t["role"]).alias("b"),
        F.octet_length(t["text"]).cast("long").alias("bytes"))
    blocks = F.transform(F.sequence(F.lit(0), F.expr(f"greatest(size(ids) - 1, 0) div {BLOCK}")),
                         lambda k: F.slice("ids", (k * BLOCK + 1).cast("int"), BLOCK))
    rows = (conversations.where(F.col("conv_id").isNotNull())
            .select("conv_id", F.size("turns").alias("n_turns"), F.transform("turns", turn_id).alias("ids"))
            .select("conv_id", "n_turns", F.posexplode(blocks).alias("block", "ids")))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    return rows.select(
        "conv_id", "n_turns", "block",
        *[F.coalesce(F.bit_xor(_xor(F.col("ids"), p)).over(before), zero).alias(f"above_{p}") for p in "ab"],
        F.coalesce(F.sum(_bytes(F.col("ids"))).over(before), zero).alias("bytes_above"),
        *[F.get("ids", F.lit(i)).alias(t) for i, t in enumerate(_TURNS)])


def all_prefixes(rows: DataFrame, **totals: str) -> DataFrame:
    """Every node of the trie with ``totals``, aggregates in SQL over the conversations that share it.

    Columns: depth, a, b (the node's name), parent_a, parent_b and before, the
    bytes of the turns above the node's own.
    """
    asked = ", ".join(f"{sql} AS {name}" for name, sql in totals.items())
    grouped = rows.sparkSession.sql(f"""
        SELECT {", ".join(_ABOVE + _TURNS)}, {BLOCK} - bit_count(grouping_id()) AS level, {asked}
        FROM {{rows}} GROUP BY {", ".join(_ABOVE)}, ROLLUP ({", ".join(_TURNS)})""", rows=rows)
    own = F.get(F.array(*_TURNS), F.col("level") - 1)
    # A row of fewer turns is no longer prefix, and a further block's empty prefix is the last node of the one before.
    real = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(own.isNotNull())
    turns = F.array_compact(F.array(*_TURNS))
    name = {p: F.col(f"above_{p}").bitwiseXOR(_xor(turns, p)) for p in "ab"}
    last = {p: F.coalesce(own[p], F.lit(0)) for p in ("a", "b", "bytes")}
    return grouped.where(real).select(
        (F.col("block") * BLOCK + F.col("level")).cast("long").alias("depth"), *[name[p].alias(p) for p in "ab"],
        *[name[p].bitwiseXOR(last[p]).alias(f"parent_{p}") for p in "ab"],
        (F.col("bytes_above") + _bytes(turns) - last["bytes"]).alias("before"), *totals)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its lists of ids, which arrive in order."""
    node, digest, done = None, None, []
    for batch in batches:
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids")), strict=True):
            if key == node:
                digest.update(b"," + ids.encode())
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
        yield _digests(done)
        done = []
    if node is not None:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)],
        [*_NODE, "ends_sha256"])


def ends(rows: DataFrame) -> DataFrame:
    """For each node where conversations end: the SHA-256 of their ids, ascending and joined by commas."""
    last = rows.where(F.col("block") == F.expr(f"greatest(n_turns - 1, 0) div {BLOCK}"))
    turns = F.array_compact(F.array(*_TURNS))
    named = last.select("conv_id", F.col("n_turns").cast("long").alias("depth"),
                        *[F.col(f"above_{p}").bitwiseXOR(_xor(turns, p)).alias(p) for p in "ab"])
    lists = (named.groupBy(*_NODE, F.shiftright("conv_id", LIST_BITS).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    return (lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "part")
            .mapInArrow(_digest_lists, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id, turns).

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin with
    the node, ``parent_conv_id`` that of the node above. ``n_leaves`` and
    ``saved_bytes``, the text that need not be stored again, cover the subtree.
    """
    rows = stored(turn_columns(conversations), "turn_columns")
    nodes = stored(all_prefixes(rows, conv_id="min(conv_id)"), "trie_nodes")
    children = stored(nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
        .agg(F.count("*").alias("n_children")), "trie_children")
    # The first node of which a conversation is the smallest member ends what it shares with smaller ones.
    known = nodes.join(children, _NODE, "left").groupBy("conv_id").agg(
        F.min(F.struct("depth", "before"))["before"].alias("shared"),
        F.count_if(F.col("n_children").isNull()).alias("leaves"))
    so_far = F.col("bytes_above") + _bytes(F.array_compact(F.array(*_TURNS)))
    whole = rows.groupBy("conv_id").agg(F.max(so_far).alias("all"))
    told = whole.join(known, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "all").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    totals = all_prefixes(rows.join(told, "conv_id"), first="min(struct(conv_id, shared))", n_convs="count(*)",
                          n_leaves="sum(leaves)", shared="sum(shared)")
    # What the others share with smaller conversations, without the turns above the node.
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("before")
    out = stored(totals.join(children, _NODE, "left").join(ends(rows), _NODE, "left").select(
        *_NODE, "parent_a", "parent_b", "first.conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", saved.alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "trie_totals")

    # A parent's row is dealt to parts, so a node with very many children is no single task.
    above = ["depth", "parent_a", "parent_b", "part"]
    dealt = out.withColumn("part", F.pmod("a", F.lit(PARENT_PARTS)))
    parents = dealt.select(*above).distinct().join(
        out.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                   F.col("conv_id").alias("parent_conv_id")), above[:3])
    return dealt.join(parents, above, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
