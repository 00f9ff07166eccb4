"""Chat formatting as prefix trees for training.

Conversations that begin with the same turns share them: every distinct prefix
of turns is a node, the turn it adds is encoded once, and nodes are written
depth first, so a conversation's tokens follow those of its ancestors. Each
node carries what training needs to see its own conversation only:

* ``position``: the position id of its first token, counted along its path;
* ``attends``: the token ranges of its ancestors in the output, merged where
  they touch; tokens attend to these and to earlier tokens of their own node;
* ``loss_start`` and ``loss_tokens``: the part of an assistant's turn to learn.

A turn is written as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``
and a line feed. Any ``<|`` inside a role or text gets a backslash, or one more
if it has some, so control strings cannot be forged and reading restores the
text exactly.

The depth-first order comes from sorting whole conversations by the digests of
their turns: a node belongs to the first conversation in that order which has
it, so each conversation writes the turns beyond those it shares with the ones
before. Its ancestors' ranges are gathered in one walk along its turns. Work
follows the number of turns, however long a conversation is. A first turn that a
third of all conversations share is one node; the rows that look it up are dealt
to parts.

Defined results for odd input: a null text or role is the empty text; turns
are ordered by number, then role, then text, nulls first; rows repeated in full
are turns of their own; rows without a conversation id form one conversation
with a null id; an empty table gives no nodes. Extra columns are ignored,
whatever their names. Of a conversation, only digests and ranges of its turns
must fit into a task's memory.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.workspace import looked_up, stored

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
_TOKENS = ("node string, owner long, part int, start_in_part long, n_tokens long, loss_start int, loss_tokens int, "
           "token_ids array<int>")
_RANGES = "node string, position long, attends array<struct<start:long,end:long>>"
_TURN = "node string, role string, text string, learned string, n_chars long"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@functools.cache
def byte_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer, whose ids decode to exactly the text they came from."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@dataclass(frozen=True)
class ChatTrees:
    """Stored output: ``nodes`` with token ids and ranges, ``members`` linking conversations to nodes."""

    nodes: DataFrame
    members: DataFrame


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, talk, depth, digest, node, role, text) of every turn, in order from depth 0.

    ``talk`` names the conversation and is never null. ``node`` names the turn
    together with all before it, by the exclusive or of their digests.
    """
    given = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = given.withColumn("depth", F.row_number().over(in_order) - 1).withColumns({
        "digest": F.xxhash64("depth", "role", "text"), "check": F.xxhash64("text", "depth", "role")})
    name = F.concat_ws("-", "depth", *[F.bit_xor(c).over(so_far) for c in ("digest", "check")])
    return rows.select(
        "conv_id", F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("")).alias("talk"), "depth",
        "digest", name.alias("node"), "role", "text")


def node_owners(rows: DataFrame) -> DataFrame:
    """(node, owner, talk, depth): the first conversation of each node when conversations are sorted by their turns."""
    paths = rows.groupBy("talk").agg(F.sort_array(F.collect_list(F.struct("depth", "digest")))["digest"].alias("path"))
    # Equal conversations have the same nodes, so one of them is enough.
    different = paths.groupBy("path").agg(F.min("talk").alias("talk"))
    ranked = stored(different.repartitionByRange("path").sortWithinPartitions("path")
                    .select("talk", F.monotonically_increasing_id().alias("owner")), "chat_order")
    return (rows.select("talk", "depth", "node").join(ranked, "talk").groupBy("node")
            .agg(F.min(F.struct("owner", "talk", "depth")).alias("first")).select("node", "first.*"))


def _encode(vocabulary: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start = byte_tokenizer(vocabulary), 0
        for batch in batches:
            roles, texts = (batch.column(c).to_pylist() for c in ("role", "text"))
            pieces = [x for r, t in zip(roles, texts, strict=True) for x in (f"{START}{_role(r)}\n", escape(t), END)]
            ids = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            heads, bodies, ends = ids[::3], ids[1::3], ids[2::3]
            tokens = [a + b + c for a, b, c in zip(heads, bodies, ends, strict=True)]
            sizes = np.array([len(t) for t in tokens], "i8")
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("node", "owner", "part")), pa.array(start + np.cumsum(sizes) - sizes),
                pa.array(sizes), pa.array([len(h) for h in heads], pa.int32()),
                pa.array([len(b) if r == LEARNED_ROLE else 0 for r, b in zip(roles, bodies, strict=True)], pa.int32()),
                pa.array(tokens, pa.list_(pa.int32()))],
                ["node", "owner", "part", "start_in_part", "n_tokens", "loss_start", "loss_tokens", "token_ids"])
            start += int(sizes.sum())

    return scan


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position and ancestors' ranges of the nodes that each conversation owns; its turns arrive in order."""
    walked, position, ranges = None, 0, []
    for batch in batches:
        found = []
        for node, owner, walker, start, size in zip(
                *(batch.column(c).to_pylist() for c in ("node", "owner", "walker", "start", "n_tokens")), strict=True):
            if walker != walked:
                walked, position, ranges = walker, 0, []
            if owner == walker:
                found.append((node, position, [{"start": a, "end": b} for a, b in ranges]))
            if ranges and ranges[-1][1] == start:
                ranges[-1] = (ranges[-1][0], start + size)
            else:
                ranges.append((start, start + size))
            position += size
        columns = zip(*found, strict=True) if found else [[]] * 3
        kinds = [pa.string(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                         ["node", "position", "attends"])


def format_chats(turns: DataFrame, vocabulary: str) -> ChatTrees:
    """Write the prefix trees of all conversations in ``turns`` (conv_id, turn, role, text)."""
    rows = stored(numbered_turns(turns), "chat_turns")
    owners = stored(node_owners(rows), "chat_owners")
    ordered = (rows.select("talk", "depth", "role", "text").join(owners, ["talk", "depth"])
               .repartitionByRange("owner", "depth").sortWithinPartitions("owner", "depth")
               .select("node", "owner", "role", "text", F.spark_partition_id().alias("part")))
    tokens = stored(ordered.mapInArrow(_encode(vocabulary), _TOKENS), "chat_tokens")

    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition that wrote tokens.
    parts = F.broadcast(tokens.groupBy("part").agg(F.sum("n_tokens").alias("n"))
                        .select("part", F.coalesce(before, F.lit(0)).alias("part_start")))
    placed = tokens.join(parts, "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))

    walkers = owners.select("talk", F.col("owner").alias("walker")).distinct()
    steps = looked_up(rows.select("talk", "depth", "node").join(walkers, "talk"),
                      placed.select("node", "owner", "start", "n_tokens"), ["node"], by="talk")
    paths = (steps.repartition("walker").sortWithinPartitions("walker", "depth")
             .select("node", "owner", "walker", "start", "n_tokens").mapInArrow(_walk, _RANGES))
    out = placed.join(paths, "node").select("node", "start", "position", "attends", "loss_start", "loss_tokens",
                                            "token_ids")
    return ChatTrees(stored(out, "chat_trees"), rows.select("conv_id", "depth", "node"))


def read_turns(nodes: DataFrame, vocabulary: str) -> DataFrame:
    """The turn of each node, decoded from its tokens: role, text, the learned text, and formatted length."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(vocabulary)
        for batch in batches:
            rows = []
            for ids, at, n in zip(*(batch.column(c).to_pylist() for c in ("token_ids", "loss_start", "loss_tokens")),
                                  strict=True):
                written, learned = tokenizer.decode_batch([ids, ids[at:at + n]], skip_special_tokens=False)
                role, text = written.removeprefix(START).removesuffix(END).split("\n", 1)
                rows.append((_read_role(role), unescape(text), unescape(learned), len(written)))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), *(pa.array(c, t) for c, t in zip(
                    columns, [pa.string()] * 3 + [pa.int64()], strict=True))],
                ["node", "role", "text", "learned", "n_chars"])

    return nodes.select("node", "loss_start", "loss_tokens", "token_ids").mapInArrow(scan, _TURN)


def read_conversations(trees: ChatTrees, vocabulary: str) -> DataFrame:
    """(conv_id, turns) restored from the output; a turn has depth, role, text, learned and n_chars."""
    turns = read_turns(trees.nodes, vocabulary)
    return (looked_up(trees.members, turns, ["node"], by="conv_id").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text", "learned", "n_chars"))).alias("turns")))


def conversation_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Format ``turns``, read the output back, and describe each conversation by sizes and digests."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("turns", lambda t: t["learned"]), "")
    return read_conversations(format_chats(turns, vocabulary), vocabulary).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["n_chars"]).alias("formatted_chars"))
