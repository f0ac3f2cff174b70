"""A trie of conversations: which openings they share, and what sharing saves.

Every turn is a letter. Conversations are dealt out in the order of their
turns, so that those with a common opening meet. Each task inserts its share
into a Z-fast trie: a compacted trie whose nodes are found by the hash of one
prefix each, the one at the depth in the node's edge that is divisible by the
largest power of two. A conversation leaves the trie at a node that a binary
search over its depths finds. The tries' edges are then expanded to one row a
depth, and rows of nodes that several tasks hold are added up.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.digests import EMPTY_SHA256, joined_sha256
from vitrina.session import materialize, work_dir

ROOT = bytes(16)
#: Turns that a task's trie holds before it is written out and begun anew.
TRIE_TURNS = 1_000_000


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def opening_hashes(turns: pd.Series) -> pd.Series:
    """The hash of every opening of a conversation, from the textless one on."""
    return turns.map(lambda hashes: list(accumulate(hashes, lambda opening, turn: blake2b(opening + turn, digest_size=16).digest(), initial=ROOT)))


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """The openings of depth ``start`` + 1 to ``end`` of one conversation."""

    __slots__ = ("path", "sizes", "start", "end", "parent", "count", "first")

    def __init__(self, path, sizes, start, end, parent):
        self.path, self.sizes, self.start, self.end, self.parent = path, sizes, start, end, parent
        self.count, self.first = 0, None

    def add(self, count: int, first: int) -> None:
        self.count += count
        self.first = first if self.first is None else min(self.first, first)


class ZFastTrie:
    def __init__(self):
        self.root = Node([ROOT], [0], 0, 0, None)
        self.nodes, self.turns = [self.root], 0
        self.handles: dict[bytes, Node] = {}
        self.branches: dict[bytes, Node] = {}

    def _place(self, node: Node) -> None:
        self.handles[node.path[fattest(node.start, node.end)]] = node
        self.branches[node.path[node.start + 1]] = node

    def exit_node(self, path: list[bytes]) -> Node:
        """The deepest node that begins with an opening of the path."""
        low, high, passed = 0, len(path) - 1, self.root
        while low < high:
            depth = fattest(low, high)
            node = self.handles.get(path[depth])
            if node is None:
                high = depth - 1
            elif node.end < len(path) and path[node.end] == node.path[node.end]:
                passed, low = node, node.end
            else:
                return node
        return self.branches.get(path[passed.end + 1], passed) if passed.end + 1 < len(path) else passed

    def insert(self, path: list[bytes], sizes: list[int], count: int, first: int) -> None:
        node, last = self.exit_node(path), len(path) - 1
        shared, beyond = node.start, min(node.end, last) + 1
        while beyond - shared > 1:
            middle = (shared + beyond) // 2
            shared, beyond = (middle, beyond) if path[middle] == node.path[middle] else (shared, middle)
        if shared < node.end:
            upper = Node(node.path, node.sizes, node.start, shared, node.parent)
            del self.handles[node.path[fattest(node.start, node.end)]]
            node.start, node.parent = shared, upper
            self._place(node)
            self._place(upper)
            self.nodes.append(upper)
            node = upper
        if shared < last:
            node = Node(path, sizes, shared, last, node)
            self._place(node)
            self.nodes.append(node)
            self.turns += last
        node.add(count, first)

    def openings(self):
        """(hash, depth, hashes 1, 2, 4, ... depths above, last text's length, conversations, smallest id) of every opening."""
        for node in sorted(self.nodes, key=lambda n: -n.end):
            if node.parent and node.count:
                node.parent.add(node.count, node.first)
            for depth in range(node.start + 1, node.end + 1) if node.parent else (0,) * (node.count > 0):
                above = [node.path[depth - (1 << k)] for k in range(depth.bit_length())]
                yield node.path[depth], depth, above, node.sizes[depth], node.count, node.first


OPENINGS = "node binary, depth long, above array<binary>, last_chars long, n_convs long, conv_id long"
_ARROW = [pa.binary(), pa.int64(), pa.list_(pa.binary()), pa.int64(), pa.int64(), pa.int64()]


def _insert_all(batches):
    """Inserts batch after batch; a full trie is written out and begun anew."""
    names = [field.split()[0] for field in OPENINGS.split(", ")]

    def expanded(trie):
        rows = list(trie.openings())
        for i in range(0, len(rows), 10_000):
            columns = zip(*rows[i : i + 10_000])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _ARROW)], names=names)

    trie = ZFastTrie()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            trie.insert(*row)
        if trie.turns > TRIE_TURNS:
            yield from expanded(trie)
            trie = ZFastTrie()
    yield from expanded(trie)


class Trie(NamedTuple):
    #: node, depth, above (nodes 1, 2, 4, ... depths up), last_chars, n_convs, conv_id (smallest)
    nodes: DataFrame
    #: conv_id, node: where each conversation ends
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame) -> Trie:
    """The trie of all conversations, one row for every distinct opening.

    ``turns`` has conv_id, turn, role and text, ``conversations`` all conv_ids,
    also of conversations without turns, which end at the root. Turns are ordered by
    number (null first), then content. A null role or text counts as empty, null
    conv_ids are left out, repeated rows are repeated turns, other columns are
    ignored, and without conversations there are no nodes. Texts are hashed
    where they are read; a conversation's hashes, 16 bytes a turn, must fit in a row.
    """
    spark = turns.sparkSession
    root = work_dir(spark, "conversation-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", content.alias("content"), F.length(text).cast("long").alias("chars")).alias("t"))
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    whole = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    empty = F.from_json(F.lit("[]"), whole.schema["t"].dataType)
    whole = ids.join(whole, "conv_id", "left").withColumn("t", F.coalesce("t", empty))
    paths = materialize(whole.select("conv_id", opening_hashes(F.col("t.content")).alias("path"),
                                     F.concat(F.array(F.lit(0).cast("long")), F.col("t.chars")).alias("sizes")), f"{root}/paths")
    ends = paths.select("conv_id", F.element_at("path", -1).alias("node"))
    # Conversations that are equal end at one node and are inserted as one.
    equal = paths.groupBy(F.element_at("path", -1)).agg(
        F.min(F.struct("conv_id", "path", "sizes")).alias("p"), F.count("*").alias("count"))
    dealt = equal.select("p.path", "p.sizes", "count", "p.conv_id").repartitionByRange("path")
    merged = dealt.mapInArrow(_insert_all, OPENINGS).groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("above").alias("above"), F.min("last_chars").alias("last_chars"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return Trie(materialize(merged, f"{root}/nodes"), ends)


def with_subtree_sums(nodes: DataFrame, *columns: str) -> DataFrame:
    """Adds up the columns over each node's subtree, in as many passes as the
    greatest depth has binary digits: each doubles the depths covered."""
    root = work_dir(nodes.sparkSession, "subtree-sums")
    passes = nodes.agg(F.max(F.size("above"))).first()[0] or 0
    for k in range(passes):
        below = (nodes.where(F.size("above") > k).groupBy(F.col("above")[k].alias("node"))
                 .agg(*[F.sum(c).alias(f"{c}_below") for c in columns]))
        sums = {c: F.col(c) + F.coalesce(f"{c}_below", F.lit(0)) for c in columns}
        nodes = materialize(nodes.join(below, "node", "left").withColumns(sums).drop(*[f"{c}_below" for c in columns]), f"{root}/{k}")
    return nodes


def trie_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening with its parent, conversations, children and leaves, and
    the characters saved if conversations share their openings' turns.

    A node is named by its smallest conversation and its depth. ``ends_sha256``
    hashes the ids of the conversations that end there. Odd input: see ``build_trie``.
    """
    nodes, ends = build_trie(turns, conversations)
    children = nodes.where("depth > 0").groupBy(F.col("above")[0].alias("node")).agg(F.count("*").alias("n_children"))
    counted = (nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
               .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"))
               .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("last_chars")))
    summed = with_subtree_sums(counted, "n_leaves", "saved_tokens")
    # Ids are joined in ranges of 4,096 first, so that few rows pass through a busy node's hash.
    ranges = ends.groupBy("node", F.shiftright("conv_id", 12).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    hashes = joined_sha256(ranges, "node", "range", "ids", ",")
    parents = summed.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (summed.withColumn("parent", F.when(F.col("depth") > 0, F.col("above")[0]))
            .join(parents, "parent", "left").join(hashes, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))
