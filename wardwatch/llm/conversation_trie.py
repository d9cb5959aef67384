"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  A running digest of turns
names it, so conversations meet in a node without their texts being compared or
moved.  Nodes that very many conversations share are few, whatever the input;
below them, the trie falls into subtrees of bounded size.  Each task takes some
whole subtrees, enumerates their nodes in a minimal perfect hash table, scatters
the conversations into flat arrays by slot, and adds up subtrees through the
slots of parents, deepest nodes first.  The shared top is added up last, in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardwatch.llm.perfect_hash import PerfectHash
from wardwatch.llm.word_hashes import mix
from wardwatch.sources.staging import drop_staged, staged

# A node above which more conversations meet belongs to the shared top of the trie ...
TOP_CONVERSATIONS = 1000
# ... but no more than this many nodes ever do.
TOP_NODES = 1 << 16
ROWS_PER_TASK = 1 << 19
IDS_PER_CHUNK = 1 << 16

# Two 64-bit digests name a node; both are 0 for the root.
NODE = ("x", "y")
NODE_COLUMNS = "x long, y long, parent_x long, parent_y long, depth int, chars long, conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"


class NodeTable:
    """Slots of the distinct digests of some nodes, by a hash that tells all of them apart."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        order = np.lexsort((y, x))
        x, y = x[order], y[order]
        new = np.ones(len(x), bool)
        new[1:] = (x[1:] != x[:-1]) | (y[1:] != y[:-1])
        x, y, self._seed = x[new], y[new], 0
        while len(np.unique(keys := self._keys(x, y))) < len(x):
            self._seed += 1
        self._hash = PerfectHash(keys)
        self.x, self.y = np.zeros(len(x), np.uint64), np.zeros(len(x), np.uint64)
        slots = self._hash.slots(keys)
        self.x[slots], self.y[slots] = x, y

    def __len__(self) -> int:
        return len(self.x)

    def _keys(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return mix(x ^ mix(y + np.uint64(self._seed)))

    def slots(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The slot of each node, -1 for nodes outside the table; digests are compared in full."""
        slots = self._hash.slots(self._keys(x, y))
        if len(self):
            slots[(self.x[slots] != x) | (self.y[slots] != y)] = -1
        return slots


def summed_subtrees(rows: pa.Table) -> pa.Table:
    """One row per node of ``rows`` (see NODE_COLUMNS), with the sums of its subtree.

    Several rows of one node add up.  Children, leaves and saved characters that the
    rows bring along come from below, from subtrees that aren't among them.
    """
    column = {name: rows.column(name).to_numpy() for name in rows.column_names}
    x, y, parent_x, parent_y = (column[name].view(np.uint64) for name in ("x", "y", "parent_x", "parent_y"))
    table = NodeTable(x, y)
    slot, size = table.slots(x, y), len(table)

    def added(name: str) -> np.ndarray:
        total = np.zeros(size, np.int64)
        np.add.at(total, slot, column[name])
        return total

    def same(values: np.ndarray) -> np.ndarray:
        out = np.zeros(size, values.dtype)
        out[slot] = values
        return out

    first = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(first, slot, column["conv_id"])
    n_convs, children, leaves, saved = (added(name) for name in ("n_convs", "n_children", "n_leaves", "saved_chars"))
    depth, chars = same(column["depth"]), same(column["chars"])
    parent_x, parent_y = same(parent_x), same(parent_y)
    parent = np.where(depth > 0, table.slots(parent_x, parent_y), -1)
    np.add.at(children, parent[parent >= 0], 1)
    leaves += children == 0
    saved += (n_convs - 1) * chars
    deepest_first = np.argsort(-depth, kind="stable")
    deepest_first = deepest_first[parent[deepest_first] >= 0]
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    found = {
        "x": table.x.view(np.int64), "y": table.y.view(np.int64),
        "parent_x": parent_x.view(np.int64), "parent_y": parent_y.view(np.int64),
        "depth": depth, "chars": chars, "conv_id": first, "n_convs": n_convs,
        "n_children": children, "n_leaves": leaves, "saved_chars": saved,
        "parent_conv_id": pa.array(first[parent], mask=parent < 0),
    }
    return pa.table(found)


def prefixes(turns: DataFrame, id_col: str, order_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation and turn: the node that it reaches there, and the one it comes from.

    Only hashes of the turns are moved, not their texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    hashed = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(order_col).alias("turn"),
        F.xxhash64(role, text).alias("hx"), F.xxhash64(F.lit(1), role, text).alias("hy"), F.char_length(text).cast("long").alias("chars"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "hx", "hy")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = hashed.withColumn("depth", F.row_number().over(in_order))
    # Each turn is hashed with its place, so the order of turns counts.
    placed = [F.bit_xor(F.xxhash64("depth", h)).over(so_far).alias(name) for name, h in zip(NODE, ("hx", "hy"), strict=True)]
    return numbered.select("conv_id", "turn", "hx", "hy", "depth", "chars", *placed).select(
        "conv_id", "depth", "chars", *NODE, *[F.lag(name, 1, 0).over(in_order).alias(f"parent_{name}") for name in NODE],
        F.lead("depth").over(in_order).isNull().alias("ends"),
    )


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    top_conversations: int = TOP_CONVERSATIONS,
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node in which each conversation ends.

    ``turns`` holds one row per turn; a null order comes first, turns of equal order
    follow in a fixed order of their own, and a null role or text counts as empty.
    ``conversations`` may name further conversations, which have no turns.  Rows
    without a conversation id are left out.

    Nodes: ``x`` and ``y`` (together the node's name), depth, conv_id and
    parent_conv_id (smallest conversation of the node and of its parent), n_convs,
    n_children, n_leaves, and saved_chars: characters in the subtree that needn't be
    read again where conversations share them.  Ends: x, y and conv_id.
    """
    spark = turns.sparkSession
    reached = staged(prefixes(turns, id_col, order_col, role_col, text_col), "prefixes")
    ends = reached.where("ends").select(*NODE, "conv_id")
    if conversations is not None:
        known = conversations.select(F.col(id_col).cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        silent = known.join(ends.select("conv_id"), "conv_id", "left_anti")
        ends = ends.union(silent.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
    ends = staged(ends, "conversation-ends")

    rows = reached.count()
    shared = max(top_conversations, rows // TOP_NODES)
    facts = [
        *(F.first(c).alias(c) for c in ("parent_x", "parent_y", "depth", "chars")),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
    ]
    top = reached.groupBy(*NODE).agg(*facts).where(F.col("n_convs") > shared)
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(*(zero.alias(c) for c in (*NODE, "parent_x", "parent_y")), F.lit(0).alias("depth"), zero.alias("chars"), "conv_id", "n_convs")
    top = staged(top.union(root), "shared-nodes")

    # Below the top, a conversation's first node names the subtree that the rest of it lies in.
    marked = reached.join(F.broadcast(top.select(*NODE, F.lit(True).alias("in_top"))), list(NODE), "left").where("in_top is null")
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK)
    below = marked.select(
        *NODE, "parent_x", "parent_y", "depth", "chars", "conv_id", F.lit(1).cast("long").alias("n_convs"),
        *(zero.alias(c) for c in ("n_children", "n_leaves", "saved_chars")),
        F.pmod(F.first(F.xxhash64(*NODE)).over(in_order), F.lit(tasks)).alias("task"),
    )
    output = f"{NODE_COLUMNS}, parent_conv_id long"

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("task").applyInArrow(lambda group: summed_subtrees(group.drop(["task"])), output)

    below = staged(summed(below), "subtrees")

    hanging = below.where("parent_conv_id is null")
    brought = hanging.groupBy("parent_x", "parent_y").agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars")
    )
    brought = brought.toDF(*NODE, "n_children", "n_leaves", "saved_chars")
    top_rows = top.join(brought, list(NODE), "left").na.fill(0, ["n_children", "n_leaves", "saved_chars"])
    # At most TOP_NODES rows and the root, so one task holds them.
    top_nodes = staged(summed(top_rows.select(*below.columns[:-1], F.lit(0).alias("task"))), "shared-trie")
    parents = F.broadcast(top_nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("top_conv_id")))
    nodes = below.join(parents, ["parent_x", "parent_y"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    columns = [*NODE, "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    for table in (reached, top):
        drop_staged(table)
    return nodes.select(*columns).union(top_nodes.select(*columns)), ends


def id_list_digests(members: DataFrame, keys: tuple[str, ...] = NODE, id_col: str = "conv_id") -> DataFrame:
    """SHA-256, in hexadecimal, of each group's ids in ascending order, joined by commas.

    Ids are joined in chunks of nearby values, each of bounded length.  A task then
    feeds the chunks of a group to the digest one after another, so a group of any
    size needs no more memory than a chunk.
    """
    chunk = F.floor(F.col(id_col) / IDS_PER_CHUNK)
    joined = F.array_join(F.transform(F.sort_array(F.collect_set(id_col)), lambda x: x.cast("string")), ",")
    chunks = members.groupBy(*keys, chunk.alias("chunk")).agg(joined.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*keys, "ids")), strict=True):
                if key != group:
                    if running:
                        done.append([*group, running.hexdigest()])
                    group, running = key, hashlib.sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema=schema)
        if running:
            yield pa.RecordBatch.from_pylist([dict(zip(names, [*group, running.hexdigest()], strict=True))], schema=schema)

    names = [*keys, "ids_sha256"]
    schema = pa.schema([*((c, pa.int64()) for c in keys), ("ids_sha256", pa.string())])
    in_order = chunks.repartition(*keys).sortWithinPartitions(*keys, "chunk")
    return in_order.mapInArrow(digest, ", ".join([*(f"{c} long" for c in keys), "ids_sha256 string"]))
