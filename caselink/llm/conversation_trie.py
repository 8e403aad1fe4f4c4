"""Prefix trie of conversations: which openings they share, and how much text that saves.

A node is one distinct sequence of opening turns; its members are the
conversations that start with it.  Turns are hashed by place and content, and the
exclusive-or of the hashes names a sequence, so the name of any prefix is a
running total that can be split over tasks.

Conversations are first grouped by blocks of several turns.  Only where
conversations with the same earlier blocks go on differently are the turns inside
the block grouped one by one; elsewhere every turn of a block has the block's
members.  Totals below a node are summed inside its block, then from block to
block by doubling, so a conversation of a million turns takes some twenty rounds.

Defined results: null roles and texts count as empty; rows of one turn number
follow their role, then a digest of their content; rows without a conversation id
take no part; without any conversation there is no node at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselink.sources.tables import materialize

BLOCK_TURNS = 4
JOINED_IDS = 10_000
NODES = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint"
KEY = ["a", "b"]
AS_KEY = {"ua": "a", "ub": "b"}


class Trie(NamedTuple):
    """``nodes``: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes.

    ``ends``: one row per conversation: conv_id, and the node_conv_id and depth of the node where it ends.
    """

    nodes: DataFrame
    ends: DataFrame


def _named_prefixes(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the prefix that ends at each.

    The rows are laid out in order over ranges that may cut a conversation.  Each
    range counts on its own, and small tables carry the totals over the cuts.
    """
    order = ["conv", "turn", "role", "content"]
    ranges = materialize(turns.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "turns")
    earlier = Window.partitionBy("conv").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("conv", "range").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("conv", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("conv", "range").orderBy(*order[1:])
    placed = ranges.withColumn("own", F.row_number().over(inside)).join(starts, ["conv", "range"])
    depth = (F.col("start") + F.col("own")).alias("depth")
    hashed = placed.select("conv", "range", depth, "bytes", "content").withColumns(
        {"ha": F.xxhash64("depth", "content"), "hb": F.xxhash64("content", "depth")}
    )
    hashed = materialize(hashed.drop("content"), "turns")
    totals = hashed.groupBy("conv", "range").agg(F.bit_xor("ha").alias("ta"), F.bit_xor("hb").alias("tb"))
    before = totals.select("conv", "range", *(F.coalesce(F.bit_xor(t).over(earlier), F.lit(0)).alias(t) for t in ("ta", "tb")))
    running = Window.partitionBy("conv", "range").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = hashed.withColumns({"xa": F.bit_xor("ha").over(running), "xb": F.bit_xor("hb").over(running)})
    full = named.join(before, ["conv", "range"]).withColumns(
        {"a": F.col("xa").bitwiseXOR(F.col("ta")), "b": F.col("xb").bitwiseXOR(F.col("tb"))}
    )
    return full.select(
        "conv", "depth", "bytes", *KEY, F.col("a").bitwiseXOR(F.col("ha")).alias("ua"), F.col("b").bitwiseXOR(F.col("hb")).alias("ub")
    )


def _shared_prefixes(prefixes: DataFrame, block_turns: int) -> DataFrame:
    """One row per node: its ``line`` (the turns from its block's start), ``n`` members and the smallest, ``conv``."""
    block = F.floor((F.col("depth") - 1) / block_turns)
    turns = F.array_sort(F.collect_list(F.struct("depth", *KEY, "ua", "ub", "bytes")))
    blocks = prefixes.groupBy("conv", block.alias("block")).agg(turns.alias("path"))
    distinct = materialize(blocks.groupBy("block", "path").agg(F.count(F.lit(1)).alias("n"), F.min("conv").alias("conv")), "blocks")
    start = F.struct(F.col("path")[0]["ua"].alias("ua"), F.col("path")[0]["ub"].alias("ub"))
    later = distinct.where("block > 0").withColumn("start", start)
    # Many conversations open alike and few go on alike: first blocks are always refined.
    alone = later.groupBy("start").agg(F.count(F.lit(1)).alias("siblings")).where("siblings = 1").select("start")
    diverging = distinct.where("block = 0").unionByName(later.join(alone, "start", "left_anti").drop("start"))
    unanimous = later.join(alone, "start", "left_semi")
    lines = F.explode(F.transform(F.sequence(F.lit(1), F.size("path")), lambda i: F.slice("path", F.lit(1), i)))
    refined = diverging.select(lines.alias("line"), "n", "conv").groupBy("line").agg(F.sum("n").alias("n"), F.min("conv").alias("conv"))
    return refined.unionByName(unanimous.select(lines.alias("line"), "n", "conv"))


def _totals_below_blocks(nodes: DataFrame, block_turns: int) -> DataFrame:
    """Leaves and saved bytes of everything below the nodes at which blocks end, except the root."""
    first = F.col("line")[0]
    inside = nodes.where(F.col("depth") > block_turns).groupBy(first["ua"].alias("a"), first["ub"].alias("b"))
    sums = inside.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    deep = F.col("depth") > block_turns
    ups = nodes.where(F.col("depth") % block_turns == 0).select(
        *KEY, F.when(deep, first["ua"]).alias("ua"), F.when(deep, first["ub"]).alias("ub")
    )
    current = materialize(sums.join(ups, KEY), "block-totals")
    # After n rounds a row knows the totals of 2^n levels of blocks and points to the block above them.
    while not current.where("ua is not null").isEmpty():
        pointing = current.where("ua is not null")
        added = pointing.groupBy(*AS_KEY).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")).withColumnsRenamed(AS_KEY)
        above = current.select(F.col("a").alias("ua"), F.col("b").alias("ub"), F.col("ua").alias("next_a"), F.col("ub").alias("next_b"))
        moved = current.join(added, KEY, "left").join(above, ["ua", "ub"], "left")
        current = materialize(
            moved.select(
                *KEY,
                (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
                F.col("next_a").alias("ua"),
                F.col("next_b").alias("ub"),
            ),
            "block-totals",
        )
    return current.select(*KEY, F.col("leaves").alias("below_leaves"), F.col("saved").alias("below_saved"))


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    block_turns: int = BLOCK_TURNS,
) -> Trie:
    """Build the trie of all conversations.

    ``conversations`` may list ids (in ``id_column``) that include conversations without turns, which end at the root.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("conv"), F.col(turn_column).alias("turn"), role.alias("role"), content.alias("content"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    )
    prefixes = materialize(_named_prefixes(rows), "prefixes")
    last = F.col("line")[F.size("line") - 1]
    nodes = materialize(
        _shared_prefixes(prefixes, block_turns).select("line", "n", "conv", *(last[c].alias(c) for c in ("depth", *KEY, "ua", "ub", "bytes"))), "nodes"
    )
    children = nodes.groupBy(*AS_KEY).agg(F.count(F.lit(1)).alias("children")).withColumnsRenamed(AS_KEY)
    counted = nodes.join(children, KEY, "left").withColumn("children", F.coalesce("children", F.lit(0))).withColumns(
        {"leaves": (F.col("children") == 0).cast("bigint"), "saved": (F.col("n") - 1) * F.col("bytes")}
    )
    counted = materialize(counted, "nodes")

    below = _totals_below_blocks(counted, block_turns)
    total = counted.join(below, KEY, "left").select(
        F.explode("line").alias("over"),
        (F.col("leaves") + F.coalesce("below_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("below_saved", F.lit(0))).alias("saved"),
    )
    sums = total.groupBy(F.col("over.a").alias("a"), F.col("over.b").alias("b")).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes")
    )

    ids = prefixes.select("conv").distinct()
    if conversations is not None:
        listed = conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("conv"))
        ids = ids.unionByName(listed).distinct()
    ids = materialize(ids, "conversations")
    members = ids.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n")).first()
    whole = counted.agg(F.count_if(F.col("depth") == 1), F.sum("leaves"), F.sum("saved")).first()
    # The root has no parent and no text; without any turns it is the only leaf.
    top = (members["conv"], 0, None, members["n"], whole[0], whole[1] or 1, whole[2] or 0)
    root = turns.sparkSession.createDataFrame([top] if members["n"] else [], NODES)
    root_id = F.lit(members["conv"]).cast("bigint")
    first_turns = F.col("depth") == 1
    parents = counted.select(*KEY, F.col("conv").alias("parent"))
    deeper = counted.where(~first_turns).join(parents.toDF("ua", "ub", "parent"), ["ua", "ub"])
    linked = deeper.unionByName(counted.where(first_turns).withColumn("parent", root_id))
    found = linked.select(*KEY, "conv", "depth", "parent", "n", "children").join(sums, KEY).select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), "n_leaves", "saved_bytes",
    )

    ending = prefixes.groupBy("conv").agg(F.max(F.struct("depth", *KEY)).alias("end")).select("conv", "end.*")
    at_nodes = ending.join(counted.select(*KEY, F.col("conv").alias("node")), KEY).select("conv", "node", "depth")
    silent = ids.join(ending, "conv", "left_anti").select("conv", root_id.alias("node"), F.lit(0).cast("bigint").alias("depth"))
    ends = at_nodes.unionByName(silent).toDF("conv_id", "node_conv_id", "depth")
    return Trie(root.unionByName(found), ends)


def id_list_digests(lists: DataFrame, keys: list[str], id_column: str, name: str) -> DataFrame:
    """SHA-256 of each key's ids in ascending order, as decimal numbers joined by commas.

    ``keys`` and ids are whole numbers without nulls.  A list of any length is
    joined in pieces by many tasks; one task then reads its pieces in order.
    """
    order = [*keys, id_column]

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, ...], int, int]]:
        columns = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for at in range(1, len(columns) + 1):
            if at == len(columns) or columns[at] != columns[start]:
                yield columns[start], start, at
                start = at

    def pack(rows: list[tuple], column: str) -> pa.RecordBatch:
        kinds = [pa.int64()] * (len(rows[0]) - 1) + [pa.string()]
        names = [*order, column] if len(rows[0]) > len(keys) + 1 else [*keys, column]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_column).to_pylist()
            rows = [(*key, ids[start], ",".join(map(str, ids[start:end]))) for key, start, end in runs(batch)]
            if rows:
                yield pack(rows, "joined")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            texts, done = batch.column("joined").to_pylist(), []
            for key, start, end in runs(batch):
                if key != current:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(texts[start:end]).encode())
            if done:
                yield pack(done, name)
        if current is not None:
            yield pack([(*current, state.hexdigest())], name)

    columns = ", ".join(f"{k} bigint" for k in keys)
    plain = lists.select(*order)
    pieces = plain.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, f"{columns}, {id_column} bigint, joined string")
    return pieces.repartition(*keys).sortWithinPartitions(*order).mapInArrow(digest, f"{columns}, {name} string")
