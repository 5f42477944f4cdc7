"""A z-fast trie of conversations: which beginnings they share, and what sharing them saves.

Every beginning of a conversation (its first ``d`` turns) is known by a 128-bit hash.
The trie holds only nodes at which conversations end or part; an edge covers all
depths between two of them.  Each node is found by its *handle*: the hash of its
beginning at the two-fattest depth of its edge, the one that the most powers of two
divide.  A new conversation finds where it leaves the trie by a fat binary search,
which looks up one handle for each halving of its length.

Conversations are inserted in batches, a small one first.  A batch is located, only
what lies beyond the known beginnings is grouped, and the edges that it enters are
built anew together with it.  At last all edges are expanded to one row per depth.

Totals of subtrees come from pointer jumping over the nodes: the rounds grow with the
logarithm of the trie's height, and a node that many conversations share is
aggregated before each shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.tables import Workspace

# The first batch holds one of so many conversations, the second all others.
FIRST_BATCH = 16
# Ids that are joined to one text before the texts of a node are hashed in order.
IDS_PER_CHUNK = 4096
# Depths of an edge that are expanded from one row.
DEPTHS_PER_ROW = 1024

_EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def two_fattest(low: Column, high: Column) -> Column:
    """The number in ``low + 1 .. high`` that the highest power of two divides."""
    bits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return high.bitwiseAND(F.call_function("shiftleft", F.lit(-1).cast("long"), bits.cast("int")))


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv, depth, node, up, size, before, last``: a row for each beginning of each conversation.

    ``node`` is the hash of the beginning and ``up`` that of the one a turn shorter.
    ``size`` counts the bytes of all its texts and ``before`` those without the last text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    path = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.where("conv_id is not null").select(F.col("conv_id").alias("conv"), "turn", role.alias("role"), text.alias("text")).select(
        "conv", F.row_number().over(path).cast("long").alias("depth"), F.octet_length("text").cast("long").alias("octets"),
        F.xxhash64(F.lit(1), F.row_number().over(path), "role", "text").alias("x"), F.xxhash64(F.lit(2), F.row_number().over(path), "role", "text").alias("y"))
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select(
        "conv", "depth", "octets", "x", "y", F.bit_xor("x").over(so_far).alias("hx"), F.bit_xor("y").over(so_far).alias("hy"),
        F.sum("octets").over(so_far).alias("size"), F.lead("depth").over(Window.partitionBy("conv").orderBy("depth")).isNull().alias("last"))
    return summed.select("conv", "depth", _key(F.col("hx"), F.col("hy")).alias("node"),
                         _key(F.col("hx").bitwiseXOR(F.col("x")), F.col("hy").bitwiseXOR(F.col("y"))).alias("up"),
                         "size", (F.col("size") - F.col("octets")).alias("before"), "last")


def _key(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _root() -> Column:
    return _key(F.lit(0).cast("long"), F.lit(0).cast("long"))


def _edge_depths(edges: DataFrame) -> DataFrame:
    """``edges`` once for each ``depth`` from ``top + 1`` to ``end``."""
    chunks = edges.withColumn("chunk", F.explode(F.sequence(F.col("top") + 1, "end", F.lit(DEPTHS_PER_ROW).cast("long"))))
    return chunks.withColumn("depth", F.explode(F.sequence("chunk", F.least("end", F.col("chunk") + DEPTHS_PER_ROW - 1)))).drop("chunk")


def locate(trie: DataFrame, batch: DataFrame, paths: DataFrame, work: Workspace) -> DataFrame:
    """``conv, known``: the depth of the last node of the trie on each conversation's path.

    The search for the deepest node keeps, for each conversation, the depths between
    which it must lie.  Handles found are trusted; whether the conversation follows the
    last one's edge to its end is checked afterwards."""
    handles = trie.select("handle", F.col("node").alias("at"), F.col("end").alias("at_end"), F.col("top").alias("at_top"))
    state = work.keep(batch.select("conv", F.col("length").alias("high"), F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("top"), _root().alias("found")), "search")
    done = []
    while True:
        done.append(state.where("low >= high"))
        probes = state.where("low < high").withColumn("depth", two_fattest(F.col("low"), F.col("high")))
        if probes.isEmpty():
            break
        seen = probes.join(paths.select("conv", "depth", "node"), ["conv", "depth"]).join(handles, F.col("node") == F.col("handle"), "left")
        hit = F.col("handle").isNotNull()
        state = work.keep(seen.select(
            "conv", F.when(hit, F.col("high")).otherwise(F.col("depth") - 1).alias("high"), F.when(hit, F.col("at_end")).otherwise(F.col("low")).alias("low"),
            F.when(hit, F.col("at_top")).otherwise(F.col("top")).alias("top"), F.when(hit, F.col("at")).otherwise(F.col("found")).alias("found")), "search")
    ended = done[0]
    for part in done[1:]:
        ended = ended.unionByName(part)
    reached = ended.join(paths.select("conv", F.col("depth").alias("low"), "node"), ["conv", "low"], "left")
    follows = (F.col("low") == 0) | F.coalesce(F.col("node") == F.col("found"), F.lit(False))
    return work.keep(reached.select("conv", F.when(follows, F.col("low")).otherwise(F.col("top")).alias("known")), "known")


def insert(trie: DataFrame | None, batch: DataFrame, paths: DataFrame, work: Workspace) -> DataFrame:
    """The trie with the conversations of ``batch`` (``conv, length``).

    A node has its depth ``end``, the depth ``top`` and hash ``parent`` of the node above,
    the hash ``first`` of its edge's first depth, its ``handle``, and a conversation ``rep``
    that passes through it."""
    if trie is None:
        rows = paths.join(batch.select("conv"), "conv").select("conv", "depth", "node", "up", F.col("last").alias("stop"))
        kept = None
    else:
        known = locate(trie, batch, paths, work)
        rows = work.keep(paths.join(known, "conv").where("depth > known"), "beyond")
        entered = rows.where("depth = known + 1").select(F.col("node").alias("first")).distinct()
        reopened = work.keep(trie.join(entered, "first", "left_semi"), "reopened")
        kept = trie.join(reopened.select("first"), "first", "left_anti")
        old = (_edge_depths(reopened.select(F.col("rep").alias("conv"), "top", "end")).join(paths, ["conv", "depth"])
               .select("conv", "depth", "node", "up", (F.col("depth") == F.col("end")).alias("stop")))
        rows = rows.select("conv", "depth", "node", "up", F.col("last").alias("stop")).unionByName(old)
    groups = work.keep(rows.groupBy("node").agg(F.min("depth").alias("depth"), F.min("conv").alias("rep"), F.max("stop").alias("stop"), F.min("up").alias("up")), "groups")
    forks = groups.groupBy(F.col("up").alias("fork")).count().where("count > 1")
    marked = groups.join(forks, F.col("node") == F.col("fork"), "left").withColumn("is_node", F.col("stop") | F.col("fork").isNotNull())
    # Where another conversation represents the depth above, a node lies there: the two part or one ends.
    path = Window.partitionBy("rep").orderBy("depth")
    starts = F.coalesce(F.lag("is_node").over(path) | (F.lag("depth").over(path) != F.col("depth") - 1), F.lit(True))
    edge = F.max(F.when(F.col("starts"), F.struct("depth", F.col("node").alias("first"), F.col("up").alias("parent")))).over(path.rowsBetween(Window.unboundedPreceding, 0))
    nodes = (marked.withColumn("starts", starts).withColumn("edge", edge).where("is_node")
             .select("node", F.col("depth").alias("end"), (F.col("edge.depth") - 1).alias("top"), "edge.parent", "edge.first", F.col("rep").alias("conv")))
    fat = nodes.withColumn("depth", two_fattest(F.col("top"), F.col("end")))
    new = fat.join(paths.select("conv", "depth", F.col("node").alias("handle")), ["conv", "depth"]).select(
        "node", "end", "top", "parent", "first", "handle", F.col("conv").alias("rep"))
    return work.keep(new if kept is None else kept.select(*new.columns).unionByName(new), "trie")


def subtree_totals(nodes: DataFrame, work: Workspace, sums: list[str], least: str) -> DataFrame:
    """``nodes`` (``node, parent``) with each column of ``sums`` added up, and the smallest ``least``, over the node and all below.

    In round ``k`` every node passes what it has gathered to the one ``2**k`` above it."""
    state = nodes.select("node", F.col("parent").alias("jump"), *sums, least)
    while True:
        climbing = state.where("jump is not null")
        if climbing.isEmpty():
            return state.drop("jump")
        gathered = climbing.groupBy(F.col("jump").alias("node")).agg(*[F.sum(c).alias(f"{c}_in") for c in sums], F.min(least).alias(f"{least}_in"))
        further = climbing.where(F.col("jump") != _root()).select("node", "jump").join(
            state.where("jump is not null").select(F.col("node").alias("jump"), F.col("jump").alias("next")), "jump").select("node", "next")
        state = work.keep(state.drop("jump").join(gathered, "node", "left").join(further, "node", "left").select(
            "node", F.col("next").alias("jump"), *[(F.col(c) + F.coalesce(f"{c}_in", F.lit(0))).alias(c) for c in sums],
            F.least(least, f"{least}_in").alias(least)), "totals")


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` for ``ends`` (``node, conv``): the ids in order, joined by commas.

    Ids are joined in chunks of neighbouring ids, so a node at which most conversations
    end is a few rows in the task that hashes it, one after the other."""
    chunk = F.floor(F.col("conv") / IDS_PER_CHUNK)
    chunks = (ends.groupBy("node", chunk.alias("chunk")).agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
              .select("node.x", "node.y", "chunk", "ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            out = []
            for x, y, _, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (x, y) == node:
                    hashed.update(b",")
                else:
                    if node is not None:
                        out.append((*node, hashed.hexdigest()))
                    node, hashed = (x, y), hashlib.sha256()
                hashed.update(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=names)
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, hashed.hexdigest())], names=names)

    names = ["x", "y", "ends_sha256"]
    return (chunks.repartition("x", "y").sortWithinPartitions("x", "y", "chunk").mapInArrow(digest, "x long, y long, ends_sha256 string")
            .select(_key(F.col("x"), F.col("y")).alias("node"), "ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, *, first_batch: int = FIRST_BATCH) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns
    (0 for the root, with which all begin), ``parent_conv_id`` the ``conv_id`` of the beginning
    a turn shorter.  ``n_convs`` counts the conversations that begin so, ``n_children`` the
    different turns that follow, ``n_leaves`` the beginnings below (or this one) that none
    continues.  ``saved_tokens`` is what storing each text once saves from here on, in
    bytes.  ``ends_sha256`` digests the ids of the conversations that end here.

    Turns are ordered by ``turn``, NULL first, then by role and text; repeated turns stay
    repeated.  A NULL role or text is an empty one.  Turns without a ``conv_id`` belong to no
    conversation.  ``conversations`` (``conv_id``) adds those without any turn, which end at
    the root.  Other columns are not read.  Without conversations the result is empty.
    The turns of one conversation are ordered in one task, which spills to disk."""
    work = Workspace(turns.sparkSession, "conversation-trie")
    paths = work.keep(beginnings(turns), "paths")
    lengths = work.keep(paths.where("last").select("conv", F.col("depth").alias("length"), "node", "size"), "lengths")
    first = F.pmod(F.xxhash64("conv"), F.lit(first_batch)) == 0
    trie = insert(None, lengths.where(first), paths, work)
    trie = insert(trie, lengths.where(~first), paths, work)

    ends = lengths.select("conv", "node", "size")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").alias("conv")).distinct().join(lengths, "conv", "left_anti")
        ends = ends.unionByName(silent.select("conv", _root().alias("node"), F.lit(0).cast("long").alias("size")))
    ends = work.keep(ends, "ends")
    if ends.isEmpty():
        return turns.sparkSession.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                                                      "n_leaves long, saved_tokens long, ends_sha256 string")
    ended = ends.groupBy("node").agg(F.count("*").alias("n_convs"), F.sum("size").alias("total"), F.min("conv").alias("conv"))
    children = trie.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = paths.select(F.col("conv").alias("rep"), F.col("depth").alias("end"), "size")
    edges = (trie.select("node", "parent", "top", "end", "first", "rep").join(above, ["rep", "end"])
             .join(paths.select(F.col("node").alias("first"), "before", F.col("conv").alias("rep")), ["first", "rep"])
             .select("node", "parent", "top", "end", "before", (F.col("size") - F.col("before")).alias("edge")))
    zero = F.lit(0).cast("long")
    root = work.spark.range(1).select(_root().alias("node"), F.lit(None).cast("struct<x:bigint,y:bigint>").alias("parent"),
                                      F.lit(-1).cast("long").alias("top"), zero.alias("end"), zero.alias("before"), zero.alias("edge"))
    nodes = work.keep(
        edges.unionByName(root).join(ended, "node", "left").join(children, "node", "left")
        .select(*edges.columns, *[F.coalesce(c, zero).alias(c) for c in ("n_convs", "total", "n_children")], "conv",
                F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves")), "nodes")
    totals = subtree_totals(nodes, work, ["n_convs", "total", "edge", "n_leaves"], "conv").withColumnRenamed("edge", "below")
    whole = work.keep(nodes.select("node", "parent", "top", "end", "before", "n_children").join(totals, "node")
                      .join(digests_of_ends(ends.select("node", "conv")), "node", "left"), "whole")

    above = whole.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    expanded = (_edge_depths(whole.join(above, "parent", "left").withColumnRenamed("before", "edge_before"))
                .join(paths.select("conv", "depth", "before"), ["conv", "depth"], "left").withColumn("before", F.coalesce("before", zero)))
    at_end = F.col("depth") == F.col("end")
    # Each conversation below stores its texts from this depth on; the trie stores each of them once.
    stored = F.col("total") - F.col("n_convs") * F.col("before")
    once = F.col("below") - (F.col("before") - F.col("edge_before"))
    return expanded.select(
        F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") == F.col("top") + 1, F.col("parent_conv")).otherwise(F.col("conv")).alias("parent_conv_id"),
        "n_convs", F.when(at_end, F.col("n_children")).otherwise(1).cast("long").alias("n_children"), "n_leaves", (stored - once).alias("saved_tokens"),
        F.when(at_end, F.coalesce("ends_sha256", F.lit(_EMPTY_SHA256))).otherwise(_EMPTY_SHA256).alias("ends_sha256"))
