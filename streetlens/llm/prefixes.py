"""Conversations as a trie of shared prefixes, with totals for every subtree.

A node is a distinct sequence of first turns.  Conversations that begin alike share
nodes, so the trie shows what a cache of encoded prefixes would save, and where
conversations part.

Totals of subtrees are summed in bands of ``BAND`` levels.  Within a band, every node
adds its own values to its ancestors there.  The totals of band roots are then the values
of a trie whose levels are ``BAND`` times as far apart, which is summed the same way, and
so on up to the root; completed totals of band roots are added to their ancestors in the
band above on the way back.  No node is copied more than ``BAND`` times a step, and the
number of steps grows with the logarithm of the longest conversation.

Nodes are named by their depth and 128 bits that combine the hashes of their turns.

Results for odd input: turns are ordered by number, missing numbers first, equal numbers
by role and text; a missing role or text counts as empty; rows without a conversation id
belong to no conversation and are passed over, as are further columns; an empty table gives
no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetlens.llm.rows import stored

BAND = 8
TOTALS = ("n_leaves", "saved")


def _paths(turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """A row per conversation and depth: the ``node`` there, and ``size``, the length of its last text."""
    said = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv"), F.lit(True).alias("said"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    ids = said.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col(conv_id).isNotNull()).select(conv_id))
    roots = ids.distinct().select("conv", F.lit(False).alias("said"))
    in_order = Window.partitionBy("conv").orderBy("said", F.asc_nulls_first("turn"), "role", "text")
    rows = roots.unionByName(said, allowMissingColumns=True).withColumn("depth", F.row_number().over(in_order) - 1)
    # Each hash holds its turn's place, so their combination tells sequences apart.
    part = lambda n: F.bit_xor(F.when(F.col("said"), F.xxhash64(F.lit(n), "depth", "role", "text")).otherwise(0)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    node = F.struct("depth", part(1).alias("a"), part(2).alias("b"))
    return rows.select("conv", node.alias("node"), F.coalesce(F.length("text"), F.lit(0)).alias("size"))


def _ancestors(paths: DataFrame, step: int) -> DataFrame:
    """For nodes whose depth is a multiple of ``step``: the last ``BAND`` ancestors of that kind, top first."""
    order = Window.partitionBy("conv").orderBy("node.depth").rowsBetween(-BAND, -1)
    rows = paths.where(F.col("node.depth") % step == 0).select("node", F.collect_list("node").over(order).alias("above"))
    return rows.groupBy("node").agg(F.any_value("above").alias("above"))


def _sum_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(*(F.sum(c).alias(c) for c in TOTALS))


def subtree_totals(paths: DataFrame, own: DataFrame, deepest: int) -> DataFrame:
    """The sums of ``TOTALS`` over the subtree of every node, from each node's own values."""
    step, levels, values = 1, [], own
    while True:
        above = stored(_ancestors(paths, step), "ancestors")
        inside = (F.col("node.depth") / step).cast("int") % BAND
        near = F.concat(F.slice("above", F.size("above") - inside + 1, inside), F.array("node"))
        summed = stored(_sum_up(values.join(above, "node").select(F.explode(near).alias("node"), *TOTALS)), "band_totals")
        levels.append((above, summed))
        step *= BAND
        if step > deepest:
            break
        values = summed.where(F.col("node.depth") % step == 0)
    _, totals = levels.pop()
    for above, summed in reversed(levels):
        carried = totals.where("node.depth > 0").join(above, "node").select(F.explode("above").alias("node"), *TOTALS)
        totals = stored(_sum_up(summed.unionByName(carried)), "subtree_totals")
    return totals


def _digests(members: DataFrame) -> DataFrame:
    """The SHA-256 of the comma-joined ids (column ``conv``) of each node, in rising order.

    Ids are first joined where a range of them lies, so a node with very many ids comes
    to its last task as a few long strings, which are read one after the other.
    """
    kind = "node struct<depth:int,a:long,b:long>"

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, batch in enumerate(batches):
            nodes, ids = batch["node"].to_pylist(), batch["id"].to_pylist()
            cuts = [i for i in range(len(nodes)) if i == 0 or nodes[i] != nodes[i - 1]]
            parts = [",".join(ids[a:b]) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
            at = pa.array(cuts, pa.int64())
            yield pa.record_batch([batch["node"].take(at), batch["task"].take(at), pa.array([place] * len(cuts), pa.int64()), pa.array(parts, pa.string())], ["node", "task", "place", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, so_far = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"]):
                if node != last:
                    done.append((last, so_far))
                    last, so_far = node, hashlib.sha256()
                else:
                    so_far.update(b",")
                so_far.update(ids.as_py().encode())
            yield named([d for d in done if d[0]], batch.schema.field("node").type)
        if last:
            yield named([(last, so_far)], batch.schema.field("node").type)

    def named(done: list, node_type: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch([pa.array([n for n, _ in done], node_type), pa.array([d.hexdigest() for _, d in done], pa.string())], ["node", "ends_sha256"])

    ranged = members.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").select("node", F.col("conv").cast("string").alias("id"), F.spark_partition_id().alias("task"))
    joined = ranged.mapInArrow(join_up, f"{kind}, task int, place long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "task", "place").mapInArrow(digest, f"{kind}, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` and ``ends_sha256``.

    ``saved_tokens`` sums, over the subtree, the characters of a node's last text times the
    members that needn't encode it again.  ``ends_sha256`` is the digest of the ids of the
    conversations that end at the node.  ``conversations`` lists ids that may have no turns.
    """
    paths = stored(_paths(turns, conversations, conv_id, turn, role, text), "conversation_paths")
    deepest = paths.agg(F.max("node.depth")).first()[0] or 0
    up = Window.partitionBy("conv").orderBy("node.depth")
    rows = paths.withColumn("parent", F.lag("node").over(up)).withColumn("ends", F.lead("node").over(up).isNull())
    nodes = stored(
        rows.groupBy("node").agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.any_value("size").alias("size"), F.any_value("parent").alias("parent")),
        "prefix_nodes",
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    # Stored right after the join, so that Spark may split a parent with very many children.
    nodes = stored(nodes.join(parents, "parent", "left"), "nodes_with_parents").join(children, "node", "left").fillna(0, "n_children")
    nodes = stored(nodes, "nodes_with_children")
    saved = (F.col("n_convs") - 1) * F.col("size")
    totals = subtree_totals(paths, nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), saved.alias("saved")), deepest)
    ends = _digests(rows.where("ends").select("node", "conv"))
    return nodes.join(totals, "node").join(ends, "node", "left").select(
        F.col("conv").alias("conv_id"), F.col("node.depth").cast("long").alias("depth"), F.col("parent_conv").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
