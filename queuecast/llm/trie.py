"""The trie of conversations: which of them begin with the same turns, and what sharing those turns saves.

A conversation's first d turns are a node at depth d. Its key is made of running sums of hashes of (place,
role, text), so very long conversations are summed in parts on many machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.llm.contraction import subtree_sums
from queuecast.llm.lookup import look_up
from queuecast.storage import TableStore

_SUMS = ("s1", "s2")


def _offsets(rows: DataFrame, sums: list[str]) -> DataFrame:
    """Per conversation and part of it, the sums over all earlier parts."""
    parts = rows.groupBy("conv_id", "part").agg(*[F.sum(s).alias(s) for s in sums])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
                        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"before_{s}") for s in sums])


def _with_offsets(rows: DataFrame, sums: list[str]) -> DataFrame:
    offsets = _offsets(rows, sums)
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    return rows.join(offsets, same).drop("_conv", "_part")


def number_turns(turns: DataFrame, store: TableStore, name: str = "turns") -> DataFrame:
    """(conv_id, part, at, place, role, text): turns numbered from 1 by turn (null first), then role and text.

    A null role or text is empty. Turns are sorted across the cluster, so one conversation may lie in several
    parts; ``at`` grows with the order.
    """
    order = ["conv_id", "turn", "role", "text"]
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = store.write(ordered.withColumn("part", F.shiftright("at", 33)), name)
    starts = ordered.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
    return ordered.join(starts, same).select("conv_id", "part", "at", (F.col("at") + F.col("shift")).alias("place"), "role", "text")


def _key(place: Column, sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", place, *sums).cast("binary")))


def _paths(turns: DataFrame, store: TableStore) -> DataFrame:
    """(conv_id, depth, node, parent, chars) for every turn: the node it leads to, and the node before."""
    numbered = number_turns(turns, store)
    hashes = [F.xxhash64(F.lit(k), "place", "role", "text").cast("decimal(20,0)").alias(s) for k, s in enumerate(_SUMS)]
    hashed = store.write(numbered.select("conv_id", "part", "at", "place", F.length("text").cast("long").alias("chars"), *hashes), "hashed")
    so_far = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    summed = _with_offsets(hashed, list(_SUMS)).select(
        "conv_id", "place", "chars", *_SUMS, *[(F.sum(s).over(so_far) + F.col(f"before_{s}")).cast("decimal(38,0)").alias(f"upto_{s}") for s in _SUMS])
    here = [F.col(f"upto_{s}") for s in _SUMS]
    before = [(F.col(f"upto_{s}") - F.col(s)).cast("decimal(38,0)") for s in _SUMS]
    return summed.select("conv_id", F.col("place").alias("depth"), _key(F.col("place"), here).alias("node"),
                         _key(F.col("place") - 1, before).alias("parent"), "chars")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and (node, conv_id) of the node at which every conversation ends.

    ``turns`` has (conv_id, turn, role, text). ``conversations`` may name more conv_ids: those without turns
    end at the root. A null conv_id is a conversation like any other, but names a node only if it is alone there.

    Per node: ``node``, ``parent`` (keys), ``depth``, ``conv_id`` (smallest conversation that begins with it),
    ``parent_conv_id`` (the parent's), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree,
    itself included) and ``saved_tokens``: characters that need not be stored again when conversations share
    this node's turns and those below, all but one use of each turn. No conversations, no nodes.
    """
    store = TableStore(turns.sparkSession)
    paths = store.write(_paths(turns, store), "paths")
    store.drop("turns", "hashed")
    ids = turns.select("conv_id")
    ids = store.write((ids if conversations is None else ids.union(conversations.select("conv_id"))).distinct(), "conversations")
    top = _key(F.lit(0), [F.lit(0)] * len(_SUMS))
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        top.alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "n_convs", "conv_id",
        F.lit(0).cast("long").alias("chars"))
    nodes = paths.groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.any_value("chars").alias("chars")).union(root)
    nodes = store.write(nodes, "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = store.write(nodes.select("*", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                     ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), "counted")
    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"], store)
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    whole = look_up(nodes.drop("n_leaves", "saved_tokens", "chars"), above, "parent", "n_children").join(sums, "node")
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).withColumnRenamed("conv_id", "_conv")
    ends = ids.join(last, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(F.coalesce("last.node", top).alias("node"), "conv_id")
    return whole, ends


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of a node's conv_ids in decimal, ascending and comma-joined.

    Ids are hashed as they stream past in order, so any number of them at one node needs no memory. A null
    id comes first and is written as nothing.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = b"" if conv is None else b"%d" % conv
                if node == now:
                    state.update(b"," + text)
                    continue
                if state:
                    done.append((now, state.hexdigest()))
                now, state = node, hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                             ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digests, "node binary, ends_sha256 string")


def shared_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` in numbers, with a digest of the conversations that end at each."""
    nodes, ends = prefix_trie(turns, conversations)
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(id_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest)
