"""Connected components of a distributed graph, and components of items that share buckets.

Links never leave the cluster. Every round is written to shared storage, so a lost
executor costs at most one round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.storage import TableStore

LEADERS = 16  # nodes of a bucket that all its others are compared with


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the least neighbour of u. Joined, not windowed: a hub's rows may be split."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u")


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (u, v) with v < u."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        _with_least(both)
        .where("v > u")
        .select(F.col("v").alias("u"), F.least("least", "u").alias("v"))
        .distinct()
    )
    small = _with_least(large)
    moved = small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(small.select("u", F.col("least").alias("v"))).distinct()


def connected_components(edges: DataFrame, store: TableStore, name: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Alternating star contraction: the number of rounds grows with the logarithm of the
    longest path. Self-links, nulls and repeated links are ignored, so a node that has
    only those gets no row.
    """
    table = store.write(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        f"{name}_0",
    )
    state = None
    for step in range(1, 100):
        now = table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        table = store.write(_round(table), f"{name}_{step}")
    else:
        raise RuntimeError("components did not settle")
    roots = table.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return table.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _pairs_across(rest: DataFrame, alike: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs of nodes that share a bucket and are alike but lie in different components."""
    l, r = rest.alias("l"), rest.alias("r")
    pairs = l.join(r, (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.component") < F.col("r.component"))
                   & alike(F.col("l.trait"), F.col("r.trait")))
    return pairs.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))


def components_in_buckets(
    members: DataFrame,
    traits: DataFrame,
    alike: Callable[[Column, Column], Column],
    store: TableStore,
    name: str,
) -> DataFrame:
    """Components of nodes that share a bucket and are similar: (node, component), linked nodes only.

    ``members`` has (bucket, node) and ``traits`` has (node, trait). Nodes link if ``alike``
    holds for their traits.
    Comparing all pairs of a bucket would cost the square of a large group, so each node is
    first compared with up to LEADERS others of its bucket. Only pairs that then still lie in different
    components are compared too: no link between two components is lost, and a bucket that is
    one component already costs nothing more.
    """
    spread = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = members.join(spread.where("low < high").select("bucket"), "bucket").join(traits, "node")
    shared = store.write(shared, f"{name}_shared")
    leaders = shared.groupBy("bucket", F.pmod("node", F.lit(LEADERS))).agg(F.min(F.struct("node", "trait")).alias("leader"))
    led = shared.join(leaders.select("bucket", "leader"), "bucket").where(
        (F.col("node") != F.col("leader.node")) & alike(F.col("trait"), F.col("leader.trait")))
    led = led.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))
    links = store.write(led, f"{name}_links")
    first = connected_components(links, store, f"{name}_first")

    labelled = shared.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = store.write(labelled.join(mixed.where("low < high").select("bucket"), "bucket"), f"{name}_rest")
    more = store.write(_pairs_across(rest, alike), f"{name}_more")
    if more.isEmpty():
        return first
    return connected_components(links.union(more), store, f"{name}_last")
