"""Sums over all subtrees of a large tree by parallel contraction.

Each round rakes all leaves into their parents and then compresses unary chains: every other node
with a single child is cut out, and the child remembers what the node had. So both wide and deep
trees shrink to their roots in a logarithmic number of join rounds. Going back through the rounds, each
node that was cut out gets its own sum plus that of the child it left behind.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.storage import TableStore

STEPS_PER_TABLE = 4  # expansion joins that one query runs before its result is stored


def subtree_sums(tree: DataFrame, values: list[str], store: TableStore, name: str = "tree") -> DataFrame:
    """(node, *values): each of the long columns ``values`` summed over a node and all nodes below it.

    ``tree`` has (node, parent, depth, n_children, *values); a root has no parent, and ``depth`` grows by one
    from parent to child. A forest and an empty table are allowed.
    """
    up = {v: f"up_{v}" for v in values}  # what comes on top when a node's sum goes to its parent
    over = {v: f"over_{v}" for v in values}  # what the node cut out above has on top of this node's sum
    zero = F.lit(0).cast("long")
    start = tree.select("node", "parent", "depth", "n_children", *values, *[zero.alias(up[v]) for v in values],
                        F.lit(None).cast(tree.schema["node"].dataType).alias("over"), *[zero.alias(over[v]) for v in values])
    states = [store.write(start, f"{name}_0")]
    bits = int(states[0].agg(F.max("depth")).first()[0] or 1).bit_length()
    while not states[-1].where("n_children > 0").isEmpty():
        step = len(states) - 1
        raked = store.write(_rake(states[-1], values, up), f"{name}_raked")
        states.append(store.write(_compress(raked, values, up, over, step % bits, step // bits % 2), f"{name}_{step + 1}"))

    leaves = [s.where("n_children = 0").select("node", *values) for s in states]
    sums = leaves[-1]
    for step in range(len(states) - 2, -1, -1):
        state = states[step + 1].select("node", "over", *over.values()).join(sums, "node")
        both = F.array(F.struct("node", *values), F.struct(F.col("over").alias("node"), *[(F.col(v) + F.col(over[v])).alias(v) for v in values]))
        sums = state.select(F.inline(F.filter(both, lambda s: s["node"].isNotNull()))).union(leaves[step])
        if step % STEPS_PER_TABLE == 0:
            sums = store.write(sums, f"{name}_sums_{step}")
    store.drop(f"{name}_raked", *[f"{name}_{k}" for k in range(1, len(states))])
    return sums


def _rake(state: DataFrame, values: list[str], up: dict[str, str]) -> DataFrame:
    """The inner nodes with their leaves added; ``heir`` is the least child that is not a leaf."""
    leaf = F.col("n_children") == 0
    # Aggregated by parent before anything is joined, so a parent of very many nodes is no hot key.
    below = state.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count_if(~leaf).alias("left"), F.min(F.when(~leaf, F.struct("depth", "node"))).alias("heir"),
        *[F.sum(F.when(leaf, F.col(v) + F.col(up[v])).otherwise(0)).alias(f"got_{v}") for v in values])
    inner = state.where(~leaf).select("node", "parent", "depth", *values, *up.values()).join(below, "node")
    return inner.select("node", "parent", "depth", F.col("left").alias("n_children"), "heir",
                        *[(F.col(v) + F.col(f"got_{v}")).alias(v) for v in values], *up.values())


def _compress(raked: DataFrame, values: list[str], up: dict[str, str], over: dict[str, str], bit: int, mirrored: int) -> DataFrame:
    """Without nodes of one child whose depth has ``bit`` set while the child's has not (``mirrored``: the reverse).

    No two neighbours are cut at once, and in a long chain every round finds half of the nodes.
    """

    def chosen(depth: Column) -> Column:
        return F.shiftright(depth, bit).bitwiseAND(F.lit(1)) == F.lit(1 - mirrored)

    cut = F.coalesce((F.col("n_children") == 1) & F.col("parent").isNotNull() & chosen(F.col("depth")) & ~chosen(F.col("heir.depth")), F.lit(False))
    gone = raked.where(cut).select(
        F.col("heir.node").alias("node"), F.col("node").alias("over"), F.col("parent").alias("next"),
        *[F.col(v).alias(f"had_{v}") for v in values], *[F.col(up[v]).alias(f"had_{up[v]}") for v in values])
    kept = raked.where(~cut).drop("heir").join(gone, "node", "left")
    had = {v: F.coalesce(F.col(f"had_{v}"), F.lit(0)) for v in [*values, *up.values()]}
    return kept.select(
        "node", F.coalesce("next", "parent").alias("parent"), "depth", "n_children", *values,
        *[(F.col(up[v]) + had[v] + had[up[v]]).alias(up[v]) for v in values], "over",
        *[(F.col(up[v]) + had[v]).alias(over[v]) for v in values])
