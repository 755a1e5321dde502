"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from the generalised pigeonhole principle. The 64 bits are grouped into
partitions, correlated bits together, and each partition i gets a threshold t_i with
sum(t_i + 1) = max_bits + 1. Two fingerprints within max_bits then agree up to t_i bits
in at least one partition. Thresholds are chosen by dynamic programming over the expected
number of candidates, so the search stays exact whatever the estimate says.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.components import components_in_buckets
from queuecast.runtime import ship_package
from queuecast.storage import TableStore

BITS = 64
SAMPLE = 20_000  # fingerprints that the cost estimate looks at; it never changes the result
PIECE = 1 << 16  # shingles hashed at a time, so that a very long text needs no more memory
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 (seed 42)."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    total = max(len(words) - shingle + 1, 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, PIECE):
        part = words[start : start + PIECE + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint_of(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column of a text column; null and blank texts get 0."""

    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.binary())
            yield pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return hashed(text)


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of near equal size, each grown around its most correlated bits."""
    bits = ((sample[:, None] >> np.arange(BITS)) & 1).astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    linked = np.abs(bits.T @ bits) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(left, key=lambda b: linked[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: linked[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allot_thresholds(groups: list[list[int]], agree: np.ndarray, n: int, max_bits: int) -> tuple[float, list[int]]:
    """Least expected cost and its thresholds (-1: partition unused), by dynamic programming.

    A threshold t costs comb(width, t) rows for each of ``n`` fingerprints and the pairs
    expected within t bits, where ``agree`` is how often two fingerprints share each bit.
    """
    best = {0: (0.0, [])}  # by the sum of t + 1 so far
    for bits in groups:
        near = np.array([1.0])  # distribution of the distance within the partition
        for b in bits:
            near = np.convolve(near, [agree[b], 1 - agree[b]])
        new: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, min(max_bits - used, len(bits)) + 1):
                more = 0.0 if t < 0 else comb(len(bits), t) * n + near[: t + 1].sum() * n * n / 2
                if used + t + 1 <= max_bits + 1 and (used + t + 1 not in new or cost + more < new[used + t + 1][0]):
                    new[used + t + 1] = (cost + more, [*chosen, t])
        best = new
    return best[max_bits + 1]


def plan_search(sample: np.ndarray, n: int, max_bits: int) -> list[tuple[int, int]]:
    """(partition mask, ignored bits) for every bucket key of a fingerprint, from the cheapest plan."""
    if not len(sample):
        return []
    share = ((sample[:, None] >> np.arange(BITS)) & 1).mean(axis=0)
    agree = share**2 + (1 - share) ** 2
    plans = []
    for parts in range(1, max_bits + 2):
        groups = group_bits(sample, parts)
        plans.append((*allot_thresholds(groups, agree, n, max_bits), groups))
    _, thresholds, groups = min(plans, key=lambda p: p[0])
    keys = []
    for bits, t in zip(groups, thresholds):
        mask = sum(1 << b for b in bits)
        keys += [(mask, sum(1 << b for b in off)) for off in combinations(bits, t)] if t >= 0 else []
    return keys


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _group(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """(id, version, node) of every document, and (node, component, component_id) of every fingerprint."""
    ship_package(docs.sparkSession)
    text = docs[text_col]
    prints = store.write(docs.select(
        docs[id_col].alias("id"), F.xxhash64(text).alias("version"), fingerprint_of(text, shingle).alias("node")), "prints")
    nodes = store.write(prints.groupBy("node").agg(F.min("id").alias("least")), "nodes")
    n = nodes.count()
    sample = nodes.select("node").sample(min(1.0, SAMPLE / max(n, 1)), seed=1).limit(2 * SAMPLE)
    # A sample may miss all of a few fingerprints.
    seen = [r.node for r in sample.collect()] or [r.node for r in nodes.select("node").limit(1).collect()]
    keys = plan_search(np.array(seen, np.int64), n, max_bits)
    buckets = F.array(F.lit(None).cast("long")) if not keys else F.array(*[
        F.xxhash64(F.lit(i), F.col("node").bitwiseAND(F.lit(_signed(mask & ~off)))) for i, (mask, off) in enumerate(keys)
    ])
    members = nodes.select(F.explode(buckets).alias("bucket"), "node")
    linked = components_in_buckets(
        members, nodes.select("node", F.col("node").alias("trait")),
        lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= max_bits, store, "simhash",
    )
    named = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints, store.write(named.join(names, "component").select("node", "component", "component_id"), "named")


def simhash_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; a component
    is named by its least id. Null and blank texts have fingerprint zero and link like any
    other; a null id keeps its row and never names a component unless all ids are null.
    Equal fingerprints are one node of the graph, so copies cost nothing.
    """
    prints, named = _group(docs, shingle, max_bits, id_col, text_col, TableStore(docs.sparkSession))
    return prints.join(named, "node").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id"
    )


def first_of_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of every group of ``simhash_groups``: that with the least id.

    Rows without an id come last. Rows that share an id are told apart by their texts, so each group
    keeps a row whatever its ids.
    """
    store = TableStore(docs.sparkSession)
    prints, named = _group(docs, shingle, max_bits, id_col, text_col, store)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "version")
    first = prints.join(named, "node").groupBy("component").agg(F.min(order).alias("first"))
    first = store.write(first.select(F.col("first.id").alias("_id"), F.col("first.version").alias("_version")), "first")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("version"))
    kept = rows.join(first, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left_semi")
    return kept.dropDuplicates(["id", "version"]).select("doc.*")
