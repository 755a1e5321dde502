"""Near-duplicate embeddings: random-rotation binary codes decide which pairs are worth comparing.

Each unit vector is rotated and stored as the signs of its coordinates plus a correction
factor. Code and factor give an unbiased estimate of an inner product with a known error
bound; only pairs whose upper bound reaches the threshold are recomputed in double precision.
"""

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.components import connected_components
from queuecast.runtime import ship_package
from queuecast.storage import TableStore

RECALL = 0.999  # chance that a pair exactly at the threshold shares a bucket
BUCKET = 1024  # vectors that a bucket should hold
TILE = 2048  # rows of a bucket that one task compares with as many others
SURE = 5.0  # standard errors added to an estimate before a pair is ruled out


def rotations(dim: int, count: int) -> np.ndarray:
    """``count`` random orthogonal matrices side by side; the same on every machine."""
    random = np.random.default_rng(7)
    return np.hstack([np.linalg.qr(random.normal(size=(dim, dim)))[0] for _ in range(count)])


def encode(unit: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of the rotated vectors, and the inner product of each with its own code."""
    turned = unit @ rotation
    dim = unit.shape[1]
    return turned > 0, np.abs(turned[:, :dim]).sum(axis=1) / sqrt(dim)


def plan_tables(largest: int, threshold: float) -> tuple[int, int]:
    """Bits per bucket key and number of tables for labels of up to ``largest`` vectors."""
    bits = max(0, ceil(log2(max(largest, 1) / BUCKET)))
    share = (1 - acos(threshold) / pi) ** bits
    return bits, 1 if bits == 0 else ceil(log(1 - RECALL) / log(1 - share))


def _keys(signs: np.ndarray, bits: int, tables: int) -> np.ndarray:
    used = signs[:, : bits * tables].reshape(len(signs), tables, bits)
    return (used * (1 << np.arange(bits, dtype=np.int64))).sum(axis=2)


def _code(vector: Column, dim: int, bits: int, tables: int) -> Column:
    @F.arrow_udf("struct<code:binary,factor:double,keys:array<bigint>>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rotation = rotations(dim, max(1, ceil(bits * tables / dim)))
        for batch in batches:
            unit = batch.flatten().to_numpy().astype(float).reshape(-1, dim)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            signs, factor = encode(unit, rotation)
            packed = np.packbits(signs[:, :dim], axis=1)
            keys = pa.array(list(_keys(signs, bits, tables)), pa.list_(pa.int64()))
            yield pa.StructArray.from_arrays(
                [pa.array([c.tobytes() for c in packed], pa.binary()), pa.array(factor), keys], ["code", "factor", "keys"]
            )

    return coded(vector)


def linked_pairs(rows: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j of one tile whose cosine reaches the threshold."""
    vectors = np.stack(rows["vector"]).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dim = unit.shape[1]
    rotation = rotations(dim, 1)
    signs = np.unpackbits(np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1), axis=1)[:, :dim]
    factor = rows["factor"].to_numpy()
    error = SURE * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / sqrt(max(dim - 1, 1))
    estimate = ((2.0 * signs - 1) @ (unit @ rotation).T) / sqrt(dim) / factor[:, None]
    own = rows["own"].to_numpy()
    # A tile of two slices compares across them only; each slice has a tile of its own.
    wanted = (own[:, None] != own[None, :]) | (rows["low"].iloc[0] == rows["high"].iloc[0])
    i, j = np.nonzero(np.triu(wanted & (estimate + error[:, None] >= threshold), 1))
    exact = np.concatenate([
        np.einsum("ij,ij->i", unit[a], unit[b]) for a, b in zip(_chunks(i), _chunks(j))
    ] or [np.zeros(0)])
    return i[exact >= threshold], j[exact >= threshold]


def _chunks(index: np.ndarray, size: int = 1 << 17) -> list[np.ndarray]:
    return [index[k : k + size] for k in range(0, len(index), size)]


def _tile_links(threshold: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Per vector: copies linked in this tile, and the least vector of its links' component."""
        i, j = linked_pairs(rows, threshold)
        # A pair that already met in an earlier table was counted there.
        keys, table = np.stack(rows["keys"]), int(rows["table"].iloc[0])
        fresh = ~np.concatenate([
            (keys[a, :table] == keys[b, :table]).any(axis=1) for a, b in zip(_chunks(i), _chunks(j))
        ] or [np.zeros(0, bool)])
        i, j = i[fresh], j[fresh]
        copies, node = rows["copies"].to_numpy(), rows["node"].to_numpy()
        n = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        root = node.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, i, before[j])
            np.minimum.at(root, j, before[i])
            if (root == before).all():
                break
        some = n > 0
        return pd.DataFrame({"node": node[some], "n": n[some].astype(np.int64), "root": root[some]})

    return links


def similar_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept`` (it names its component).

    Vectors link when they share a label and their cosine reaches ``threshold``. A null label,
    and a vector that is null, empty, zero or holds a null or non-finite component, links with
    nothing. Equal vectors of a label are compared once and counted as often as they occur.
    Vectors of another length than most of their label's are compared among their own length.

    Buckets are bits of the codes in several tables, enough for pairs at the threshold to meet
    with probability RECALL. A large bucket is split into tiles of bounded size.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    store = TableStore(spark)
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col(label_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"),
        F.when(usable, vector).alias("vector"),
    )
    node = F.xxhash64("label", "vector")
    distinct = store.write(
        rows.where("vector IS NOT NULL").groupBy("label", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("least")).withColumn("node", node), "distinct",
    )
    sizes = distinct.groupBy("label", F.size("vector").alias("dim")).count().groupBy("dim").agg(F.max("count")).collect()
    found = None
    for dim, largest in sizes:
        part = _links_of_length(distinct.where(F.size("vector") == dim), dim, largest, threshold, store)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = store.write(found, "found")
    linked = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), store, "vectors")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    named = distinct.select("node", "copies", "least").join(linked, "node", "left").join(counts, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = store.write(named.join(names, "component").select(
        "node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "named")
    keyed = rows.select("id", F.when(F.col("vector").isNotNull(), node).alias("node"))
    component = F.coalesce("component_id", "id")
    return keyed.join(named, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )


def _links_of_length(distinct: DataFrame, dim: int, largest: int, threshold: float, store: TableStore) -> DataFrame:
    bits, tables = plan_tables(largest, threshold)
    coded = store.write(distinct.withColumn("c", _code(F.col("vector"), dim, bits, tables)).select(
        "label", "node", "vector", "copies", "c.code", "c.factor", "c.keys"), f"codes_{dim}")
    members = coded.select("*", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "table", "key"]
    large = members.groupBy(*bucket).count().where(F.col("count") > TILE).select(
        *bucket, F.ceil(F.col("count") / TILE).cast("int").alias("slices"))
    own = F.pmod("node", F.col("slices"))
    # Every slice meets every other in a tile, and itself in one.
    tiles = members.join(large, bucket, "left").withColumn("slices", F.coalesce("slices", F.lit(1))).select(
        "*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
    tiles = tiles.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "slices")
    return tiles.groupBy(*bucket, "low", "high").applyInPandas(
        _tile_links(threshold), "node long, n long, root long")
