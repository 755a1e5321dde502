"""Packing documents into shards of near equal size by best-fit decreasing.

Equal texts form one indivisible group. Groups are packed from the largest down, each into
the shard with the least remaining room that still holds it. All groups of one size go to
that same shard until it is full, so packing works on the counts of groups per size: a table
that grows with the number of different sizes (at most the square root of twice the total
bytes), never with the documents.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.runtime import ship_package
from queuecast.storage import TableStore

ROW_OVERHEAD = 16  # bytes that a row takes besides its text


def pack_sizes(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Best-fit decreasing over (size, count), largest size first: runs of (size, count, bin).

    Open bins are kept in order of their room, which finds the tightest fit by bisection.
    """
    runs, rooms, opened = [], [], 0
    for size, count in sizes:
        while count:
            at = bisect_left(rooms, (size, -1))
            if at < len(rooms):
                room, chosen = rooms.pop(at)
            else:
                room, chosen, opened = max(capacity, size), opened, opened + 1
            put = min(count, room // size)
            runs.append((size, put, chosen))
            insort(rooms, (room - put * size, chosen))
            count -= put
    return runs


def balance(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Runs over shards 0..shards-1 with the least capacity that best-fit decreasing can keep to.

    A group larger than an even share of what is left gets a shard of its own.
    """
    sizes = sorted(sizes, reverse=True)
    alone: list[tuple[int, int, int]] = []
    total = sum(s * n for s, n in sizes)
    while sizes and len(alone) < shards - 1 and sizes[0][0] * (shards - len(alone)) > total:
        size, n = sizes[0]
        alone.append((size, 1, len(alone)))
        total -= size
        sizes = [(size, n - 1), *sizes[1:]] if n > 1 else sizes[1:]
    if not sizes:
        return alone
    bins = shards - len(alone)
    low, high = max(sizes[0][0], -(-total // bins)), max(sizes[0][0], total)
    while low < high:
        middle = min((low + high) // 2, low + max(1, low // 64))  # the answer lies near the even share
        fits = max(b for _, _, b in pack_sizes(sizes, middle)) < bins
        low, high = (low, middle) if fits else (middle + 1, high)
    return alone + [(s, n, b + len(alone)) for s, n, b in pack_sizes(sizes, low)]


def _numbered(df: DataFrame, store: TableStore, name: str) -> DataFrame:
    """``df`` written with the number of the task that wrote a row and the row's place in it."""
    place = F.monotonically_increasing_id()
    return store.write(
        df.withColumns({"_task": F.shiftright(place, 33), "_at": place.bitwiseAND(F.lit((1 << 33) - 1))}), name
    )


def shard_by_size(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot`` (its place in the shard).

    ``size`` is the text's UTF-8 bytes plus 16. Rows with equal texts share a shard; a null
    text counts as an empty one. Shard sizes are as equal as whole groups allow: a group
    above an even share fills a shard alone, and with fewer groups than shards some stay empty.
    """
    ship_package(docs.sparkSession)
    store = TableStore(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = store.write(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("digest"),
        ),
        "rows",
    )
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    # Sorted over all tasks, the groups of one size are consecutive and can be numbered without a window.
    groups = _numbered(groups.repartitionByRange("bytes", "digest").sortWithinPartitions("bytes", "digest"), store, "groups")
    parts = groups.groupBy("bytes", "_task").agg(F.count("*").alias("n"), F.min("_at").alias("first")).collect()
    shard_of = _shard_lookup([(r.bytes, r._task, r.n, r["first"]) for r in parts], shards)
    placed = groups.select("digest", shard_of(F.col("bytes"), F.col("_task"), F.col("_at")).alias("shard"))
    placed = _numbered(
        rows.join(placed, "digest").select("id", "size", "text_crc32", "shard").sortWithinPartitions("shard"),
        store, "placed",
    )
    runs = placed.groupBy("shard", "_task").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    before = F.expr("sum(n) OVER (PARTITION BY shard ORDER BY _task) - n")
    offsets = store.write(runs.select("shard", "_task", (before - F.col("first")).alias("shift")), "offsets")
    return placed.join(offsets, ["shard", "_task"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), (F.col("_at") + F.col("shift")).alias("slot"),
    )


def _shard_lookup(parts: list[tuple[int, int, int, int]], shards: int):
    """A function from (bytes, task, place) of a group to its shard; ``parts`` has the groups per size and task."""
    counts: dict[int, int] = {}
    starts = {}
    for size, task, n, first in sorted(parts):
        starts[size, task] = counts.get(size, 0) - first
        counts[size] = counts.get(size, 0) + n
    # Runs in order of size, then of the group's number within its size.
    runs = sorted(balance(list(counts.items()), shards), key=lambda r: r[0])
    run_ends = np.cumsum([n for _, n, _ in runs])
    run_shards = np.array([b for _, _, b in runs], np.int32)
    below, seen = {}, 0
    for size in sorted(counts):
        below[size], seen = seen, seen + counts[size]
    keys = sorted(starts)
    sizes, tasks = (np.array([k[i] for k in keys], np.int64) for i in (0, 1))
    shifts = np.array([starts[k] + below[k[0]] for k in keys], np.int64)
    # Range partitioning makes (task, size) grow together, so one key orders both.
    order = np.lexsort((sizes, tasks))
    sizes, tasks, shifts = sizes[order], tasks[order], shifts[order]

    @F.arrow_udf("int")
    def shard_of(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for size, task, at in batches:
            size, task, at = (c.to_numpy(zero_copy_only=False) for c in (size, task, at))
            found = np.empty(len(size), np.int64)
            for t in np.unique(task):
                lo, hi = np.searchsorted(tasks, [t, t + 1])
                mine = task == t
                found[mine] = lo + np.searchsorted(sizes[lo:hi], size[mine])
            yield pa.array(run_shards[np.searchsorted(run_ends, at + shifts[found], side="right")])

    return shard_of
