"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

Patterns are the word windows of all benchmark items. A shift table over text blocks says how
far no pattern can start, so most of a clean text is never looked at. Where the shift is zero,
the patterns in the block's bucket are compared with the text directly.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.runtime import ship_package
from queuecast.storage import TableStore

WINDOW = 10
BLOCK_BYTES = 4 << 20  # benchmark text searched for in one pass, as its tables need a hundred times as much memory
SLICE = 8 << 20  # bytes of document text searched at a time
LANE = 8192  # start positions that one cursor covers
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads a block over the shift table
#: Lower-cases A-Z; ASCII that is neither letter nor digit becomes a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters, as UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _spaced(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


class PatternSearch:
    """Wu-Manber tables for byte patterns; every pattern has at least 3 bytes."""

    def __init__(self, patterns: list[bytes]):
        self.least = min(map(len, patterns))
        self.width = min(8, self.least)
        self.cut = np.uint64((1 << 8 * self.width) - 1)
        self.bits = np.uint64(64 - 20)
        heads = np.frombuffer(b"".join(p[: self.least] + bytes(8) for p in patterns), np.uint8)
        rows = np.arange(len(patterns)) * (self.least + 8)
        furthest = self.least - self.width + 1
        self.shift = np.full(1 << 20, furthest, np.int64)
        for at in range(furthest):  # later blocks leave smaller shifts
            self.shift[self._slot(self._blocks(heads, rows + at))] = furthest - 1 - at
        self.starts = np.unique(self._blocks(heads, rows))
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        for pattern, slot in zip(patterns, self._slot(self._blocks(heads, rows + furthest - 1)).tolist()):
            self.buckets[slot].append(pattern)

    def _blocks(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        view = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
        return view[at] & self.cut

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks * _MIX) >> self.bits

    def find(self, text: bytes) -> list[tuple[int, bytes]]:
        """(position, pattern) of every occurrence, in order of position."""
        data = np.frombuffer(text + bytes(8), np.uint8)
        last = len(text) - self.least + 1
        at = np.arange(0, max(last, 0), LANE)
        ends, found = np.minimum(at + LANE, last), []
        while len(at):
            shift = self.shift[self._slot(self._blocks(data, at + (self.least - self.width)))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            live = at < ends
            at, ends = at[live], ends[live]
        hits = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        hits = hits[np.isin(self._blocks(data, hits), self.starts)]
        slots = self._slot(self._blocks(data, hits + (self.least - self.width)))
        return [
            (p, pattern)
            for p, slot in zip(hits.tolist(), slots.tolist())
            for pattern in self.buckets.get(slot, ())
            if text.startswith(pattern, p)
        ]


class Benchmark:
    """The word windows of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str | None]], window: int):
        self.items: dict[bytes, set[int]] = defaultdict(set)
        for item_id, text in items:
            words = normal_words(text)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                self.items[_spaced(words[start : start + window])].add(item_id)
        # Short patterns allow only small shifts, so they get tables of their own.
        lengths = [(0, 16), (16, 1 << 60)]
        groups = [[p for p in self.items if lo <= len(p) < hi] for lo, hi in lengths]
        self.searches = [PatternSearch(g) for g in groups if g]

    def overlaps(self, texts: list[str | None]) -> list[dict]:
        """For every text: its word count, merged word spans that windows cover (end exclusive), item ids."""
        words = [normal_words(t) for t in texts]
        results = [{"n_words": len(w), "spans": [], "items": []} for w in words]
        joined = [_spaced(w) for w in words]
        bounds = np.cumsum([0, *map(len, joined)])
        whole = b"".join(joined)
        hits = sorted(hit for search in self.searches for hit in search.find(whole))
        of_text = np.searchsorted(bounds, [p for p, _ in hits], side="right") - 1
        now, items, spans = -1, set(), []
        for k, (at, pattern) in zip(of_text.tolist(), hits):
            if k != now:
                now, seen, word = k, int(bounds[k]), 0
                items, spans = set(), results[k]["spans"]
                results[k]["items"] = items
            word += whole.count(b" ", seen, at)  # words before the match
            seen = at
            end = word + pattern.count(b" ") - 1
            if spans and word <= spans[-1]["end"]:
                spans[-1]["end"] = max(end, spans[-1]["end"])
            else:
                spans.append({"start": word, "end": end})
            items |= self.items[pattern]
        for r in results:
            r["items"] = sorted(i for i in r["items"] if i is not None)
        return results


_FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<bigint>>"
_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.int64())),
])


def _search(text: Column, items: list[tuple[int, str | None]], window: int) -> Column:
    @F.arrow_udf(_FOUND)
    def overlaps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = Benchmark(items, window)
        for batch in batches:
            found, part, size = [], [], 0
            for text in batch.to_pylist():
                part.append(text)
                size += len(text or "")
                if size >= SLICE:
                    found += benchmark.overlaps(part)
                    part, size = [], 0
            yield pa.array(found + benchmark.overlaps(part), _ARROW)

    return overlaps(text)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``overlap``: n_words, covered word spans and the items that occur.

    ``benchmark`` has (item_id, text). A window is ``window`` consecutive words of an item, or
    the whole item if it is shorter. Null and blank texts have no words, overlap nothing and
    are never found. Items travel to the executors in blocks of at most BLOCK_BYTES of text;
    each block is a pass over the documents, and the passes' results are merged.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // BLOCK_BYTES
    store = TableStore(spark) if passes > 1 else None
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    name = "overlap"
    docs = docs.drop(name)
    for k in range(passes):
        rows = [tuple(r) for r in (items.where(block == k) if passes > 1 else items).collect()]
        found = _search(F.col(text_col), rows, window)
        if k == 0:
            docs = docs.withColumn(name, found)
        else:
            docs = store.write(docs, f"pass_{k}").withColumn("_more", found)
            both = F.concat(f"{name}.spans", "_more.spans")
            docs = docs.withColumn(name, F.struct(
                F.col(f"{name}.n_words"), both.alias("spans"),
                F.array_sort(F.array_union(f"{name}.items", "_more.items")).alias("items"),
            )).drop("_more")
    return docs


def covered_words(overlap: str = "overlap") -> Column:
    """How many words of a document lie in a span; spans of different passes may overlap."""
    spans = F.array_sort(f"{overlap}.spans")
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc.n + F.greatest(F.lit(0), s.end - F.greatest(acc.upto, s.start))).cast("long").alias("n"),
        F.greatest(acc.upto, s.end).alias("upto"),
    )).n


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated (any word hit)."""
    found = find_benchmark_text(docs.select("doc_id", "text"), benchmark)
    ids = F.array_join(F.array_sort(F.transform("overlap.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), covered_words().alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (F.size("overlap.spans") > 0).alias("contaminated"),
    )
