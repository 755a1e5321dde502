"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Token ends come from segmented cumulative sums over the
flattened token lists. A hash join on (document, end) finds where both end, which cuts a text into
groups, and every stretch between two neighbouring ends is one pair of overlapping tokens. Pairs
are counted per slice of text, and Spark adds the counts up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.llm.tokenizers import Tokenizer, load_tokenizer
from queuecast.runtime import ship_package
from queuecast.storage import TableStore

SLICE = 1 << 18  # characters of text aligned, or links looked up, at a time; a longer text is a slice of its own
FREQUENT = 200_000  # token pairs whose counts are sent to every task; the others meet theirs in a join
_PAIR = 1 << 32  # a pair (a, b) as one number: a * _PAIR + b


def _joined(ids: pa.ListArray, tokens: Tokenizer) -> pa.Array:
    """The bytes of every list of tokens."""
    flat = tokens.raw.take(ids.flatten()).cast(pa.large_binary())
    ends = np.frombuffer(flat.buffers()[1], np.int64)[: len(flat) + 1][ids.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), flat.buffers()[2]])


def _ends(ids: pa.ListArray, tokens: Tokenizer, name: str) -> pa.Table:
    """(doc, end, ``name``) of all tokens: their text, the byte after their last, and their place in the flattened lists."""
    doc = pc.list_parent_indices(ids)
    total = np.append(0, np.cumsum(pc.binary_length(tokens.raw.take(ids.flatten())).to_numpy()))
    before = total[ids.offsets.to_numpy()[:-1]]
    return pa.table({"doc": doc, "end": total[1:] - before[doc.to_numpy()], name: np.arange(len(doc))})


def _lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)


def _written(ids: pa.ListArray, ends: np.ndarray) -> pa.Array:
    """Decimal token ids, comma-joined, of the groups that end at ``ends`` in the flattened lists."""
    return pc.binary_join(_lists(np.diff(ends, prepend=0), ids.flatten().cast(pa.string())), ",")


def align_texts(texts: pa.Array, a: Tokenizer, b: Tokenizer) -> pa.Table:
    """One row per text: n_a, n_b, n_groups, groups (text) and links (pairs as numbers, in text order)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    blank, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.binary_join_element_wise(blank, texts, space)
    plain = {True: texts.to_pylist(), False: spaced.to_pylist()}
    coded = [pa.array(t.encode(plain[t.adds_space]), pa.list_(pa.int32())) for t in (a, b)]
    whole = pc.not_equal(texts, "")
    for ids, tokens in zip(coded, (a, b)):
        whole = pc.and_(whole, pc.equal(_joined(ids, tokens), spaced.cast(pa.large_binary())))
    ids_a, ids_b = (pc.if_else(whole, ids, pa.scalar([], ids.type)) for ids in coded)

    ends = _ends(ids_a, a, "a").join(_ends(ids_b, b, "b"), ["doc", "end"], join_type="full outer", use_threads=False)
    ends = ends.sort_by([("doc", "ascending"), ("end", "ascending")]).combine_chunks()
    shared = pc.and_(ends["a"].is_valid(), ends["b"].is_valid())
    cuts = ends.filter(shared)
    at_a, at_b = (pc.fill_null_backward(ends[side]).combine_chunks() for side in "ab")
    left, right = ids_a.flatten().take(at_a).cast(pa.int64()), ids_b.flatten().take(at_b).cast(pa.int64())
    links = pc.add(pc.multiply(left, _PAIR), right)

    groups = pc.binary_join_element_wise(_written(ids_a, cuts["a"].to_numpy() + 1), _written(ids_b, cuts["b"].to_numpy() + 1), "|")
    n_groups = np.bincount(cuts["doc"].to_numpy(), minlength=len(texts))
    n_links = np.bincount(ends["doc"].to_numpy(), minlength=len(texts))
    return pa.table({
        "n_a": pc.list_value_length(ids_a).cast(pa.int64()), "n_b": pc.list_value_length(ids_b).cast(pa.int64()),
        "n_groups": n_groups, "groups": pc.binary_join(_lists(n_groups, groups), ";"),
        "links": _lists(n_links, links),
    })


def _slices(sizes: pa.Array) -> Iterator[tuple[int, int]]:
    """(first row, number of rows) of parts with a total size of about SLICE each."""
    total = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
    cuts = np.flatnonzero(np.diff(total // SLICE, prepend=0)).tolist()
    for lo, hi in zip([0, *cuts], [*cuts, len(sizes)]):
        if hi > lo:
            yield lo, hi - lo


def align_tokens(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``links`` and ``counts``.

    ``groups`` writes the ids between two shared token ends as ``a1,a2|b1;a3|b2,b3``. ``links`` has every
    overlapping pair of tokens once, as a * 2^32 + b. ``counts`` holds (pair, n) partial counts for a slice of
    documents on its first row and is empty on the others. A text that is null or empty, or that either tokenizer
    does not give back exactly after a leading space, has no tokens. Repeated rows stay.
    """
    ship_package(docs.sparkSession)
    sources = [open(path, "rb").read() for path in (file_a, file_b)]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = map(load_tokenizer, sources)
        for batch in batches:
            for start, rows in _slices(pc.utf8_length(batch.column(1))):
                part = batch.slice(start, rows)
                found = align_texts(part.column(1), a, b)
                pairs = pa.table({"pair": found["links"].combine_chunks().flatten()})
                counted = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).combine_chunks()
                counts = pa.StructArray.from_arrays([counted["pair"].combine_chunks(), counted["count_all"].combine_chunks()], ["pair", "n"])
                counts = pa.ListArray.from_arrays(pa.array([0, *[len(counts)] * rows], pa.int32()), counts)
                yield from found.add_column(0, "id", part.column(0)).append_column("counts", counts).combine_chunks().to_batches()

    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, groups string, "
              "links array<bigint>, counts array<struct<pair:bigint,n:bigint>>")
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(aligned, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how often two tokens overlap in the corpus, and whether no token of the first
    tokenizer does so more often with the same token of the second."""
    counts = aligned.select(F.explode("counts").alias("c")).groupBy("c.pair").agg(F.sum("c.n").alias("n"))
    # A window holds at most the first tokenizer's vocabulary.
    same_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(_PAIR - 1)))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_b))


def _look_up(pairs: np.ndarray, n: np.ndarray, best: np.ndarray):
    """A column function: sums over the links whose counts are known here, and the links that are left."""
    order = np.argsort(pairs)
    pairs, n, best = pairs[order], n[order], best[order]

    def of(links: pa.ListArray) -> pa.StructArray:
        flat, bounds = links.flatten().to_numpy(), np.append(0, np.cumsum(pc.list_value_length(links).to_numpy()))
        at = np.minimum(np.searchsorted(pairs, flat), len(pairs) - 1)
        known = pairs[at] == flat
        sums = [np.append(0, np.cumsum(np.where(known, values[at], 0))) for values in (best, n)]
        rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~known))[bounds].astype(np.int32)), pa.array(flat[~known]))
        return pa.StructArray.from_arrays([*(pa.array(np.diff(s[bounds])) for s in sums), rest], ["n_best", "count_sum", "rest"])

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint,rest:array<bigint>>")
    def looked_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([of(batch.slice(*part)) for part in _slices(pc.list_value_length(batch))] or [of(batch)])

    return looked_up


def alignment_scores(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document how its tokens align, and how common its links are in the whole corpus.

    Columns: the id, n_a, n_b, n_groups, n_links, n_best (links that are the second token's most frequent,
    ties included), count_sum (corpus counts added up over the links) and groups_sha256 ('' without tokens).

    The FREQUENT most frequent pairs travel to the tasks. No other pair makes up more than one in
    FREQUENT links, so their join has no hot key.
    """
    store = TableStore(docs.sparkSession)
    aligned = align_tokens(docs, file_a, file_b, id_col, text_col)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = store.write(aligned.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), "n_a", "n_b", "n_groups",
        F.size("links").cast("long").alias("n_links"), digest, "links", "counts"), "aligned")
    counts = store.write(pair_counts(aligned), "counts")
    known = counts.orderBy(F.desc("n"), "pair").limit(FREQUENT).toPandas()
    if known.empty:
        scored = aligned.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    else:
        look_up = _look_up(known["pair"].to_numpy(), known["n"].to_numpy(), known["best"].to_numpy().astype(np.int64))
        scored = aligned.withColumn("s", look_up(F.col("links"))).select("*", "s.*")
    if len(known) == FREQUENT:
        scored = store.write(scored.drop("links", "counts", "s"), "scored")
        others = scored.select("row", F.explode("rest").alias("pair")).join(counts, "pair").groupBy("row").agg(
            F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more"))
        scored = scored.join(others, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))})
    return scored.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
