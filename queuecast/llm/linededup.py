"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Lines that are equal are one line first. Lines are similar if the sets of their character shingles, SHINGLE
characters from every position, have a Jaccard similarity of SIMILARITY. Reading all shingles of all lines
would cost most of the time, so signatures only take the characters that follow a vowel, a digit or a letter
beyond ASCII: an edit changes those near it and no others. Each of BANDS keys is made of the BAND signature
hashes that come next from a starting point of its own. Lines that share a key are compared exactly, and
components of similar lines keep their first line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.llm.components import connected_components
from queuecast.llm.lookup import look_up
from queuecast.storage import TableStore

SIMILARITY = 0.8
SHINGLE = 5
BANDS = 8
BAND = 4
ALIKE = 0.5  # similarity of the signatures from which on all shingles are compared
PAIRED = 64  # lines of a bucket up to which all its pairs are compared; in larger ones rare shingles lead to them
_SHINGLES = rf"(?s)(?=(.{{{SHINGLE}}}|\A.+\z))."
_MARKED = r"(?s)[aeiou0-9\x{80}-\x{10ffff}](?=(.{6}))"


def normal_line(line: Column) -> Column:
    return F.lower(F.trim(line))


def _hashes(line: Column, pattern: str) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(pattern), F.lit(1)), lambda s: F.hash(s)))


def shingle_hashes(line: Column) -> Column:
    """Distinct hashes of a normalised line's shingles; a shorter line is one shingle."""
    return _hashes(line, _SHINGLES)


def signature(line: Column) -> Column:
    """Distinct hashes of the marked places of a normalised line; a line without any has none."""
    return _hashes(line, _MARKED)


def _similarity(x: Column, y: Column) -> Column:
    shared = F.size(F.array_intersect(x, y))
    return shared / (F.size(x) + F.size(y) - shared)


def _bands(lines: DataFrame) -> DataFrame:
    """(node, length, bucket) of (node, line): BANDS keys, each of the BAND hashes from one of evenly spread points on, in a circle."""
    points = [(k << 32) // BANDS - (1 << 31) for k in range(BANDS)]
    hashes = lines.select("node", "line", F.sort_array(signature(F.col("line"))).alias("hashes"))
    # Sorted in among the hashes, the points show where to begin: the k-th has k points before it.
    marked = F.sort_array(F.concat("hashes", F.array(*[F.lit(p) for p in points])))
    circle = F.concat("hashes", F.slice("hashes", 1, BAND))
    placed = hashes.select("node", "line", "hashes", marked.alias("marked"), circle.alias("circle"))
    keys = F.array(*[F.xxhash64(F.lit(k), F.slice("circle", (F.array_position("marked", F.lit(p)) - k).cast("int"), BAND))
                     for k, p in enumerate(points)])
    keys = F.when(F.size("hashes") > 0, keys).otherwise(F.array(F.xxhash64(F.substring("line", 1, SHINGLE))))
    return placed.select("node", F.length("line").alias("length"), F.explode(keys).alias("bucket"))


def _lines(rows: DataFrame) -> DataFrame:
    """Lines of (id, version, text) that are not blank: their place and the hash of the normalised line."""
    lines = rows.select("id", "version", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.withColumn("line", normal_line(F.col("line"))).where("line <> ''")
    return lines.withColumn("node", F.xxhash64("line"))


def _compared(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs (a, b) of similar lines."""
    texts = lines.select("node", "line")
    both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    x, y = F.col("x"), F.col("y")
    bare = (F.size(signature(x)) == 0) | (F.size(signature(y)) == 0)
    alike = both.where(bare | (_similarity(signature(x), signature(y)) >= ALIKE))
    return alike.where(_similarity(shingle_hashes(x), shingle_hashes(y)) >= SIMILARITY - 1e-9).select("a", "b")


def similar_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """(node, component) of the lines that are similar to another; ``lines`` is stored and has (node, line)."""
    keyed = _bands(lines)
    by_length = Window.partitionBy("bucket").orderBy("length", "node")
    keyed = keyed.select("bucket", "node", F.lag("node").over(by_length).alias("before"), F.lead("node").over(by_length).alias("after"),
                         F.row_number().over(by_length).alias("place"))
    shared = store.write(keyed.where("before IS NOT NULL OR after IS NOT NULL").drop("after"), "shared")
    held = store.write(lines.select("node", "line").join(shared.select("node").distinct(), "node"), "held")

    # Neighbours by length first; they connect most groups.
    pair = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    links = store.write(_compared(shared.where("before IS NOT NULL").select(*pair("before", "node")).distinct(), held), "links")
    first = connected_components(links, store, "first")

    # Variants of one line are often similar to it but not to each other, so each meets the line with the most links.
    rest = _mixed(shared, first, store, "mixed")
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    hubs = rest.join(degree, "node").groupBy("bucket").agg(F.max(F.struct("degree", "node", "component")).alias("hub"))
    met = rest.join(hubs, "bucket").where(F.col("component") != F.col("hub.component")).select(*pair("node", F.col("hub.node"))).distinct()
    links = links.union(store.write(_compared(met, held), "hub_links"))
    second = connected_components(links, store, "second")

    rest = _mixed(shared, second, store, "rest")
    small, large = rest.where(F.col("size") <= PAIRED), rest.where(F.col("size") > PAIRED)
    l, r = small.alias("l"), small.alias("r")
    apart = l.join(r, (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.place") + 1 < F.col("r.place"))
                   & (F.col("l.component") != F.col("r.component"))).select(*pair("l.node", "r.node"))
    pairs = store.write(apart.union(_rare_pairs(large, held, store)).distinct(), "apart")
    more = store.write(_compared(pairs, held), "more")
    return second if more.isEmpty() else connected_components(links.union(more), store, "last")


def _mixed(shared: DataFrame, components: DataFrame, store: TableStore, name: str) -> DataFrame:
    """The rows of buckets whose lines, more than two, still lie in several components; with ``component`` and ``size``."""
    labelled = shared.join(components, "node", "left").select("bucket", "node", "place", F.coalesce("component", "node").alias("component"))
    mixed = labelled.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")).where("low < high AND size > 2")
    return store.write(labelled.join(mixed.select("bucket", "size"), "bucket"), name)


def _rare_pairs(rest: DataFrame, held: DataFrame, store: TableStore) -> DataFrame:
    """Pairs (a, b) of different components that share a bucket and can be similar, judged by their rarest shingles.

    Similar sets share SIMILARITY of either's shingles, so in any common order they share one of the first
    1 - SIMILARITY of each, plus one. Ordered from rare to frequent, a passage that many lines hold comes last
    and brings no pairs.
    """
    nodes = store.write(rest.groupBy("node", "component").agg(F.collect_set("bucket").alias("buckets")), "crowded")
    sets = nodes.join(held, "node").select("node", shingle_hashes(F.col("line")).alias("set"))
    size = F.size("set")
    first = size - F.ceil(SIMILARITY * size - 1e-9) + 1
    single = store.write(sets.select("node", size.alias("n"), first.alias("first"), F.explode("set").alias("shingle")), "shingles")
    common = single.groupBy("shingle").agg(F.count("*").alias("lines")).where("lines > 1")
    ranked = single.join(common, "shingle").groupBy("node", "n", "first").agg(
        F.sort_array(F.collect_list(F.struct("lines", "shingle"))).alias("ranked"))
    # Shingles of one line only come first in the order but match nothing.
    places = F.greatest(F.col("first") - (F.col("n") - F.size("ranked")), F.lit(0)).cast("int")
    keys = ranked.select("node", "n", F.size("ranked").alias("ranked"), F.posexplode(F.slice("ranked", F.lit(1), places)).alias("place", "key"))
    keys = keys.select("node", "n", (F.col("ranked") - F.col("place")).alias("left"), "key.shingle")
    keys = store.write(keys.join(nodes, "node"), "rare_shingles")
    l, r = keys.alias("l"), keys.alias("r")
    # The first shingle that two sets share leaves them at most the rest of the shorter one in common.
    most = F.least("l.left", "r.left")
    near = most >= SIMILARITY * (F.col("l.n") + F.col("r.n") - most) - 1e-9
    pairs = l.join(r, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.component") < F.col("r.component")) & near
                   & F.arrays_overlap("l.buckets", "r.buckets"))
    return pairs.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the first line, by id and position, of every component of similar lines.

    Lines are compared without case and outer spaces. Blank lines stay. A document whose lines
    all occur earlier keeps its row with an empty text; null texts stay null. Rows with the
    same id and text are one document and get the same result. Two different lines are taken
    for one if their 64-bit hashes are equal, about once in 10^19 pairs. Other columns may have any names.
    """
    store = TableStore(docs.sparkSession)
    # The document's own columns stay in a struct, so they cannot clash with those used here.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[id_col].alias("id"),
                       F.xxhash64(docs[text_col]).alias("version"), docs[text_col].alias("text"))
    found = _lines(rows)
    lines = store.write(found.groupBy("node").agg(
        F.min(F.struct("id", "version", "pos")).alias("first"), F.count("*").alias("n"), F.any_value("line").alias("line")), "lines")
    linked = similar_lines(lines, store)
    named = lines.select("node", "first", "n").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Only lines with another occurrence can lose one.
    kept = named.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("all")).where("`all` > 1")
    repeated = store.write(named.join(kept, "component").select("node", "kept", "n"), "repeated")
    store.drop("lines", "mixed", "shared", "held", "apart", "shingles", "rare_shingles", "rest")

    places = look_up(found.select("id", "version", "pos", "node"), repeated, "node", "n")
    dropped = places.where(F.col("kept").isNotNull() & ~F.struct("id", "version", "pos").eqNullSafe(F.col("kept")))
    dropped = store.write(dropped.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(
        F.sort_array(F.collect_set("pos")).alias("gone")), "dropped")
    same = rows["id"].eqNullSafe(dropped["_id"]) & (rows["version"] == dropped["_version"])
    joined = rows.join(dropped, same, "left").select("doc", "text", "gone", F.split("text", "\n").alias("parts"))
    # The stretches between dropped lines, so a long document costs no more than its length.
    before = F.concat(F.array(F.lit(-1)), "gone")
    after = F.concat("gone", F.array(F.size("parts")))
    stretches = F.zip_with(before, after, lambda a, b: F.slice("parts", a + 2, b - a - 1))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return joined.select("doc", text.alias("text")).select(
        *[F.col("text") if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns]).toDF(*docs.columns)
