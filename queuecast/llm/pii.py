"""Finding personal data: fixed formats, and identifiers that occur in the same contexts.

Emails, IP addresses, card and phone numbers are found by format. They are the seeds of a
bootstrapping: the words before them become patterns, patterns are scored by how many of the
identifiers they precede are known, and good patterns add the unknown identifiers they precede.
Scores live on a table of (pattern, identifier) pairs and are computed by aggregation.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.storage import TableStore

#: Formats in the order that results list them. Possessive repeats and the look-behinds only
#: spare the search hopeless starts; \G is the end of the previous match.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text needs at least to hold a match.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
#: A word with a digit or an @ may be an identifier.
_IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
BLOCK = 256  # matches that are handled together, so that a text with very many costs little more than its length
FOUND = "id"  # kind of the identifiers that patterns find
SUPPORT = 3  # different known identifiers that a pattern must precede
TRUST = 0.8  # share of known identifiers among all that a pattern precedes, and least score of a new one


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often inner functions read it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK items; an empty one gives one empty block."""
    last = F.greatest(F.floor((F.size(items) - 1) / BLOCK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(items, b * BLOCK + 1, BLOCK))


def _running_sum(numbers: Column) -> Column:
    """Sum of every number and those before it, block by block, so that no long array is copied for each number."""
    add = lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n))
    # Every block begins with the last sum of the block before it.
    step = lambda done, block: F.concat(done, F.array(F.aggregate(block, F.slice(F.element_at(done, -1), -1, 1), add)))
    sums = F.aggregate(_blocks(numbers), F.array(F.array(F.lit(0))), step)
    return F.flatten(F.transform(sums, lambda block: F.slice(block, F.lit(2), F.size(block))))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of start, end (code points), value and the text before.

    The pieces between matches have the lengths from which the places follow.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("before"))

    def place(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["before"]) + F.length(p["value"]))
        return F.zip_with(pairs, _bind(lengths, _running_sum), lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"),
            F.substring_index(p["before"], " ", -3).alias("before")))

    return _bind(pairs, place)


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def format_spans(text: Column, kind: str) -> Column:
    """Valid matches of one format with their values; a match that fails its check is dropped without another try."""
    found = F.when(text.rlike(_HINTS[kind]), matches(text, FORMATS[kind]))
    spans = F.transform(F.filter(found, lambda m: _valid(kind, m["value"])), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))
    return F.coalesce(spans, F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))


def find_contextual(mentions: DataFrame, store: TableStore) -> DataFrame:
    """The identifiers that trusted patterns add: ``mentions`` (value, known, patterns) to (value).

    Identifiers found in one round are known in the next; the search ends when a round finds none.
    """
    pairs = store.write(
        mentions.select("value", "known", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "value").agg(F.max("known").alias("known")), "pattern_pairs",
    )
    known = store.write(pairs.where("known").select("value", F.lit(0).alias("step")).distinct(), "known_0")
    for step in count(1):
        marked = pairs.drop("known").join(known, "value", "left")
        patterns = marked.groupBy("pattern").agg(F.count("step").alias("hits"), F.count("*").alias("n"))
        trusted = patterns.where((F.col("hits") >= SUPPORT) & (F.col("hits") >= TRUST * F.col("n")))
        # An identifier is wrong only if all patterns before it are; add-one keeps a pattern below certainty.
        doubt = F.exp(F.sum(F.log1p(-F.col("hits") / (F.col("n") + 1))))
        added = (
            marked.where("step IS NULL").join(trusted, "pattern").groupBy("value").agg(doubt.alias("doubt"))
            .where(F.col("doubt") <= 1 - TRUST + 1e-9).select("value", F.lit(step).alias("step"))
        )
        known = store.write(known.union(added), f"known_{step}")
        if known.where(F.col("step") == step).isEmpty():
            return known.where("step > 0").select("value")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``base`` (spans found by format) and ``spans`` (those and the contextual ones).

    Spans are structs of kind, start and end in code points, end exclusive; ``base`` is ordered
    by kind as in FORMATS, then start. Contextual spans have the kind "id" and come last; they
    never overlap a base span. A null text is empty. Rows with equal id and text get equal results.
    """
    store = TableStore(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
        F.concat(*[format_spans(text, kind) for kind in FORMATS]).alias("found"),
        F.when(text.rlike("[0-9@]"), matches(text, _IDENTIFIER)).alias("mentions"),
    )
    scanned = store.write(scanned, "scanned")
    # Every block of mentions takes along only the spans that lie in its part of the text.
    near = lambda block: F.filter("found", lambda b: (
        (b["start"] < F.element_at(block, -1)["end"]) & (b["end"] > F.element_at(block, 1)["start"])))
    blocks = F.transform(_blocks(F.col("mentions")), lambda block: F.struct(block.alias("mentions"), near(block).alias("found")))
    mentions = scanned.where(F.size("mentions") > 0).select("id", "version", F.explode(blocks).alias("b"))
    mentions = mentions.select("id", "version", "b.found", F.explode("b.mentions").alias("m")).select("id", "version", "found", "m.*")
    overlap = F.filter("found", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    words = F.split(F.lower(F.trim("before")), r"\s+")
    # A word that begins a span stands for the whole span, which may go on over several words.
    whole = F.when(F.size(overlap) > 0, F.transform(overlap, lambda b: b["value"])).otherwise(
        F.array(F.regexp_replace("value", r"[.,;:!?)\]]+$", "")))
    mentions = mentions.select(
        "id", "version", "start", "end", F.explode(whole).alias("value"),
        (F.size(overlap) > 0).alias("known"), F.exists(overlap, lambda b: b["start"] < F.col("start")).alias("inner"),
        F.array_distinct(F.array(F.element_at(words, -1), F.array_join(F.slice(words, -F.least(F.size(words), F.lit(2)), 2), " "))).alias("patterns"),
    ).where("NOT inner").withColumn("patterns", F.filter("patterns", lambda p: p != ""))
    mentions = store.write(mentions.drop("inner"), "mentions")
    found = find_contextual(mentions, store)
    extra = mentions.where("NOT known").join(found.distinct(), "value").groupBy("id", "version").agg(
        F.array_sort(F.collect_set(F.struct(F.lit(FOUND).alias("kind"), "start", (F.col("start") + F.length("value")).alias("end")))).alias("extra"))
    extra = store.write(extra, "extra").withColumnsRenamed({"id": "_id", "version": "_version"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    base = F.transform("found", lambda b: F.struct(b["kind"].alias("kind"), b["start"].alias("start"), b["end"].alias("end")))
    return scanned.withColumn("base", base).join(extra, same, "left").select(
        F.col("id").alias(id_col), "base",
        F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.concat("base", "extra")).alias("spans"))


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, a count for each format, base_sha256, and all spans as text."""
    found = find_personal_data(docs)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, "")).cast("long") - F.size(F.array_remove(kinds, kind)) for kind in FORMATS]
    counts = [n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, FORMATS)]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
