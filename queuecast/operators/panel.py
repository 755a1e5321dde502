"""From raw feed rows to the daily panel: one value per segment and calendar day.

The heavy work is one scan of the feeds (four columns) and a partial + final hash
aggregate on (segment, day): each map task collapses its rows to at most
segments x days before the shuffle, so hot markets do not skew the reduce side.
Everything after that works on the small daily table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.config import DEFAULT_CHANNEL_CODES, TOTAL
from queuecast.operators.calendar import day_table, span_length
from queuecast.functions import day_from_text, parse_decimal, segment_code, strip_ws
from queuecast.sources.actuals import latest_entries


def feed_rows(raw: DataFrame, channel_codes: Mapping[str, str] = DEFAULT_CHANNEL_CODES) -> DataFrame:
    """``segment, date, count`` per feed row; the segment is NULL where the row does not map to one.

    A call_date that does not start with a valid day fails the job, whether or not
    its row maps to a segment.
    """
    return raw.select(
        segment_code("channel", "country", channel_codes).alias("segment"),
        day_from_text("call_date").alias("date"),
        F.coalesce(parse_decimal("contacts"), F.lit(0.0)).alias("count"),
    )


def daily_sums(rows: DataFrame) -> DataFrame:
    """``segment, date, volume, rows``: sum and number of the feed rows of each segment and day; NULL is no segment."""
    sums = rows.groupBy("segment", "date").agg(
        F.sum("count").alias("volume"), F.count(F.lit(1)).alias("rows"), F.count("segment").alias("mapped")
    )
    # Rows without a segment go after the sums: a filter on the raw rows would parse each of them twice.
    return sums.filter("mapped > 0").drop("mapped")


def daily_volume(raw: DataFrame, channel_codes: Mapping[str, str] = DEFAULT_CHANNEL_CODES) -> DataFrame:
    """``segment, date, volume, rows``: sum and number of mapped feed rows per segment and day."""
    return daily_sums(feed_rows(raw, channel_codes))


def queue_volume(raw: DataFrame) -> DataFrame:
    """``segment, date, volume, rows`` keyed by queue name (trimmed) instead of segment code.

    Every row with a queue counts, whatever its channel or market; the day must be valid.
    """
    return daily_sums(raw.select(
        F.nullif(strip_ws("queue"), F.lit("")).alias("segment"),
        day_from_text("call_date").alias("date"),
        F.coalesce(parse_decimal("contacts"), F.lit(0.0)).alias("count"),
    ))


def segment_codes(raw: DataFrame, channel_codes: Mapping[str, str] = DEFAULT_CHANNEL_CODES) -> DataFrame:
    """Every distinct raw (channel, country) pair, its segment code (or NULL) and its row count."""
    pairs = raw.groupBy("channel", "country").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.select("channel", "country", segment_code("channel", "country", channel_codes).alias("segment"), "rows")


def contact_count_values(raw: DataFrame) -> DataFrame:
    """Every distinct raw contacts text, the count it is read as, and its row count."""
    texts = raw.groupBy("contacts").agg(F.count(F.lit(1)).alias("rows"))
    return texts.select("contacts", F.coalesce(parse_decimal("contacts"), F.lit(0.0)).alias("count"), "rows")


def overlay_actuals(volume: DataFrame, entries: DataFrame | None) -> DataFrame:
    """``segment, date, value, feed_value, entry_seq``: feed sums with keyed actuals upserted.

    Per (day, segment) the entry with the highest entry id replaces the feed sum and
    may add days and segments; ``total`` entries are ignored.
    """
    feed = volume.select("segment", "date", F.col("volume").alias("feed_value"))
    if entries is None:
        return feed.select("segment", "date", F.col("feed_value").alias("value"), "feed_value",
                           F.lit(None).cast("long").alias("entry_seq"))
    keyed = latest_entries(entries).select(
        "segment", "date", F.col("contacts").alias("entry_value"), F.col("seq").alias("entry_seq")
    )
    both = feed.join(keyed, ["segment", "date"], "full_outer")
    return both.select(
        "segment",
        "date",
        F.coalesce("entry_value", "feed_value").alias("value"),
        "feed_value",
        "entry_seq",
    )


def history_span(observed: DataFrame) -> tuple:
    """First and last observed day (one tiny aggregate brought to the driver)."""
    row = observed.agg(F.min("date").alias("start"), F.max("date").alias("end")).first()
    return row["start"], row["end"]


def observed_days(observed: DataFrame) -> DataFrame:
    """Distinct observed days: at most one row per calendar day of the span."""
    return observed.select("date").distinct().withColumn("observed", F.lit(True))


def densify(observed: DataFrame, start, end) -> DataFrame:
    """Every segment on every day of ``[start, end]``: its value, else 0 on observed days, else NULL.

    The grid is generated per segment with ``sequence`` (no cross join); the observed-day
    flags are broadcast when the span's day count is within the broadcast bound.
    """
    segments = observed.select("segment").distinct()
    grid = segments.select(
        "segment", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    )
    days = observed_days(observed)
    joined = grid.join(observed.select("segment", "date", "value"), ["segment", "date"], "left").join(
        day_table(days, span_length(start, end)), "date", "left"
    )
    return joined.select(
        "segment",
        "date",
        F.coalesce(F.col("value"), F.when(F.col("observed"), F.lit(0.0))).alias("value"),
    )


def with_total(panel: DataFrame) -> DataFrame:
    """Adds series ``total``: the sum of all segments per day, NULL on unobserved days."""
    total = panel.groupBy("date").agg(F.sum("value").alias("value")).select(
        F.lit(TOTAL).alias("segment"), "date", "value"
    )
    return panel.unionByName(total)


def rank_segments(panel: DataFrame) -> DataFrame:
    """``segment, volume, rank``: total first, then by lifetime volume descending, ties by name."""
    vol = panel.groupBy("segment").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("volume"))
    # One row per segment: a global ordering over the segment list, which stays small.
    ordered = vol.withColumn("is_total", F.col("segment") == TOTAL)
    w = Window.orderBy(F.col("is_total").desc(), F.col("volume").desc(), F.col("segment").asc())
    return ordered.select("segment", "volume", F.row_number().over(w).cast("int").alias("rank"))
