"""Hand-keyed actuals: normalization, wide spreadsheets and log appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.config import TOTAL
from queuecast.functions import header_segment_code, parse_decimal, strip_ws


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Keyed entries as ``seq, date, segment, contacts`` with the segment trimmed and upper-cased."""
    return entries.select(
        F.col("entry_id").cast("long").alias("seq"),
        F.col("entry_date").cast("date").alias("date"),
        F.upper(strip_ws("segment")).alias("segment"),
        F.col("contacts").cast("double").alias("contacts"),
    )


def latest_entries(entries: DataFrame) -> DataFrame:
    """Per (date, segment) the value of the entry with the highest ``seq``; ``total`` is ignored.

    A NULL (or NaN) value counts as 0. ``seq`` of the winning entry is kept so later merges can
    compare entries of different batches.
    """
    n = normalize_entries(entries).filter(F.col("segment") != TOTAL.upper())
    value = F.when(F.isnan("contacts"), F.lit(0.0)).otherwise(F.coalesce("contacts", F.lit(0.0)))
    return n.groupBy("segment", "date").agg(
        F.max_by(value, "seq").alias("contacts"),
        F.max("seq").alias("seq"),
    )


def wide_segment_columns(columns: list[str], known_segments: set[str]) -> dict[str, str]:
    """Header -> segment code for the headers of a wide table that name a known segment."""
    known = {s.upper() for s in known_segments}
    return {c: header_segment_code(c) for c in columns if header_segment_code(c) in known}


def melt_wide_actuals(wide: DataFrame, known_segments: set[str]) -> DataFrame:
    """Long actual rows ``date, segment, contacts`` from a table with one column per segment.

    Needs a ``date`` column and at least two columns naming known segments (else the
    result is empty). Blank, NULL and non-numeric cells are skipped; 0 is kept.
    """
    by_header = wide_segment_columns([c for c in wide.columns if c.strip().lower() != "date"], known_segments)
    date_col = next((c for c in wide.columns if c.strip().lower() == "date"), None)
    schema = "date date, segment string, contacts double"
    if date_col is None or len(by_header) < 2:
        return wide.sparkSession.createDataFrame([], schema)
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(code).alias("segment"), F.col(f"`{h}`").cast("string").alias("cell"))
                for h, code in by_header.items()
            ]
        )
    ).alias("c")
    long = wide.select(F.col(f"`{date_col}`").cast("string").alias("date_text"), cells)
    return long.select(
        F.try_to_date(F.substring("date_text", 1, 10), "yyyy-MM-dd").alias("date"),
        F.col("c.segment").alias("segment"),
        parse_decimal("c.cell").alias("contacts"),
    ).filter(F.col("contacts").isNotNull())


def append_orders(order_log: DataFrame, entries: DataFrame) -> DataFrame:
    """The orders log after appending one ``(entry_date, orders)`` row per entry carrying orders."""
    keyed = entries.filter(F.col("orders").isNotNull()).select(
        F.col("entry_date").cast("date").alias("order_date"), F.col("orders").cast("double").alias("orders")
    )
    log = order_log.select(F.col("order_date").cast("date"), F.col("orders").cast("double"))
    return log.unionByName(keyed)


def actuals_log(entries: DataFrame) -> DataFrame:
    """The actuals log: every entry, segment trimmed, with ``seq`` from ``entry_id`` for ordering."""
    return entries.select(
        F.col("entry_id").cast("long").alias("seq"),
        F.col("entry_date").cast("date").alias("date"),
        strip_ws("segment").alias("segment"),
        F.col("contacts").cast("double").alias("contacts"),
        F.col("orders").cast("double").alias("orders"),
        F.col("keyed_at"),
    )
