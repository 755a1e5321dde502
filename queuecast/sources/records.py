"""Contact records from exports that overlap: every record is stored once, however often it was exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions import day_from_text, parse_decimal, segment_code
from queuecast.streaming.store import VersionedTable

SCHEMA = "record_id long, unread boolean, less double, age int, segment string, copies long"
#: The best copy is the least: a readable count first, then the highest, then the latest day, then the first segment.
_ORDER = ("unread", "less", "age", "segment")


def _best(copies: DataFrame) -> DataFrame:
    kept = copies.groupBy("record_id").agg(F.min(F.struct(*_ORDER)).alias("best"), F.sum("copies").alias("copies"))
    return kept.select("record_id", "best.*", "copies")


def export_copies(rows: DataFrame) -> DataFrame:
    """The rows of an export that have a segment, as copies of their records."""
    number = parse_decimal(F.col("contacts").cast("string"))
    return rows.select(
        F.col("record_id").cast("long").alias("record_id"), number.isNull().alias("unread"),
        (-F.coalesce(number, F.lit(0.0))).alias("less"),
        (-F.unix_date(day_from_text("call_date"))).alias("age"),
        segment_code("channel", "country").alias("segment"), F.lit(1).cast("long").alias("copies"),
    ).where("segment IS NOT NULL")


class RecordStore:
    """The records of each feed under ``folder``. Merging is free of order: any split into exports gives one result."""

    def __init__(self, spark: SparkSession, folder: str, feeds: tuple[str, ...]):
        self._tables = {feed: VersionedTable(spark, f"{folder.rstrip('/')}/{feed}", SCHEMA) for feed in feeds}

    def merge(self, feed: str, export: DataFrame) -> None:
        """Add an export of ``feed``; its rows are reduced to one for each record before they meet the stored ones."""
        table = self._tables[feed]
        fresh = _best(export_copies(export))
        last = table.latest()
        table.write(fresh if last is None else _best(table.read(last).unionByName(fresh)), (last or 0) + 1)

    def daily_volume(self) -> DataFrame:
        """``segment, date, volume, records, copies`` over the kept copies of all feeds."""
        parts = [table.read() for table in self._tables.values()]
        kept = parts[0]
        for part in parts[1:]:
            kept = kept.unionByName(part)
        return kept.groupBy("segment", F.date_from_unix_date(-F.col("age")).alias("date")).agg(
            (0.0 - F.sum("less")).alias("volume"), F.count("*").alias("records"), F.sum("copies").alias("copies"))
