"""Loading the input tables of a run from one folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.sources.workbooks import scan_exports

# The only feed columns the pipeline reads; the scan prunes every other column.
FEED_COLUMNS = ("call_date", "channel", "country", "contacts")
FEED_TABLES = ("voice_feed", "digital_feed")

# Schemas of the editable logs. A log may be kept as Parquet or as CSV with a header
# row; a missing or header-only log means no data, typed by these schemas.
LOG_SCHEMAS = {
    "actual_entries": "entry_id long, entry_date date, segment string, contacts double, orders double, "
                      "keyed_at timestamp",
    "order_log": "order_date date, orders double",
    "event_calendar": "event_id long, name string, start_day string, end_day string, impact_pct string, "
                      "added_at timestamp",
    "cleaning_windows": "window_start date, window_end date, reason string",
    "wide_actuals": "date string",
}


class InputTables:
    """The input tables in ``path``: ``<path>/<name>.parquet`` for each name.

    ``tables`` replaces some of them by name, for example with stored logs. With ``exports``,
    a folder of spreadsheet contact exports, the contact history comes from there.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, DataFrame] | None = None, exports: str | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = tables or {}
        self.exports = exports

    def table(self, name: str) -> DataFrame:
        """Table ``name``: ``<name>.parquet``, else ``<name>.csv``; an absent log is empty."""
        from queuecast.streaming.store import exists

        if name in self.tables:
            return self.tables[name]
        parquet, csv = f"{self.path}/{name}.parquet", f"{self.path}/{name}.csv"
        if exists(self.spark, parquet):
            return self.spark.read.parquet(parquet)
        schema = LOG_SCHEMAS.get(name)
        if exists(self.spark, csv):
            reader = self.spark.read.option("header", True)
            return reader.schema(schema).csv(csv) if schema else reader.csv(csv)
        if schema is None:
            raise FileNotFoundError(f"no table {name} in {self.path}")
        return self.spark.createDataFrame([], schema)

    def feed(self, name: str) -> DataFrame:
        """One raw feed, its four contact columns read as text."""
        return self.table(name).select(*[F.col(c).cast("string").alias(c) for c in FEED_COLUMNS])

    @cached_property
    def feeds(self) -> DataFrame:
        """Bag union of both raw feeds; repeats and late rows all kept."""
        if self.exports:
            return scan_exports(self.spark, self.exports)
        voice, digital = (self.feed(n) for n in FEED_TABLES)
        return voice.unionByName(digital)

    @cached_property
    def queue_feeds(self) -> DataFrame:
        """Both feeds as ``call_date, queue, contacts`` text, for queue-level series."""
        cols = ("call_date", "queue", "contacts")
        voice, digital = (self.table(n).select(*[F.col(c).cast("string").alias(c) for c in cols]) for n in FEED_TABLES)
        return voice.unionByName(digital)

    @cached_property
    def actual_entries(self) -> DataFrame:
        return self.table("actual_entries")

    @cached_property
    def order_log(self) -> DataFrame:
        return self.table("order_log")

    @cached_property
    def event_calendar(self) -> DataFrame:
        return self.table("event_calendar")

    @cached_property
    def cleaning_windows(self) -> DataFrame:
        return self.table("cleaning_windows")

    @cached_property
    def wide_actuals(self) -> DataFrame:
        return self.table("wide_actuals")
