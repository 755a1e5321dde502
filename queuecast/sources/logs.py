"""The logs that people edit between runs: keyed actuals, orders and the event calendar.

An edit may change several logs. Each gets a new version, and a manifest says which version of each log counts;
storing the next manifest is the one step that makes an edit visible. So a failure midway leaves all logs as they
were. A journal of edits is kept the same way: an edit that is repeated under its id changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.sources import uploads
from queuecast.functions import strip_ws
from queuecast.sources.actuals import append_orders
from queuecast.sources.calendar import delete_events
from queuecast.sources.tables import LOG_SCHEMAS
from queuecast.streaming.store import VersionedTable

EDITED = ("actual_entries", "order_log", "event_calendar")


JOURNAL = "edits"


class Draft:
    """The logs as an edit leaves them, not stored yet."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables
        self.changed: set[str] = set()

    def replace(self, name: str, rows: DataFrame) -> None:
        """Make ``rows`` log ``name``; columns that they lack are NULL."""
        fields = [field.split(" ") for field in LOG_SCHEMAS[name].split(", ")]
        typed = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in fields]
        self.tables[name] = rows.select(*typed)
        self.changed.add(name)

    def key_actuals(self, entries: DataFrame) -> None:
        """Append keyed entries to the actuals, by ``entry_id``, and their orders to the orders log.

        Of the entries for one day and segment, that with the highest ``entry_id`` counts.
        """
        self.replace("order_log", append_orders(self.tables["order_log"], entries))
        entries = entries.withColumn("segment", strip_ws("segment"))
        self.replace("actual_entries", self.tables["actual_entries"].unionByName(entries, allowMissingColumns=True).orderBy("entry_id"))

    def upload_actuals(self, rows: DataFrame) -> None:
        """Append ``date, segment, contacts`` rows after all keyed entries; the larger of two values for a day counts."""
        log = self.tables["actual_entries"]
        last = log.agg(F.coalesce(F.max("entry_id"), F.lit(0))).first()[0]
        # Only entries for the same day and segment compete, so ids need no order beyond that.
        place = F.row_number().over(Window.partitionBy("date", "segment").orderBy("contacts"))
        entries = rows.where("date IS NOT NULL").select(
            (place + F.lit(last)).alias("entry_id"), F.col("date").alias("entry_date"), "segment", "contacts")
        self.replace("actual_entries", log.unionByName(entries, allowMissingColumns=True))

    def append_upload(self, kind: str, rows: DataFrame) -> None:
        """Append the rows that an uploaded table of ``kind`` brings to the matching log."""
        if kind == uploads.ACTUALS:
            self.upload_actuals(rows.withColumn("date", F.col("date").try_cast("date")))
            return
        name, columns = {
            uploads.ORDERS: ("order_log", {"date": "order_date"}),
            uploads.EVENTS: ("event_calendar", {"start": "start_day", "end": "end_day"}),
        }[kind]
        rows = rows.withColumnsRenamed(columns)
        if kind == uploads.ORDERS:
            rows = rows.withColumn("order_date", F.col("order_date").try_cast("date")).where("order_date IS NOT NULL")
        else:
            rows = rows.withColumn("impact_pct", F.col("impact_pct").cast("string"))
        self.replace(name, self.tables[name].unionByName(rows, allowMissingColumns=True))

    def delete_events(self, names: Sequence[str]) -> DataFrame:
        """Remove the events with exactly these names; returns the number of rows removed for each."""
        kept, report = delete_events(self.tables["event_calendar"], list(names))
        self.replace("event_calendar", kept)
        return report


class EditLogs:
    """The edited logs stored under ``folder``; a log that was never stored is empty. One edit is stored at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        folder = folder.rstrip("/")
        schemas = {name: LOG_SCHEMAS[name] for name in EDITED} | {JOURNAL: "edit string, edited_at timestamp"}
        self._logs = {name: VersionedTable(spark, f"{folder}/{name}", schema) for name, schema in schemas.items()}
        self._manifest = VersionedTable(spark, f"{folder}/manifest", "log string, version long")

    def _read(self) -> dict[str, DataFrame]:
        versions = {row.log: row.version for row in self._manifest.read().collect()}
        return {name: log.read(versions[name]) if name in versions else log.empty() for name, log in self._logs.items()}

    def tables(self) -> dict[str, DataFrame]:
        """The logs as they stand, by the names that a run knows them by."""
        return {name: table for name, table in self._read().items() if name != JOURNAL}

    def journal(self) -> DataFrame:
        """(edit, edited_at) of every edit that was stored under an id."""
        return self._read()[JOURNAL]

    @contextmanager
    def edit(self, edit_id: str | None = None) -> Iterator[Draft]:
        """A draft whose changes are stored together when the block ends, unless the journal has ``edit_id`` already."""
        draft, journal = Draft(self.tables()), self.journal()
        yield draft
        if not draft.changed or edit_id is not None and not journal.where(F.col("edit") == edit_id).isEmpty():
            return
        if edit_id is not None:
            entry = journal.sparkSession.range(1).select(F.lit(edit_id).alias("edit"), F.current_timestamp().alias("edited_at"))
            draft.tables[JOURNAL] = journal.union(entry)
            draft.changed.add(JOURNAL)
        self._store({name: draft.tables[name] for name in draft.changed})

    def _store(self, tables: dict[str, DataFrame]) -> None:
        known = self._manifest.read().collect()
        version = (self._manifest.latest() or 0) + 1
        for name, table in tables.items():
            self._logs[name].write(table, version)
        versions = {row.log: row.version for row in known} | dict.fromkeys(tables, version)
        manifest = self._manifest.spark.createDataFrame(list(versions.items()), self._manifest.schema)
        self._manifest.write(manifest.coalesce(1), version)
