"""Streaming jobs: daily volume kept up to date, actuals merged into the panel, rolling refresh.

Every job reads its changing inputs with Structured Streaming, keeps its progress in a
checkpoint folder under the session's ``spark.checkpoint.dir`` and writes results as
versioned tables (see :mod:`queuecast.streaming.store`), so a stop, restart or replayed
micro-batch neither loses nor double-counts rows. None uses a watermark: a late row or
a correction of any age must still count. ``trigger(availableNow=True)`` processes what
has landed and stops, which suits a scheduled refresh; a long-running deployment can
pass another trigger.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast import __version__
from queuecast.operators import panel as panel_ops
from queuecast.plans.run import ForecastRun
from queuecast.sources.tables import FEED_COLUMNS, FEED_TABLES, InputTables
from queuecast.storage import storage_root
from queuecast.streaming.merge import PanelStore
from queuecast.streaming.store import VersionedTable, is_dir

VOLUME_SCHEMA = "segment string, date date, volume double, rows long"
FORECAST_SCHEMA = "segment string, date date, forecast double, lower_80 double, upper_80 double, event_factor double"
ENTRY_SCHEMA = "entry_id long, entry_date date, segment string, contacts double, orders double, keyed_at timestamp"


def job_dir(spark: SparkSession, job: str, input_path: str) -> str:
    """The folder of a streaming job over ``input_path``: its checkpoint and its tables."""
    tag = re.sub(r"[^A-Za-z0-9._-]+", "_", input_path.strip("/"))
    # Tied to the code version, so a resumed stream never serves results of older logic.
    return f"{storage_root(spark)}/streams/{job}-v{__version__}/{tag}"


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``path`` (a folder ``name.parquet`` or one file)."""
    schema = spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = f"{path.rstrip('/')}/{name}.parquet"
    if is_dir(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)


def _run_stream(df: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---- daily volume ---------------------------------------------------------------------
def upsert_volume(table: VersionedTable, updates: DataFrame, batch_id: int) -> None:
    """Replace the stored rows of the keys in ``updates`` (running totals) as version ``batch_id + 1``."""
    prev = table.read(table.latest(below=batch_id + 1))
    kept = prev.join(updates.select("segment", "date"), ["segment", "date"], "left_anti")
    table.write(kept.unionByName(updates.select("segment", "date", "volume", "rows")), batch_id + 1)


def stream_daily_volume(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Daily contacts and rows per segment, maintained while feed files arrive as a stream.

    The running totals live in the streaming state store (keyed by segment and day, so
    bounded by the calendar, with no watermark: late rows always count); each
    micro-batch emits only the keys it changed, which are upserted into the stored table.
    """
    base = job_dir(spark, "daily_volume", path)
    table = VersionedTable(spark, f"{base}/table", VOLUME_SCHEMA)
    feeds = None
    for name in FEED_TABLES:
        s = read_stream(spark, path, name, max_files).select(*[F.col(c).cast("string").alias(c) for c in FEED_COLUMNS])
        feeds = s if feeds is None else feeds.unionByName(s)
    totals = panel_ops.daily_volume(feeds)
    _run_stream(totals, lambda df, bid: upsert_volume(table, df, bid), f"{base}/checkpoint", "update")
    return table.read()


# ---- keyed actuals merged into the stored panel ---------------------------------------------
def merge_actuals_into_panel(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The stored panel of the feeds, with keyed actuals merged in as they arrive.

    Every run first takes in the feeds' present sums, then merges each micro-batch of entries
    as a version of its own, so the final panel equals the batch panel with all entries. An
    entry merged again after a failure changes nothing.
    """
    base = job_dir(spark, "panel_merge", path)
    store = PanelStore(spark, f"{base}/store")
    store.update_feeds(panel_ops.daily_volume(InputTables(spark, path).feeds))
    entries = read_stream(spark, path, "actual_entries", max_files)
    _run_stream(entries, lambda df, _: store.merge(df, store.next_version()), f"{base}/checkpoint")
    return store.read_panel()


# ---- rolling refresh ------------------------------------------------------------------
class RollingRefresh:
    """Takes in new feed files and keyed entries, and rewrites the forecast after every batch of entries.

    The log keeps one folder per micro-batch, written with overwrite, so a replayed batch
    replaces itself. New feed files are folded into the stored daily volume by
    :func:`stream_daily_volume`, so the raw feeds are not scanned again. Beside the forecast lies a hash of what
    each series was forecast from. Only series whose hash is new are fitted again: a correction changes its own
    segment and the total, while a new last day, or another order log or calendar, changes all.
    """

    def __init__(self, spark: SparkSession, path: str, job: str, run_options: dict):
        self.spark = spark
        self.path = path
        self.base = job_dir(spark, job, path)
        self.log = f"{self.base}/actuals_log"
        self.forecast = VersionedTable(spark, f"{self.base}/forecast", FORECAST_SCHEMA)
        self.sources = VersionedTable(spark, f"{self.base}/sources", "segment string, source long")
        self.run_options = run_options
        self.volume: DataFrame | None = None  # daily feed sums; the feeds are summed anew without them

    def append(self, batch: DataFrame, batch_id: int) -> None:
        columns = [c.split(" ")[0] for c in ENTRY_SCHEMA.split(", ")]
        batch.select(*columns).write.mode("overwrite").parquet(f"{self.log}/batch={batch_id}")

    def entries(self) -> DataFrame:
        if not is_dir(self.spark, self.log):
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        return self.spark.read.schema(ENTRY_SCHEMA + ", batch long").parquet(self.log).drop("batch")

    def refresh(self) -> list[str]:
        """Rewrite the forecast from everything in the log; returns the segments that were fitted again."""
        run = ForecastRun(self.spark, self.path, entries=self.entries(), volume=self.volume, **self.run_options)
        sources = run.store.write(series_sources(run), "sources")
        stored = max(set(self.forecast.versions()) & set(self.sources.versions()), default=None)
        known = self.sources.empty() if stored is None else self.sources.read(stored)
        changed = run.store.write(sources.join(known, ["segment", "source"], "left_anti").select("segment"), "changed")
        segments = [row.segment for row in changed.collect()]
        if segments:
            part = run.only(changed)
            kept = self.forecast.empty() if stored is None else self.forecast.read(stored)
            kept = kept.join(changed, "segment", "left_anti").join(sources, "segment", "left_semi")
            version = max([-1, *self.forecast.versions(), *self.sources.versions()]) + 1
            self.forecast.write(kept.unionByName(part.forecast), version)
            self.sources.write(sources, version)
            part.close()
        run.close()
        return segments

    def run(self, max_files: int | None = None) -> DataFrame:
        self.volume = stream_daily_volume(self.spark, self.path, max_files)
        refreshed = []

        def take_in(batch: DataFrame, batch_id: int) -> None:
            self.append(batch, batch_id)
            refreshed.append(self.refresh())

        _run_stream(read_stream(self.spark, self.path, "actual_entries", max_files), take_in, f"{self.base}/checkpoint")
        if not refreshed:  # no new entries, but the feeds or the other inputs may have changed
            self.refresh()
        return self.forecast.read(max(set(self.forecast.versions()) & set(self.sources.versions())))


def series_sources(run: ForecastRun) -> DataFrame:
    """(segment, source): a hash of a series' days and of the inputs that all series share."""
    added = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    shared = [table.agg(added(F.lit(k), *table.columns).alias("h")) for k, table in enumerate(
        (run.inputs.order_log, run.inputs.event_calendar, run.inputs.cleaning_windows))]
    shared = str(shared[0].union(shared[1]).union(shared[2]).agg(F.sum("h")).first()[0])
    return run.panel.groupBy("segment").agg(F.xxhash64(F.lit(shared), F.count("*"), added("date", "value")).alias("source"))


def rolling_refresh_native(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Streaming refresh of the native-model forecast as keyed entries arrive."""
    return RollingRefresh(spark, path, "refresh_native", {}).run(max_files)


def rolling_refresh(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Streaming refresh of the full run (STL cleaning, all nine models and the ensemble)."""
    from queuecast.config import ALL_MODELS

    return RollingRefresh(spark, path, "refresh", {"models": ALL_MODELS, "cleaning_mode": "run"}).run(max_files)
