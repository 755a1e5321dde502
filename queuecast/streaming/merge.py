"""Upserting keyed actuals into a stored daily panel, batch by batch.

The store keeps two tables under one version number: ``observed`` (feed sum and the
winning entry of every observed segment and day) and ``panel`` (the dense daily
panel with ``total``). A batch of entries wins per (day, segment) only over entries
with a lower entry id, so batches may arrive in any order and a repeated batch
changes nothing. Only the days a batch touches (and the rows of new segments) are
recomputed; every other panel row is carried over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.config import TOTAL
from queuecast.operators import panel as panel_ops
from queuecast.operators.calendar import day_table
from queuecast.sources.actuals import latest_entries
from queuecast.streaming.store import VersionedTable

OBSERVED_SCHEMA = "segment string, date date, feed_value double, entry_value double, entry_seq long"
PANEL_SCHEMA = "segment string, date date, value double"


class PanelStore:
    """The stored daily panel and its observed-values table, versioned together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.observed = VersionedTable(spark, f"{path}/observed", OBSERVED_SCHEMA)
        self.panel = VersionedTable(spark, f"{path}/panel", PANEL_SCHEMA)

    def latest(self, below: int | None = None) -> int | None:
        """Newest version complete in both tables (below ``below`` if given)."""
        both = set(self.observed.versions()) & set(self.panel.versions())
        cands = [v for v in both if below is None or v < below]
        return max(cands) if cands else None

    def next_version(self) -> int:
        """One above every version written, complete or not."""
        return max([-1, *self.observed.versions(), *self.panel.versions()]) + 1

    def update_feeds(self, feed_volume: DataFrame) -> None:
        """A new version with the feeds' present sums; keyed actuals that were merged stay."""
        version, keyed = self.next_version(), self.latest()
        feeds = feed_volume.select("segment", "date", F.col("volume").alias("feed_value"))
        entries = self.observed.read(keyed).where("entry_seq IS NOT NULL").drop("feed_value") if keyed is not None else (
            self.observed.spark.createDataFrame([], OBSERVED_SCHEMA).drop("feed_value"))
        obs = feeds.join(entries, ["segment", "date"], "full_outer").select(
            "segment", "date", "feed_value", "entry_value", "entry_seq")
        self.panel.write(dense_panel(self.observed.write(obs, version)), version)

    def read_panel(self) -> DataFrame:
        return self.panel.read(self.latest())

    def merge(self, entries: DataFrame, version: int) -> DataFrame:
        """Merge a batch of entries as ``version`` (built from the newest version below it)."""
        prev = self.latest(below=version)
        if prev is None:
            raise RuntimeError("the panel store has no feeds yet")
        prev_obs = self.observed.read(prev)
        prev_panel = self.panel.read(prev)
        upd = latest_entries(entries).select(
            "segment", "date", F.col("contacts").alias("u_value"), F.col("seq").alias("u_seq")
        )
        joined = prev_obs.join(upd, ["segment", "date"], "full_outer")
        wins = F.col("u_seq").isNotNull() & (F.col("entry_seq").isNull() | (F.col("u_seq") > F.col("entry_seq")))
        new_obs = joined.select(
            "segment", "date", "feed_value",
            F.when(wins, F.col("u_value")).otherwise(F.col("entry_value")).alias("entry_value"),
            F.when(wins, F.col("u_seq")).otherwise(F.col("entry_seq")).alias("entry_seq"),
            wins.alias("_changed"),
        )
        new_obs = self.observed.write(new_obs.drop("_changed"), version)
        changed = joined.filter(wins).select("segment", "date")
        self.panel.write(touched_update(prev_panel, new_obs, changed), version)
        return self.panel.read(version)


def _value(obs: DataFrame) -> DataFrame:
    return obs.select("segment", "date", F.coalesce("entry_value", "feed_value").alias("value"))


def dense_panel(obs: DataFrame) -> DataFrame:
    """The full panel from an observed table: every segment on every day, plus total."""
    values = _value(obs)
    start, end = panel_ops.history_span(values)
    if start is None:
        return obs.sparkSession.createDataFrame([], PANEL_SCHEMA)
    return panel_ops.with_total(panel_ops.densify(values, start, end))


def touched_update(prev_panel: DataFrame, obs: DataFrame, changed: DataFrame) -> DataFrame:
    """The new panel: carried-over rows plus recomputed rows of touched days and new segments.

    Touched days are the days of changed keys and the days the span grew by; total is
    recomputed for touched days only.
    """
    values = _value(obs)
    old = prev_panel.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    start, end = panel_ops.history_span(values)
    if start is None:
        return prev_panel
    old_lo, old_hi = old["lo"] or start, old["hi"] or end
    span = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    grown = {d for d in span if not (old_lo <= d <= old_hi)}
    # Touched days are bounded by the calendar span (one row a day), never by the data.
    touched_days = sorted(grown | {r["date"] for r in changed.select("date").distinct().collect()})
    touched = F.array(*[F.lit(d) for d in touched_days]) if touched_days else F.array().cast("array<date>")
    old_segments = prev_panel.select("segment").distinct()
    segments = values.select("segment").distinct()
    new_segments = segments.join(old_segments, "segment", "left_anti")
    observed_days = values.select("date").distinct().withColumn("observed", F.lit(True))

    def fill(grid: DataFrame) -> DataFrame:
        g = grid.join(values, ["segment", "date"], "left").join(
            day_table(observed_days, (end - start).days + 1), "date", "left"
        )
        return g.select(
            "segment", "date", F.coalesce("value", F.when(F.col("observed"), F.lit(0.0))).alias("value")
        )

    seg_rows = fill(segments.filter(F.col("segment") != TOTAL).select("segment", F.explode(touched).alias("date")))
    in_touched = F.array_contains(touched, F.col("date"))
    new_seg_rows = fill(
        new_segments.select("segment", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")).filter(~in_touched)
    )
    totals = seg_rows.groupBy("date").agg(F.sum("value").alias("value")).select(
        F.lit(TOTAL).alias("segment"), "date", "value"
    )
    kept = prev_panel.filter(~in_touched).join(new_segments, "segment", "left_anti")
    return kept.unionByName(seg_rows).unionByName(new_seg_rows).unionByName(totals)
