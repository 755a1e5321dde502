"""Streaming jobs end where the batch jobs do, also across restarts and replayed batches."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuecast.operators import panel as panel_ops
from queuecast.plans import queries as q
from queuecast.plans.run import ForecastRun
from queuecast.sources import InputTables
from queuecast.streaming import jobs
from queuecast.streaming.merge import PanelStore

from .conftest import data_dir
from .helpers import assert_same_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_stream_daily_volume_equals_batch_and_survives_restart(spark, folder):
    want = q.daily_volume(spark, folder).toPandas()
    first = jobs.stream_daily_volume(spark, folder).toPandas()
    assert_same_rows(first, want)
    again = jobs.stream_daily_volume(spark, folder).toPandas()  # resumes from its checkpoint
    assert_same_rows(again, want)


def test_panel_merge_in_any_batch_order_with_replays(spark, folder):
    entries = InputTables(spark, folder).actual_entries
    ids = [r["entry_id"] for r in entries.select("entry_id").collect()]
    rng = np.random.default_rng(7)
    parts = np.array_split(np.array(ids)[rng.permutation(len(ids))], 3)
    store = PanelStore(spark, tempfile.mkdtemp(prefix="panel-store-"))
    feeds = InputTables(spark, folder).feeds
    store.update_feeds(panel_ops.daily_volume(feeds.filter("call_date < '2026-03'")))  # later files are still to come
    batches = [entries.filter(F.col("entry_id").isin([int(i) for i in p])) for p in parts]
    store.merge(batches[2], 1)
    store.merge(batches[0], 2)
    store.merge(batches[0], 2)  # a replayed batch rewrites its own version
    store.update_feeds(panel_ops.daily_volume(feeds))
    store.merge(batches[1], store.next_version())
    store.merge(batches[2], store.next_version())  # the same entries again change nothing
    want = q.build_daily_panel(spark, folder).toPandas()
    assert_same_rows(store.read_panel().toPandas(), want)


def test_merge_job_equals_batch_panel(spark, folder):
    got = jobs.merge_actuals_into_panel(spark, folder).toPandas()
    assert_same_rows(got, q.build_daily_panel(spark, folder).toPandas())


def test_rolling_refresh_native_equals_batch_forecast(spark, folder):
    got = jobs.rolling_refresh_native(spark, folder).toPandas()
    assert_same_rows(got, q.forecast_native(spark, folder).toPandas())


def test_rolling_refresh_is_idempotent_under_replayed_batches(spark, folder):
    refresh = jobs.RollingRefresh(spark, folder, f"refresh-replay-{tempfile.mkdtemp(prefix='r').split('/')[-1]}", {})
    entries = InputTables(spark, folder).actual_entries
    half = F.pmod("entry_id", F.lit(2)) == 0
    refresh.append(entries.filter(half), 0)
    refresh.append(entries.filter(half), 0)  # the same micro-batch delivered again
    refresh.append(entries.filter(~half), 1)
    kept = [r.entry_id for r in refresh.entries().collect()]
    assert sorted(kept) == sorted(r.entry_id for r in entries.collect())


def test_a_correction_refits_only_its_segment_and_the_total(spark, folder):
    refresh = jobs.RollingRefresh(spark, folder, f"refresh-correction-{tempfile.mkdtemp(prefix='r').split('/')[-1]}", {})
    entries = InputTables(spark, folder).actual_entries
    refresh.append(entries, 0)
    assert len(refresh.refresh()) == q.rank_segments(spark, folder).count()
    assert refresh.refresh() == []  # a replayed batch changes nothing
    panel = q.build_daily_panel(spark, folder).where("segment <> 'total' AND value > 0")
    row = panel.orderBy(F.desc("date"), "segment").first()
    # A made-up correction of a day that has contacts already.
    correction = entries.orderBy(F.desc("entry_id")).limit(1).select(
        (F.col("entry_id") + 1).alias("entry_id"), F.lit(row.date).alias("entry_date"), F.lit(row.segment).alias("segment"),
        F.lit(row.value * 3).alias("contacts"), F.lit(None).cast("double").alias("orders"), "keyed_at")
    refresh.append(correction, 1)
    assert sorted(refresh.refresh()) == sorted([row.segment, "total"])
    want = ForecastRun(spark, folder, entries=entries.select(correction.columns).union(correction)).forecast
    assert_same_rows(refresh.forecast.read().toPandas(), want.toPandas())
    assert len(refresh.forecast.versions()) == 2
