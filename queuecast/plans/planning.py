"""Jobs for planners: event effects, forecasts that add up, hourly workload, volumes from overlapping exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.config import TOTAL
from queuecast.functions import day_from_text, parse_decimal, strip_ws
from queuecast.operators import planning
from queuecast.plans.queries import queue_forecast
from queuecast.plans.run import ForecastRun
from queuecast.sources import InputTables
from queuecast.sources.records import RecordStore
from queuecast.sources.tables import FEED_TABLES
from queuecast.storage import TableStore


def measured_event_uplift(spark: SparkSession, path: str) -> DataFrame:
    """How much each past event lifted each series since its launch, next to the planned impact."""
    run = ForecastRun(spark, path)
    launch = run.trimmed.groupBy("segment").agg(F.min("date").alias("launch"))
    series = run.panel.join(launch, "segment").where("date >= launch").drop("launch")
    # Events may be equal in every column; their row numbers are stored so that they stay the same.
    events = run.store.write(run.events.withColumn("row", F.monotonically_increasing_id()), "numbered_events")
    windows = run.inputs.cleaning_windows.select(
        F.col("window_start").cast("date").alias("start"), F.col("window_end").cast("date").alias("end"))
    return planning.event_uplift(series, events, windows, run.start, run.end, run.config)


def reconciled_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Forecasts of the total, every market and every segment that add up on each day.

    Markets are forecast on the sums of their segments, in one run with all other series.
    """
    given = ForecastRun(spark, path)
    prefix = "market "  # no segment code holds a space, so markets and segments cannot clash
    markets = given.panel.where(F.col("segment") != TOTAL).groupBy(
        F.concat(F.lit(prefix), planning.market(F.col("segment"))).alias("segment"), "date").agg(F.sum("value").alias("value"))
    run = ForecastRun(spark, path, inputs=given.inputs, store=given.store)
    run.span = given.span
    run.panel = given.store.write(given.panel.unionByName(markets), "panel_with_markets")
    is_market = F.col("segment").startswith(prefix)
    level = F.when(F.col("segment") == TOTAL, TOTAL).when(is_market, "market").otherwise("segment")
    name = F.when(is_market, F.substring("segment", len(prefix) + 1, 1_000)).otherwise(F.col("segment"))
    return planning.reconcile(run.forecast.select(level.alias("level"), name.alias("name"), "date", F.col("forecast").alias("own")))


def merge_overlapping_exports(spark: SparkSession, path: str) -> DataFrame:
    """Daily volume in which every contact record counts once, with the number of records and of their copies."""
    inputs = InputTables(spark, path)
    records = RecordStore(spark, TableStore(spark).path("records"), FEED_TABLES)
    for feed in FEED_TABLES:
        records.merge(feed, inputs.table(feed))
    return records.daily_volume()


def queue_hourly_workload(spark: SparkSession, path: str) -> DataFrame:
    """The forecast of every queue by hour of the day, in contacts and in hours of handling time."""
    inputs = InputTables(spark, path)
    columns = ("queue", "call_date", "contacts", "handle_sec")
    voice, digital = (inputs.table(feed).select(*columns) for feed in FEED_TABLES)
    day = F.col("call_date").cast("string")
    contacts = voice.unionByName(digital).select(
        strip_ws("queue").alias("segment"), day_from_text("call_date").alias("date"),
        F.when(F.length(day) > 10, F.substring(day, 12, 2).try_cast("int")).alias("hour"),
        F.coalesce(parse_decimal(F.col("contacts").cast("string")), F.lit(0.0)).alias("contacts"), "handle_sec",
    ).where("segment != ''")
    return planning.hourly_workload(queue_forecast(spark, path), contacts)
