"""Figures for planners: what past events did to each series, forecasts that add up, and hourly workload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.config import TOTAL, ForecastConfig
from queuecast.operators.calendar import interval_days
from queuecast.operators.prepare import fill_missing_days
from queuecast.storage import TableStore


def market(segment: Column) -> Column:
    """The market of a segment code: its text before the first hyphen."""
    return F.substring_index(segment, "-", 1)


def event_uplift(
    series: DataFrame, events: DataFrame, windows: DataFrame, start: dt.date, end: dt.date,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Measured and planned effect of every event on every series that has values on its days.

    ``series`` is ``segment, date, value``; ``events`` has one ``row`` number for each event beside its typed
    columns; ``windows`` is ``start, end``. The expected values come from the days outside all events and windows.
    Each of several overlapping events gets the whole effect of the days they share.
    """
    days = interval_days(events, "start", "end", start, end)
    special = days.select("date").union(interval_days(windows, "start", "end", start, end).select("date")).distinct()
    usual = series.join(special.withColumn("special", F.lit(True)), "date", "left").select(
        "segment", "date", F.when(F.col("special").isNull(), F.col("value")).alias("value"))
    expected = fill_missing_days(usual, config).select("segment", "date", F.col("value").alias("expected"))
    # Only event days go on, so the join with the events repeats no other day.
    values = series.where("value IS NOT NULL").join(days.select("date").distinct(), "date", "left_semi")
    compared = values.join(expected, ["segment", "date"]).join(days, "date")
    sums = compared.groupBy("row", "event_id", "name", "segment", "impact_pct").agg(
        F.count("*").alias("days"), F.sum("value").alias("actual"), F.sum("expected").alias("expected"))
    measured = F.when(F.col("expected") != 0, 100 * (F.col("actual") / F.col("expected") - 1))
    return sums.select("event_id", "name", "segment", "days", "actual", "expected", measured.alias("measured_pct"),
                       F.col("impact_pct").alias("planned_pct"))


def _share_out(parts: DataFrame, whole: DataFrame, keys: list[str]) -> DataFrame:
    """``parts`` with ``forecast``: the whole's, split in proportion to ``own``, or equally where that sums to 0."""
    sums = parts.groupBy(*keys).agg(F.sum("own").alias("all"), F.count("*").alias("n"))
    share = F.when(F.col("all") != 0, F.col("own") / F.col("all")).otherwise(1 / F.col("n"))
    given = sums.join(whole.select(*keys, F.col("forecast").alias("whole")), keys)
    return parts.join(given, keys).withColumn("forecast", F.col("whole") * share).drop("all", "n", "whole")


def reconcile(own: DataFrame) -> DataFrame:
    """``level, name, date, own`` with ``forecast``: markets add up to the total, segments to their market.

    Levels are ``total``, ``market`` and ``segment``; the total keeps its own forecast.
    """
    total = own.where(F.col("level") == TOTAL).withColumn("forecast", F.col("own"))
    markets = _share_out(own.where("level = 'market'"), total, ["date"])
    segments = own.where("level = 'segment'").withColumn("market", market(F.col("name")))
    segments = _share_out(segments, markets.withColumnRenamed("name", "market"), ["market", "date"])
    columns = ["level", "name", "date", "own", "forecast"]
    return total.select(columns).union(markets.select(columns)).union(segments.select(columns))


def hourly_workload(forecast: DataFrame, contacts: DataFrame) -> DataFrame:
    """``queue, date, hour, contacts, handle_hours``: each forecast day spread over its 24 hours.

    ``contacts`` has ``segment, date, hour, contacts, handle_sec`` for every past export row; the hour is NULL where
    only the day is known. A day follows the hours of its weekday in that queue, else those of all the queue's days,
    else it is spread evenly. The total follows all queues, and so do queues whose handling time is unknown.
    """
    timed = F.col("handle_sec").isNotNull() & (F.col("contacts") > 0)
    sums = contacts.groupBy("segment", F.dayofweek("date").alias("weekday"), "hour").agg(
        F.sum("contacts").alias("contacts"), F.sum(F.when(timed, F.col("handle_sec"))).alias("seconds"),
        F.sum(F.when(timed, F.col("contacts"))).alias("handled"))
    sums = TableStore(contacts.sparkSession).write(sums, "hourly_sums")  # the export rows are read once
    total = sums.groupBy(F.lit(TOTAL).alias("segment"), "weekday", "hour").agg(
        *[F.sum(c).alias(c) for c in ("contacts", "seconds", "handled")])
    sums = sums.unionByName(total)
    by_hour = F.array(*[F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("contacts"))), F.lit(0.0)) for h in range(24)])
    known = F.coalesce(F.sum(F.when(F.col("hour").isNotNull(), F.col("contacts"))), F.lit(0.0))
    days = sums.groupBy("segment", "weekday").agg(by_hour.alias("day"), known.alias("day_sum"))
    pace = F.sum("seconds") / F.sum("handled")
    queues = sums.groupBy("segment").agg(by_hour.alias("week"), known.alias("week_sum"), pace.alias("pace"))
    overall = total.agg(pace).first()[0]
    shares = (
        F.when(F.col("day_sum") != 0, F.transform("day", lambda n: n / F.col("day_sum")))
        .when(F.col("week_sum") != 0, F.transform("week", lambda n: n / F.col("week_sum")))
        .otherwise(F.array_repeat(F.lit(1 / 24), 24))
    )
    spread = forecast.withColumn("weekday", F.dayofweek("date")).join(days, ["segment", "weekday"], "left").join(queues, "segment", "left")
    hours = spread.select("segment", "date", "forecast", "pace", F.posexplode(shares).alias("hour", "share"))
    expected = F.col("forecast") * F.col("share")
    return hours.select(F.col("segment").alias("queue"), "date", "hour", expected.alias("contacts"),
                        (expected * F.coalesce("pace", F.lit(overall).cast("double")) / 3600).alias("handle_hours"))
