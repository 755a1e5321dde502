"""Day-level calendars: cleaning windows over history and event uplift over the horizon.

Intervals are expanded into their days (clipped to the span of interest) and then
equi-joined on the day, so no range join or broadcast of the interval table is needed;
the day tables are bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.config import ForecastConfig


# Day tables (one row per calendar day) are broadcast only up to this many rows, a
# century of days; beyond it the planner joins them like any other table.
MAX_BROADCAST_DAYS = 36_600


def day_table(df: DataFrame, days: int) -> DataFrame:
    """``df`` marked for broadcast when its row bound ``days`` is within ``MAX_BROADCAST_DAYS``."""
    return F.broadcast(df) if days <= MAX_BROADCAST_DAYS else df


def span_length(start: dt.date, end: dt.date) -> int:
    """Number of days in ``[start, end]``."""
    return (end - start).days + 1


def span_days(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of ``[start, end]``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))


def interval_days(intervals: DataFrame, start_col: str, end_col: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Each interval row expanded into its days inside ``[lo, hi]``; inverted intervals cover nothing."""
    a = F.greatest(F.col(start_col), F.lit(lo))
    b = F.least(F.col(end_col), F.lit(hi))
    kept = intervals.filter(F.col(start_col) <= F.col(end_col)).filter(a <= b)
    return kept.withColumn("date", F.explode(F.sequence(a, b)))


def flag_cleaning_windows(
    windows: DataFrame, start: dt.date, end: dt.date, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """``date, in_window, windows, promo_month`` for each day of the history span."""
    spark = windows.sparkSession
    covered = interval_days(
        windows.select(F.col("window_start").cast("date").alias("s"), F.col("window_end").cast("date").alias("e")),
        "s", "e", start, end,
    ).groupBy("date").agg(F.count(F.lit(1)).alias("windows"))
    days = span_days(spark, start, end)
    out = days.join(covered, "date", "left")
    return out.select(
        "date",
        (F.coalesce("windows", F.lit(0)) > 0).alias("in_window"),
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        F.month("date").isin(list(config.promo_months)).alias("promo_month"),
    )


def event_factor(events: DataFrame, origin: dt.date, horizon: int = 90) -> DataFrame:
    """``date, factor, events`` for the ``horizon`` days after ``origin``.

    factor is the product of ``1 + impact_pct / 100`` over the covering events (each
    row multiplies, repeats included), 1 when none covers the day.
    """
    spark = events.sparkSession
    lo = origin + dt.timedelta(days=1)
    hi = origin + dt.timedelta(days=horizon)
    covered = interval_days(events, "start", "end", lo, hi).groupBy("date").agg(
        F.product(F.lit(1.0) + F.col("impact_pct") / F.lit(100.0)).alias("factor"),
        F.count(F.lit(1)).alias("events"),
    )
    days = span_days(spark, lo, hi)
    out = days.join(covered, "date", "left")
    return out.select(
        "date",
        F.coalesce("factor", F.lit(1.0)).alias("factor"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
    )
