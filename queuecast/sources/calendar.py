"""The editable event calendar: promotions and events with an expected uplift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions import event_day, parse_decimal


def parse_event_calendar(raw: DataFrame) -> DataFrame:
    """Typed intervals ``event_id, name, start, end, impact_pct``.

    Rows whose start or end day cannot be read are skipped; a blank or unreadable
    impact is 0. Names are kept exactly and rows are never merged; an interval that
    ends before it starts is kept (it covers no day).
    """
    parsed = raw.select(
        F.col("event_id").cast("long").alias("event_id"),
        F.col("name"),
        event_day("start_day").alias("start"),
        event_day("end_day").alias("end"),
        F.coalesce(parse_decimal(F.col("impact_pct").cast("string")), F.lit(0.0)).alias("impact_pct"),
    )
    return parsed.filter(F.col("start").isNotNull() & F.col("end").isNotNull())


def delete_events(raw: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Remove every calendar row whose name equals one of ``names`` exactly.

    Returns ``(kept_rows, report)``; the report has one row per distinct given name
    with the number of rows removed (0 when nothing matched).
    """
    spark = raw.sparkSession
    wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")
    kept = raw.join(wanted, "name", "left_anti").select(*raw.columns)
    counts = raw.groupBy("name").agg(F.count(F.lit(1)).alias("removed"))
    report = wanted.join(counts, "name", "left").select(
        "name", F.coalesce("removed", F.lit(0)).cast("long").alias("removed")
    )
    return kept, report
