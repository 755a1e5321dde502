"""The orders driver: one value per day, aligned to series and extended over the horizon.

The driver is a calendar-sized table (one row per day), so it may use a global window
and is broadcast to the series it is joined with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.config import ForecastConfig
from queuecast.operators.calendar import day_table, span_days
from queuecast.operators.prepare import interpolate_linear


def order_days(order_log: DataFrame) -> DataFrame:
    """``date, orders``: repeated order rows of a day add up; a day of NULLs only is 0."""
    return order_log.groupBy(F.col("order_date").cast("date").alias("date")).agg(
        F.coalesce(F.sum("orders"), F.lit(0.0)).alias("orders")
    )


def daily_driver(order_log: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``date, orders, filled`` over the union of the order span and ``[start, end]``.

    Days without order rows are bridged linearly and held flat beyond the ends.
    Empty when the log has no rows.
    """
    spark = order_log.sparkSession
    days = order_days(order_log)
    bounds = days.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
    if bounds["a"] is None:
        return spark.createDataFrame([], "date date, orders double, filled boolean")
    lo, hi = min(bounds["a"], start), max(bounds["b"], end)
    cal = span_days(spark, lo, hi).join(days, "date", "left").withColumn("filled", F.col("orders").isNull())
    return interpolate_linear(cal.withColumn("_k", F.lit(0)), "orders", key="_k").select("date", "orders", "filled")


def driver_span(order_log: DataFrame, start: dt.date, end: dt.date) -> int:
    """Days the daily driver spans: the order days and ``[start, end]`` together."""
    b = order_log.agg(F.min(F.col("order_date").cast("date")).alias("a"), F.max(F.col("order_date").cast("date")).alias("b")).first()
    lo = min(b["a"], start) if b["a"] else start
    hi = max(b["b"], end) if b["b"] else end
    return (hi - lo).days + 1


def align_driver(series: DataFrame, driver: DataFrame, days: int | None = None) -> DataFrame:
    """``segment, date, orders``: the driver on each series day, filled forward then backward per segment.

    ``days`` bounds the driver's rows (one a day); within the broadcast bound it is broadcast.
    """
    table = driver.select("date", "orders")
    table = day_table(table, days) if days is not None else table
    joined = series.select("segment", "date").join(table, "date", "left")
    up = Window.partitionBy("segment").orderBy(F.col("date").asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("segment").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    fwd = F.last("orders", ignorenulls=True).over(up)
    bwd = F.last("orders", ignorenulls=True).over(down)
    return joined.select("segment", "date", F.coalesce(F.col("orders"), fwd, bwd).alias("orders"))


def extend_driver(driver: DataFrame, origin: dt.date, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """``date, orders, source`` for the horizon days after ``origin``.

    Days the driver covers keep its value ('known'); others take the mean of the last 4
    same-weekday history values, else of the last 7 history days, else 0 ('projected').
    """
    spark = driver.sparkSession
    lo = origin + dt.timedelta(days=1)
    hi = origin + dt.timedelta(days=config.horizon)
    hist = driver.filter(F.col("date") <= F.lit(origin)).withColumn("wd", F.weekday("date"))
    by_wd = (
        hist.withColumn("_r", F.row_number().over(Window.partitionBy("wd").orderBy(F.col("date").desc())))
        .filter(F.col("_r") <= 4)
        .groupBy("wd")
        .agg(F.avg("orders").alias("wd_mean"))
    )
    # One number: the mean of the last 7 history days (the driver is one row a day).
    last7 = hist.orderBy(F.col("date").desc()).limit(7).agg(F.avg("orders")).first()[0]
    future = span_days(spark, lo, hi).withColumn("wd", F.weekday("date"))
    known = driver.select("date", F.col("orders").alias("known"))
    out = future.join(known, "date", "left").join(F.broadcast(by_wd), "wd", "left")
    return out.select(
        "date",
        F.coalesce("known", "wd_mean", F.lit(last7).cast("double"), F.lit(0.0)).alias("orders"),
        F.when(F.col("known").isNotNull(), F.lit("known")).otherwise(F.lit("projected")).alias("source"),
    )


def calendar_features(series: DataFrame, aligned: DataFrame) -> DataFrame:
    """Weekday indicators ``dow_0..dow_6`` (Monday = 0), trend ``t`` in 30-day units and ``orders``."""
    first = F.min("date").over(Window.partitionBy("segment"))
    base = series.select("segment", "date").withColumn("_t0", first)
    wd = F.weekday("date")
    cols = [F.when(wd == k, 1.0).otherwise(0.0).alias(f"dow_{k}") for k in range(7)]
    out = base.select(
        "segment", "date", *cols, (F.datediff("date", "_t0") / F.lit(30.0)).alias("t")
    ).join(aligned, ["segment", "date"], "left")
    return out
