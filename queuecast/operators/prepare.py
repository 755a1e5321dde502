"""Series preparation: fill missing days, bridge what is left, cut the pre-launch stretch.

All steps are window functions partitioned by segment, or a grouped array fold per
(segment, weekday) whose group size is bounded by the calendar (one value a week).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.config import TOTAL, ForecastConfig


def _median_sql(arr: str) -> str:
    """SQL for the median of a non-null double array (mean of the middle two for an even count)."""
    s = f"array_sort({arr})"
    return (
        f"(CASE WHEN size({arr}) = 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN size({arr}) % 2 = 1 THEN element_at({s}, CAST((size({arr}) + 1) / 2 AS INT)) "
        f"ELSE (element_at({s}, CAST(size({arr}) / 2 AS INT)) + element_at({s}, CAST(size({arr}) / 2 AS INT) + 1)) / 2 END)"
    )


def _fold_fill_sql(reach_days: int) -> str:
    """Fill the NULLs of a date-ordered same-weekday array ``v`` (dates ``d``), in date order.

    The fold visits only the gap positions; ``acc`` starts as ``v`` and each visited gap
    is replaced in place, so later gaps see earlier fills while gaps not yet visited are
    still NULL (and so ignored). A gap takes the median of known values within
    ``reach_days``, else of all known values of that weekday, else stays NULL.
    """
    span = reach_days // 7
    near = (
        "filter(transform(sequence(greatest(i - {k}, 1), least(i + {k}, n)), "
        "j -> IF(j = i OR abs(datediff(element_at(d, j), element_at(d, i))) > {r}, CAST(NULL AS DOUBLE), "
        "element_at(acc, j))), x -> x IS NOT NULL)"
    ).format(k=span, r=reach_days)
    everywhere = "filter(acc, x -> x IS NOT NULL)"
    fill = f"coalesce({_median_sql(near)}, {_median_sql(everywhere)})"
    return (
        "aggregate(filter(sequence(1, n), i -> element_at(v, i) IS NULL), v, "
        f"(acc, i) -> transform(acc, (x, p) -> IF(p + 1 = i, {fill}, x)))"
    )


def weekday_median_fill(panel: DataFrame, reach_days: int = 21) -> DataFrame:
    """``segment, date, value, filled``: NULL days take same-weekday medians, chaining earlier fills.

    One group per (segment, weekday) holds one value a week, so its size is bounded by
    the calendar, never by the data volume.
    """
    wk = panel.withColumn("wd", F.weekday("date"))
    groups = wk.groupBy("segment", "wd").agg(
        F.array_sort(F.collect_list(F.struct("date", "value"))).alias("s")
    )
    folded = groups.select(
        "segment",
        F.col("s.date").alias("d"),
        F.col("s.value").alias("v"),
    ).withColumn("n", F.size("d"))
    folded = folded.withColumn("f", F.expr(_fold_fill_sql(reach_days)))
    rows = folded.select("segment", F.explode(F.arrays_zip("d", "v", "f")).alias("z"))
    return rows.select(
        "segment",
        F.col("z.d").alias("date"),
        F.col("z.f").alias("value"),
        F.col("z.v").isNull().alias("filled"),
    )


def interpolate_linear(df: DataFrame, value: str = "value", key: str = "segment", order: str = "date") -> DataFrame:
    """Replace NULLs of ``value`` linearly between the nearest known days, flat beyond the ends."""
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("d"), F.col(value).alias("v")))
    # Both neighbours come from running frames (one per sort direction): a frame that
    # runs to the end of the partition would be re-aggregated for every row.
    fwd = Window.partitionBy(key).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(key).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    prev = F.last(known, ignorenulls=True).over(fwd)
    nxt = F.last(known, ignorenulls=True).over(bwd)
    out = df.withColumn("_p", prev).withColumn("_n", nxt)
    span = F.datediff(F.col("_n.d"), F.col("_p.d"))
    interp = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * F.try_divide(
        F.datediff(F.col(order), F.col("_p.d")).cast("double"), span.cast("double")
    )
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(F.col("_p").isNotNull() & F.col("_n").isNotNull(), F.coalesce(interp, F.col("_p.v")))
        .when(F.col("_p").isNotNull(), F.col("_p.v"))
        .otherwise(F.col("_n.v"))
    )
    return out.withColumn(value, filled).drop("_p", "_n")


def fill_missing_days(panel: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Weekday-median fill, then linear bridging of what stays NULL; ``filled`` marks input NULLs."""
    return interpolate_linear(weekday_median_fill(panel, config.fill_reach_days))


def trim_launch(filled: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Cut each segment's dead pre-launch stretch; ``total`` is kept whole.

    The series starts 13 days before the first day ending a full 14-day window with at
    least 7 active days (value > 0). Without such a window the series is kept whole.
    ``launch_date`` is the first kept day.
    """
    size = config.launch_window
    w = Window.partitionBy("segment").orderBy("date").rowsBetween(-(size - 1), 0)
    active = F.sum(F.when(F.col("value") > 0, 1).otherwise(0)).over(w)
    first_day = F.min("date").over(Window.partitionBy("segment"))
    frame_start = F.min("date").over(w)
    scored = filled.withColumn("_active", active).withColumn("_start", frame_start).withColumn("_first", first_day)
    full = F.datediff(F.col("date"), F.col("_start")) == size - 1
    qualifies = full & (F.col("_active") >= config.launch_min_active) & (F.col("segment") != TOTAL)
    launch = F.min(F.when(qualifies, F.date_sub(F.col("date"), size - 1))).over(Window.partitionBy("segment"))
    scored = scored.withColumn("launch_date", F.coalesce(launch, F.col("_first")))
    return scored.filter(F.col("date") >= F.col("launch_date")).drop("_active", "_start", "_first")


def prepare_series(panel: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """``segment, date, value``: filled, then trimmed at launch (total filled but not cut)."""
    return trim_launch(fill_missing_days(panel, config), config).select("segment", "date", "value")


def series_profile(prepared: DataFrame, panel: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Per segment: days, positive days, means and the two thin-series flags."""
    prep = prepared.groupBy("segment").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("value") > 0).alias("positive_days"),
        F.avg("value").alias("mean_prepared"),
    )
    raw = panel.groupBy("segment").agg(F.avg("value").alias("mean_panel"))
    out = prep.join(raw, "segment", "left")
    return out.select(
        "segment",
        F.col("days").cast("long"),
        F.col("positive_days").cast("long"),
        "mean_prepared",
        "mean_panel",
        ((F.col("mean_prepared") < config.thin_clean_mean) | (F.col("positive_days") < config.thin_clean_positive_days)).alias("thin_cleaning"),
        (F.coalesce(F.col("mean_panel") < config.thin_forecast_mean, F.lit(True)) | (F.col("days") < config.short_series_days)).alias("thin_forecast"),
    )
