"""Event-aware outlier cleaning of prepared series, with a per-day audit.

Per segment in date order: log values, mask cleaning-window days and bridge them in
log space, take a baseline (a centred 7-row median, or the robust STL fit of
``queuecast.operators.kernels`` for regular series), score each day with a robust z on the
log residual, and replace or cap the days that break the rules. All windows are
partitioned by segment and share one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.config import ForecastConfig
from queuecast.functions import round_half_even
from queuecast.operators.calendar import day_table
from queuecast.operators.prepare import interpolate_linear

AUDIT_COLUMNS = (
    "segment", "date", "raw", "baseline", "robust_z", "stat_outlier", "april_capped", "event_capped", "clean",
)


def masked_log(prepared: DataFrame, flags: DataFrame, span: int | None = None) -> DataFrame:
    """Adds ``in_window``, ``log = ln(max(y, 1))`` and ``masked``: log with window days bridged linearly.

    ``flags`` has one row per history day; ``span`` (its day count, if known) lets it be broadcast.
    """
    day_flags = flags.select("date", "in_window")
    day_flags = day_table(day_flags, span) if span is not None else day_flags
    df = prepared.join(day_flags, "date", "left").withColumn(
        "in_window", F.coalesce("in_window", F.lit(False))
    )
    df = df.withColumn("log", F.log(F.greatest(F.col("value"), F.lit(1.0))))
    df = df.withColumn("masked", F.when(~F.col("in_window"), F.col("log")))
    bridged = interpolate_linear(df, "masked")
    # A series that lies wholly inside windows keeps its own log values.
    return bridged.withColumn("masked", F.coalesce("masked", "log"))


def median_baseline(masked: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Adds ``baseline_log``: the centred rolling median of ``masked`` (partial windows at the ends)."""
    half = config.median_rows // 2
    w = Window.partitionBy("segment").orderBy("date").rowsBetween(-half, half)
    return masked.withColumn("baseline_log", F.percentile(F.col("masked"), F.lit(0.5)).over(w))


def score_and_clean(with_baseline: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Bound the baseline, score each day and apply the outlier, promo-month and event caps.

    Returns the unrounded audit: ``segment, date, raw, baseline, robust_z, stat_outlier,
    april_capped, event_capped, clean``.
    """
    c = config
    by_seg = Window.partitionBy("segment")
    half = c.baseline_ceiling_rows // 2
    near = Window.partitionBy("segment").orderBy("date").rowsBetween(-half, half)
    y = F.col("value")
    df = with_baseline.withColumn("_hi", F.max(y).over(near)).withColumn("_cnt", F.count(y).over(near))
    base = F.exp(F.col("baseline_log"))
    ceiling = F.col("_hi") * F.lit(c.baseline_ceiling)
    df = df.withColumn(
        "baseline",
        F.when(F.col("_cnt") >= c.baseline_ceiling_min_rows, F.least(base, ceiling)).otherwise(base),
    )
    df = df.withColumn("_r", F.col("log") - F.col("baseline_log"))
    df = df.withColumn("_med", F.percentile(F.col("_r"), F.lit(0.5)).over(by_seg))
    df = df.withColumn("_dev", F.abs(F.col("_r") - F.col("_med")))
    df = df.withColumn("_mad", F.lit(c.mad_scale) * F.percentile(F.col("_dev"), F.lit(0.5)).over(by_seg))
    divisor = F.when(F.col("_mad") < c.mad_floor, F.lit(1.0)).otherwise(F.col("_mad"))
    df = df.withColumn("robust_z", (F.col("_r") - F.col("_med")) / divisor)
    rel = (y - F.col("baseline")) / F.greatest(F.col("baseline"), F.lit(1.0))
    stat = (~F.col("in_window")) & (F.abs(F.col("robust_z")) > c.z_threshold) & (F.abs(rel) > c.rel_threshold)
    df = df.withColumn("stat_outlier", stat)
    clean1 = F.when(F.col("stat_outlier"), F.col("baseline")).otherwise(y)
    promo = F.month("date").isin(list(c.promo_months))
    promo_cap = F.col("baseline") * F.lit(c.promo_cap)
    df = df.withColumn("_c1", clean1).withColumn("april_capped", promo & (F.col("_c1") > promo_cap))
    clean2 = F.when(F.col("april_capped"), promo_cap).otherwise(F.col("_c1"))
    event_cap = F.col("baseline") * F.lit(c.event_cap)
    df = df.withColumn("_c2", clean2).withColumn(
        "event_capped", F.col("in_window") & ~promo & (F.col("_c2") > event_cap)
    )
    clean3 = F.when(F.col("event_capped"), event_cap).otherwise(F.col("_c2"))
    return df.select(
        "segment", "date", y.alias("raw"), "baseline", "robust_z", "stat_outlier", "april_capped", "event_capped",
        clean3.alias("clean"),
    )


def clean_series_median(
    prepared: DataFrame, flags: DataFrame, config: ForecastConfig = ForecastConfig(), span: int | None = None
) -> DataFrame:
    """Cleaning of every prepared series against the centred 7-row median baseline (unrounded audit)."""
    return score_and_clean(median_baseline(masked_log(prepared, flags, span), config), config)


def clean_history(
    prepared: DataFrame, flags: DataFrame, profile: DataFrame, config: ForecastConfig = ForecastConfig(),
    span: int | None = None,
) -> DataFrame:
    """The run's cleaning: median baseline for thin series, robust weekly STL for the rest.

    Thin series (``profile.thin_cleaning``) keep the rolling median; the others get
    the STL expectation from one grouped fit per series. Scoring and caps are shared.
    """
    from queuecast.operators.fitted import stl_baseline

    masked = masked_log(prepared, flags, span)
    thin = profile.filter("thin_cleaning").select("segment")
    thin_rows = median_baseline(masked.join(thin, "segment", "left_semi"), config)
    regular = masked.join(thin, "segment", "left_anti")
    stl_rows = regular.join(stl_baseline(regular, config), ["segment", "date"])
    return score_and_clean(thin_rows.unionByName(stl_rows), config)


def rounded_audit(audit: DataFrame) -> DataFrame:
    """The audit as published: raw, baseline and clean to whole numbers, z to 2 places, half to even."""
    return audit.select(
        "segment", "date",
        round_half_even("raw").alias("raw"),
        round_half_even("baseline").alias("baseline"),
        round_half_even("robust_z", 2).alias("robust_z"),
        "stat_outlier", "april_capped", "event_capped",
        round_half_even("clean").alias("clean"),
    )
