"""Forward forecast: refit the chosen model, cap, band, apply event uplift, bound and round.

The order matters and is fixed: refit -> floor -> cap -> band -> uplift -> bound -> round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.config import ENSEMBLE, ForecastConfig
from queuecast.functions import round_half_even


def combine_selected(forecasts: DataFrame, selection: DataFrame) -> DataFrame:
    """``segment, date, step, mean`` from the per-model forecasts of every segment.

    An ensemble averages its members' floored forecasts, skipping members that failed;
    a failed or unknown model, or an ensemble without a fitted member, falls back to
    seasonal naive. The result is floored at 0 and unrounded.
    """
    sel = selection.select("segment", "forecast_model", "members")
    wanted = sel.select(
        "segment",
        F.explode(
            F.when(F.col("forecast_model") == ENSEMBLE, F.col("members")).otherwise(F.array(F.col("forecast_model")))
        ).alias("model"),
    )
    chosen = (
        forecasts.join(wanted, ["segment", "model"], "left_semi")
        .groupBy("segment", "step")
        .agg(F.avg(F.greatest(F.col("yhat"), F.lit(0.0))).alias("chosen"), F.first("date").alias("c_date"))
    )
    naive = forecasts.filter(F.col("model") == "seasonal_naive").select(
        "segment", "step", F.col("date").alias("n_date"), F.greatest(F.col("yhat"), F.lit(0.0)).alias("naive")
    )
    # Every fitted model covers every step, so a step without a chosen value means the
    # chosen model (or every ensemble member) failed: fall back to seasonal naive.
    both = chosen.join(naive, ["segment", "step"], "full_outer")
    return both.select(
        "segment", F.coalesce("c_date", "n_date").alias("date"), F.col("step").cast("int"),
        F.greatest(F.coalesce("chosen", "naive"), F.lit(0.0)).alias("mean"),
    )


def recent_peak(clean: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """``segment, peak``: the largest clean value of the last 56 days."""
    latest = Window.partitionBy("segment").orderBy(F.col("date").desc())
    return (
        clean.withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") <= config.peak_days)
        .groupBy("segment")
        .agg(F.max("clean").alias("peak"))
    )


def cap_forecast(mean: DataFrame, clean: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Clip the mean to ``[0, 1.5 x peak]``; no upper clip when the peak is not positive."""
    df = mean.join(recent_peak(clean, config), "segment", "left")
    floored = F.greatest(F.col("mean"), F.lit(0.0))
    capped = F.when(F.col("peak") > 0, F.least(floored, F.col("peak") * F.lit(config.forecast_cap))).otherwise(floored)
    return df.select("segment", "date", "step", capped.alias("mean"), "peak")


def interval_sigma(clean: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """``segment, sigma``: spread of the last 7 week-on-week changes, else 0.15 x the series' deviation."""
    w = Window.partitionBy("segment").orderBy("date")
    latest = Window.partitionBy("segment").orderBy(F.col("date").desc())
    s = config.season
    df = clean.select("segment", "date", "clean").withColumn("_d", F.col("clean") - F.lag("clean", s).over(w)).withColumn(
        "_rn", F.row_number().over(latest)
    )
    agg = df.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_pop(F.when(F.col("_rn") <= s, F.col("_d"))).alias("wow"),
        F.stddev_samp("clean").alias("sd"),
    )
    sigma = F.when(F.col("n") > 2 * s, F.coalesce("wow", F.lit(0.0))).otherwise(F.lit(0.0))
    fallback = F.when(F.col("n") >= 2, F.lit(config.fallback_scale) * F.col("sd")).otherwise(F.lit(0.0))
    return agg.select("segment", F.when(sigma == 0, fallback).otherwise(sigma).alias("sigma"))


def prediction_interval(clean: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """``segment, step, sigma, band`` with ``band = 1.2816 x sigma x sqrt(1 + (h - 1) / 7)``."""
    sig = interval_sigma(clean, config)
    steps = sig.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(config.horizon))))
    band = F.lit(config.interval_z) * F.col("sigma") * F.sqrt(F.lit(1.0) + (F.col("step") - 1) / F.lit(float(config.season)))
    return steps.select("segment", F.col("step").cast("int"), "sigma", band.alias("band"))


def apply_event_uplift(
    capped: DataFrame, bands: DataFrame, factors: DataFrame, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """Published forecast rows: uplifted mean and band, bounded and rounded half to even."""
    df = capped.join(bands.select("segment", "step", "band"), ["segment", "step"]).join(
        F.broadcast(factors.select("date", "factor")), "date", "left"
    )
    f = F.coalesce(F.col("factor"), F.lit(1.0))
    m = F.col("mean") * f
    b = F.col("band") * f
    upper = F.greatest(m + b, F.lit(0.0))
    upper = F.when(F.col("peak") > 0, F.least(upper, F.lit(config.upper_cap) * F.col("peak") * f)).otherwise(upper)
    return df.select(
        "segment", "date",
        round_half_even(m).alias("forecast"),
        round_half_even(F.greatest(m - b, F.lit(0.0))).alias("lower_80"),
        round_half_even(upper).alias("upper_80"),
        round_half_even(f, 3).alias("event_factor"),
    )
