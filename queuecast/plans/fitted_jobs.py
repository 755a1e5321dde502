"""Jobs of the full run: STL cleaning and the fitted models, one grouped fit per series.

These use the run's cleaning (robust STL baseline for regular series, the rolling
median for thin ones) and all nine candidate models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.config import ALL_MODELS
from queuecast.operators import cleaning, fitted
from queuecast.plans.run import ForecastRun


def full_run(spark: SparkSession, path: str) -> ForecastRun:
    """The daily run with STL cleaning and every candidate model."""
    return ForecastRun(spark, path, models=ALL_MODELS, cleaning_mode="run")


def stl_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Robust weekly STL expectation of each regular series' masked log values."""
    run = full_run(spark, path)
    masked = cleaning.masked_log(run.prepared, run.window_flags)
    regular = masked.join(run.profile.filter("thin_cleaning").select("segment"), "segment", "left_anti")
    base = fitted.stl_baseline(regular, run.config)
    return regular.select("segment", "date", "log", "masked").join(base, ["segment", "date"]).withColumn(
        "baseline", F.exp("baseline_log")
    )


def clean_history(spark: SparkSession, path: str) -> DataFrame:
    """The run's cleaning audit, rounded as published."""
    return cleaning.rounded_audit(full_run(spark, path).audit)


def _forward(spark: SparkSession, path: str, model: str) -> DataFrame:
    return full_run(spark, path).forward_predictions((model,))


def holt_winters(spark: SparkSession, path: str) -> DataFrame:
    """90-day damped Holt-Winters forecast of every cleaned series."""
    return _forward(spark, path, "holt_winters")


def sarimax(spark: SparkSession, path: str) -> DataFrame:
    """90-day seasonal ARIMA forecast with the orders regressor."""
    return _forward(spark, path, "sarimax")


def theta(spark: SparkSession, path: str) -> DataFrame:
    """90-day Theta forecast."""
    return _forward(spark, path, "theta")


def prophet_style(spark: SparkSession, path: str) -> DataFrame:
    """90-day piecewise-linear trend + weekly season + orders forecast."""
    return _forward(spark, path, "prophet")


def gbr_calendar(spark: SparkSession, path: str) -> DataFrame:
    """90-day boosted-tree forecast on the calendar features."""
    return _forward(spark, path, "gbr_calendar")


def backtest_models(spark: SparkSession, path: str) -> DataFrame:
    """Hold-out leaderboard of all nine models and the ensemble, winners marked."""
    return full_run(spark, path).accuracy_table


def forecast_run(spark: SparkSession, path: str) -> DataFrame:
    """The whole daily run: publishes its files and returns the forecast read back."""
    return full_run(spark, path).publish()
