"""Composed jobs: the daily forecasting run and the reports built on it."""

from queuecast.plans.run import ForecastRun

__all__ = ["ForecastRun"]
