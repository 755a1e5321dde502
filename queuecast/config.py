"""Run parameters. Every threshold of the pipeline lives here with its default."""

from __future__ import annotations

from dataclasses import dataclass, field


# Channel names of the raw exports and the segment code each one maps to.
DEFAULT_CHANNEL_CODES = {"VOICE": "PH", "CHAT": "CH", "EMAIL": "EM"}

# Candidate models in registry order; the order breaks ties between equal scores.
NATIVE_MODELS = ("seasonal_naive", "snaive_drift", "moving_avg_dow", "linreg_calendar")
ALL_MODELS = (
    "seasonal_naive",
    "snaive_drift",
    "moving_avg_dow",
    "holt_winters",
    "sarimax",
    "theta",
    "linreg_calendar",
    "gbr_calendar",
    "prophet",
)
ENSEMBLE = "ensemble"

TOTAL = "total"


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters of a forecasting run; the defaults reproduce the standard run."""

    holdout_days: int = 28
    horizon: int = 90
    season: int = 7
    short_series_days: int = 49          # below this the hold-out shrinks and the series is thin
    fill_reach_days: int = 21            # same-weekday neighbourhood of a gap
    launch_window: int = 14
    launch_min_active: int = 7
    thin_clean_mean: float = 3.0
    thin_clean_positive_days: int = 14
    thin_forecast_mean: float = 5.0
    z_threshold: float = 4.0
    rel_threshold: float = 0.40
    mad_scale: float = 1.4826
    mad_floor: float = 1e-12
    promo_months: tuple[int, ...] = (4,)
    promo_cap: float = 1.35
    event_cap: float = 2.2
    baseline_ceiling: float = 1.5
    baseline_ceiling_rows: int = 31
    baseline_ceiling_min_rows: int = 3
    median_rows: int = 7
    forecast_cap: float = 1.5
    upper_cap: float = 2.0
    peak_days: int = 56
    interval_z: float = 1.2816
    fallback_scale: float = 0.15
    min_train_days: int = 7
    inner_validation_max: int = 14
    channel_codes: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_CHANNEL_CODES))
    # Fitted-model jobs are CPU-heavy and light in bytes: spread series over this many
    # tasks (0 = use spark.sql.shuffle.partitions).
    fit_partitions: int = 0
