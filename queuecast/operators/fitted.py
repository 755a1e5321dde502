"""Grouped fits: one pandas call per series, all requested models in the same call.

The input holds each series' training rows and its future rows (with the driver value
of each future day) in one group, so a fit needs no second pass. Series are spread
over an explicit number of partitions first: fits are heavy in CPU and light in
bytes, and adaptive coalescing would otherwise pack them into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.config import ForecastConfig
from queuecast.operators import kernels
from queuecast.runtime import ship_package

FIT_SCHEMA = "segment string, model string, date date, step int, yhat double, error string"

# Forecaster signature: (train values, train day numbers, train orders or None,
#                        future day numbers, future orders or None) -> predictions
Forecaster = Callable[[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray, np.ndarray | None], np.ndarray]


def linreg_calendar(y, days, orders, fdays, forders):
    """Least squares on weekday indicators, the time trend and the driver."""
    t0 = int(days[0])
    xt = kernels.calendar_matrix(days, t0, orders)
    xf = kernels.calendar_matrix(fdays, t0, forders)
    return kernels.least_squares(y, xt, xf)


def _with_driver(fit, y, orders, forders):
    """``fit(values, steps, train_slice)`` for the raw-or-log wrapper, passing the driver slices."""

    def run(values, steps, sl):
        if orders is None:
            return fit(values, steps, None, None)
        xt = orders[sl]
        xf = forders if sl.stop == len(y) else orders[sl.stop:sl.stop + steps]
        return fit(values, steps, xt, xf)

    return run


def holt_winters(y, days, orders, fdays, forders):
    """Damped additive-trend, additive weekly-season smoothing, raw or log by inner validation.

    The inner validation fits use the parameter grid alone; the final fit is refined.
    """
    return kernels.auto_log(lambda v, h, sl: kernels.holt_winters(v, h, refine=sl.stop == len(y)), y, len(fdays))


def sarimax(y, days, orders, fdays, forders):
    """Seasonal ARIMA (0,1,1)(0,1,1)_7 with the orders regressor, raw or log by inner validation.

    The inner validation fits use the parameter grid alone; the final fit is refined.
    """
    fit = _with_driver(
        lambda v, h, xt, xf: kernels.sarima(v, h, xt, xf, refine=len(v) == len(y)), y, orders, forders
    )
    return kernels.auto_log(fit, y, len(fdays))


def theta(y, days, orders, fdays, forders):
    """Theta method with weekly seasonal adjustment, raw or log by inner validation."""
    return kernels.auto_log(lambda v, h, sl: kernels.theta(v, h), y, len(fdays))


def gbr_calendar(y, days, orders, fdays, forders):
    """Boosted trees (200 trees, depth 3, rate 0.05) on the calendar features."""
    t0 = int(days[0])
    return kernels.gradient_boosting(
        y, kernels.calendar_matrix(days, t0, orders), kernels.calendar_matrix(fdays, t0, forders)
    )


def prophet(y, days, orders, fdays, forders):
    """Piecewise-linear trend, weekly Fourier season and the orders regressor.

    A future day without a driver value takes the mean of the last 7 training values.
    """
    if orders is not None and forders is not None and np.isnan(forders).any():
        forders = np.where(np.isnan(forders), np.nanmean(orders[-7:]), forders)
    return kernels.prophet_style(y, days, fdays, orders, forders)


FORECASTERS: dict[str, Forecaster] = {
    "holt_winters": holt_winters,
    "sarimax": sarimax,
    "theta": theta,
    "linreg_calendar": linreg_calendar,
    "gbr_calendar": gbr_calendar,
    "prophet": prophet,
}


def register(name: str, fn: Forecaster) -> None:
    """Add a forecaster that grouped fits can run by name."""
    FORECASTERS[name] = fn


def _fit_group(models: Sequence[str], use_driver: bool, min_days: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        seg = pdf["segment"].iloc[0]
        tr = pdf[~pdf["is_future"]]
        fu = pdf[pdf["is_future"]].sort_values("step")
        days = (pd.to_datetime(tr["date"]).values.astype("datetime64[D]").astype(np.int64))
        fdays = (pd.to_datetime(fu["date"]).values.astype("datetime64[D]").astype(np.int64))
        y = tr["y"].to_numpy(float)
        names = models
        if "want" in pdf.columns:
            wanted = set(pdf["want"].iloc[0])
            names = [m for m in models if m in wanted]
        orders = tr["orders"].to_numpy(float) if use_driver else None
        forders = fu["orders"].to_numpy(float) if use_driver else None
        if use_driver and (np.isnan(orders).any() or np.isnan(forders).any()):
            orders = forders = None
        out = []
        for name in names:
            err = None
            yhat = None
            try:
                if len(y) < min_days:
                    raise kernels.FitError(f"needs at least {min_days} training days, has {len(y)}")
                yhat = np.asarray(FORECASTERS[name](y, days, orders, fdays, forders), float)
                if yhat.shape != (len(fu),) or not np.all(np.isfinite(yhat)):
                    raise kernels.FitError("non-finite forecast")
            except Exception as e:  # a failed fit becomes an error row, never a failed task
                err = (str(e) or type(e).__name__)[:100]
            if err is None:
                out.append(pd.DataFrame({
                    "segment": seg, "model": name, "date": fu["date"].to_numpy(),
                    "step": fu["step"].to_numpy(np.int32), "yhat": yhat, "error": None,
                }))
            else:
                out.append(pd.DataFrame({"segment": [seg], "model": [name], "date": [None], "step": [None],
                                         "yhat": [None], "error": [err]}))
        if not out:
            return pd.DataFrame({
                "segment": pd.Series([], dtype=object), "model": pd.Series([], dtype=object),
                "date": pd.Series([], dtype=object), "step": pd.Series([], dtype="Int32"),
                "yhat": pd.Series([], dtype=float), "error": pd.Series([], dtype=object),
            })
        res = pd.concat(out, ignore_index=True)
        res["step"] = res["step"].astype("Int32")
        return res

    return run


def _spread(rows: DataFrame, config: ForecastConfig) -> DataFrame:
    """``rows`` by segment over the configured number of tasks, by default one more than a shuffle has.

    With a shuffle's own number Spark would reuse an earlier shuffle by segment, whose small partitions
    adaptive execution has packed into a few tasks.
    """
    parts = config.fit_partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    return rows.repartition(parts, "segment")


def grouped_fit(
    train: DataFrame,
    future: DataFrame,
    models: Sequence[str],
    use_driver: bool,
    config: ForecastConfig = ForecastConfig(),
    wants: DataFrame | None = None,
) -> DataFrame:
    """Fit ``models`` per segment: ``train`` is ``segment, date, y[, orders]``, ``future`` is
    ``segment, date, step[, orders]``. Returns prediction rows, plus one row with ``error``
    set (and NULL prediction) per failed model. ``wants`` (``segment, models``) limits each
    segment to the models it lists, so a refit runs only what a series selected.
    """
    orders = F.col("orders").cast("double") if use_driver else F.lit(None).cast("double")
    tr = train.select("segment", "date", F.col("y").cast("double"), orders.alias("orders"),
                      F.lit(None).cast("int").alias("step"), F.lit(False).alias("is_future"))
    fu = future.select("segment", "date", F.lit(None).cast("double").alias("y"), orders.alias("orders"),
                       F.col("step").cast("int"), F.lit(True).alias("is_future"))
    ship_package(train.sparkSession)
    rows = tr.unionByName(fu)
    if wants is not None:
        rows = rows.join(wants.select("segment", F.col("models").alias("want")), "segment")
    grouped = _spread(rows, config).groupBy("segment")
    return grouped.applyInPandas(_fit_group(tuple(models), use_driver, config.min_train_days), FIT_SCHEMA)


BASELINE_SCHEMA = "segment string, date date, baseline_log double"


def _stl_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    y = pdf["masked"].to_numpy(float)
    try:
        base = kernels.stl_expectation(y)
    except kernels.FitError:
        base = pd.Series(y).rolling(7, center=True, min_periods=1).median().to_numpy()
    return pd.DataFrame({"segment": pdf["segment"].to_numpy(), "date": pdf["date"].to_numpy(), "baseline_log": base})


def stl_baseline(masked: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """``segment, date, baseline_log``: trend + season of a robust weekly STL of each masked log series."""
    ship_package(masked.sparkSession)
    rows = _spread(masked.select("segment", "date", "masked"), config)
    return rows.groupBy("segment").applyInPandas(_stl_group, BASELINE_SCHEMA)
