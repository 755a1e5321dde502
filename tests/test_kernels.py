"""Fitted-model kernels recover known structure, are deterministic and fail cleanly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from queuecast.operators import fitted, kernels


def synthetic(n=300, seed=0):
    rng = np.random.default_rng(seed)
    days = np.arange(20000, 20000 + n)
    season = np.array([10, 12, 11, 9, 8, -20, -30.0]) * 10
    orders = 500 + 50 * np.sin(np.arange(n + 90) / 20) + rng.normal(0, 5, n + 90)
    level = 1000 + 0.5 * np.arange(n + 90)
    all_days = np.arange(20000, 20000 + n + 90)
    y_all = level + season[(all_days + 3) % 7] + 0.8 * (orders - 500)
    y = y_all[:n] + rng.normal(0, 10, n)
    return y, days, orders[:n], all_days[n:], orders[n:], y_all[n:]


@pytest.mark.parametrize("name", sorted(fitted.FORECASTERS))
def test_forecasters_recover_trend_season_and_driver(name):
    y, days, orders, fdays, forders, truth = synthetic()
    p = fitted.FORECASTERS[name](y, days, orders, fdays, forders)
    assert p.shape == (90,)
    assert np.all(np.isfinite(p))
    assert np.mean(np.abs(p - truth) / truth) < 0.05


@pytest.mark.parametrize("name", sorted(fitted.FORECASTERS))
def test_forecasters_are_deterministic(name):
    y, days, orders, fdays, forders, _ = synthetic(seed=3)
    a = fitted.FORECASTERS[name](y, days, orders, fdays, forders)
    b = fitted.FORECASTERS[name](y, days, orders, fdays, forders)
    assert np.array_equal(a, b)


@pytest.mark.parametrize("name", ["holt_winters", "sarimax", "theta", "prophet"])
def test_too_short_series_raise(name):
    y, days, orders, fdays, forders, _ = synthetic(n=10)
    with pytest.raises(kernels.FitError):
        fitted.FORECASTERS[name](y[:5], days[:5], orders[:5], fdays, forders)


def test_linreg_matches_lstsq_with_intercept():
    y, days, orders, fdays, forders, _ = synthetic()
    x = kernels.calendar_matrix(days, int(days[0]), orders)
    xf = kernels.calendar_matrix(fdays, int(days[0]), forders)
    a = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    want = np.column_stack([np.ones(len(xf)), xf]) @ coef
    assert np.allclose(fitted.linreg_calendar(y, days, orders, fdays, forders), want, rtol=1e-8)


def test_stl_baseline_ignores_a_spike():
    y, *_ = synthetic()
    log = np.log(y)
    spiked = log.copy()
    spiked[150] += 2.0
    base = kernels.stl_expectation(spiked)
    assert abs(base[150] - log[150]) < 0.05
    assert np.max(np.abs(base - kernels.stl_expectation(log))) < 0.05


def test_stl_needs_two_seasons():
    with pytest.raises(kernels.FitError):
        kernels.stl(np.ones(10))


def test_auto_log_prefers_log_only_when_strictly_better():
    y = np.full(60, 5.0)
    got = kernels.auto_log(lambda v, h, sl: np.full(h, v[-1]), y, 14)
    assert np.allclose(got, 5.0)


def test_smoothing_errors_follow_the_recursion():
    y, *_ = synthetic(n=40)
    params = np.array([[0.3, 0.1, 0.2, 0.9], [0.7, 0.05, 0.5, 0.98]])
    sse, (level, trend, season) = kernels._hw_sse(y, params, 7)
    for k, (a, b, g, phi) in enumerate(params):
        lvl, tr = y[:7].mean(), (y[7:14].mean() - y[:7].mean()) / 7
        seas = list(y[:7] - y[:7].mean())
        total = 0.0
        for i, v in enumerate(y):
            s = seas[i % 7]
            total += (v - lvl - phi * tr - s) ** 2
            new = a * (v - s) + (1 - a) * (lvl + phi * tr)
            tr = b * (new - lvl) + (1 - b) * phi * tr
            seas[i % 7] = g * (v - new) + (1 - g) * s
            lvl = new
        assert np.allclose([sse[k], level[k], trend[k], *season[:, k]], [total, lvl, tr, *seas])


def test_series_of_one_length_share_their_loess_windows():
    y, *_ = synthetic(n=301)
    kernels.stl(y)
    before = kernels._windows.cache_info().misses
    kernels.stl(y[::-1])
    assert kernels._windows.cache_info().misses == before


def test_baselines_spread_over_tasks_after_a_window_by_series(spark):
    rows = spark.range(24 * 40).selectExpr(
        "concat('S', id % 24) AS segment", "date_add(date'2024-01-01', int(id / 24)) AS date", "double(id % 7) AS masked")
    last = F.last("masked", ignorenulls=True).over(Window.partitionBy("segment").orderBy("date"))
    got = fitted.stl_baseline(rows.withColumn("masked", last)).withColumn("task", F.spark_partition_id())
    counts = got.agg(F.count("*").alias("rows"), F.countDistinct("task").alias("tasks")).first()
    assert counts["rows"] == 24 * 40
    assert counts["tasks"] > 2


def test_moving_average_residuals_follow_the_recursion():
    w = np.random.default_rng(1).normal(size=30)
    th, sth = np.array([0.4, -0.7]), np.array([-0.3, 0.6])
    got = kernels._ma_residuals(w, th, sth, 7)
    for k in range(2):
        e = []
        for t, v in enumerate(w):
            back = lambda lag: e[t - lag] if t >= lag else 0.0
            e.append(v - th[k] * back(1) - sth[k] * back(7) - th[k] * sth[k] * back(8))
        assert np.allclose(got[k], e)


def test_boosting_orders_values_once(monkeypatch):
    x = np.column_stack([np.arange(40) % 2, np.arange(40)]).astype(float)
    y = 3.0 * x[:, 0] + (x[:, 1] >= 20)
    calls = []
    gather = np.take_along_axis
    monkeypatch.setattr(np, "take_along_axis", lambda *a, **k: calls.append(1) or gather(*a, **k))
    assert np.allclose(kernels.gradient_boosting(y, x, x), y, atol=0.01)
    assert len(calls) == 1
