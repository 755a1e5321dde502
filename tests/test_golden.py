"""Golden values of a saved production run and edge cases, on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from queuecast.config import ForecastConfig, NATIVE_MODELS
from queuecast.functions import segment_code
from queuecast.operators import calendar, cleaning, evaluate, forecast, native_models, prepare

# The last 42 cleaned days of the total series of a saved run, Wednesday 2026-05-13 on.
TOTAL_42 = [
    6455, 6589, 5865, 4288, 4088, 5737, 6126,
    6165, 6439, 5885, 4229, 4254, 5523, 6949,
    6782, 6649, 5177, 3641, 4107, 5554, 5862,
    5713, 5601, 4806, 3551, 3435, 5131, 5021,
    5343, 6073, 5409, 4020, 3861, 5378, 6003,
    6039, 5566, 4404, 4079, 3849, 5282, 6079,
]
START = dt.date(2026, 5, 13)


def series(spark, values, start=START, segment="total", col="value"):
    rows = [(segment, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"segment string, date date, {col} double")


def test_segment_code_edge_cases(spark):
    rows = [("voice", "us-sp"), ("CHAT", "US"), ("CHAT", "all"), ("SMS", "US"), (" Email ", " CA-FR "), ("VOICE", ""),
            ("VOICE", None), (None, "US"), ("chat", "bmn-ja-x")]
    df = spark.createDataFrame(rows, "channel string, country string")
    got = [r[0] for r in df.select(segment_code("channel", "country")).collect()]
    assert got == ["US-PH-SP", "US-CH-EN", None, None, "CA-EM-FR", None, None, None, "BMN-CH-JA-X"]


def test_interpolate_linear_bridges_and_holds_ends(spark):
    df = series(spark, [None, 10, None, None, 40, None])
    out = prepare.interpolate_linear(df).orderBy("date").collect()
    assert [r["value"] for r in out] == [10.0, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_weekday_median_fill_of_a_thursday_gap(spark):
    thursdays = [11249, 13991, 11938, None, 6873, 8020, 7153]
    start = dt.date(2025, 11, 6)  # a Thursday
    values = []
    for v in thursdays:
        values += [v] + [1000.0] * 6
    out = prepare.fill_missing_days(series(spark, values, start=start)).orderBy("date").collect()
    assert out[21]["value"] == pytest.approx(9634.5)
    assert out[21]["filled"] is True
    assert sum(r["filled"] for r in out) == 1


def test_fill_chains_earlier_fills(spark):
    # Two gaps on the same weekday a week apart: the second sees the first one's fill.
    start = dt.date(2026, 1, 5)  # a Monday
    mondays = [10, 20, None, None, 100]
    values = []
    for v in mondays:
        values += [v] + [1.0] * 6
    out = prepare.fill_missing_days(series(spark, values, start=start)).orderBy("date").collect()
    first = out[14]["value"]
    assert first == pytest.approx(20.0)  # median of 10, 20, 100 within 21 days
    assert out[21]["value"] == pytest.approx((20 + 20) / 2)  # 20 (fill), 100 and 20 within reach -> median 20


def test_trim_launch_starts_at_first_full_active_window(spark):
    values = [0] * 20 + [0, 0, 1, 0, 0, 0, 0] + [3] * 30
    df = series(spark, values, start=dt.date(2026, 1, 1), segment="CA-CH-FR")
    out = prepare.trim_launch(prepare.fill_missing_days(df)).orderBy("date").collect()
    first_active_window_end = 32  # days 22 and 27..32 make 7 active days in 19..32
    assert out[0]["date"] == dt.date(2026, 1, 1) + dt.timedelta(days=first_active_window_end - 13)
    assert out[0]["launch_date"] == out[0]["date"]


def test_trim_keeps_short_or_thin_series_whole(spark):
    df = series(spark, [0, 1, 0, 0, 2, 0, 0, 0, 0, 1], start=dt.date(2026, 1, 1), segment="X-PH-EN")
    out = prepare.trim_launch(prepare.fill_missing_days(df)).collect()
    assert len(out) == 10


def test_total_is_never_trimmed(spark):
    df = series(spark, [0] * 30 + [5] * 20, start=dt.date(2026, 1, 1))
    assert prepare.trim_launch(prepare.fill_missing_days(df)).count() == 50


@pytest.mark.parametrize("n,test_days,short", [(21, 7, True), (48, 12, True), (49, 28, False), (20, 7, True)])
def test_holdout_lengths(spark, n, test_days, short):
    df = series(spark, [1] * n, col="clean")
    out = evaluate.holdout_split(df).collect()
    assert sum(r["is_test"] for r in out) == test_days
    assert all(r["short"] == short for r in out)


def _backtest_metrics(spark, values, n_test):
    clean = series(spark, values, col="clean")
    split = evaluate.holdout_split(clean)
    train, test, steps = evaluate.split_series(clean, split)
    preds = native_models.native_forecasts(train, steps)
    rows = evaluate.backtest_rows(preds, test)
    return rows, evaluate.accuracy_metrics(rows, clean, NATIVE_MODELS[:3])


def test_naive_models_golden_metrics(spark):
    # 42 days: the hold-out is the last 28 (not a short series since n < 49 would shrink it),
    # so pass the split explicitly through a 14-day training slice.
    clean = series(spark, TOTAL_42, col="clean")
    train = clean.filter(F.col("date") < START + dt.timedelta(days=14)).select("segment", "date", F.col("clean").alias("y"))
    test = clean.filter(F.col("date") >= START + dt.timedelta(days=14)).select(
        "segment", "date", (F.datediff("date", F.lit(START)) - 13).cast("int").alias("step"), F.col("clean").alias("actual")
    )
    preds = native_models.native_forecasts(train, 28)
    rows = evaluate.backtest_rows(preds, test)
    m = {r["model"]: r for r in evaluate.accuracy_metrics(rows, clean, ("seasonal_naive", "snaive_drift")).collect()}
    sn, dr = m["seasonal_naive"], m["snaive_drift"]
    assert (sn["mae"], sn["rmse"], sn["wape_pct"], sn["mape_pct"]) == (609.9, 748.1, 11.99, 12.41)
    assert (dr["mae"], dr["rmse"], dr["wape_pct"], dr["mape_pct"]) == (694.0, 822.3, 13.64, 14.16)


def test_interval_golden_band(spark):
    clean = series(spark, TOTAL_42, col="clean")
    bands = {r["step"]: r for r in forecast.prediction_interval(clean).collect()}
    assert bands[1]["sigma"] == pytest.approx(490.07, abs=0.01)
    assert bands[1]["band"] == pytest.approx(628.07, abs=0.01)
    assert bands[90]["band"] == pytest.approx(2325.93, abs=0.01)


def test_interval_falls_back_on_flat_weeks(spark):
    week = [3, 5, 8, 1, 2, 9, 4]
    clean = series(spark, week * 3, col="clean")
    sig = forecast.interval_sigma(clean).collect()[0]["sigma"]
    sd = (sum((v - sum(week * 3) / 21) ** 2 for v in week * 3) / 20) ** 0.5
    assert sig == pytest.approx(0.15 * sd)


def test_thin_series_forecast_golden(spark):
    tail = [1, 0, 1, 1, 1, 3, 2, 0, 1, 1, 3, 0, 0, 1, 1]
    clean = series(spark, [1] * 40 + tail, col="clean")
    train = clean.select("segment", "date", F.col("clean").alias("y"))
    mean = native_models.seasonal_naive(train, 90).select("segment", "date", "step", F.col("yhat").alias("mean"))
    capped = forecast.cap_forecast(mean, clean)
    days = [START + dt.timedelta(days=55 + i) for i in range(90)]
    factors = train.sparkSession.createDataFrame([(d, 1.0) for d in days], "date date, factor double")
    out = forecast.apply_event_uplift(capped, forecast.prediction_interval(clean), factors).orderBy("date").collect()[:8]
    assert [r["forecast"] for r in out] == [1, 1, 3, 0, 0, 1, 1, 1]
    assert [r["lower_80"] for r in out] == [0, 0, 1, 0, 0, 0, 0, 0]
    assert [r["upper_80"] for r in out] == [3, 3, 5, 2, 2, 4, 4, 4]


def test_overlapping_events_multiply(spark):
    ev = spark.createDataFrame(
        [(1, "a", dt.date(2026, 7, 1), dt.date(2026, 7, 10), 50.0), (2, "b", dt.date(2026, 7, 5), dt.date(2026, 7, 12), 40.0),
         (3, "c", dt.date(2026, 7, 9), dt.date(2026, 7, 2), 30.0)],
        "event_id long, name string, start date, end date, impact_pct double",
    )
    f = {r["date"]: r for r in calendar.event_factor(ev, dt.date(2026, 6, 30), 15).collect()}
    assert f[dt.date(2026, 7, 5)]["factor"] == pytest.approx(2.1)
    assert f[dt.date(2026, 7, 10)]["factor"] == pytest.approx(2.1)
    assert f[dt.date(2026, 7, 11)]["factor"] == pytest.approx(1.4)
    assert f[dt.date(2026, 7, 13)]["factor"] == 1.0 and f[dt.date(2026, 7, 13)]["events"] == 0
    assert f[dt.date(2026, 7, 3)]["events"] == 1


def _no_windows(spark, start, end):
    w = spark.createDataFrame([], "window_start date, window_end date")
    return calendar.flag_cleaning_windows(w, start, end)


def test_constant_residuals_give_zero_z(spark):
    df = series(spark, [100] * 30, start=dt.date(2026, 1, 5))
    audit = cleaning.clean_series_median(df, _no_windows(spark, dt.date(2026, 1, 5), dt.date(2026, 2, 3))).collect()
    assert all(r["robust_z"] == 0 for r in audit)
    assert not any(r["stat_outlier"] for r in audit)


def test_dip_is_replaced_and_flags_exclude_each_other(spark):
    values = [4000 + (i % 7) * 10 for i in range(60)]
    values[30] = 900
    df = series(spark, values, start=dt.date(2026, 1, 5))
    audit = {r["date"]: r for r in cleaning.clean_series_median(df, _no_windows(spark, dt.date(2026, 1, 5), dt.date(2026, 3, 5))).collect()}
    hit = audit[dt.date(2026, 1, 5) + dt.timedelta(days=30)]
    assert hit["stat_outlier"] and hit["clean"] == pytest.approx(hit["baseline"])
    for r in audit.values():
        assert r["stat_outlier"] + r["april_capped"] + r["event_capped"] <= 1


def test_all_zero_holdout_has_no_mape_or_wape(spark):
    values = [5, 6, 7, 8, 9, 10, 11] * 2 + [0] * 7
    rows, metrics = _backtest_metrics(spark, values, 7)
    for r in metrics.collect():
        assert r["mape_pct"] is None and r["wape_pct"] is None
        assert r["error"] is None


def test_ranking_ties_keep_registry_order(spark):
    m = spark.createDataFrame(
        [("s", "seasonal_naive", 1.0, 1.0, 5.0, 10.0, None), ("s", "snaive_drift", 1.0, 1.0, 4.0, 10.0, None),
         ("s", "moving_avg_dow", 1.0, 1.0, 4.0, 9.0, None), ("s", "linreg_calendar", None, None, None, None, "failed")],
        "segment string, model string, mae double, rmse double, wape_pct double, mape_pct double, error string",
    )
    r = {x["model"]: x["rank"] for x in evaluate.rank_models(m, NATIVE_MODELS).collect()}
    assert r == {"moving_avg_dow": 1, "seasonal_naive": 2, "snaive_drift": 3, "linreg_calendar": 4}


def test_half_even_rounding(spark):
    from queuecast.functions import round_half_even

    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,), (9634.5,), (0.125,)], "x double")
    got = [(r[0], r[1]) for r in df.select(round_half_even("x"), round_half_even("x", 2)).collect()]
    assert [g[0] for g in got] == [0.0, 2.0, 2.0, -0.0, 9634.0, 0.0]
    assert math.isclose(got[5][1], 0.12)


def test_linreg_routes_degenerate_driver_to_exact_solver(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(28)]
    train = spark.createDataFrame(
        [("flat", d, float(i % 7 + i), 5.0) for i, d in enumerate(days)]
        + [("varied", d, float(i % 7 + i), float(i * i % 11)) for i, d in enumerate(days)],
        "segment string, date date, y double, orders double",
    )
    fut = spark.createDataFrame(
        [(s, days[-1] + dt.timedelta(days=h), h, 5.0 if s == "flat" else 3.0) for s in ("flat", "varied") for h in (1, 2)],
        "segment string, date date, step int, orders double",
    )
    pred, fallback = native_models.linreg_calendar(train, fut, True)
    assert [r["segment"] for r in fallback.collect()] == ["flat"]
    assert {r["segment"] for r in pred.collect()} == {"varied"}
