"""Reports, publishing and input handling, checked by their laws."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from queuecast.operators import reports
from queuecast.operators import panel as panel_ops
from queuecast.plans import queries as q
from queuecast.plans.run import ForecastRun
from queuecast.sources import actuals
from queuecast.sources.logs import EditLogs

from .conftest import data_dir
from .helpers import assert_same_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(spark, folder):
    return ForecastRun(spark, folder)


def test_forecast_bounds(run):
    f = run.forecast.toPandas()
    assert (f["lower_80"] <= f["forecast"]).all()
    assert (f["lower_80"] >= 0).all()
    assert len(f) == 90 * f["segment"].nunique()


def test_accuracy_table_and_wape_matrix_laws(run):
    t = run.accuracy_table.toPandas()
    assert (t.groupby("segment")["is_winner"].sum() == 1).all()
    assert (t.groupby("segment")["position"].apply(lambda p: sorted(p) == list(range(1, len(p) + 1)))).all()
    m = reports.wape_matrix(run.accuracy_table).toPandas()
    assert ((m["heat"] >= 0) & (m["heat"] <= 1) | m["heat"].isna()).all()
    assert not m[m["wape_pct"].isna()]["is_min"].any()


def test_model_wins_cover_every_candidate(run):
    w = reports.model_wins(run.selection, run.models).toPandas()
    assert len(w) == len(run.models) + 1
    non_total = run.selection.filter(F.col("segment") != "total").count()
    assert w["wins"].sum() == non_total
    assert list(w.sort_values("position")["wins"]) == sorted(w["wins"], reverse=True)


def test_publish_round_trip_and_overwrite(spark, run):
    out = tempfile.mkdtemp(prefix="publish-")
    first = run.publish(out).toPandas()
    assert_same_rows(first, run.forecast.toPandas())
    second = run.publish(out).toPandas()  # a second run replaces the first
    assert_same_rows(second, run.forecast.toPandas())
    summary = spark.read.json(f"{out}/segment_summary")
    assert summary.count() == run.forecast.select("segment").distinct().count()


def test_template_round_trips_through_melt(run):
    ranks = panel_ops.rank_segments(run.panel)
    blank, twin = reports.actuals_template(run.forecast, ranks)
    known = {r["segment"] for r in run.panel.select("segment").distinct().collect()}
    assert actuals.melt_wide_actuals(blank, known).count() == 0
    melted = actuals.melt_wide_actuals(twin, known).toPandas()
    want = run.forecast.filter(F.col("segment") != "total").select(
        "date", "segment", F.col("forecast").alias("contacts")
    ).toPandas()
    assert_same_rows(melted, want)


def test_wide_sheets_make_no_column_object_per_series(spark, monkeypatch):
    made = []
    for name in ("col", "lit"):
        make = getattr(F, name)
        monkeypatch.setattr(F, name, lambda value, make=make: made.append(value) or make(value))
    order = [f"S.{k}-PH-EN" for k in range(40)]
    rows = [(s, day, float(k)) for k, s in enumerate(order) for day in ("2026-07-02", "2026-07-01")]
    forecast = spark.createDataFrame(rows, "segment string, date string, forecast double")
    ranks = spark.createDataFrame([(s, 40 - k) for k, s in enumerate(order)], "segment string, rank int")
    blank, twin = reports.actuals_template(forecast.selectExpr("segment", "CAST(date AS DATE) AS date", "forecast"), ranks)
    assert len(made) < len(order)
    assert blank.columns == twin.columns == ["date", *reversed(order)]
    assert [tuple(r) for r in twin.collect()] == [(d, *map(float, reversed(range(40)))) for d in ("2026-07-01", "2026-07-02")]
    assert [tuple(r) for r in blank.collect()] == [(d, *[None] * 40) for d in ("2026-07-01", "2026-07-02")]


def test_missing_logs_mean_no_data(spark, folder):
    tmp = tempfile.mkdtemp(prefix="inputs-")
    for name in ("voice_feed", "digital_feed", "event_calendar", "cleaning_windows"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(tmp, f"{name}.parquet"))
    with open(os.path.join(tmp, "order_log.csv"), "w") as f:
        f.write("order_date,orders\n")  # a header-only log
    run = ForecastRun(spark, tmp)
    assert run.orders_provided is False
    assert run.forecast.count() == 90 * run.panel.select("segment").distinct().count()
    status = q.input_status(spark, tmp).first()
    assert status["actuals_rows"] == 0 and status["orders_rows"] == 0


def test_import_upload_routes_by_headers(spark, folder, tmp_path):
    logs = EditLogs(spark, str(tmp_path / "logs"))
    report = {r["upload"]: r for r in q.import_upload(spark, folder, logs).collect()}
    stored = {name: log.count() for name, log in logs.tables().items()}
    assert stored == {
        "event_calendar": report["event_calendar"]["rows"], "actual_entries": report["wide_actuals"]["rows"],
        "order_log": report["order_log"]["rows"] + report["actual_entries"]["rows"],
    }
    assert report["event_calendar"]["kind"] == "events"
    assert report["wide_actuals"]["kind"] == "actuals"
    assert report["order_log"]["kind"] == "orders"
    assert report["actual_entries"]["kind"] == "orders"  # it carries an orders column
    ev = pd.read_parquet(os.path.join(folder, "event_calendar.parquet"))
    parses = ev["impact_pct"].map(lambda v: v is None or str(v).strip() == "" or _is_number(v))
    assert report["event_calendar"]["rows"] == int(parses.sum())


def _is_number(v) -> bool:
    try:
        float(str(v).strip())
        return str(v).strip().lower() not in ("nan", "inf", "-inf", "infinity")
    except ValueError:
        return False


def test_queue_forecast_covers_every_queue(spark, folder):
    got = q.queue_forecast(spark, folder).toPandas()
    feeds = pd.concat(pd.read_parquet(os.path.join(folder, f"{t}.parquet"), columns=["queue"]) for t in ("voice_feed", "digital_feed"))
    queues = {str(v).strip() for v in feeds["queue"] if v is not None and str(v).strip()}
    assert set(got["segment"]) == queues | {"total"}
    assert (got.groupby("segment").size() == 90).all()
    assert (got["lower_80"] <= got["forecast"]).all()


def test_forecast_does_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = q.forecast_native(spark, folder).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = q.forecast_native(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b, rel=0, abs_tol=0)


def test_segment_results_do_not_depend_on_other_segments(spark, folder):
    from queuecast.operators import prepare

    full = q.prepare_series(spark, folder).filter(F.col("segment") != "total").toPandas()
    one = full["segment"].iloc[0]
    panel = q.build_daily_panel(spark, folder).filter(F.col("segment") == one)
    alone = prepare.prepare_series(panel).toPandas()
    assert_same_rows(alone, full[full["segment"] == one])


def test_full_run_scores_ten_candidates_and_forecasts_every_series(spark, folder):
    from queuecast.plans import fitted_jobs

    run = fitted_jobs.full_run(spark, folder)
    table = run.accuracy_table.toPandas()
    per_segment = table.groupby("segment")["model"].apply(set)
    nine = {"seasonal_naive", "snaive_drift", "moving_avg_dow", "holt_winters", "sarimax", "theta",
            "linreg_calendar", "gbr_calendar", "prophet"}
    assert all(nine <= models for models in per_segment)
    assert (table.groupby("segment")["is_winner"].sum() == 1).all()
    f = run.forecast.toPandas()
    assert (f.groupby("segment").size() == 90).all()
    assert set(f["segment"]) == set(run.panel.select("segment").distinct().toPandas()["segment"])
    assert (f["lower_80"] <= f["forecast"]).all()


def test_close_removes_only_the_runs_own_folder(spark, folder):
    run = ForecastRun(spark, folder)
    run.panel.count()
    base = run.store.base
    local = base[len("file:"):] if base.startswith("file:") else base
    assert os.path.isdir(local)
    run.close()
    assert not os.path.exists(local)
    kept = tempfile.mkdtemp(prefix="given-")
    from queuecast.storage import TableStore

    TableStore(spark, kept).remove()
    assert os.path.isdir(kept)


def test_pivot_wide_columns_follow_display_order(spark, folder):
    grid = q.pivot_wide(spark, folder)
    ranks = q.rank_segments(spark, folder).orderBy("rank").toPandas()["segment"].tolist()
    assert grid.columns == ["date"] + ranks
    assert grid.count() == 90


def test_segment_summary_matches_its_parts(spark, folder, run):
    got = run.segment_summary.toPandas().set_index("segment")
    panel = run.panel.toPandas()
    audit = run.audit.toPandas()
    fc = run.forecast.toPandas()
    sel = run.selection.toPandas().set_index("segment")

    def half_even(v, d=0):
        return float(np.round(np.round(v * 10**d, 6)) / 10**d)

    for seg, row in got.iterrows():
        assert row["avg_daily_history"] == half_even(panel[panel["segment"] == seg]["value"].dropna().mean(), 1)
        a = audit[audit["segment"] == seg]
        assert row["outliers_normalized"] == int(a["stat_outlier"].sum())
        assert row["april_days_capped"] == int(a["april_capped"].sum())
        assert row["forecast_mean_daily"] == half_even(fc[fc["segment"] == seg]["forecast"].mean())
        assert row["test_winner"] == sel.loc[seg, "test_winner"]
        assert row["forecast_model"] == sel.loc[seg, "forecast_model"]
        assert list(row["ensemble_members"]) == list(sel.loc[seg, "members"])


def test_run_summary_and_forecast_detail(spark, folder, run):
    s = q.run_summary(spark, folder).first()
    panel = run.panel.toPandas()
    assert (s["history_start"], s["history_end"]) == (panel["date"].min(), panel["date"].max())
    assert s["history_days"] == (s["history_end"] - s["history_start"]).days + 1
    assert s["segments"] == panel["segment"].nunique() and s["horizon_days"] == 90
    events = q.parse_event_calendar(spark, folder).orderBy("event_id").toPandas()
    assert [e["name"] for e in s["events"]] == events["name"].tolist()
    detail = q.forecast_detail(spark, folder).toPandas()
    ranks = q.rank_segments(spark, folder).toPandas().set_index("segment")["rank"]
    assert (detail["segment_rank"] == detail["segment"].map(ranks)).all()
    assert len(detail) == run.forecast.count()


def test_wape_matrix_definition(run):
    t = run.accuracy_table.toPandas()
    m = reports.wape_matrix(run.accuracy_table).toPandas().set_index(["segment", "model"])
    for seg, g in t.groupby("segment"):
        w = g.set_index("model")["wape_pct"]
        lo, hi = w.min(), w.max()
        for model, v in w.items():
            row = m.loc[(seg, model)]
            if pd.isna(v):
                assert pd.isna(row["heat"]) and not row["is_min"]
            else:
                assert row["is_min"] == (v == lo)
                assert row["heat"] == pytest.approx(0.0 if hi == lo else (v - lo) / (hi - lo))


def test_model_wins_and_positions_definition(run):
    order = list(run.models) + ["ensemble"]
    sel = run.selection.toPandas()
    counts = sel[sel["segment"] != "total"]["test_winner"].value_counts()
    want = sorted(((m, int(counts.get(m, 0))) for m in order), key=lambda p: (-p[1], order.index(p[0])))
    got = reports.model_wins(run.selection, run.models).toPandas().sort_values("position")
    assert list(zip(got["model"], got["wins"])) == want
    t = run.accuracy_table.toPandas()
    for _, g in t.groupby("segment"):
        exp = sorted(g.itertuples(), key=lambda r: (pd.isna(r.wape_pct), r.wape_pct if not pd.isna(r.wape_pct) else 0,
                                                    order.index(r.model)))
        assert [r.model for r in exp] == g.sort_values("position")["model"].tolist()
