"""Named jobs over a folder of input tables: each takes ``(spark, path)`` and returns a DataFrame.

``path`` holds the input tables as ``<path>/<name>.parquet``. Each job builds the run
stages it needs through :class:`queuecast.plans.run.ForecastRun`, which writes the
stages many branches read to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions import header_segment_code
from queuecast.config import ForecastConfig
from queuecast.operators import cleaning, driver, native_models, panel, reports
from queuecast.plans.run import ForecastRun
from queuecast.sources import InputTables, actuals, uploads
from queuecast.sources.logs import EditLogs
from queuecast.sources.tables import LOG_SCHEMAS
from queuecast.sources.calendar import parse_event_calendar as parse_calendar


def _run(spark: SparkSession, path: str, **kw) -> ForecastRun:
    return ForecastRun(spark, path, **kw)


def _known_codes(run: ForecastRun, headers: list[str]) -> set[str]:
    """The header codes that name a panel segment or TOTAL.

    Only the spreadsheet's headers (a few columns) are matched against the panel's
    segments, with a semi-join; the segment list itself never reaches the driver.
    """
    codes = sorted({header_segment_code(h) for h in headers})
    if not codes:
        return set()
    cand = run.spark.createDataFrame([(c,) for c in codes], "code string")
    segments = run.panel.select(F.upper("segment").alias("code")).distinct()
    hits = {r["code"] for r in cand.join(segments, "code", "left_semi").collect()}
    return hits | ({"TOTAL"} & set(codes))


def melt_known(run: ForecastRun, wide: DataFrame) -> DataFrame:
    """Long actual rows of a wide sheet, for the columns that name a segment of ``run``."""
    return actuals.melt_wide_actuals(wide, _known_codes(run, wide.columns))


# ---- raw feeds and the daily panel -------------------------------------------------
def segment_codes(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct raw (channel, country) spelling of both feeds and the segment it maps to."""
    return panel.segment_codes(InputTables(spark, path).feeds)


def contact_count_values(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct raw contacts text of both feeds and the count it is read as."""
    return panel.contact_count_values(InputTables(spark, path).feeds)


def daily_volume(spark: SparkSession, path: str) -> DataFrame:
    """Contacts and feed rows per segment and day, before overlay, fill or cleaning."""
    return panel.daily_volume(InputTables(spark, path).feeds)


def build_daily_panel(spark: SparkSession, path: str) -> DataFrame:
    """Daily panel of every segment and total over the observed span, keyed actuals overlaid."""
    return _run(spark, path).panel


def rank_segments(spark: SparkSession, path: str) -> DataFrame:
    """Display order of the series: total first, then by lifetime volume."""
    return panel.rank_segments(_run(spark, path).panel)


def series_profile(spark: SparkSession, path: str) -> DataFrame:
    """Length, means, positive days and thin-series flags of every prepared series."""
    return _run(spark, path).profile


def input_status(spark: SparkSession, path: str) -> DataFrame:
    """Row counts of the editable inputs and the number of events still ahead."""
    run = _run(spark, path)
    tables = run.inputs
    # One pass over the tagged rows of all three logs and the parsed calendar.
    tagged = (
        tables.actual_entries.select(F.lit("a").alias("k"))
        .unionByName(tables.order_log.select(F.lit("o").alias("k")))
        .unionByName(tables.event_calendar.select(F.lit("e").alias("k")))
        .unionByName(run.events.filter(F.col("end") >= F.lit(run.end)).select(F.lit("u").alias("k")))
    )
    return tagged.agg(
        *[F.count_if(F.col("k") == t).cast("long").alias(n) for t, n in
          (("a", "actuals_rows"), ("o", "orders_rows"), ("e", "event_rows"), ("u", "upcoming_events"))]
    )


# ---- inputs: calendars, driver, actuals ---------------------------------------------
def parse_event_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The raw event calendar as typed intervals with a numeric uplift."""
    return parse_calendar(InputTables(spark, path).event_calendar)


def event_factor(spark: SparkSession, path: str) -> DataFrame:
    """Event uplift factor of each forecast day."""
    return _run(spark, path).factors


def flag_cleaning_windows(spark: SparkSession, path: str) -> DataFrame:
    """History days inside cleaning windows, and promo-month days."""
    return _run(spark, path).window_flags


def daily_driver(spark: SparkSession, path: str) -> DataFrame:
    """One orders value per day over the span of orders and history."""
    return _run(spark, path).driver


def align_driver(spark: SparkSession, path: str) -> DataFrame:
    """The orders driver on every day of every prepared series."""
    return _run(spark, path).aligned


def extend_driver(spark: SparkSession, path: str) -> DataFrame:
    """The orders driver over the forecast days: known values or same-weekday projections."""
    return _run(spark, path).future_driver


def melt_wide_actuals(spark: SparkSession, path: str) -> DataFrame:
    """The wide spreadsheet of actuals as long ``date, segment, contacts`` rows."""
    run = _run(spark, path)
    return melt_known(run, run.inputs.wide_actuals)


def _edited_logs(run: ForecastRun, logs: EditLogs | None, *given: str) -> EditLogs:
    """``logs``, or new ones in the run's own folder that begin with the ``given`` input tables."""
    if logs is None:
        logs = EditLogs(run.spark, run.store.path("logs"))
        with logs.edit() as draft:
            for name in given:
                draft.replace(name, run.inputs.table(name))
    return logs


def append_inputs(spark: SparkSession, path: str, logs: EditLogs | None = None, edit: str = "append_inputs") -> DataFrame:
    """Append keyed entries to the actuals log and their orders to the orders log; returns the orders log.

    Give stored ``logs`` to let the next run start from them. Entries that were appended under the id ``edit``
    before are not appended again.
    """
    run = _run(spark, path)
    logs = _edited_logs(run, logs, "order_log")
    with logs.edit(edit) as draft:
        draft.key_actuals(run.inputs.actual_entries)
    return logs.tables()["order_log"].select("order_date", "orders")


# Names removed by the calendar-edit job.
DELETED_EVENT_NAMES = ("Price Update Notice", "Summer Promo", "No Such Event")


def delete_events(
    spark: SparkSession, path: str, names: tuple[str, ...] = DELETED_EVENT_NAMES, logs: EditLogs | None = None
) -> DataFrame:
    """Remove calendar rows by exact name from the stored ``logs``; report the rows removed per name."""
    run = _run(spark, path)
    with _edited_logs(run, logs, "event_calendar").edit() as draft:
        return draft.delete_events(names)


def import_upload(spark: SparkSession, path: str, logs: EditLogs | None = None, edit: str = "import_upload") -> DataFrame:
    """Classify the input tables, uploaded as files, and append each one's rows to the matching log.

    All uploads are stored as one edit, in ``logs`` if they are given: either every log has its rows or none.
    """
    run = _run(spark, path)
    tables = {
        name: uploads.as_upload(run.inputs.table(name), renames) for name, renames in uploads.UPLOAD_HEADERS.items()
    }
    known = _known_codes(run, [c for df in tables.values() for c in df.columns])
    report, imported = uploads.import_upload(tables, known)
    report = run.store.write(report, "upload_report")
    with _edited_logs(run, logs, "actual_entries", "order_log", "event_calendar").edit(edit) as draft:
        for row in report.where("kind IS NOT NULL").collect():
            draft.append_upload(row["kind"], imported[row["upload"]])
    return report


# ---- preparation and cleaning ------------------------------------------------------
def fill_missing_days(spark: SparkSession, path: str) -> DataFrame:
    """Missing days filled from same-weekday medians, then bridged linearly."""
    return _run(spark, path).filled


def trim_launch(spark: SparkSession, path: str) -> DataFrame:
    """Each series cut to start at its launch; total kept whole."""
    return _run(spark, path).trimmed.select("segment", "date", "value", "launch_date")


def prepare_series(spark: SparkSession, path: str) -> DataFrame:
    """Filled and launch-trimmed daily series."""
    return _run(spark, path).prepared


def clean_series_median(spark: SparkSession, path: str) -> DataFrame:
    """Outlier cleaning of every series against the rolling-median baseline, unrounded audit."""
    return _run(spark, path).audit


def clean_history_thin(spark: SparkSession, path: str) -> DataFrame:
    """The published cleaning audit of the thin series, which always use the median baseline."""
    run = _run(spark, path)
    thin = run.profile.filter("thin_cleaning").select("segment")
    return cleaning.rounded_audit(run.median_audit.join(thin, "segment", "left_semi"))


# ---- native models and the back-test -------------------------------------------------
#: Weekday means and the regression also serve series shorter than a week; only a back-test needs one.
ANY_LENGTH = ForecastConfig(min_train_days=1)


def _forward(run: ForecastRun, model: str) -> DataFrame:
    train = run.clean.select("segment", "date", F.col("clean").alias("y"))
    fn = {
        "seasonal_naive": native_models.seasonal_naive,
        "snaive_drift": native_models.snaive_drift,
    }[model]
    return fn(train, run.config.horizon, run.config)


def seasonal_naive(spark: SparkSession, path: str) -> DataFrame:
    """90-day forecast repeating each series' last week."""
    return _forward(_run(spark, path), "seasonal_naive")


def snaive_drift(spark: SparkSession, path: str) -> DataFrame:
    """90-day seasonal naive forecast plus the last week-on-week drift."""
    return _forward(_run(spark, path), "snaive_drift")


def moving_avg_dow(spark: SparkSession, path: str) -> DataFrame:
    """90-day forecast from the mean of the last four same-weekday values."""
    run = _run(spark, path)
    train = run.clean.select("segment", "date", F.col("clean").alias("y"))
    return native_models.moving_avg_dow(train, run.config.horizon, ANY_LENGTH)


def linreg_calendar(spark: SparkSession, path: str) -> DataFrame:
    """90-day least-squares forecast on weekday, trend and orders features."""
    run = ForecastRun(spark, path, ANY_LENGTH)
    return run.forward_predictions(("linreg_calendar",))


def auto_log_drift(spark: SparkSession, path: str) -> DataFrame:
    """snaive_drift fitted on raw or log1p values, chosen by an inner validation."""
    run = _run(spark, path)
    train = run.clean.select("segment", "date", F.col("clean").alias("y"))
    return native_models.auto_log_drift(train, run.config.horizon, run.config)


def calendar_features(spark: SparkSession, path: str) -> DataFrame:
    """Weekday indicators, time trend and orders of every cleaned series day."""
    run = _run(spark, path)
    return driver.calendar_features(run.clean, run.aligned)


def holdout_split(spark: SparkSession, path: str) -> DataFrame:
    """Hold-out days of every cleaned series."""
    return _run(spark, path).split


def backtest_native(spark: SparkSession, path: str) -> DataFrame:
    """Day-by-day hold-out predictions of the native models next to the actuals."""
    return _run(spark, path).backtest


def accuracy_metrics(spark: SparkSession, path: str) -> DataFrame:
    """MAE, RMSE, WAPE and MAPE of every native model on every series."""
    return _run(spark, path).metrics


def rank_models(spark: SparkSession, path: str) -> DataFrame:
    """Models of each series ranked by hold-out score."""
    return _run(spark, path).ranks.select("segment", "model", "score", "rank")


def topk_ensemble(spark: SparkSession, path: str) -> DataFrame:
    """The better of the top-2 and top-3 model averages on the hold-out."""
    return _run(spark, path).ensemble


def select_model(spark: SparkSession, path: str) -> DataFrame:
    """Hold-out winner and forecast model of every series."""
    return _run(spark, path).selection


# ---- forward forecast --------------------------------------------------------------
def refit_selected(spark: SparkSession, path: str) -> DataFrame:
    """The chosen model refitted on all cleaned days, 90 days ahead."""
    return _run(spark, path).refit


def cap_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Projected means clipped to 1.5 times the recent peak."""
    return _run(spark, path).capped


def prediction_interval(spark: SparkSession, path: str) -> DataFrame:
    """Half-width of the 80% interval per series and step."""
    return _run(spark, path).bands


def apply_event_uplift(spark: SparkSession, path: str) -> DataFrame:
    """Published forecast: uplifted, bounded and rounded."""
    return _run(spark, path).forecast


def forecast_native(spark: SparkSession, path: str) -> DataFrame:
    """The daily forecast job on the native models, writing its stage tables."""
    return _run(spark, path).forecast


def queue_forecast(spark: SparkSession, path: str) -> DataFrame:
    """The native 90-day forecast of every queue (one series per queue name, plus total).

    Keyed actuals are keyed by segment, not queue, so this run uses the feeds alone.
    """
    inputs = InputTables(spark, path)
    no_entries = spark.createDataFrame([], LOG_SCHEMAS["actual_entries"])
    run = ForecastRun(spark, path, inputs=inputs, entries=no_entries, volume=panel.queue_volume(inputs.queue_feeds))
    return run.forecast


# ---- reports -------------------------------------------------------------------------
def forecast_detail(spark: SparkSession, path: str) -> DataFrame:
    """Forecast rows with each series' display rank."""
    run = _run(spark, path)
    return reports.forecast_detail(run.forecast, panel.rank_segments(run.panel))


def pivot_wide(spark: SparkSession, path: str) -> DataFrame:
    """The forecast as a date x segment grid in display order, for spreadsheets."""
    run = _run(spark, path)
    return reports.pivot_wide(run.forecast, panel.rank_segments(run.panel), "forecast")


def actuals_template(spark: SparkSession, path: str) -> DataFrame:
    """Blank actuals sheet over the forecast days, one column per segment."""
    run = _run(spark, path)
    return reports.actuals_template(run.forecast, panel.rank_segments(run.panel))[0]


def accuracy_table(spark: SparkSession, path: str) -> DataFrame:
    """Per-series leaderboard of candidates by hold-out WAPE, winner marked."""
    return _run(spark, path).accuracy_table


def model_wins(spark: SparkSession, path: str) -> DataFrame:
    """Series won by each candidate, total excluded."""
    run = _run(spark, path)
    return reports.model_wins(run.selection, run.models)


def wape_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Segment x model WAPE grid with best cells and heat values."""
    return reports.wape_matrix(_run(spark, path).accuracy_table)


def segment_summary(spark: SparkSession, path: str) -> DataFrame:
    """One summary row per forecast series."""
    return _run(spark, path).segment_summary


def run_summary(spark: SparkSession, path: str) -> DataFrame:
    """One row describing the run."""
    return _run(spark, path).run_summary


def series_payload(spark: SparkSession, path: str) -> DataFrame:
    """Per-series dashboard payload of nested, date-ordered values."""
    return _run(spark, path).series_payload


def write_run_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Publish a run's files and read the per-series forecast files back."""
    return _run(spark, path).publish()


__all__ = [
    "accuracy_metrics", "accuracy_table", "align_driver", "append_inputs", "apply_event_uplift",
    "auto_log_drift", "backtest_native", "build_daily_panel", "calendar_features", "cap_forecast",
    "clean_history_thin", "clean_series_median", "contact_count_values", "daily_driver", "daily_volume",
    "delete_events", "event_factor", "extend_driver", "fill_missing_days", "flag_cleaning_windows",
    "forecast_detail", "forecast_native", "holdout_split", "import_upload", "input_status",
    "linreg_calendar", "melt_wide_actuals", "model_wins", "moving_avg_dow", "parse_event_calendar",
    "prediction_interval", "prepare_series", "rank_models", "rank_segments", "refit_selected",
    "run_summary", "seasonal_naive", "segment_codes", "segment_summary", "select_model",
    "series_payload", "series_profile", "snaive_drift", "topk_ensemble", "trim_launch",
    "wape_matrix", "write_run_outputs", "pivot_wide", "actuals_template",
    "queue_forecast",
]
