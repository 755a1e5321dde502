"""The daily forecasting run as one lazily built chain of Spark stages.

``ForecastRun`` builds each stage on first use and writes the ones many branches read
(panel, cleaning audit, back-test, metrics, forecast) to the run's table folder, which
cuts their lineage: later stages and lost executors restart from those files instead
of re-reading the raw feeds.

Two cleaning modes exist: ``"median"`` cleans every series against the rolling
median baseline; ``"run"`` uses the robust STL baseline for regular series and the
median for thin ones, as the full run does.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.config import NATIVE_MODELS, ForecastConfig
from queuecast.operators import calendar, cleaning, driver, evaluate, fitted, forecast, native_models, panel, prepare, reports
from queuecast.sources import InputTables
from queuecast.sources.calendar import parse_event_calendar
from queuecast.storage import TableStore

# Models computed by Spark expressions; every other model runs in the grouped fit.
EXPRESSION_MODELS = ("seasonal_naive", "snaive_drift", "moving_avg_dow")


class ForecastRun:
    """All stages of one run over the tables in ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        config: ForecastConfig = ForecastConfig(),
        models: Sequence[str] = NATIVE_MODELS,
        cleaning_mode: str = "median",
        store: TableStore | None = None,
        inputs: InputTables | None = None,
        entries: DataFrame | None = None,
        volume: DataFrame | None = None,
    ):
        """``entries`` replaces the keyed-actuals table; ``volume`` replaces the daily feed
        sums (``segment, date, volume``), e.g. a table a stream keeps up to date, so the
        raw feeds are not scanned again."""
        self.spark = spark
        self.config = config
        self.models = tuple(models)
        self.cleaning_mode = cleaning_mode
        self.inputs = inputs or InputTables(spark, path)
        self.store = store or TableStore(spark)
        self._entries = entries
        self._volume = volume

    def only(self, segments: DataFrame) -> ForecastRun:
        """This run for some of its series; the history's span, orders and events stay those of all."""
        part = ForecastRun(
            self.spark, self.inputs.path, self.config, self.models, self.cleaning_mode, inputs=self.inputs)
        part.span = self.span
        part.panel = self.panel.join(segments, "segment", "left_semi")
        return part

    # ---- panel -------------------------------------------------------------
    @cached_property
    def entries(self) -> DataFrame:
        return self._entries if self._entries is not None else self.inputs.actual_entries

    @cached_property
    def volume(self) -> DataFrame:
        if self._volume is not None:
            return self._volume
        return panel.daily_volume(self.inputs.feeds, self.config.channel_codes)

    @cached_property
    def observed(self) -> DataFrame:
        """Feed sums with keyed actuals upserted, written once: the only stage reading raw feeds."""
        return self.store.write(panel.overlay_actuals(self.volume, self.entries), "observed")

    @cached_property
    def span(self):
        return panel.history_span(self.observed)

    @property
    def start(self):
        return self.span[0]

    @property
    def end(self):
        return self.span[1]

    @cached_property
    def panel(self) -> DataFrame:
        dense = panel.densify(self.observed, self.start, self.end)
        return self.store.write(panel.with_total(dense), "panel")

    # ---- preparation ---------------------------------------------------------
    @cached_property
    def filled(self) -> DataFrame:
        return prepare.fill_missing_days(self.panel, self.config)

    @cached_property
    def trimmed(self) -> DataFrame:
        return prepare.trim_launch(self.filled, self.config)

    @cached_property
    def prepared(self) -> DataFrame:
        return self.store.write(self.trimmed.select("segment", "date", "value"), "prepared")

    @cached_property
    def profile(self) -> DataFrame:
        return prepare.series_profile(self.prepared, self.panel, self.config)

    @cached_property
    def window_flags(self) -> DataFrame:
        return calendar.flag_cleaning_windows(self.inputs.cleaning_windows, self.start, self.end, self.config)

    # ---- cleaning --------------------------------------------------------------
    @cached_property
    def span_length(self) -> int:
        return calendar.span_length(self.start, self.end)

    @cached_property
    def median_audit(self) -> DataFrame:
        return cleaning.clean_series_median(self.prepared, self.window_flags, self.config, self.span_length)

    @cached_property
    def audit(self) -> DataFrame:
        """Unrounded cleaning audit of every series; models train on its ``clean``."""
        if self.cleaning_mode == "median":
            audit = self.median_audit
        else:
            audit = cleaning.clean_history(
                self.prepared, self.window_flags, self.profile, self.config, self.span_length
            )
        return self.store.write(audit, "cleaning_audit")

    @cached_property
    def clean(self) -> DataFrame:
        return self.audit.select("segment", "date", "clean")

    # ---- driver ----------------------------------------------------------------
    @cached_property
    def driver(self) -> DataFrame:
        return driver.daily_driver(self.inputs.order_log, self.start, self.end)

    @cached_property
    def orders_provided(self) -> bool:
        return self.inputs.order_log.limit(1).count() > 0

    @cached_property
    def aligned(self) -> DataFrame:
        days = driver.driver_span(self.inputs.order_log, self.start, self.end)
        return driver.align_driver(self.prepared, self.driver, days)

    @cached_property
    def future_driver(self) -> DataFrame:
        return driver.extend_driver(self.driver, self.end, self.config)

    @cached_property
    def events(self) -> DataFrame:
        return parse_event_calendar(self.inputs.event_calendar)

    @cached_property
    def factors(self) -> DataFrame:
        return calendar.event_factor(self.events, self.end, self.config.horizon)

    # ---- back-test ---------------------------------------------------------------
    @cached_property
    def split(self) -> DataFrame:
        return evaluate.holdout_split(self.audit, self.config)

    @cached_property
    def holdout(self) -> DataFrame:
        """``segment, date, y, is_test, step[, orders]``: cleaned values split for the back-test,
        with the driver attached, written once; every fit input is a filtered read of it."""
        df = self.clean.select("segment", "date", F.col("clean").alias("y")).join(self.split, ["segment", "date"])
        step = F.row_number().over(Window.partitionBy("segment", "is_test").orderBy("date"))
        df = df.withColumn("step", F.when(F.col("is_test"), step).cast("int")).drop("short")
        if self.orders_provided:
            df = df.join(self.aligned, ["segment", "date"], "left")
        return self.store.write(df, "holdout")

    @cached_property
    def _split_parts(self):
        h = self.holdout
        extra = ["orders"] if self.orders_provided else []
        train = h.filter(~F.col("is_test")).select("segment", "date", "y", *extra)
        test = h.filter(F.col("is_test")).select("segment", "date", "step", F.col("y").alias("actual"), *extra)
        steps = test.groupBy("segment").agg(F.count(F.lit(1)).cast("int").alias("steps"))
        return train, test, steps

    def _predictions(
        self, name: str, train: DataFrame, future: DataFrame, steps, segments: DataFrame | None = None,
        models: Sequence[str] | None = None, wants: DataFrame | None = None,
    ):
        """Predictions of ``models`` (default: the run's), and error rows of failed grouped fits.

        ``wants`` (``segment, models``) limits the grouped fits of each segment."""
        models = tuple(models or self.models)
        parts = []
        expr = [m for m in models if m in EXPRESSION_MODELS]
        if expr:
            parts.append(native_models.native_forecasts(train, steps, self.config).filter(F.col("model").isin(expr)))
        tr, fu = train, future
        if segments is not None:
            tr = tr.join(segments, "segment", "left_semi")
            fu = fu.join(segments, "segment", "left_semi")
        use_driver = self.orders_provided
        grouped = [m for m in models if m not in EXPRESSION_MODELS and m != "linreg_calendar"]
        fits = []
        if "linreg_calendar" in models:
            coef = self.store.write(
                native_models.linreg_coefficients(tr, fu, use_driver, self.config), f"{name}_linreg"
            )
            parts.append(native_models.linreg_predict(coef, fu, use_driver))
            fallback = coef.filter(~F.col("well")).select("segment")
            if not fallback.isEmpty():
                fits.append(fitted.grouped_fit(
                    tr.join(fallback, "segment", "left_semi"), fu.join(fallback, "segment", "left_semi"),
                    ["linreg_calendar"], use_driver, self.config,
                ))
        if grouped:
            fits.append(fitted.grouped_fit(tr, fu, grouped, use_driver, self.config, wants))
        errors = None
        if fits:
            fit = fits[0] if len(fits) == 1 else fits[0].unionByName(fits[1])
            fit = self.store.write(fit, name)
            parts.append(fit.filter(F.col("error").isNull()).drop("error"))
            errors = fit.filter(F.col("error").isNotNull()).select("segment", "model", "error")
        preds = parts[0]
        for p in parts[1:]:
            preds = preds.unionByName(p)
        return preds, errors

    @cached_property
    def _backtest(self):
        train, test, steps = self._split_parts
        future = test.drop("actual")
        preds, errors = self._predictions("backtest_fits", train, future, steps)
        rows = self.store.write(evaluate.backtest_rows(preds, test.drop("orders")), "backtest")
        return rows, errors

    @cached_property
    def backtest(self) -> DataFrame:
        """Day-by-day hold-out predictions ``segment, model, date, step, actual, yhat``."""
        return self._backtest[0].select("segment", "model", "date", "step", "actual", "yhat")

    @cached_property
    def metrics(self) -> DataFrame:
        rows, errors = self._backtest
        m = evaluate.accuracy_metrics(rows, self.clean, self.models, errors)
        return self.store.write(m, "metrics")

    @cached_property
    def ranks(self) -> DataFrame:
        return evaluate.rank_models(self.metrics, self.models)

    @cached_property
    def _ensemble(self):
        return evaluate.topk_ensemble(self.ranks, self._backtest[0])

    @cached_property
    def ensemble(self) -> DataFrame:
        return self._ensemble[0]

    @cached_property
    def ensemble_rows(self) -> DataFrame:
        return self._ensemble[1]

    @cached_property
    def selection(self) -> DataFrame:
        sel = evaluate.select_model(self.ranks, self.metrics, self.ensemble, self.profile, self.models)
        return self.store.write(sel, "selection")

    # ---- forward forecast ------------------------------------------------------------
    @cached_property
    def forward_train(self) -> DataFrame:
        """All cleaned days as training rows, with the driver attached."""
        return self.holdout.select("segment", "date", "y", *(["orders"] if self.orders_provided else []))

    @cached_property
    def forward_days(self) -> DataFrame:
        """``segment, step, date[, orders]``: the horizon days after each series' last day."""
        h = self.config.horizon
        future = self.forward_train.groupBy("segment").agg(F.max("date").alias("_o")).select(
            "segment", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"), "_o"
        ).select("segment", "step", F.date_add("_o", F.col("step")).alias("date"))
        if self.orders_provided:
            future = future.join(F.broadcast(self.future_driver.select("date", "orders")), "date", "left")
        return future

    def forward_predictions(
        self, models: Sequence[str], segments: DataFrame | None = None, wants: DataFrame | None = None
    ) -> DataFrame:
        """90-day forecasts of ``models`` refitted on every cleaned day (only ``segments`` if given,
        and only the models ``wants`` lists for a segment, if given)."""
        preds, _ = self._predictions(
            "forward_" + "_".join(models), self.forward_train, self.forward_days, self.config.horizon, segments,
            models, wants,
        )
        return preds

    @cached_property
    def forward_models(self) -> DataFrame:
        """Forecasts of the models each segment's forward forecast needs, on all cleaned days."""
        needs = self.selection.select(
            "segment",
            F.explode(F.array_union(F.array("forecast_model"), F.coalesce("members", F.array().cast("array<string>")))).alias("model"),
        )
        grouped = [m for m in self.models if m not in EXPRESSION_MODELS]
        if not grouped:
            return self.forward_predictions(self.models)
        # Only the winner or the ensemble members of a series are refitted.
        fits = needs.filter(F.col("model").isin(grouped))
        wants = self.store.write(fits.groupBy("segment").agg(F.collect_set("model").alias("models")), "forward_wants")
        return self.forward_predictions(self.models, wants.select("segment"), wants)

    @cached_property
    def refit(self) -> DataFrame:
        return forecast.combine_selected(self.forward_models, self.selection)

    @cached_property
    def capped(self) -> DataFrame:
        return forecast.cap_forecast(self.refit, self.clean, self.config)

    @cached_property
    def bands(self) -> DataFrame:
        return forecast.prediction_interval(self.clean, self.config)

    @cached_property
    def forecast(self) -> DataFrame:
        out = forecast.apply_event_uplift(self.capped, self.bands, self.factors, self.config)
        return self.store.write(out, "forecast")

    def close(self) -> None:
        """Remove the stage tables this run wrote (its own folder only), after the last read."""
        self.store.remove()

    # ---- reports -----------------------------------------------------------------------
    @cached_property
    def accuracy_table(self) -> DataFrame:
        return reports.accuracy_table(self.metrics, self.ensemble, self.selection, self.models)

    @cached_property
    def segment_summary(self) -> DataFrame:
        return reports.segment_summary(self.panel, self.audit, self.selection, self.forecast)

    @cached_property
    def run_summary(self) -> DataFrame:
        return reports.run_summary(self.panel, self.events, self.orders_provided, self.config.horizon)

    @cached_property
    def series_payload(self) -> DataFrame:
        return reports.series_payload(
            self.audit, self.split, self.backtest, self.ensemble_rows, self.forecast, self.accuracy_table
        )

    def publish(self, out_dir: str | None = None) -> DataFrame:
        """Write the run's files and return the forecast read back from its per-series files.

        Daily history is one table; the cleaning audit and the forecast are written one
        folder per series (``segment=<code>``), so the segment comes back from the path.
        Summaries are JSON lines, one per series. Every write replaces the previous run's files.
        """
        kind = "-".join((self.cleaning_mode, *self.models))
        out = (out_dir or publish_dir(self.spark, self.inputs.path, kind)).rstrip("/")
        self.panel.write.mode("overwrite").parquet(f"{out}/daily_history")
        per_series = [("cleaning", cleaning.rounded_audit(self.audit)), ("forecast", self.forecast)]
        for name, df in per_series:
            df.repartition("segment").write.mode("overwrite").partitionBy("segment").parquet(f"{out}/{name}")
        self.segment_summary.write.mode("overwrite").json(f"{out}/segment_summary")
        self.series_payload.write.mode("overwrite").json(f"{out}/series_payload")
        self.run_summary.coalesce(1).write.mode("overwrite").json(f"{out}/run_summary")
        return read_forecast_files(self.spark, f"{out}/forecast")


FORECAST_FILE_SCHEMA = (
    "date date, forecast double, lower_80 double, upper_80 double, event_factor double, segment string"
)


def publish_dir(spark: SparkSession, input_path: str, kind: str) -> str:
    """Where runs of one kind (cleaning and models) over ``input_path`` publish, under the checkpoint folder."""
    from queuecast.storage import storage_root

    tag = re.sub(r"[^A-Za-z0-9._-]+", "_", input_path.strip("/"))
    return f"{storage_root(spark)}/published/{tag}/{kind}"


def read_forecast_files(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows of every per-series file under ``folder``, the segment taken from each path."""
    df = spark.read.schema(FORECAST_FILE_SCHEMA).parquet(folder)
    return df.select("segment", "date", "forecast", "lower_80", "upper_80", "event_factor")
