"""Reports over a finished run: leaderboards, win counts, the WAPE grid and summaries.

Every report is a small keyed table derived from the stored back-test, selection and
forecast tables. Windows are partitioned by segment; the only global orderings are
over the model list (a handful of rows) or over the segment list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.config import ENSEMBLE, TOTAL
from queuecast.functions import round_half_even
from queuecast.operators.evaluate import registry

METRIC_COLUMNS = ("mae", "rmse", "wape_pct", "mape_pct")


def candidates(metrics: DataFrame, ensemble: DataFrame, models: Sequence[str]) -> DataFrame:
    """``segment, model, ordinal`` and metrics of every candidate: the models, then the ensemble."""
    reg = registry(metrics.sparkSession, tuple(models) + (ENSEMBLE,))
    native = metrics.select("segment", "model", *METRIC_COLUMNS)
    ens = ensemble.select("segment", F.lit(ENSEMBLE).alias("model"), *METRIC_COLUMNS)
    return native.unionByName(ens).join(F.broadcast(reg), "model")


def accuracy_table(metrics: DataFrame, ensemble: DataFrame, selection: DataFrame, models: Sequence[str]) -> DataFrame:
    """Per segment, candidates by hold-out WAPE (NULL last, ties in candidate order); winner flagged."""
    cands = candidates(metrics, ensemble, models)
    w = Window.partitionBy("segment").orderBy(F.col("wape_pct").asc_nulls_last(), F.col("ordinal"))
    ranked = cands.withColumn("position", F.row_number().over(w).cast("int"))
    out = ranked.join(selection.select("segment", "test_winner"), "segment", "left")
    return out.select(
        "segment", "model", "position", *METRIC_COLUMNS,
        F.coalesce(F.col("model") == F.col("test_winner"), F.lit(False)).alias("is_winner"),
    )


def model_wins(selection: DataFrame, models: Sequence[str]) -> DataFrame:
    """Hold-out wins per candidate over all segments but ``total``; zero-win candidates kept."""
    reg = registry(selection.sparkSession, tuple(models) + (ENSEMBLE,))
    wins = (
        selection.filter(F.col("segment") != TOTAL)
        .groupBy(F.col("test_winner").alias("model"))
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    out = reg.join(wins, "model", "left").withColumn("wins", F.coalesce("wins", F.lit(0)).cast("long"))
    # The candidate list has a handful of rows: a global ordering over it is cheap.
    w = Window.orderBy(F.col("wins").desc(), F.col("ordinal"))
    return out.select("model", "wins", F.row_number().over(w).cast("int").alias("position"))


def wape_matrix(table: DataFrame) -> DataFrame:
    """Segment x model WAPE with the per-segment minimum flagged and a 0-1 heat value."""
    by_seg = Window.partitionBy("segment")
    df = table.select("segment", "model", "wape_pct").withColumn("lo", F.min("wape_pct").over(by_seg)).withColumn(
        "hi", F.max("wape_pct").over(by_seg)
    )
    heat = F.when(F.col("wape_pct").isNull(), F.lit(None).cast("double")).when(
        F.col("hi") == F.col("lo"), F.lit(0.0)
    ).otherwise((F.col("wape_pct") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return df.select(
        "segment", "model", "wape_pct",
        F.coalesce(F.col("wape_pct") == F.col("lo"), F.lit(False)).alias("is_min"),
        heat.alias("heat"),
    )


def segment_summary(panel: DataFrame, audit: DataFrame, selection: DataFrame, forecast: DataFrame) -> DataFrame:
    """One row per forecast segment: history level, cleaning counts, model choice and mean forecast."""
    hist = panel.groupBy("segment").agg(round_half_even(F.avg("value"), 1).alias("avg_daily_history"))
    cleaning = audit.groupBy("segment").agg(
        F.count_if(F.col("stat_outlier")).cast("long").alias("outliers_normalized"),
        F.count_if(F.col("april_capped")).cast("long").alias("april_days_capped"),
    )
    fc = forecast.groupBy("segment").agg(round_half_even(F.avg("forecast")).alias("forecast_mean_daily"))
    sel = selection.select(
        "segment", "forecast_model", "test_winner",
        F.col("winner_wape_pct").alias("test_winner_wape_pct"),
        F.col("winner_mape_pct").alias("test_winner_mape_pct"),
        F.col("members").alias("ensemble_members"),
    )
    out = fc.join(hist, "segment", "left").join(cleaning, "segment", "left").join(sel, "segment", "left")
    return out.select(
        "segment", "avg_daily_history",
        F.coalesce("outliers_normalized", F.lit(0)).cast("long").alias("outliers_normalized"),
        F.coalesce("april_days_capped", F.lit(0)).cast("long").alias("april_days_capped"),
        "forecast_model", "test_winner", "test_winner_wape_pct", "test_winner_mape_pct", "ensemble_members",
        "forecast_mean_daily",
    )


def run_summary(panel: DataFrame, events: DataFrame, orders_provided: bool, horizon: int) -> DataFrame:
    """One row describing the run: span, horizon, orders flag, events used and segment count."""
    rows = panel.select("segment", "date", F.lit(None).cast("struct<event_id:long,e:struct<start:date,end:date,name:string,impact_pct:double>>").alias("ev")).unionByName(
        events.select(
            F.lit(None).cast("string").alias("segment"), F.lit(None).cast("date").alias("date"),
            F.struct("event_id", F.struct("start", "end", "name", "impact_pct").alias("e")).alias("ev"),
        )
    )
    # One aggregate over the panel rows and the event rows together.
    out = rows.agg(
        F.min("date").alias("history_start"),
        F.max("date").alias("history_end"),
        F.count_distinct("segment").cast("long").alias("segments"),
        F.transform(F.array_sort(F.collect_list("ev")), lambda s: s["e"]).alias("events"),
    )
    return out.select(
        "history_start", "history_end",
        (F.datediff("history_end", "history_start") + 1).cast("long").alias("history_days"),
        F.lit(horizon).cast("int").alias("horizon_days"),
        F.lit(bool(orders_provided)).alias("orders_provided"),
        "events", "segments",
    )


def forecast_detail(forecast: DataFrame, ranks: DataFrame) -> DataFrame:
    """Forecast rows with each segment's display rank (sort by date, then rank, to export)."""
    out = forecast.join(ranks.select("segment", F.col("rank").alias("segment_rank")), "segment", "left")
    return out.select("date", "segment", "segment_rank", "forecast", "lower_80", "upper_80")


def _by_date(a, b):
    """Comparator of structs by their ``date`` field (maps inside them have no ordering)."""
    return F.when(a["date"] < b["date"], -1).when(a["date"] > b["date"], 1).otherwise(0)


def series_payload(
    audit: DataFrame,
    split: DataFrame,
    backtest: DataFrame,
    ensemble_rows: DataFrame,
    forecast: DataFrame,
    table: DataFrame,
    history_days: int = 90,
) -> DataFrame:
    """Per segment, date-ordered arrays of recent history, hold-out and forecast, and a metrics map.

    Each array gathers one segment's rows only and is bounded by the calendar
    (history_days, the hold-out and the horizon), never by the data volume.
    """
    latest = Window.partitionBy("segment").orderBy(F.col("date").desc())
    hist = (
        audit.select("segment", "date", "clean")
        .withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") <= history_days)
        .groupBy("segment")
        .agg(F.array_sort(F.collect_list(F.struct("date", round_half_even("clean", 1).alias("value")))).alias("history"))
    )
    preds = backtest.select("segment", "date", "model", "yhat").unionByName(
        ensemble_rows.select("segment", "date", F.lit(ENSEMBLE).alias("model"), round_half_even("p", 1).alias("yhat"))
    )
    per_day = preds.groupBy("segment", "date").agg(F.map_from_entries(F.collect_list(F.struct("model", "yhat"))).alias("predictions"))
    test_days = (
        split.filter("is_test")
        .join(audit.select("segment", "date", "clean"), ["segment", "date"])
        .join(per_day, ["segment", "date"], "left")
        .select(
            "segment", "date", round_half_even("clean", 1).alias("actual"),
            F.coalesce("predictions", F.create_map().cast("map<string,double>")).alias("predictions"),
        )
    )
    bt = test_days.groupBy("segment").agg(
        F.array_sort(F.collect_list(F.struct("date", "actual", "predictions")), _by_date).alias("backtest")
    )
    fc = forecast.groupBy("segment").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "date",
                    F.col("forecast").alias("mean"),
                    F.col("lower_80").alias("lower"),
                    F.col("upper_80").alias("upper"),
                )
            )
        ).alias("forecast")
    )
    met = table.groupBy("segment").agg(
        F.map_from_entries(F.collect_list(F.struct("model", F.struct(*METRIC_COLUMNS)))).alias("metrics")
    )
    out = fc.join(hist, "segment", "left").join(bt, "segment", "left").join(met, "segment", "left")
    return out.select(
        "segment",
        F.coalesce("history", F.array().cast("array<struct<date:date,value:double>>")).alias("history"),
        F.coalesce(
            "backtest", F.array().cast("array<struct<date:date,actual:double,predictions:map<string,double>>>")
        ).alias("backtest"),
        "forecast",
        F.coalesce(
            "metrics",
            F.create_map().cast("map<string,struct<mae:double,rmse:double,wape_pct:double,mape_pct:double>>"),
        ).alias("metrics"),
    )


def pivot_wide(series: DataFrame, ranks: DataFrame, value: str = "value", with_total: bool = True) -> DataFrame:
    """Date x segment grid of ``value`` with columns in display order (total first).

    For spreadsheet export: the column list is the segment list (collected from the
    ranking, one row per segment), so this suits a bounded number of series.
    """
    order = [r["segment"] for r in ranks.orderBy("rank").select("segment").collect()]
    if not with_total:
        order = [s for s in order if s != TOTAL]
    # The pivot gives its columns in this order; choosing each by name again takes longer than the pivot itself.
    return series.groupBy("date").pivot("segment", order).agg(F.first(value)).orderBy("date")


def actuals_template(forecast: DataFrame, ranks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A blank actuals sheet for the forecast days and its twin holding the forecast.

    Both have a ``date`` text column and one column per segment (total excluded) in
    display order. The blank sheet's cells are NULL; filled in and read back with
    :func:`queuecast.sources.actuals.melt_wide_actuals`, it becomes keyed actuals.
    """
    twin = pivot_wide(forecast, ranks, "forecast", with_total=False)
    twin = twin.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    # As text: a Column object for each of thousands of series takes far longer to make than to parse.
    names = [c.replace("`", "``") for c in twin.columns[1:]]
    return twin.selectExpr("date", *[f"CAST(NULL AS STRING) AS `{c}`" for c in names]), twin
