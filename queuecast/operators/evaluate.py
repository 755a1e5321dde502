"""Back-test, accuracy metrics, ranking, the top-k ensemble and model selection.

All tables are keyed by segment (and model); every window is partitioned by segment.
Scores are rounded like published metrics before they are compared, so the ranking
is the one a reader of the metrics would make.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.config import ENSEMBLE, ForecastConfig
from queuecast.functions import round_half_even


def holdout_split(clean: DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """``segment, date, is_test, short``: the last 28 days, or ``max(7, n // 4)`` when n < 49."""
    by_seg = Window.partitionBy("segment")
    latest = Window.partitionBy("segment").orderBy(F.col("date").desc())
    n = F.count(F.lit(1)).over(by_seg)
    df = clean.select("segment", "date").withColumn("_n", n).withColumn("_rn", F.row_number().over(latest))
    test_days = F.when(F.col("_n") >= config.short_series_days, F.lit(config.holdout_days)).otherwise(
        F.greatest(F.lit(config.season), F.floor(F.col("_n") / 4).cast("int"))
    )
    return df.select(
        "segment", "date",
        (F.col("_rn") <= test_days).alias("is_test"),
        (F.col("_n") < config.short_series_days).alias("short"),
    )


def split_series(clean: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(train, test, steps)``: training rows ``segment, date, y``, test rows ``segment, date, step,
    actual`` and the per-segment number of test days."""
    df = clean.select("segment", "date", F.col("clean").alias("y")).join(split, ["segment", "date"])
    train = df.filter(~F.col("is_test")).select("segment", "date", "y")
    test = df.filter(F.col("is_test")).withColumn(
        "step", F.row_number().over(Window.partitionBy("segment").orderBy("date")).cast("int")
    ).select("segment", "date", "step", F.col("y").alias("actual"))
    steps = test.groupBy("segment").agg(F.count(F.lit(1)).cast("int").alias("steps"))
    return train, test, steps


def backtest_rows(preds: DataFrame, test: DataFrame) -> DataFrame:
    """``segment, model, date, step, actual, p, yhat``: p floored at 0, yhat = p to 1 place."""
    joined = preds.select("segment", "model", "step", "yhat").join(test, ["segment", "step"])
    p = F.greatest(F.col("yhat"), F.lit(0.0))
    return joined.select(
        "segment", "model", "date", "step", "actual", p.alias("p"), round_half_even(p, 1).alias("yhat")
    )


def _metric_aggs(pred: str) -> list[Column]:
    e = F.col("actual") - F.col(pred)
    abs_sum = F.sum(F.abs(F.col("actual")))
    mape = F.avg(F.when(F.abs(F.col("actual")) >= 1, F.abs(e) / F.abs(F.col("actual"))))
    return [
        round_half_even(F.avg(F.abs(e)), 1).alias("mae"),
        round_half_even(F.sqrt(F.avg(e * e)), 1).alias("rmse"),
        round_half_even(F.when(abs_sum != 0, F.lit(100.0) * F.sum(F.abs(e)) / abs_sum), 2).alias("wape_pct"),
        round_half_even(F.lit(100.0) * mape, 2).alias("mape_pct"),
    ]


def registry(spark, models: Sequence[str]) -> DataFrame:
    """``model, ordinal``: the candidate models in registry order."""
    return spark.createDataFrame([(m, i) for i, m in enumerate(models)], "model string, ordinal int")


def accuracy_metrics(
    rows: DataFrame, segments: DataFrame, models: Sequence[str], errors: DataFrame | None = None
) -> DataFrame:
    """One row per segment and model: MAE, RMSE, WAPE, MAPE, or NULLs and an error text for a failure."""
    scored = rows.groupBy("segment", "model").agg(*_metric_aggs("p"))
    pairs = segments.select("segment").distinct().select(
        "segment", F.explode(F.array(*[F.lit(m) for m in models])).alias("model")
    )
    out = pairs.join(scored, ["segment", "model"], "left")
    if errors is not None:
        out = out.join(errors.select("segment", "model", F.col("error").alias("_err")), ["segment", "model"], "left")
    else:
        out = out.withColumn("_err", F.lit(None).cast("string"))
    failed = F.col("mae").isNull()
    return out.select(
        "segment", "model", "mae", "rmse", "wape_pct", "mape_pct",
        F.when(failed, F.coalesce("_err", F.lit("model could not be fitted to the training days"))).alias("error"),
    )


def score_of(mape: str = "mape_pct", wape: str = "wape_pct") -> Column:
    """Ranking score: MAPE, else WAPE, else NULL (ranked worst)."""
    return F.coalesce(F.col(mape), F.col(wape))


def rank_models(metrics: DataFrame, models: Sequence[str]) -> DataFrame:
    """``segment, model, score, rank``: by score ascending, NULL last, ties in registry order."""
    reg = registry(metrics.sparkSession, models)
    df = metrics.join(F.broadcast(reg), "model").withColumn("score", score_of())
    w = Window.partitionBy("segment").orderBy(F.col("score").asc_nulls_last(), F.col("ordinal"))
    return df.select("segment", "model", "score", F.row_number().over(w).cast("int").alias("rank"), "error", "ordinal")


def topk_ensemble(ranks: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The better of the top-2 and top-3 averages of rounded hold-out predictions.

    Returns ``(ensemble, ensemble_rows)``: one row per segment with ``members`` and
    metrics, and its day-by-day mean prediction ``p``.
    """
    fitted = ranks.filter(F.col("error").isNull())
    w = Window.partitionBy("segment").orderBy(F.col("score").asc_nulls_last(), F.col("ordinal"))
    fitted = fitted.withColumn("frank", F.row_number().over(w)).withColumn(
        "nfit", F.count(F.lit(1)).over(Window.partitionBy("segment"))
    )
    ks = fitted.filter(F.col("nfit") >= 2).select(
        "segment", "model", "frank", F.explode(F.array(F.lit(2), F.lit(3))).alias("k"), "nfit"
    ).filter((F.col("frank") <= F.col("k")) & (F.col("nfit") >= F.col("k")))
    members = ks.groupBy("segment", "k").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("frank", "model"))), lambda s: s["model"]).alias("members")
    )
    per_day = ks.join(rows.select("segment", "model", "date", "step", "actual", "yhat"), ["segment", "model"]).groupBy(
        "segment", "k", "date", "step"
    ).agg(F.first("actual").alias("actual"), round_half_even(F.avg("yhat"), 6).alias("p"))
    met = per_day.groupBy("segment", "k").agg(*_metric_aggs("p")).join(members, ["segment", "k"])
    met = met.withColumn("score", score_of())
    pick = Window.partitionBy("segment").orderBy(F.col("score").asc_nulls_last(), F.col("k"))
    best = met.withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") == 1)
    ensemble = best.select("segment", "members", "mae", "rmse", "wape_pct", "mape_pct", "k")
    ens_rows = per_day.join(ensemble.select("segment", "k"), ["segment", "k"]).select(
        "segment", "date", "step", "actual", "p"
    )
    return ensemble.drop("k"), ens_rows


def select_model(
    ranks: DataFrame, metrics: DataFrame, ensemble: DataFrame, profile: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Hold-out winner (the ensemble loses ties) and the forecast model (thin series: seasonal naive)."""
    n = len(models)
    native = metrics.join(ranks.select("segment", "model", "ordinal", "rank"), ["segment", "model"]).select(
        "segment", "model", "ordinal", "mae", "rmse", "wape_pct", "mape_pct"
    )
    ens = ensemble.select(
        "segment", F.lit(ENSEMBLE).alias("model"), F.lit(n).alias("ordinal"), "mae", "rmse", "wape_pct", "mape_pct"
    )
    cands = native.unionByName(ens).withColumn("score", score_of())
    w = Window.partitionBy("segment").orderBy(F.col("score").asc_nulls_last(), F.col("ordinal"))
    win = cands.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "segment", F.col("model").alias("test_winner"),
        F.col("wape_pct").alias("winner_wape_pct"), F.col("mape_pct").alias("winner_mape_pct"),
    )
    fitted = ranks.filter(F.col("error").isNull()).groupBy("segment").agg(
        F.slice(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "model"))), lambda s: s["model"]), 1, 3
        ).alias("_fitted")
    )
    out = (
        win.join(ensemble.select("segment", F.col("members").alias("_ens")), "segment", "left")
        .join(fitted, "segment", "left")
        .join(profile.select("segment", "thin_forecast"), "segment", "left")
    )
    return out.select(
        "segment", "test_winner", "winner_wape_pct", "winner_mape_pct",
        F.when(F.coalesce("thin_forecast", F.lit(False)), F.lit("seasonal_naive"))
        .otherwise(F.col("test_winner")).alias("forecast_model"),
        F.coalesce("_ens", "_fitted", F.array().cast("array<string>")).alias("members"),
    )
