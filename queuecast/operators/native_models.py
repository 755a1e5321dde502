"""Forecast models expressed as Spark aggregates and joins, for any number of series.

Each model maps a training table ``segment, date, y`` and a per-segment horizon
``segment, steps`` to ``segment, model, date, step, yhat`` with ``date = origin + step``.
A segment with fewer than ``min_train_days`` training days gets no rows (a failed fit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.config import ForecastConfig

PRED_SCHEMA = "segment string, model string, date date, step int, yhat double"


def as_steps(train: DataFrame, steps: int | DataFrame) -> DataFrame:
    """Per-segment horizon table ``segment, steps``."""
    if isinstance(steps, DataFrame):
        return steps.select("segment", F.col("steps").cast("int"))
    return train.select("segment").distinct().withColumn("steps", F.lit(int(steps)))


def ranked_train(train: DataFrame) -> DataFrame:
    """Adds ``rn`` (1 = latest day), ``rn_wd`` (1 = latest of its weekday), ``wd``, ``origin`` and ``n``."""
    by_seg = Window.partitionBy("segment")
    latest = Window.partitionBy("segment").orderBy(F.col("date").desc())
    wd = F.weekday("date")
    return (
        train.withColumn("wd", wd)
        .withColumn("rn", F.row_number().over(latest))
        .withColumn("rn_wd", F.row_number().over(Window.partitionBy("segment", "wd").orderBy(F.col("date").desc())))
        .withColumn("origin", F.max("date").over(by_seg))
        .withColumn("n", F.count(F.lit(1)).over(by_seg))
    )


def segment_stats(ranked: DataFrame) -> DataFrame:
    """Per segment: origin, n, drift per day (0 under two weeks) and the mean of the last 7 values."""
    last7 = F.sum(F.when(F.col("rn") <= 7, F.col("y")))
    prev7 = F.sum(F.when((F.col("rn") > 7) & (F.col("rn") <= 14), F.col("y")))
    return ranked.groupBy("segment").agg(
        F.first("origin").alias("origin"),
        F.first("n").alias("n"),
        F.when(F.first("n") >= 14, (last7 - prev7) / F.lit(49.0)).otherwise(F.lit(0.0)).alias("drift"),
        F.avg(F.when(F.col("rn") <= 7, F.col("y"))).alias("mean_last7"),
    )


def future_grid(stats: DataFrame, steps: DataFrame, config: ForecastConfig) -> DataFrame:
    """One row per fitted segment and step ``1..steps``: ``date``, ``wd`` and the seasonal key."""
    fitted = stats.filter(F.col("n") >= config.min_train_days).join(steps, "segment")
    g = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("steps"))))
    return g.withColumn("date", F.date_add("origin", F.col("step"))).withColumn("wd", F.weekday("date")).withColumn(
        "key", F.pmod(F.col("step") - 1, F.lit(7))
    )


def _last_week(ranked: DataFrame) -> DataFrame:
    """The last week of training values keyed by offset: day ``origin - 6 + key``."""
    return ranked.filter(F.col("date") >= F.date_sub("origin", 6)).select(
        "segment", (F.lit(6) - F.datediff("origin", "date")).alias("key"), F.col("y").alias("sn")
    )


def _pred(df: DataFrame, model: str, yhat) -> DataFrame:
    return df.select("segment", F.lit(model).alias("model"), "date", F.col("step").cast("int"), yhat.alias("yhat"))


def seasonal_naive(train: DataFrame, steps: int | DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Repeat the last observed week: ``yhat(h) = y(origin - 6 + ((h - 1) mod 7))``."""
    ranked = ranked_train(train)
    grid = future_grid(segment_stats(ranked), as_steps(train, steps), config)
    return _pred(grid.join(_last_week(ranked), ["segment", "key"]), "seasonal_naive", F.col("sn"))


def snaive_drift(train: DataFrame, steps: int | DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Seasonal naive plus ``h x (sum of last week - sum of the week before) / 49``."""
    ranked = ranked_train(train)
    grid = future_grid(segment_stats(ranked), as_steps(train, steps), config)
    joined = grid.join(_last_week(ranked), ["segment", "key"])
    return _pred(joined, "snaive_drift", F.col("sn") + F.col("step") * F.col("drift"))


def moving_avg_dow(train: DataFrame, steps: int | DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Mean of the last 4 same-weekday values, else of the last 7 values."""
    ranked = ranked_train(train)
    grid = future_grid(segment_stats(ranked), as_steps(train, steps), config)
    wd_mean = ranked.filter(F.col("rn_wd") <= 4).groupBy("segment", "wd").agg(F.avg("y").alias("wd_mean"))
    joined = grid.join(wd_mean, ["segment", "wd"], "left")
    return _pred(joined, "moving_avg_dow", F.coalesce("wd_mean", "mean_last7"))


def native_forecasts(train: DataFrame, steps: int | DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """seasonal_naive, snaive_drift and moving_avg_dow from one ranking pass of the training table."""
    ranked = ranked_train(train)
    st = as_steps(train, steps)
    grid = future_grid(segment_stats(ranked), st, config)
    wd_mean = ranked.filter(F.col("rn_wd") <= 4).groupBy("segment", "wd").agg(F.avg("y").alias("wd_mean"))
    joined = grid.join(_last_week(ranked), ["segment", "key"], "left").join(wd_mean, ["segment", "wd"], "left")
    models = F.array(
        F.struct(F.lit("seasonal_naive").alias("model"), F.col("sn").alias("yhat")),
        F.struct(F.lit("snaive_drift").alias("model"), (F.col("sn") + F.col("step") * F.col("drift")).alias("yhat")),
        F.struct(F.lit("moving_avg_dow").alias("model"), F.coalesce("wd_mean", "mean_last7").alias("yhat")),
    )
    out = joined.select("segment", "date", F.col("step").cast("int"), F.explode(models).alias("m"))
    out = out.select("segment", F.col("m.model").alias("model"), "date", "step", F.col("m.yhat").alias("yhat"))
    # A missing day in the last week leaves the seasonal models without a value: no row.
    return out.filter(F.col("yhat").isNotNull())


def validation_steps(steps: int, config: ForecastConfig = ForecastConfig()) -> int:
    """Length of the inner validation slice of the raw-or-log choice."""
    return min(config.inner_validation_max, max(config.season, steps))


def auto_log_drift(train: DataFrame, steps: int | DataFrame, config: ForecastConfig = ForecastConfig()) -> DataFrame:
    """snaive_drift on raw or on ``log1p`` values, whichever scores better on an inner validation.

    With ``v = min(14, max(7, steps))`` and more than ``v + 21`` training days, both
    variants are fitted on all but the last ``v`` days and scored by MAPE over validation
    days with actual >= 1 (predictions floored at 0). Log wins only if strictly better.
    Adds ``use_log``.
    """
    st = as_steps(train, steps).withColumn(
        "v", F.least(F.lit(config.inner_validation_max), F.greatest(F.lit(config.season), F.col("steps")))
    )
    ranked = ranked_train(train).join(st, "segment")
    inner = ranked.filter(F.col("rn") > F.col("v")).select("segment", "date", "y")
    valid = ranked.filter((F.col("rn") <= F.col("v")) & (F.col("n") > F.col("v") + 3 * config.season)).select(
        "segment", "date", F.col("y").alias("a")
    )
    vsteps = st.select("segment", F.col("v").alias("steps"))
    raw_p = snaive_drift(inner, vsteps, config).select("segment", "date", F.col("yhat").alias("p_raw"))
    log_in = inner.withColumn("y", F.log1p(F.greatest(F.col("y"), F.lit(0.0))))
    log_p = snaive_drift(log_in, vsteps, config).select("segment", "date", F.expm1("yhat").alias("p_log"))
    scored = valid.join(raw_p, ["segment", "date"], "left").join(log_p, ["segment", "date"], "left")

    def mape(p):
        err = F.abs(F.col("a") - F.greatest(F.col(p), F.lit(0.0))) / F.col("a")
        return F.avg(F.when(F.col("a") >= 1, err))

    choice = scored.groupBy("segment").agg(mape("p_raw").alias("s_raw"), mape("p_log").alias("s_log"))
    inf = F.lit(float("inf"))
    choice = choice.select(
        "segment", (F.coalesce("s_log", inf) < F.coalesce("s_raw", inf)).alias("use_log")
    )
    full_raw = snaive_drift(train, steps, config)
    log_train = train.withColumn("y", F.log1p(F.greatest(F.col("y"), F.lit(0.0))))
    full_log = snaive_drift(log_train, steps, config).select(
        "segment", "step", F.expm1("yhat").alias("yhat_log")
    )
    out = full_raw.join(full_log, ["segment", "step"], "left").join(choice, "segment", "left")
    use_log = F.coalesce("use_log", F.lit(False))
    return out.select(
        "segment", "model", "date", "step",
        F.when(use_log, F.col("yhat_log")).otherwise(F.col("yhat")).alias("yhat"),
        use_log.alias("use_log"),
    )


# Relative size below which the 2 x 2 system of the regression counts as singular.
SINGULAR = 1e-9


def linreg_coefficients(
    train: DataFrame, future: DataFrame, use_driver: bool, config: ForecastConfig = ForecastConfig()
) -> DataFrame:
    """One row per series of the calendar regression: slopes, weekday means and a well-posed flag.

    Demeaning ``y``, ``t`` and ``orders`` within each weekday removes the indicators
    (Frisch-Waugh-Lovell), leaving a 2 x 2 system for the trend and driver slopes.
    ``train`` is ``segment, date, y[, orders]``; ``future`` is ``segment, date, step[, orders]``
    (only its driver gaps are read). Series with fewer than ``min_train_days`` days get
    no row (a failed fit). ``well`` is false where the slopes are not unique or the
    driver has gaps; those series need the minimum-norm solution of the full problem.
    """
    by_seg = Window.partitionBy("segment")
    o = F.col("orders").cast("double") if use_driver else F.lit(0.0)
    tr = train.select("segment", "date", "y", o.alias("o")).withColumn("t0", F.min("date").over(by_seg))
    tr = tr.withColumn("wd", F.weekday("date")).withColumn("t", F.datediff("date", "t0") / F.lit(30.0))
    means = tr.groupBy("segment", "wd").agg(
        F.avg("y").alias("my"), F.avg("t").alias("mt"), F.avg("o").alias("mo")
    )
    c = tr.join(means, ["segment", "wd"])
    dy, dt_, do = F.col("y") - F.col("my"), F.col("t") - F.col("mt"), F.col("o") - F.col("mo")
    coef = c.groupBy("segment").agg(
        F.first("t0").alias("t0"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("wd").alias("weekdays"),
        F.count_if(F.col("o").isNull()).alias("gaps"),
        F.sum(dt_ * dt_).alias("stt"), F.sum(dt_ * do).alias("sto"), F.sum(do * do).alias("soo"),
        F.sum(dt_ * dy).alias("sty"), F.sum(do * dy).alias("soy"),
    )
    # The seven weekday means of each series, in weekday order (Monday first).
    by_wd = means.groupBy("segment").agg(F.array_sort(F.collect_list(F.struct("wd", "my", "mt", "mo"))).alias("m"))
    det = F.col("stt") * F.col("soo") - F.col("sto") * F.col("sto")
    if use_driver:
        ok = (F.col("stt") > 0) & (F.col("soo") > 0) & (det > F.lit(SINGULAR) * F.col("stt") * F.col("soo"))
        bt = (F.col("sty") * F.col("soo") - F.col("soy") * F.col("sto")) / det
        bo = (F.col("soy") * F.col("stt") - F.col("sty") * F.col("sto")) / det
    else:
        ok = F.col("stt") > 0
        bt = F.col("sty") / F.col("stt")
        bo = F.lit(0.0)
    fo = F.col("orders").cast("double") if use_driver else F.lit(0.0)
    future_gaps = future.groupBy("segment").agg(F.count_if(fo.isNull()).alias("fgaps"))
    out = coef.filter(F.col("n") >= config.min_train_days).join(by_wd, "segment").join(future_gaps, "segment", "left")
    well = ok & (F.col("weekdays") == 7) & (F.col("gaps") == 0) & (F.coalesce("fgaps", F.lit(0)) == 0)
    return out.select(
        "segment", "t0", F.when(well, bt).alias("bt"), F.when(well, bo).alias("bo"), well.alias("well"),
        F.col("m.my").alias("my"), F.col("m.mt").alias("mt"), F.col("m.mo").alias("mo"),
    )


def linreg_predict(coef: DataFrame, future: DataFrame, use_driver: bool) -> DataFrame:
    """Predictions of the well-posed series: weekday mean plus slopes times feature distances."""
    fo = F.col("orders").cast("double") if use_driver else F.lit(0.0)
    k = F.weekday("date") + 1
    t = F.datediff("date", "t0") / F.lit(30.0)
    yhat = (
        F.element_at("my", k) + F.col("bt") * (t - F.element_at("mt", k))
        + F.col("bo") * (fo - F.element_at("mo", k))
    )
    return future.join(coef.filter("well"), "segment").select(
        "segment", F.lit("linreg_calendar").alias("model"), "date", F.col("step").cast("int"), yhat.alias("yhat")
    )


def linreg_calendar(
    train: DataFrame, future: DataFrame, use_driver: bool, config: ForecastConfig = ForecastConfig()
) -> tuple[DataFrame, DataFrame]:
    """Least squares on weekday indicators, trend and orders, as aggregates.

    A future day's prediction is its weekday's mean plus the slopes times its distance
    from that weekday's mean features, which equals the fitted value of the full
    least-squares problem whenever the slopes are unique. Returns ``(predictions,
    fallback)``: rows for well-posed series, and the segments that need the
    minimum-norm solution of the full problem.
    """
    coef = linreg_coefficients(train, future, use_driver, config)
    return linreg_predict(coef, future, use_driver), coef.filter(~F.col("well")).select("segment")
