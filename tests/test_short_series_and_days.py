"""Series shorter than a week, and the texts that read as days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from queuecast.config import ForecastConfig
from queuecast.functions.columns import day_from_text, event_day
from queuecast.operators import native_models


def test_moving_average_of_a_six_day_series(spark):
    rows = [("a", dt.date(2026, 1, 5) + dt.timedelta(days=i), float(i)) for i in range(6)]
    train = spark.createDataFrame(rows, "segment string, date date, y double")
    got = native_models.moving_avg_dow(train, 90, ForecastConfig(min_train_days=1)).orderBy("step").collect()
    assert len(got) == 90
    assert got[0].yhat == pytest.approx(2.5)  # no Sunday yet: the mean of all days
    assert [r.yhat for r in got[1:7]] == [0, 1, 2, 3, 4, 5]


def test_days_of_the_event_calendar(spark):
    good = ["2026-07-01", "2026-07-01 10:30", "2026-07-01T10:30:00", "07/04/2026"]
    bad = ["7/4/2026", " 2026-07-01", "2026-07-01 TBD", "2026-01-5T", "TBD", "2026-02-30", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(event_day("t").alias("d")).collect()
    assert [r.d is not None for r in rows] == [True] * len(good) + [False] * len(bad)


def test_a_call_date_without_a_full_day_fails_the_job(spark):
    good = spark.createDataFrame([("2026-01-05 10:00:00",)], "t string")
    assert good.select(day_from_text("t")).first()[0] == dt.date(2026, 1, 5)
    for text in ("2026-01-5T", "n/a"):
        with pytest.raises(PySparkException):
            spark.createDataFrame([(text,)], "t string").select(F.max(day_from_text("t"))).collect()
