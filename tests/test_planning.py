"""Event effects, forecasts that add up, and records that were exported more than once."""

from __future__ import annotations

import datetime as dt

import pytest

from queuecast.operators import planning
from queuecast.sources.records import RecordStore

FIRST = dt.date(2026, 1, 5)


def day(k: int) -> dt.date:
    return FIRST + dt.timedelta(k)


def test_event_effect_on_a_steady_series(spark):
    """A made-up series of 10 a day, 15 during two overlapping events and 99 in a cleaning window."""
    values = [15.0 if 30 <= k <= 33 else 99.0 if 40 <= k <= 42 else 10.0 for k in range(70)]
    values[31] = None
    series = spark.createDataFrame(
        [("A-PH-EN", day(k), v) for k, v in enumerate(values)] + [("B-PH-EN", day(k), 7.0) for k in range(32, 34)],
        "segment string, date date, value double")
    events = spark.createDataFrame(
        [(0, 1, "Sale", day(30), day(33), 80.0), (1, 2, "Sale", day(32), day(34), 0.0), (2, 3, "Later", day(80), day(81), 5.0),
         (3, 4, "Inverted", day(33), day(30), 5.0)],
        "row long, event_id long, name string, start date, end date, impact_pct double")
    windows = spark.createDataFrame([(day(40), day(42))], "start date, end date")
    got = {(r.event_id, r.segment): r for r in planning.event_uplift(series, events, windows, FIRST, day(69)).collect()}
    assert set(got) == {(e, s) for e in (1, 2) for s in ("A-PH-EN", "B-PH-EN")}
    sale, second = got[1, "A-PH-EN"], got[2, "A-PH-EN"]
    assert (sale.days, sale.actual, sale.expected, sale.planned_pct) == (3, 45.0, 30.0, 80.0)
    assert sale.measured_pct == pytest.approx(50) and second.measured_pct == pytest.approx(100 * (40 / 30 - 1))
    # A series with no usual day has nothing to compare with.
    assert got[1, "B-PH-EN"].expected is None and got[1, "B-PH-EN"].measured_pct is None


def test_levels_add_up(spark):
    own = [("total", "total", 100.0), ("market", "US", 60.0), ("market", "CA", 20.0), ("segment", "US-PH-EN", 10.0),
           ("segment", "US-CH-EN", 30.0), ("segment", "CA-PH-EN", 0.0), ("segment", "CA-PH-FR", 0.0)]
    rows = spark.createDataFrame([(level, name, FIRST, v) for level, name, v in own], "level string, name string, date date, own double")
    got = {r.name: r.forecast for r in planning.reconcile(rows).collect()}
    want = {"total": 100, "US": 75, "CA": 25, "US-PH-EN": 18.75, "US-CH-EN": 56.25, "CA-PH-EN": 12.5, "CA-PH-FR": 12.5}
    assert got == pytest.approx(want)


def test_days_are_spread_over_their_hours(spark):
    """Made-up queues: A knows Mondays, B only days without a time, C is new."""
    past = [("A", day(0), 9, 3.0, 600.0), ("A", day(0), 10, 1.0, None), ("A", day(0), None, 50.0, None), ("A", day(2), 20, 4.0, 100.0),
            ("B", day(0), None, 5.0, None), ("B", day(1), 7, 0.0, 900.0)]
    contacts = spark.createDataFrame(past, "segment string, date date, hour int, contacts double, handle_sec double")
    ahead = [(queue, day(k), 24.0) for queue in ("A", "B", "C", "total") for k in (7, 8)]
    forecast = spark.createDataFrame(ahead, "segment string, date date, forecast double")
    rows = planning.hourly_workload(forecast, contacts).collect()
    got = {(r.queue, (r.date - FIRST).days, r.hour): (r.contacts, r.handle_hours) for r in rows}
    assert len(rows) == len(got) == 24 * len(ahead)
    assert got["A", 7, 9] == pytest.approx((18, 18 * 100 / 3600)) and got["A", 7, 10][0] == pytest.approx(6)
    assert [got["A", 8, h][0] for h in (9, 10, 20)] == pytest.approx([9, 3, 12])
    assert got["B", 7, 3] == got["C", 8, 23] == pytest.approx((1, 100 / 3600))
    assert got["total", 7, 9][0] == pytest.approx(18)


def test_records_count_once_whatever_the_exports(spark, tmp_path):
    """Made-up copies: record 1 has a readable count in one copy only, record 2 two days, record 3 no segment at first."""
    rows = [(1, "2026-01-05", "VOICE", "US", "n/a"), (1, "2026-01-05 10:00:00", " voice", "us ", "4"), (1, "2026-01-06", "VOICE", "US", "-"),
            (2, "2026-01-05", "VOICE", "US", "7"), (2, "2026-01-07", "VOICE", "US", "7.0"), (3, "2026-01-05", "VOICE", None, "9"),
            (3, "2026-01-05", "VOICE", "US", "2"), (4, "2026-01-07", "VOICE", "US", "")]
    schema = "record_id long, call_date string, channel string, country string, contacts string"
    results = []
    for k, exports in enumerate(([rows], [rows[:4], rows[4:]], [rows[::-1][:3], [], rows[::-1][3:]])):
        store = RecordStore(spark, str(tmp_path / str(k)), ("voice", "digital"))
        for export in exports:
            store.merge("voice", spark.createDataFrame(export, schema))
        results.append(sorted((str(r.date), r.volume, r.records, r.copies) for r in store.daily_volume().collect()))
    assert results[0] == [("2026-01-05", 6.0, 2, 4), ("2026-01-07", 7.0, 2, 3)]
    assert results[1] == results[0] and results[2] == results[0]
