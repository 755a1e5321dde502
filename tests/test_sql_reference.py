"""Each relational job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from queuecast.plans import queries as q
from queuecast.plans import sql

from .conftest import data_dir
from .helpers import assert_same_rows, duckdb_over

CASES = {
    "segment_codes": sql.SEGMENT_CODES,
    "contact_count_values": sql.CONTACT_COUNT_VALUES,
    "daily_volume": sql.DAILY_VOLUME,
    "build_daily_panel": sql.DAILY_PANEL,
    "rank_segments": sql.SEGMENT_RANKS,
    "parse_event_calendar": sql.EVENT_INTERVALS,
    "event_factor": sql.EVENT_FACTORS,
    "flag_cleaning_windows": sql.CLEANING_WINDOW_FLAGS,
    "input_status": sql.INPUT_STATUS,
    "daily_driver": sql.DAILY_DRIVER,
    "delete_events": sql.DELETED_EVENTS,
    "append_inputs": sql.APPENDED_ORDERS,
    "melt_wide_actuals": sql.MELTED_ACTUALS,
}


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    path = data_dir(folder)
    got = getattr(q, name)(spark, path).toPandas()
    want = duckdb_over(path).sql(CASES[name]).df()
    assert_same_rows(got, want)
