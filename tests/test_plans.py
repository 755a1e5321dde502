"""Physical plans: the raw scan is pruned and aggregated before the shuffle."""

from __future__ import annotations

import re

from queuecast.plans import queries as q

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_reads_only_four_columns_and_combines_map_side(spark):
    plan = _plan(q.daily_volume(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 2
    for s in schemas:
        assert sorted(c.split(":")[0] for c in s.split(",")) == ["call_date", "channel", "contacts", "country"]
    assert "partial_sum" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_each_feed_row_is_parsed_once(spark):
    queues = q.panel.queue_volume(q.InputTables(spark, data_dir("sf0.001")).queue_feeds)
    for sums in (q.daily_volume(spark, data_dir("sf0.001")), queues):
        assert _plan(sums).count("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") == 2  # once for each of two feeds


def test_no_cartesian_or_nested_loop_joins_in_the_run(spark):
    from queuecast.operators import evaluate, forecast, panel
    from queuecast.plans.run import ForecastRun

    run = ForecastRun(spark, data_dir("sf0.001"))
    steps = {
        "densify": panel.with_total(panel.densify(run.observed, run.start, run.end)),
        "future_driver": run.future_driver,
        "select": evaluate.select_model(run.ranks, run.metrics, run.ensemble, run.profile, run.models),
        "refit": run.refit,
        "uplift": forecast.apply_event_uplift(run.capped, run.bands, run.factors),
    }
    for name, df in steps.items():
        plan = _plan(df)
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name
