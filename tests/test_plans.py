"""Physical plans stay on the JVM, prune columns and pre-aggregate."""

from __future__ import annotations

import pytest

from shockwatch.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "label_anomalies", "decode_readings", "window_status", "trace_segments",
    "unprocessed_messages", "threshold_sweep", "latest_readings",
])
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_pre_aggregates_and_prunes(spark, sf001):
    df = catalog.label_anomalies(spark, sf001)
    plan = _plan(df)
    assert "partial_avg" in plan and "partial_stddev_pop" in plan
    assert "Window" not in plan.replace("WindowGroupLimit", "")
    assert "ReadSchema: struct<msg_id:bigint,userid:bigint,time:timestamp,acc:double>" in plan


def test_user_filter_reaches_scan(spark, sf001):
    plan = _plan(catalog.user_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(userid), EqualTo(userid,11)]" in plan


def test_top_n_is_limited_per_task(spark, sf001):
    plan = _plan(catalog.latest_readings(spark, sf001))
    assert "WindowGroupLimit" in plan
