"""Labelling rule: golden windows and laws over the real readings."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shockwatch.operators.detect import label_readings
from shockwatch.operators.status import window_status

T0 = datetime(2024, 1, 1)


def _readings(spark, accs, userid=1, start=0):
    """Made-up readings: one per second for one user."""
    rows = [(i, userid, T0 + timedelta(seconds=start + i), float(a)) for i, a in enumerate(accs)]
    return spark.createDataFrame(rows, "msg_id long, userid long, time timestamp, acc double")


@pytest.mark.parametrize("accs,k,danger", [
    ([0, 0, 0, 0, 0, 0, 0, 0, 0, 10], 2, [9]),
    ([0, 0, 0, 0, 0, 0, 0, 0, 0, 10], 3, []),
    ([0, 0, 0, 0, 0, 6], 2, [5]),
    ([100], 2, []),
    ([0.1, 0.1, 0.1], 2, []),
    ([0, 0, 10, 0, 0, 0, 0, -10, 0, 0], 2, [2, 7]),
])
def test_golden_windows(spark, accs, k, danger):
    out = label_readings(_readings(spark, accs), k, 10).where(F.col("status") == "danger")
    assert sorted(r["msg_id"] for r in out.collect()) == danger


def test_boundary_is_safe_in_every_order(spark):
    for order in set(itertools.permutations([5, 0, 0, 0, 0])):
        out = label_readings(_readings(spark, order), 2, 10)
        assert out.where(F.col("status") == "danger").count() == 0


def test_window_edge_is_half_open(spark):
    rows = [(1, 1, T0 + timedelta(seconds=9, microseconds=999999), 1.0), (2, 1, T0 + timedelta(seconds=10), 2.0)]
    df = spark.createDataFrame(rows, "msg_id long, userid long, time timestamp, acc double")
    starts = {r["msg_id"]: r["window_start"] for r in label_readings(df, 2, 10).collect()}
    assert starts[1] == T0 and starts[2] == T0 + timedelta(seconds=10)


def test_window_stays_danger_after_safe_reading(spark):
    rows = label_readings(_readings(spark, [0, 0, 10, 0, 0, 0, 0, -10, 0, 0]), 2, 10)
    status = window_status(rows).collect()
    assert len(status) == 1 and status[0]["status"] == "danger"
    assert status[0]["time"] == T0 + timedelta(seconds=7)


def test_laws_on_real_readings(spark, sf001):
    from shockwatch.plans import catalog

    readings = catalog.accepted(spark, sf001)
    k2 = label_readings(readings, 2.0, 10)
    k3 = label_readings(readings, 3.0, 10)
    # Row count is kept.
    assert k2.count() == readings.count()
    # Raising k never adds a danger.
    d2 = k2.where(F.col("status") == "danger").select("msg_id")
    d3 = k3.where(F.col("status") == "danger").select("msg_id")
    assert d3.exceptAll(d2).count() == 0
    # No window of n <= k*k + 1 readings holds a danger.
    sizes = k2.groupBy("userid", "window_start").agg(F.count("*").alias("n"),
                                                      F.sum((F.col("status") == "danger").cast("int")).alias("d"))
    assert sizes.where((F.col("n") <= 5) & (F.col("d") > 0)).count() == 0
    # Partitioning does not change the result.
    shuffled = label_readings(readings.repartition(3, "msg_id"), 2.0, 10)
    assert shuffled.select("msg_id", "status").exceptAll(k2.select("msg_id", "status")).count() == 0
