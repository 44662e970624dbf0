"""Tuned thresholds against every threshold tried in turn, on readings made up for the test."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shockwatch.operators.detect import label_readings
from shockwatch.operators.tuning import best_thresholds, deviation_counts
from shockwatch.plans import catalog


def quality(labelled):
    flag = F.col("status") == "danger"
    found, wanted, both = labelled.agg(F.count_if(flag), F.count_if("injected"), F.count_if(flag & F.col("injected"))).first()
    return 2 * both / (found + wanted), both / found if found else None, both / wanted


def test_returned_threshold_reaches_the_best_quality(spark):
    rng = random.Random(3)
    readings = []
    for i in range(400):
        injected = rng.random() < 0.1
        readings.append((i, i % 3, datetime(2025, 3, 3) + timedelta(seconds=rng.randrange(120)),
                         rng.choice([0.1, 0.5, rng.random()]) + (1.0 if injected else 0.0), injected))
    rows = spark.createDataFrame(readings, "msg_id long, userid long, time timestamp, acc double, injected boolean").cache()
    windows = spark.createDataFrame([(10,), (60,), (60,)], "window_seconds long")
    found = {r["window_seconds"]: r for r in best_thresholds(deviation_counts(rows, windows), windows).collect()}
    assert set(found) == {10, 60}
    for seconds, row in found.items():
        assert quality(label_readings(rows, row["k"], seconds)) == pytest.approx((row["best_f1"], row["precision"], row["recall"]))
        assert quality(label_readings(rows, 2.0, seconds))[0] == pytest.approx(row["default_f1"])
        for step in range(0, 60, 5):
            assert quality(label_readings(rows, step / 10, seconds))[0] <= row["best_f1"] + 1e-12


def test_readings_without_spread_give_no_threshold(spark):
    rows = spark.createDataFrame([(1, datetime(2025, 3, 3), 0.5, True)], "userid long, time timestamp, acc double, injected boolean")
    windows = spark.createDataFrame([(10,)], "window_seconds long")
    for readings in (rows, rows.limit(0)):
        row = best_thresholds(deviation_counts(readings, windows), windows).first()
        assert (row["k"], row["best_f1"], row["precision"], row["default_f1"]) == (2.0, 0.0, None, 0.0)


def test_deviations_are_counted_once(spark, sf001):
    plan = catalog.tune_detection_threshold(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "stddev_pop" not in plan  # the search reads written counts
