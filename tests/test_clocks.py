"""Correcting clocks that run ahead, on readings made up for the test."""

import random
import statistics
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shockwatch.operators.clocks import MEDIAN_STEP, arrival_runs, correct_times, lower_medians

START = datetime(2025, 3, 3)


def test_medians_of_groups_that_span_many_steps(spark):
    rng = random.Random(5)
    groups = {g: [rng.choice([0, -1, 7, rng.randint(-9 * MEDIAN_STEP, 9 * MEDIAN_STEP)]) for _ in range(n)]
              for g, n in enumerate([1, 2, 3, 4, 50, 301])}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g long, v long")
    found = {r["g"]: r["m"] for r in lower_medians(rows, ["g"], "v", "m").collect()}
    assert found == {g: statistics.median_low(values) for g, values in groups.items()}


def test_each_run_moves_as_a_whole_and_only_once(spark):
    # User 1 is 20 minutes ahead, pauses for 61 seconds and then delivers late; user 2 is on time.
    arrivals = [(1, 0, 1200), (1, 60, 1201), (1, 120, 1199), (1, 181, -300), (1, 182, -300), (2, 0, 0), (2, 0, 0)]
    rows = spark.createDataFrame(
        [(i, user, START + timedelta(seconds=at + ahead), 0.5, START + timedelta(seconds=at))
         for i, (user, at, ahead) in enumerate(arrivals)],
        "msg_id long, userid long, time timestamp, acc double, broker_ts timestamp")
    corrected = correct_times(arrival_runs(rows))
    found = {r["msg_id"]: (r["lead_seconds"], r["moved"]) for r in corrected.withColumn(
        "moved", (F.unix_micros("time") - F.unix_micros("corrected_time")) / 1e6).collect()}
    assert found == {0: (1200, 1200), 1: (1200, 1200), 2: (1200, 1200), 3: (0, 0), 4: (0, 0), 5: (0, 0), 6: (0, 0)}
    again = correct_times(arrival_runs(corrected.drop("time").withColumnRenamed("corrected_time", "time")))
    assert again.where("time != corrected_time").count() == 0
