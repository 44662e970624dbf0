"""Merging, previewing and exporting stored rows, with results worked out by hand; rows are made up here."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from shockwatch.operators.delivery import preview_batch
from shockwatch.operators.history import export_trace_json, latest_readings, upsert_history
from shockwatch.sources.tables import SENSOR_MESSAGES

HISTORY = "userid long, time timestamp, acc double, mean double, std double, status string"


def at(second, micros=0):
    return datetime(2025, 3, 3, 0, 0, second, micros)


def test_new_history_rows_replace_stored_ones(spark):
    stored = spark.createDataFrame([(1, at(1), 9.0, 5.0, 1.0, "danger"), (1, at(2), 2.0, None, None, "safe"), (2, at(1), 3.0, 3.0, 0.0, "safe")], HISTORY)
    new = spark.createDataFrame([(1, at(1), 1.0, 1.0, 0.0, "safe"), (1, at(2, 1), 4.0, 4.0, 0.0, "safe")], HISTORY)
    merged = upsert_history(stored, new)
    rows = {(r["userid"], r["second"]): (r["acc"], r["status"], r["source"]) for r in merged.withColumn(
        "second", F.unix_micros("time") % 60_000_000).collect()}
    assert rows == {(1, 1_000_000): (1.0, "safe", "new"), (1, 2_000_000): (2.0, "safe", "stored"),
                    (1, 2_000_001): (4.0, "safe", "new"), (2, 1_000_000): (3.0, "safe", "stored")}
    again = upsert_history(merged, new).drop("source")
    assert again.exceptAll(merged.drop("source")).count() == 0 and again.count() == 4


def test_preview_shows_the_first_messages_of_each_batch(spark):
    # Twelve messages in the first ten seconds, listed against their order in the topic, then one more.
    rows = [(i, "data", i % 2, 100 - i, at(i % 10), None if i == 11 else f"m{i}") for i in range(12)] + [(12, "data", 0, 200, at(10), "m12")]
    found = preview_batch(spark.createDataFrame(rows, SENSOR_MESSAGES)).orderBy("batch_start", "rn").collect()
    assert [(r["rn"], r["msg_id"]) for r in found] == [*enumerate([10, 8, 6, 4, 2, 0, 11, 9, 7, 5], 1), (1, 12)]
    assert [r["value"] for r in found if r["msg_id"] in (11, 12)] == [None, "m12"]


def test_exported_trace_lists_the_newest_rows_first(spark):
    rows = [(1, at(i), float(i), None, None, "safe") for i in range(4)] + [(2, at(9, 5), 1.5, 1.5, 0.0, "safe")]
    docs = {r["userid"]: (r["rows"], json.loads(r["doc"])["result"]) for r in export_trace_json(
        latest_readings(spark.createDataFrame(rows, HISTORY), 3)).collect()}
    assert docs[1][0] == 3 and [row["acc"] for row in docs[1][1]] == [3.0, 2.0, 1.0] and docs[1][1][0]["mean"] is None
    assert docs[2] == (1, [{"userid": 2, "time": "2025-03-03 00:00:09 000005", "acc": 1.5, "mean": 1.5, "std": 0.0, "status": "safe"}])
