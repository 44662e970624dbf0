"""Jobs on topics and sessions that lack something, and on inputs that grow; rows are made up here."""

import json
import os
import tempfile
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shockwatch.operators import decode, delivery, status
from shockwatch.plans import catalog
from shockwatch.sources import storage
from shockwatch.sources.tables import SENSOR_MESSAGES


def message(user, second, acc):
    return f'{{"userid": "{user}", "time": "2025-03-03 00:00:{second:02d} 5", "acc": "{acc}"}}'


def land(spark, values, folder=None, start=0):
    """Add messages to a landed topic table."""
    folder = folder or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(start + i, "data", 0, start + i, datetime(2025, 3, 3, 0, 1, i % 60), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, SENSOR_MESSAGES).write.mode("append").parquet(f"{folder}/sensor_messages.parquet")
    return folder


@pytest.mark.parametrize("values, accepted", [([message(1, 1, 2)], 1), (["junk"], 0), ([], 0)])
def test_topics_without_rejects_or_readings(spark, values, accepted):
    folder = land(spark, values)
    assert catalog.label_anomalies(spark, folder).count() == accepted
    assert catalog.decode_readings(spark, folder).count() == len(values)


def test_history_follows_new_messages(spark):
    folder = land(spark, [message(1, i, i) for i in range(5)])
    assert catalog.label_readings_batch(spark, folder).count() == 5
    land(spark, [message(2, i, i) for i in range(4)], folder, start=5)
    assert catalog.label_readings_batch(spark, folder).count() == 9


def test_only_new_files_are_decoded(spark):
    folder = land(spark, [message(1, i, i) for i in range(5)] + ["junk"])
    topic = f"{folder}/sensor_messages.parquet"

    def ids():
        return sorted(r["msg_id"] for r in catalog.decode_readings(spark, folder).collect())

    def decoded_files():
        return {path: path.stat().st_mtime_ns for path in Path(catalog.ingested_root(spark, folder)[0]).glob("files/*/*/*.parquet")}

    assert ids() == list(range(6))
    before = decoded_files()
    land(spark, [message(2, i, i) for i in range(4)], folder, start=6)
    assert ids() == list(range(10))
    after = decoded_files()
    assert len(after) > len(before) and before.items() <= after.items()
    # One file is taken away, and another one replaced by one with other messages.
    first, second = [f for f in sorted(Path(topic).glob("*.parquet")) if pq.read_metadata(f).num_rows][:2]
    gone = pq.read_table(first)
    for file in (first, second):
        lost = pq.read_table(file)["msg_id"].to_pylist()
        file.unlink()
        file.with_name(f".{file.name}.crc").unlink()
        left = sorted(set(ids()) - set(lost))
        assert ids() == left
    pq.write_table(gone, second)
    assert ids() == sorted(left + gone["msg_id"].to_pylist())
    assert after.items() <= decoded_files().items()


def test_strict_decoding(spark):
    good = '{"userid": "7", "time": "2025-03-03 00:00:01 1", "acc": 1.50, "gps": {"acc": 5, "time": "x"}}'
    values = [good, good + "}", good + " " + good, good + "," + good, good + "],[" + good, good + ",", good.replace("5,", "NaN,"), good.replace('"7"', '"7\\n"'),
              good.replace("1.50", '"1.5\\n"'), good.replace("1.50", "NaN"), "null", "[]", "", None]
    messages = spark.read.parquet(land(spark, values) + "/sensor_messages.parquet").orderBy("msg_id")
    reasons = [r["reject_reason"] for r in decode.decode_readings(messages).orderBy("msg_id").collect()]
    assert reasons == [None] + ["malformed_json"] * 6 + ["bad_userid", "bad_acc"] + ["malformed_json"] * 5


def test_fields_of_nested_objects_are_not_the_messages_own(spark):
    values = ['{"gps": {"acc": 5}, "acc": "1.5", "time": 3, "x": {"time": "t"}}', '{"gps": {"acc": 5}, "acc": 0.000594}']
    messages = spark.read.parquet(land(spark, values) + "/sensor_messages.parquet")
    assert [r["acc_text"] for r in decode.cast_readings(messages).orderBy("msg_id").collect()] == ["1.5", "0.000594"]
    assert decode.parse_reading_times(messages).count() == 0


def test_interrupted_write_leaves_nothing_and_retry_adds_nothing(spark, tmp_path):
    rows, path = spark.range(5), str(tmp_path / "table" / "micro_batch=0")
    storage.write_once(rows, path)
    os.remove(f"{path}/_SUCCESS")
    storage.write_once(rows, path)
    assert spark.read.parquet(path).count() == 5


def test_retries_count_in_their_own_hour(spark):
    a, b = message(1, 1, 2), message(1, 2, 2)
    at = [(a, 0, 10), (a, 0, 20), (b, 0, 30), (a, 1, 0), (b, 2, 0), (b, 2, 0), (message(2, 1, 2), 0, 1), ("junk", 0, 1), ("junk", 0, 2)]
    rows = [(i, "data", 0, i, datetime(2025, 3, 3, hour, minute), value) for i, (value, hour, minute) in enumerate(at)]
    decoded = decode.decode_readings(spark.createDataFrame(rows, SENSOR_MESSAGES), keep_value=True)
    found = delivery.retry_storms(decoded).orderBy("hour").collect()
    assert [(r["userid"], r["hour"].hour - found[0]["hour"].hour, r["retries"], r["messages"], r["retry_share"]) for r in found] == [
        (1, 0, 1, 3, 1 / 3), (1, 1, 1, 1, 1.0), (1, 2, 2, 2, 1.0)]


def test_only_frequent_flips_are_reported(spark):
    value = "struct<status: string, time: timestamp>"
    start = datetime(2025, 3, 3)
    said = [None, "danger", "safe", "danger", "danger", "safe", "danger", "safe", "danger", "safe"]
    changes = [(user, i, start.replace(minute=i), said[i] and (said[i], None), (said[i + 1], None))
               for user, last in ((1, 9), (2, 8)) for i in range(last)]
    frame = spark.createDataFrame(changes, f"userid long, batch_id long, written_at timestamp, old_val {value}, new_val {value}")
    assert [(r["userid"], r["flips"], r["to_danger"]) for r in status.status_flapping(frame).collect()] == [(1, 7, 3)]


def test_restart_continues_from_stored_offsets(spark):
    resume = spark.createDataFrame([(0, 5, 1), (1, 7, 0)], "kafka_partition int, resume_offset long, pending long")
    assert json.loads(delivery.starting_offsets(resume, "data")) == {"data": {"0": 5, "1": 7}}


def test_episode_ends_at_the_first_safe_change(spark):
    value = "struct<status: string, time: timestamp>"
    t = datetime(2025, 3, 3)
    changes = [(1, 1, t, None, ("danger", t)), (1, 2, t, ("danger", t), ("safe", None)), (1, 3, t, ("safe", None), ("safe", t))]
    frame = spark.createDataFrame(changes, f"userid long, batch_id long, written_at timestamp, old_val {value}, new_val {value}")
    assert [(r["start_batch"], r["end_batch"]) for r in status.danger_episodes(frame).collect()] == [(1, 2)]


def test_frequent_user_is_dealt_over_several_tasks(spark):
    from shockwatch.operators.detect import label_anomalies

    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = spark.range(0, 60_000, 1, 12).select(
            F.col("id").alias("msg_id"), F.when(F.col("id") % 10 < 9, 11).otherwise(F.col("id") % 97).cast("long").alias("userid"),
            F.timestamp_seconds(1_740_960_000 + F.col("id")).alias("time"), F.rand(1).alias("acc"))
        labelled = label_anomalies(rows, 2.0, 7 * 86_400).withColumn("task", F.spark_partition_id())
        tasks = labelled.where("userid = 11").groupBy("task").count().collect()
        assert len(tasks) > 1
    finally:
        for key in settings:
            spark.conf.unset(key)
