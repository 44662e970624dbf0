"""Continuing a topic at stored offsets, on a topic made up here."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shockwatch.operators.delivery import resume_after_restart
from shockwatch.sources.tables import SENSOR_MESSAGES
from shockwatch.streaming.resume import TopicResumption

COMMITS = "kafka_partition int, from_offset long, until_offset long, committed_at timestamp"
NOON = datetime(2025, 3, 3, 12)


def topic(spark, first, last):
    """Messages by turns in partitions 0, 1 and 2, one a second; every fifth can't be decoded."""
    rows = [(i, "data", i % 3, i // 3, NOON + timedelta(seconds=i),
             "junk" if i % 5 == 0 else f'{{"userid": "1", "time": "2025-03-03 12:00:00 {i}", "acc": "1"}}') for i in range(first, last)]
    return spark.createDataFrame(rows, SENSOR_MESSAGES)


def test_a_batch_that_runs_twice_changes_nothing(spark, tmp_path):
    messages = topic(spark, 0, 9)
    job = TopicResumption(spark, str(tmp_path / "run"))
    job.begin(messages.select("kafka_partition", F.lit(0).cast("long").alias("resume_offset")).distinct())
    from shockwatch.operators.decode import decode_readings
    for _ in range(2):
        job.process_batch(decode_readings(messages, keep_value=True), 0)
    assert job.delivered().count() == 9 and job.commits().count() == 3
