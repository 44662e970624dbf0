"""Continuing to ingest a topic where each partition stopped.

A broker takes a start offset per partition.  A topic that was landed as files
has no such option, so the stream leaves out what lies before the offsets; the
condition reaches the file scan, which skips what it can.  The offsets are
stored with the run: a restart goes on from the checkpoint and the same offsets,
however many ranges have been committed since.

Outputs, one folder per micro-batch, written once: ``messages`` (decoded
messages by outcome; rejects keep their raw value) and ``commits`` (the offset
ranges that the batch delivered, in the form of the stored offset commits).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shockwatch.operators.decode import decode_readings
from shockwatch.sources import storage

ACCEPTED, REJECTED = "accepted", "rejected"
MESSAGES = storage.schema_of(
    "msg_id long, kafka_partition int, kafka_offset long, broker_ts timestamp, userid long, time timestamp, "
    "acc double, reject_reason string, value string, outcome string")
COMMITS = storage.schema_of(
    "run_id string, batch_id long, kafka_partition int, from_offset long, until_offset long, committed_at timestamp")
POINTS = "kafka_partition int, resume_offset long"


class TopicResumption:
    """One restart of the ingest job, with its own start offset for every partition."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def begin(self, resume: DataFrame) -> None:
        """Store the offsets to start at (``kafka_partition, resume_offset``); later calls keep the first ones."""
        # One row per partition of the topic.
        offsets = {str(r["kafka_partition"]): r["resume_offset"] for r in resume.collect()}
        storage.write_small_json(self.spark, f"{self.root}/start.json", {"run_id": uuid.uuid4().hex, "offsets": offsets})

    def _start(self) -> dict:
        return storage.read_small_json(self.spark, f"{self.root}/start.json")

    def waiting(self) -> Column:
        """Whether a message lies at or after its partition's start offset; unknown partitions are read whole."""
        offsets = {int(p): offset for p, offset in self._start()["offsets"].items()}
        partition = F.col("kafka_partition")
        unknown = ~partition.isin(list(offsets)) if offsets else F.lit(True)
        return reduce(lambda a, b: a | b, [(partition == p) & (F.col("kafka_offset") >= o) for p, o in offsets.items()], unknown)

    def start(self, messages: DataFrame, trigger: dict | None = None):
        """Start or continue the stream over the topic's messages."""
        return (
            decode_readings(messages.where(self.waiting()), keep_value=True).writeStream
            .foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start()
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rejected = F.col("reject_reason").isNotNull()
        rows = batch.withColumn("value", F.when(rejected, F.col("value"))) \
            .withColumn("outcome", F.when(rejected, REJECTED).otherwise(ACCEPTED)).select(*MESSAGES.fieldNames())
        storage.write_batch(rows, self.table("messages"), batch_id, partition_by=["outcome"])
        # A partition's messages arrive in order of their offsets, so a batch holds one range of each.
        ranges = storage.read_batch(self.spark, self.table("messages"), MESSAGES, batch_id).groupBy("kafka_partition").agg(
            F.min("kafka_offset").alias("from_offset"), (F.max("kafka_offset") + 1).alias("until_offset"))
        storage.write_batch(ranges.select(
            F.lit(self._start()["run_id"]).alias("run_id"), F.lit(batch_id).cast("long").alias("batch_id"), "kafka_partition",
            "from_offset", "until_offset", F.current_timestamp().alias("committed_at")), self.table("commits"), batch_id)

    def _delivered(self) -> DataFrame:
        return storage.read_batches(self.spark, self.table("messages"), MESSAGES).drop(storage.PART)

    def delivered(self) -> DataFrame:
        """Every message that the stream delivered, decoded or with the reason for its rejection."""
        return self._delivered().drop("value", "outcome")

    def rejects(self) -> DataFrame:
        return self._delivered().where(F.col("outcome") == REJECTED).select(
            "msg_id", "kafka_partition", "kafka_offset", "broker_ts", "value", "reject_reason")

    def commits(self) -> DataFrame:
        """The delivered offset ranges, to be added to the stored offset commits."""
        return storage.read_batches(self.spark, self.table("commits"), COMMITS).drop(storage.PART)

    def start_points(self) -> DataFrame:
        """Where each partition was continued and how many messages were delivered from there on."""
        points = self.spark.createDataFrame([(int(p), o) for p, o in self._start()["offsets"].items()], POINTS)
        pending = self._delivered().groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("pending"))
        return points.join(pending, "kafka_partition", "left").fillna(0, ["pending"])
