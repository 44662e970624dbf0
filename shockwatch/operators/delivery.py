"""Broker-side views: arrival batches, offset commits, gaps and duplicates.

Offset ranges are matched to messages with an equi-join on
``(kafka_partition, offset block)`` followed by the exact range test.  A
topic has few partitions, so joining on the partition alone would put a
whole partition's messages against all of its ranges in one task; blocks of
``OFFSET_BLOCK`` offsets keep every join key small, and each range is
exploded only into the blocks it overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockwatch.config import DEFAULT
from shockwatch.functions.times import floor_time, seconds_between
from shockwatch.operators.sequence import previous_in_order

OFFSET_BLOCK = 1024


# ------------------------------------------------------------ arrival batches
def batch_report(messages: DataFrame, batch_seconds: int = DEFAULT.window_seconds) -> DataFrame:
    """Message count per arrival batch and the job's log line for it."""
    return (
        messages.groupBy(floor_time(F.col("broker_ts"), batch_seconds).alias("batch_start"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("batch_start", "records",
                F.concat(F.lit("Records in this batch: "), F.col("records").cast("string")).alias("line"))
    )


def preview_batch(messages: DataFrame, n: int = 10, batch_seconds: int = DEFAULT.window_seconds) -> DataFrame:
    """First ``n`` messages of every arrival batch in (partition, offset) order."""
    batch = floor_time(F.col("broker_ts"), batch_seconds)
    first = Window.partitionBy("batch_start").orderBy("kafka_partition", "kafka_offset")
    return (
        messages.select(batch.alias("batch_start"), "kafka_partition", "kafka_offset", "msg_id", "value")
        .withColumn("rn", F.row_number().over(first))
        .where(F.col("rn") <= n)
        .select("batch_start", "rn", "msg_id", "value")
    )


def partition_throughput(messages: DataFrame) -> DataFrame:
    """Records landed per partition and arrival minute, and the per-second rate."""
    return (
        messages.groupBy("kafka_partition", floor_time(F.col("broker_ts"), 60).alias("minute"))
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("per_second", F.col("records") / F.lit(60.0))
    )


def reject_summary(decoded: DataFrame) -> DataFrame:
    """Rejects per arrival hour and reason, beside the hour's message count."""
    per_reason = decoded.groupBy(
        floor_time(F.col("broker_ts"), 3600).alias("hour"), "reject_reason"
    ).agg(F.count(F.lit(1)).alias("rejects"))
    hour_total = F.sum("rejects").over(Window.partitionBy("hour"))
    return (
        per_reason.withColumn("messages", hour_total)
        .where(F.col("reject_reason").isNotNull())
        .select("hour", "reject_reason", "rejects", "messages")
    )


# ------------------------------------------------------------- offset ranges
def _blocks(col: str) -> F.Column:
    return F.expr(f"({col}) div {OFFSET_BLOCK}")


def _range_blocks(commits: DataFrame) -> DataFrame:
    """One row per (range, offset block it overlaps)."""
    span = F.sequence(_blocks("from_offset"), _blocks("until_offset - 1"))
    return commits.where(F.col("until_offset") > F.col("from_offset")).withColumn("_block", F.explode(span))


def join_ranges(messages: DataFrame, commits: DataFrame, how: str) -> DataFrame:
    """Join messages to the ranges ``[from_offset, until_offset)`` of their partition.

    ``how`` is any join type (``inner``, ``left_semi``, ``left_anti``); every
    join key ``(partition, block)`` holds at most ``OFFSET_BLOCK`` messages.
    """
    keyed = messages.withColumn("_block", _blocks("kafka_offset"))
    ranges = (_range_blocks(commits).withColumnRenamed("kafka_partition", "_rp")
              .withColumnRenamed("_block", "_rb"))
    cond = [keyed["kafka_partition"] == F.col("_rp"), keyed["_block"] == F.col("_rb"),
            keyed["kafka_offset"] >= F.col("from_offset"), keyed["kafka_offset"] < F.col("until_offset")]
    return keyed.join(ranges, cond, how).drop("_block", "_rp", "_rb")


def committed(commits: DataFrame) -> DataFrame:
    return commits.where(F.col("committed_at").isNotNull())


def resume_after_restart(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per partition: where a restarted job resumes and how many messages wait there.

    Only committed ranges advance the resume point; a partition without one
    resumes at its smallest landed offset.
    """
    landed = messages.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("_first"))
    done = committed(commits).groupBy("kafka_partition").agg(F.max("until_offset").alias("_until"))
    resume = landed.join(done, "kafka_partition", "left").select(
        "kafka_partition", F.coalesce("_until", "_first").alias("resume_offset"))
    # One row per partition: small and bounded by the topic's partition count.
    waiting = (
        messages.select("kafka_partition", "kafka_offset")
        .join(F.broadcast(resume), "kafka_partition")
        .where(F.col("kafka_offset") >= F.col("resume_offset"))
        .groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("pending"))
    )
    return resume.join(waiting, "kafka_partition", "left").select(
        "kafka_partition", "resume_offset", F.coalesce("pending", F.lit(0)).alias("pending"))


def starting_offsets(resume: DataFrame, topic: str) -> str:
    """The ``startingOffsets`` option with which a stream continues from ``resume_after_restart``.

    The result names every partition of the topic, so it is as small as the topic's partition list.
    """
    offsets = F.map_from_entries(F.collect_list(F.struct(F.col("kafka_partition").cast("string"), "resume_offset")))
    return resume.agg(F.to_json(F.create_map(F.lit(topic), offsets))).first()[0]


def unprocessed_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages no committed range covers, flagged for crash ranges and the tail."""
    base = messages.select("msg_id", "kafka_partition", "kafka_offset", "broker_ts")
    uncovered = join_ranges(base, committed(commits), "left_anti")
    crashed = commits.where(F.col("committed_at").isNull())
    in_crash = join_ranges(uncovered.select("msg_id", "kafka_partition", "kafka_offset"), crashed, "left_semi") \
        .select("msg_id", F.lit(True).alias("in_uncommitted"))
    resume = resume_after_restart(messages, commits).select("kafka_partition", "resume_offset")
    return (
        uncovered.join(in_crash, "msg_id", "left")
        .join(F.broadcast(resume), "kafka_partition", "left")
        .select(
            "msg_id", "kafka_partition", "kafka_offset", "broker_ts",
            F.coalesce("in_uncommitted", F.lit(False)).alias("in_uncommitted"),
            (F.col("kafka_offset") >= F.col("resume_offset")).alias("after_last_commit"),
        )
    )


def replayed_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages inside two or more committed ranges, with how many ranges and runs."""
    base = messages.select("msg_id", "kafka_partition", "kafka_offset")
    hits = join_ranges(base, committed(commits).select("kafka_partition", "from_offset", "until_offset", "run_id"), "inner")
    return (
        hits.groupBy("msg_id", "kafka_partition", "kafka_offset")
        .agg(F.count(F.lit(1)).alias("times_committed"), F.count_distinct("run_id").alias("runs"))
        .where(F.col("times_committed") >= 2)
    )


def commit_delays(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """For each committed range: its message count, newest arrival and commit delay."""
    base = messages.select("kafka_partition", "kafka_offset", "broker_ts")
    ranges = committed(commits).select("commit_id", "run_id", "kafka_partition", "from_offset",
                                       "until_offset", "committed_at")
    hits = join_ranges(base, ranges, "inner")
    return (
        hits.groupBy("commit_id", "run_id", "kafka_partition", "committed_at")
        .agg(F.count(F.lit(1)).alias("messages"), F.max("broker_ts").alias("last_broker_ts"))
        .select("commit_id", "run_id", "kafka_partition", "messages", "last_broker_ts",
                seconds_between(F.col("committed_at"), F.col("last_broker_ts")).alias("delay_seconds"))
    )


def alert_delays(dangers: DataFrame, commits: DataFrame) -> DataFrame:
    """Per user and window with danger readings: when an alert could first be raised, and how long after the danger.

    An alert is raised when the first batch that holds one of its readings is
    committed.  ``raised_at`` and ``delay_seconds`` are null for alerts that no
    committed batch could raise.
    """
    ranges = committed(commits).select("kafka_partition", "from_offset", "until_offset", "committed_at")
    return (
        join_ranges(dangers, ranges, "left").groupBy("userid", "window_start")
        .agg(F.min("time").alias("danger_time"), F.min("broker_ts").alias("arrived_at"), F.min("committed_at").alias("raised_at"))
        .withColumn("delay_seconds", seconds_between(F.col("raised_at"), F.col("danger_time")))
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets inside each partition's landed range.

    Each offset is compared with the previous landed offset of its partition;
    the sequence is cut into offset blocks so one partition is many tasks.
    """
    offsets = messages.select("kafka_partition", "kafka_offset").withColumn("_bucket", _blocks("kafka_offset"))
    with_prev = previous_in_order(offsets, ["kafka_partition"], "_bucket", [F.col("kafka_offset")],
                                  ["kafka_offset"], out="_prev")
    gap_from = F.col("_prev.kafka_offset") + 1
    return (
        with_prev.where(F.col("_prev").isNotNull() & (F.col("kafka_offset") > gap_from))
        .select("kafka_partition", gap_from.alias("gap_from"), F.col("kafka_offset").alias("gap_until"),
                (F.col("kafka_offset") - gap_from).alias("missing"))
    )


# ------------------------------------------------------------ delivery quality
def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with byte-identical values."""
    first = F.min(F.struct("broker_ts", "msg_id"))
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"),
             F.min("broker_ts").alias("_lo"), F.max("broker_ts").alias("_hi"))
        .where(F.col("copies") >= 2)
        .select(F.col("_first.msg_id").alias("first_msg_id"), "copies",
                seconds_between(F.col("_hi"), F.col("_lo")).alias("spread_seconds"))
    )


def retry_storms(decoded: DataFrame) -> DataFrame:
    """Retries per user and arrival hour, from decoded messages that keep their ``value``.

    Of accepted messages with the same text, the first to arrive is the
    original and all others are retries, each counted in its own hour.  An
    hour's retries are therefore its messages less the originals in it.
    Texts are compared by their SHA-256, so only that is shuffled.
    """
    copies = (
        decoded.where(F.col("reject_reason").isNull())
        .groupBy("userid", F.sha2("value", 256).alias("_payload"), F.date_trunc("hour", "broker_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    messages = copies.groupBy("userid", "hour").agg(F.sum("_n").alias("messages"))
    originals = (
        copies.groupBy("userid", "_payload").agg(F.min("hour").alias("hour"))
        .groupBy("userid", "hour").agg(F.count(F.lit(1)).alias("_originals"))
    )
    retries = F.col("messages") - F.coalesce("_originals", F.lit(0))
    return (
        messages.join(originals, ["userid", "hour"], "left").where(retries > 0)
        .select("userid", "hour", retries.alias("retries"), "messages", (retries / F.col("messages")).alias("retry_share"))
    )


def key_clashes(accepted: DataFrame) -> DataFrame:
    """(userid, time) keys that carry two or more distinct acc values."""
    per_value = accepted.groupBy("userid", "time", "acc").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy("userid", "time")
        .agg(F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("distinct_acc"),
             F.min("acc").alias("min_acc"), F.max("acc").alias("max_acc"))
        .where(F.col("distinct_acc") >= 2)
    )


def slow_deliveries(accepted: DataFrame, limit_seconds: float = 600.0) -> DataFrame:
    lag = seconds_between(F.col("broker_ts"), F.col("time"))
    return (
        accepted.select("msg_id", "userid", "time", "broker_ts", lag.alias("lag_seconds"))
        .where(F.col("lag_seconds") > F.lit(float(limit_seconds)))
    )


def clock_skew_readings(accepted: DataFrame) -> DataFrame:
    return accepted.where(F.col("time") > F.col("broker_ts")).select(
        "msg_id", "userid", "time", "broker_ts",
        seconds_between(F.col("time"), F.col("broker_ts")).alias("lead_seconds"))


def roster_coverage(wearers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Roster and senders side by side, as a union and one aggregation."""
    roster = wearers.select("userid", F.lit(1).alias("_on"), F.lit(0).cast("long").alias("_n"),
                            F.lit(None).cast("timestamp").alias("_last"))
    senders = accepted.groupBy("userid").agg(F.count(F.lit(1)).alias("_n"), F.max("time").alias("_last")) \
        .select("userid", F.lit(0).alias("_on"), "_n", "_last")
    return (
        roster.unionByName(senders).groupBy("userid")
        .agg((F.max("_on") == 1).alias("on_roster"), F.sum("_n").alias("readings"), F.max("_last").alias("last_time"))
    )


def delivery_lag_percentiles(accepted: DataFrame) -> DataFrame:
    """Approximate p50/p95/p99 of delivery lag per arrival hour (mergeable sketches)."""
    lag = seconds_between(F.col("broker_ts"), F.col("time"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10000)
    return (
        accepted.groupBy(floor_time(F.col("broker_ts"), 3600).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )
