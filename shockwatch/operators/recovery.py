"""Repairing history after a restart that skipped messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockwatch.config import DEFAULT
from shockwatch.operators.delivery import OFFSET_BLOCK, committed, join_ranges
from shockwatch.operators.detect import STATS_KEYS, label_readings, tumbling_windows
from shockwatch.operators.history import history_from_labelled
from shockwatch.operators.joins import join_groups
from shockwatch.operators.sequence import number_runs


def recovered_history(accepted: DataFrame, commits: DataFrame, k: float = DEFAULT.k,
                      window_seconds: int = DEFAULT.window_seconds) -> DataFrame:
    """History rows of every user window that holds a reading no committed range covers.

    A lost reading changes the statistics of its whole window, so the rows of
    the readings around it are made anew too.  ``recovered`` marks the keys of
    the lost readings themselves.
    """
    lost = tumbling_windows(join_ranges(accepted, committed(commits), "left_anti"), window_seconds)
    touched = join_groups(tumbling_windows(accepted, window_seconds), lost.select(*STATS_KEYS).distinct(),
                          STATS_KEYS, "left_semi")
    rows = history_from_labelled(label_readings(touched, k, window_seconds))
    keys = lost.select("userid", "time").distinct().withColumn("_lost", F.lit(True))
    return rows.join(keys, ["userid", "time"], "left").withColumn(
        "recovered", F.coalesce("_lost", F.lit(False))).drop("_lost")


def recovered_ranges(messages: DataFrame, commits: DataFrame, run_id: str = "recovery") -> DataFrame:
    """Offset ranges, in the layout of ``commits``, that cover every message no committed range covers.

    A range is a run of consecutive offsets.  It counts as committed when its
    newest message arrived, so the same tables always give the same ranges.
    """
    lost = join_ranges(messages.select("kafka_partition", "kafka_offset", "broker_ts"), committed(commits), "left_anti")
    runs = number_runs(
        lost.withColumn("_bucket", F.expr(f"kafka_offset div {OFFSET_BLOCK}")), ["kafka_partition"], "_bucket",
        ["kafka_offset"], ["kafka_offset"], lambda before, row: row["kafka_offset"] != before["kafka_offset"] + 1, "_run")
    ranges = runs.groupBy("kafka_partition", "_run").agg(
        F.min("kafka_offset").alias("from_offset"), (F.max("kafka_offset") + 1).alias("until_offset"),
        F.max("broker_ts").alias("committed_at"))
    last = commits.agg(F.struct(F.coalesce(F.max("commit_id"), F.lit(0)).alias("commit"),
                                F.coalesce(F.max("batch_id"), F.lit(0)).alias("batch"))).scalar()
    return ranges.select(
        (last["commit"] + 1 + F.monotonically_increasing_id()).alias("commit_id"), F.lit(run_id).alias("run_id"),
        (last["batch"] + 1).alias("batch_id"), "kafka_partition", "from_offset", "until_offset", "committed_at")
