"""Periods of a user's activity: wearing sessions, and stretches that history misses.

Both cut the distinct readings of a user into runs in time order.  The order
is worked out per user and hour (see ``operators.sequence``), so a user who
sends very many readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockwatch.functions.times import MICROS_PER_SECOND, seconds_between
from shockwatch.operators.sequence import number_runs

PAUSE_SECONDS = 60
BUCKET = f"unix_micros(time) div {3600 * MICROS_PER_SECOND}"


def _pause(before: Column, row: Column, seconds: int) -> Column:
    """True when more than ``seconds`` lie between two readings."""
    return F.unix_micros(row["time"]) - F.unix_micros(before["time"]) > seconds * MICROS_PER_SECOND


def wearing_sessions(accepted: DataFrame, wearers: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Sessions of wearing, with the device's reading rate against its configured one.

    A session ends where no reading follows within ``pause_seconds``.  A low
    ``delivered_share`` marks a device that loses readings.  The observed rate
    is null for a single reading, and the share where either rate is unknown
    or the configured one is no finite number above 0.
    """
    readings = accepted.select("userid", "time").distinct().withColumn("_bucket", F.expr(BUCKET))
    numbered = number_runs(readings, ["userid"], "_bucket", ["time"], ["time"],
                           lambda before, row: _pause(before, row, pause_seconds), "_session")
    sessions = numbered.groupBy("userid", "_session").agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"), F.count(F.lit(1)).alias("readings"))
    length = seconds_between(F.col("session_end"), F.col("session_start"))
    usable = (F.col("sample_hz") > 0) & (F.col("sample_hz") < float("inf"))  # NaN is above infinity
    return (
        sessions.join(wearers.select("userid", "sample_hz"), "userid", "left")
        .withColumn("observed_hz", F.when(F.col("readings") > 1, (F.col("readings") - 1) / length))
        .select("userid", "session_start", "session_end", "readings", "observed_hz", "sample_hz",
                F.when(usable, F.col("observed_hz") / F.col("sample_hz")).alias("delivered_share"))
    )


def history_gaps(accepted: DataFrame, stored: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Stretches of readings that never reached the history table.

    ``stored`` holds the (userid, time) keys of the history, which keeps whole
    milliseconds.  A gap is a run of missing readings, ended by a stored
    reading or by a pause of more than ``pause_seconds``.
    """
    def keys(rows: DataFrame, in_history: bool) -> DataFrame:
        return rows.select("userid", F.timestamp_millis(F.unix_millis("time")).alias("time"),
                           F.lit(in_history).alias("_stored"))

    readings = (
        keys(accepted, False).unionByName(keys(stored, True)).groupBy("userid", "time")
        .agg(F.bool_or("_stored").alias("_stored"), F.bool_and("_stored").alias("_no_reading"))
        .where(~F.col("_no_reading")).drop("_no_reading").withColumn("_bucket", F.expr(BUCKET))
    )
    numbered = number_runs(
        readings, ["userid"], "_bucket", ["time"], ["time", "_stored"],
        lambda before, row: (before["_stored"] != row["_stored"]) | _pause(before, row, pause_seconds), "_run")
    return (
        numbered.where(~F.col("_stored")).groupBy("userid", "_run")
        .agg(F.min("time").alias("gap_start"), F.max("time").alias("gap_end"), F.count(F.lit(1)).alias("missing"))
        .drop("_run")
    )
