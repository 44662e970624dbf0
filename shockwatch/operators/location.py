"""Where users are: GPS positions sent with readings, and alerts located by them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockwatch.functions.rules import DANGER
from shockwatch.functions.times import MICROS_PER_SECOND, seconds_between
from shockwatch.functions.wire import typed_acc
from shockwatch.operators.decode import accepted_readings, decode_readings
from shockwatch.operators.sequence import last_known


def gps_fixes(messages: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Positions in accepted messages: userid, time, msg_id, lat and lon.

    ``gps`` must be an object with a latitude and a longitude in range, each
    written as an acceleration may be.  Messages without one are skipped
    before any JSON is parsed (a key may be spelled with ``\\u`` escapes).
    ``save`` writes the parsed messages and reads them back: a condition on
    parsed fields would otherwise parse every message once more for each field.
    """
    text = F.col("value")
    decoded = decode_readings(messages.where(text.contains("gps") | text.contains("\\u")), keep_value=True)
    gps = F.from_json(text, "gps struct<lat: string, lon: string>", {
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})["gps"]
    located = decoded.withColumn("_gps", gps).select(
        "userid", "time", "msg_id", "reject_reason", typed_acc(F.col("_gps.lat")).alias("lat"),
        typed_acc(F.col("_gps.lon")).alias("lon"))
    return accepted_readings(save(located)).where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def locate_alerts(statuses: DataFrame, fixes: DataFrame) -> DataFrame:
    """Each danger window with the user's last position at or before the alert.

    Alerts and positions of a user form one sequence in time order, in which
    every alert takes the last position before it, however old.  Of positions
    at the same time, the one with the greatest msg_id counts.  An alert of a
    user without an earlier position keeps nulls.
    """
    alerts = statuses.where(F.col("status") == F.lit(DANGER)).select("userid", "time", "window_start")
    positions = fixes.select("userid", "time", "msg_id", F.struct("lat", "lon", F.col("time").alias("fix_time")).alias("_fix"))
    sequence = (
        positions.unionByName(alerts, allowMissingColumns=True)
        .withColumn("_alert", F.col("window_start").isNotNull())
        .withColumn("_bucket", F.expr(f"unix_micros(time) div {3600 * MICROS_PER_SECOND}"))
    )
    located = last_known(sequence, ["userid"], "_bucket", ["time", "_alert", "msg_id"], "_fix", "_last")
    return located.where("_alert").select(
        "userid", "window_start", "time", "_last.lat", "_last.lon", "_last.fix_time",
        seconds_between(F.col("time"), F.col("_last.fix_time")).alias("fix_age_seconds"))
