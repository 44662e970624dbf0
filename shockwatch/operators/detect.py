"""Tumbling windows, per-window statistics and the anomaly labelling.

Statistics are computed with a two-phase ``groupBy`` aggregation (each map
task pre-aggregates its own rows, so a hot user-window never reaches one
task in full) and attached back to the readings with an equi-join on
``(userid, window_start)``.  That join deals both sides anew, so that adaptive
execution can split the rows of a user who sends very many (see
``operators.joins``).  No Python UDFs are involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockwatch.config import DEFAULT
from shockwatch.functions.rules import DANGER, is_danger, status_of
from shockwatch.functions.times import add_seconds, floor_time
from shockwatch.operators.joins import join_groups
from shockwatch.operators.sequence import number_runs

STATS_KEYS = ["userid", "window_start"]


def tumbling_windows(readings: DataFrame, window_seconds: int = DEFAULT.window_seconds,
                     time_col: str = "time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the half-open epoch-aligned window."""
    start = floor_time(F.col(time_col), window_seconds)
    return readings.withColumn("window_start", start).withColumn(
        "window_end", add_seconds(F.col("window_start"), window_seconds)
    )


def window_moments(windowed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mergeable moments per user and window: n, sum of acc, sum of squares."""
    keys = keys or STATS_KEYS
    return windowed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("acc").alias("sum_acc"),
        F.sum(F.col("acc") * F.col("acc")).alias("sum_sq"),
    )


def window_stats(windowed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """n, mean and population standard deviation of acc per user and window.

    ``stddev_pop`` merges central moments (numerically stable, never
    negative); one reading gives 0.
    """
    keys = keys or STATS_KEYS
    return windowed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("acc").alias("mean"),
        F.stddev_pop("acc").alias("std"),
    )


def attach_window_stats(windowed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every reading with the mean and std of its own user and window."""
    keys = keys or STATS_KEYS
    stats = window_stats(windowed, keys).drop("n")
    return join_groups(windowed, stats, keys)


def label_readings(readings: DataFrame, k: float = DEFAULT.k,
                   window_seconds: int = DEFAULT.window_seconds) -> DataFrame:
    """Label each reading against its own user's window statistics.

    Adds window_start, window_end, mean, std and status ('safe'/'danger').
    Repeated readings count in the statistics and keep separate rows.
    """
    windowed = tumbling_windows(readings, window_seconds)
    return attach_window_stats(windowed).withColumn(
        "status", status_of(F.col("acc"), F.col("mean"), F.col("std"), k)
    )


def label_anomalies(accepted: DataFrame, k: float = DEFAULT.k,
                    window_seconds: int = DEFAULT.window_seconds) -> DataFrame:
    """Flagship labelling over accepted readings, in the published column order."""
    return label_readings(accepted, k, window_seconds).select(
        "msg_id", "userid", "time", "acc", "window_start", "window_end", "mean", "std", "status"
    )


def deviation_scores(attached: DataFrame, k: float = DEFAULT.k) -> DataFrame:
    """Absolute deviation, threshold ``k * std`` and z-score (null when std is 0)."""
    deviation = F.abs(F.col("acc") - F.col("mean"))
    return attached.select(
        "msg_id", "userid", "window_start",
        deviation.alias("deviation"),
        (F.lit(float(k)) * F.col("std")).alias("threshold"),
        F.when(F.col("std") != 0, deviation / F.col("std")).alias("z"),
    )


def filter_danger(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("status") == F.lit(DANGER))


def flat_windows(windowed: DataFrame) -> DataFrame:
    """User windows of two or more readings that all carry the same acc."""
    return (
        windowed.groupBy("userid", "window_start")
        .agg(F.count(F.lit(1)).alias("n"), F.min("acc").alias("acc"), F.max("acc").alias("_hi"))
        .where((F.col("n") >= 2) & (F.col("acc") == F.col("_hi")))
        .select("userid", "window_start", "n", "acc")
    )


def arrival_batches(accepted: DataFrame, batch_seconds: int = DEFAULT.window_seconds) -> DataFrame:
    """Add ``batch_start``: broker arrival time floored to the batch length."""
    return accepted.withColumn("batch_start", floor_time(F.col("broker_ts"), batch_seconds))


def label_arrival(accepted: DataFrame, k: float = DEFAULT.k,
                  batch_seconds: int = DEFAULT.window_seconds) -> DataFrame:
    """Label each reading against its user's statistics in its arrival batch.

    This is the detector as first deployed: the window is the micro-batch a
    reading arrived in, not the time it was taken, so a late reading is
    judged with the batch it arrived in.
    """
    keys = ["userid", "batch_start"]
    batched = arrival_batches(accepted, batch_seconds)
    return attach_window_stats(batched, keys).select(
        "msg_id", "userid", "time", "acc", "batch_start", "mean", "std",
        status_of(F.col("acc"), F.col("mean"), F.col("std"), k).alias("status"),
    )


def label_mode_disagreements(accepted: DataFrame, k: float = DEFAULT.k,
                             window_seconds: int = DEFAULT.window_seconds) -> DataFrame:
    """Readings whose event-time label differs from their arrival-batch label.

    Both statistics tables are aggregated from the same readings and joined
    back onto them, so no reading is joined to itself by msg_id.
    """
    rows = arrival_batches(tumbling_windows(accepted, window_seconds), window_seconds)
    event = window_stats(rows, STATS_KEYS).select(
        *STATS_KEYS, F.col("mean").alias("e_mean"), F.col("std").alias("e_std"))
    arrival = window_stats(rows, ["userid", "batch_start"]).select(
        "userid", "batch_start", F.col("mean").alias("a_mean"), F.col("std").alias("a_std"))
    both = join_groups(join_groups(rows, event, STATS_KEYS), arrival, ["userid", "batch_start"])
    return (
        both.select(
            "msg_id", "userid", "time",
            status_of(F.col("acc"), F.col("e_mean"), F.col("e_std"), k).alias("event_status"),
            status_of(F.col("acc"), F.col("a_mean"), F.col("a_std"), k).alias("arrival_status"),
        )
        .where(F.col("event_status") != F.col("arrival_status"))
    )


def threshold_sweep(accepted: DataFrame, settings: DataFrame) -> DataFrame:
    """Counts of readings, windows, dangers and danger users per detector setting.

    ``settings`` has setting_name, anomaly_k and window_seconds.  Readings are
    scanned once and fanned out to every setting, so each setting's statistics
    come from one shared two-phase aggregation keyed by setting.
    """
    names = settings.select("setting_name", "anomaly_k", "window_seconds")
    fan = F.explode(names.agg(F.collect_list(F.struct(*names.columns))).scalar())
    expanded = accepted.select("userid", "time", "acc", fan.alias("s")).select(
        "userid", "acc", "s.setting_name", "s.anomaly_k", "s.window_seconds",
        floor_time(F.col("time"), F.col("s.window_seconds")).alias("window_start"),
    )
    keys = ["setting_name", "userid", "window_start"]
    stats = expanded.groupBy(*keys).agg(F.avg("acc").alias("mean"), F.stddev_pop("acc").alias("std"))
    labelled = join_groups(expanded, stats, keys).withColumn(
        "danger", is_danger(F.col("acc"), F.col("mean"), F.col("std"), F.col("anomaly_k")))
    per_setting = labelled.groupBy("setting_name", "anomaly_k", "window_seconds").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("danger").cast("long")).alias("danger_readings"),
        F.count_distinct(F.when(F.col("danger"), F.col("userid"))).alias("danger_users"),
    )
    windows = stats.groupBy("setting_name").agg(F.count(F.lit(1)).alias("windows"))
    # Settings with no reading at all still get a row of zeros.
    return (
        names.join(per_setting.drop("anomaly_k", "window_seconds"), "setting_name", "left")
        .join(windows, "setting_name", "left")
        .select(
            "setting_name", "anomaly_k", "window_seconds",
            F.coalesce("readings", F.lit(0)).alias("readings"),
            F.coalesce("windows", F.lit(0)).alias("windows"),
            F.coalesce("danger_readings", F.lit(0)).alias("danger_readings"),
            F.coalesce("danger_users", F.lit(0)).alias("danger_users"),
        )
    )


def stuck_sensor_runs(accepted: DataFrame, min_readings: int = 20, bucket_seconds: int = 3600) -> DataFrame:
    """Maximal runs of consecutive identical acc values per user, in time order.

    A stuck sensor repeats one value for a whole session; such runs span
    many windows, which flat-window checks see only piecewise.  Readings are
    ordered by time, then msg_id; a run breaks at any change of value.  Runs
    of at least ``min_readings`` readings are returned with their span.  The
    per-user sequence is cut into hourly buckets (see ``operators.sequence``).
    """
    rows = accepted.select("userid", "time", "msg_id", "acc").withColumn(
        "_bucket", F.expr(f"unix_micros(time) div {bucket_seconds * 1_000_000}"))
    numbered = number_runs(rows, ["userid"], "_bucket", ["time", "msg_id"], ["acc"],
                           lambda before, row: before["acc"] != row["acc"], "_run")
    return (
        numbered.groupBy("userid", "_run")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("time").alias("start_time"),
             F.max("time").alias("end_time"), F.first("acc").alias("acc"))
        .where(F.col("readings") >= min_readings)
        .select("userid", "start_time", "end_time", "readings", "acc")
    )
