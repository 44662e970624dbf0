"""The reading history: compaction, upserts, traces and chart bands.

The history store is keyed by ``(userid, time)``; its raw form is a write
log in which retried and redelivered batches repeat keys.  Compaction and
upserts resolve keys with a two-phase ``max`` over a struct whose leading
fields are the precedence order, so a heavily repeated key is pre-reduced
on every map task instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockwatch.config import DEFAULT
from shockwatch.functions.rules import DANGER, SAFE, status_of
from shockwatch.functions.times import (
    MICROS_PER_SECOND,
    TIME_OF_DAY_FORMAT,
    format_utc,
    format_wire_time,
)
from shockwatch.operators.sequence import number_runs

HISTORY_COLUMNS = ["userid", "time", "acc", "mean", "std", "status"]
KEY = ["userid", "time"]


def compact_reading_store(store: DataFrame) -> DataFrame:
    """One row per (userid, time): greatest batch_id, then acc, mean, std (nulls lowest).

    32-bit values are widened to double exactly; exact repeats count once.
    """
    widened = store.select(
        "userid", "time",
        F.col("acc").cast("double").alias("acc"),
        F.col("mean").cast("double").alias("mean"),
        F.col("std").cast("double").alias("std"),
        "status", "batch_id",
    )
    best = F.max(F.struct("batch_id", "acc", "mean", "std", "status"))
    return (
        widened.groupBy(*KEY).agg(best.alias("_w"))
        .select(*KEY, "_w.acc", "_w.mean", "_w.std", "_w.status", "_w.batch_id")
    )


def history_from_labelled(labelled: DataFrame) -> DataFrame:
    """History rows from labelled readings: one per (userid, time), greatest acc wins.

    Readings sharing a key share a window, hence its mean and std, and equal
    readings share their status.  So plain maxima give the row; unlike a
    greatest struct, they are aggregated without sorting all readings.
    """
    danger = F.max(F.when(F.col("status") == F.lit(DANGER), F.col("acc")))
    return (
        labelled.groupBy(*KEY).agg(F.max("acc").alias("acc"), F.max("mean").alias("mean"), F.max("std").alias("std"),
                                   danger.alias("_danger"))
        .select(*KEY, "acc", "mean", "std", F.when(F.col("_danger") == F.col("acc"), DANGER).otherwise(SAFE).alias("status"))
    )


def upsert_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new history rows over stored ones; a new row replaces a stored key.

    Keys compare at microsecond precision.  Merging the same new rows again
    gives the same table.
    """
    tagged = (
        stored.select(*HISTORY_COLUMNS, F.lit(0).alias("_p"), F.lit("stored").alias("source"))
        .unionByName(new.select(*HISTORY_COLUMNS, F.lit(1).alias("_p"), F.lit("new").alias("source")))
    )
    best = F.max(F.struct("_p", "acc", "mean", "std", "status", "source"))
    return (
        tagged.groupBy(*KEY).agg(best.alias("_w"))
        .select(*KEY, "_w.acc", "_w.mean", "_w.std", "_w.status", "_w.source")
    )


def user_history(history: DataFrame, userid: int) -> DataFrame:
    """All history rows of one user (the predicate reaches the Parquet scan)."""
    return history.where(F.col("userid") == F.lit(userid)).select(*HISTORY_COLUMNS)


def latest_readings(history: DataFrame, n: int = 100) -> DataFrame:
    """Each user's ``n`` newest rows, ``rn`` 1 for the newest.

    ``row_number() <= n`` is planned as a window group limit: every map task
    keeps only its own top ``n`` per user before the shuffle.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    newest_first = Window.partitionBy("userid").orderBy(F.col("time").desc())
    return (
        history.withColumn("rn", F.row_number().over(newest_first))
        .where(F.col("rn") <= n)
        .select("userid", "rn", "time", "acc", "mean", "std", "status")
    )


def chronological_trace(latest: DataFrame) -> DataFrame:
    """Renumber the newest rows oldest-first: ``seq`` 1 is the oldest kept row."""
    per_user = Window.partitionBy("userid")
    return latest.select(
        "userid",
        (F.max("rn").over(per_user) - F.col("rn") + 1).cast("int").alias("seq"),
        "time", "acc", "mean", "std", "status",
    )


def trace_time_labels(history: DataFrame) -> DataFrame:
    return history.select("userid", "time", format_utc(F.col("time"), TIME_OF_DAY_FORMAT).alias("time_label"))


def user_trace(trace: DataFrame, userid: int) -> DataFrame:
    """One user's oldest-first trace with the chart's time labels."""
    return trace.where(F.col("userid") == F.lit(userid)).select(
        "seq", "time",
        format_utc(F.col("time"), TIME_OF_DAY_FORMAT).alias("time_label"),
        format_wire_time(F.col("time")).alias("time_text"),
        "acc", "mean", "std", "status",
    )


def format_reading_times(store: DataFrame) -> DataFrame:
    return store.select("userid", "time", format_wire_time(F.col("time")).alias("time_text"))


# Ordering buckets for per-user trace sequences: one hour of history.
TRACE_BUCKET_SECONDS = 3600


def _segments(history: DataFrame, columns: list[str], bucket_seconds: int) -> DataFrame:
    rows = history.select(*columns).withColumn(
        "_bucket", F.expr(f"unix_micros(time) div {bucket_seconds * MICROS_PER_SECOND}"))
    return number_runs(rows, ["userid"], "_bucket", ["time"], ["mean"],
                       lambda before, row: ~before["mean"].eqNullSafe(row["mean"]), "segment").select(*columns, "segment")


def trace_segments(history: DataFrame, bucket_seconds: int = TRACE_BUCKET_SECONDS) -> DataFrame:
    """Runs of equal ``mean`` in time order per user, numbered from 1.

    A new segment starts at each row whose mean differs from the previous
    row's (null differs from a number, two nulls are equal).  The sequence is
    cut into hourly buckets so a user with a long history is not one task.
    """
    return _segments(history, ["userid", "time", "mean"], bucket_seconds)


def trace_bands(history: DataFrame, multiplier: float = DEFAULT.band_multiplier,
                bucket_seconds: int = TRACE_BUCKET_SECONDS) -> DataFrame:
    """Chart band per segment: time span and mean +- multiplier * first std."""
    first = F.min_by(F.struct("mean", "std"), F.col("time"))
    m = F.lit(float(multiplier))
    return (
        _segments(history, ["userid", "time", "mean", "std"], bucket_seconds).groupBy("userid", "segment")
        .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"), first.alias("_f"))
        .select(
            "userid", "segment", "start_time", "end_time",
            (F.col("_f.mean") - m * F.col("_f.std")).alias("lower"),
            (F.col("_f.mean") + m * F.col("_f.std")).alias("upper"),
        )
    )


def export_trace_json(latest: DataFrame) -> DataFrame:
    """One JSON document ``{"result": [...]}`` per user, newest row first.

    Each user contributes at most ``n`` rows (bounded by ``latest_readings``),
    so collecting them into one array per user is bounded.
    """
    element = F.struct(
        F.col("rn"),
        F.struct(
            "userid",
            format_wire_time(F.col("time")).alias("time"),
            "acc", "mean", "std", "status",
        ).alias("row"),
    )
    docs = latest.groupBy("userid").agg(F.sort_array(F.collect_list(element)).alias("_rows"))
    rows = F.transform(F.col("_rows"), lambda e: e["row"])
    return docs.select(
        "userid",
        F.size("_rows").cast("int").alias("rows"),
        F.to_json(F.struct(rows.alias("result")), {"ignoreNullFields": "false"}).alias("doc"),
    )


def audit_stored_labels(history: DataFrame, k: float = DEFAULT.k) -> DataFrame:
    """Stored rows whose status disagrees with the rule applied to their own values."""
    expected = status_of(F.col("acc"), F.col("mean"), F.col("std"), k)
    return (
        history.where(F.col("mean").isNotNull() & F.col("std").isNotNull())
        .select("userid", "time", "status", expected.alias("expected"))
        .where(~F.col("status").eqNullSafe(F.col("expected")))
    )


def history_table_layout(history: DataFrame) -> DataFrame:
    """Rows ready for the date-partitioned history table, newest first per user.

    Range partitioning on (date, userid, time) cuts even one heavy user-day
    into several contiguous time ranges, each written by its own task; each
    task sorts its rows by date, user and descending time.
    """
    from shockwatch.functions.times import utc_date

    dated = history.select(*HISTORY_COLUMNS, utc_date(F.col("time")).alias("date"))
    return dated.repartitionByRange("date", "userid", "time").sortWithinPartitions(
        "date", "userid", F.col("time").desc())
