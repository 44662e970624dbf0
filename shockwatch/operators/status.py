"""Window statuses, the status table and its change feed.

A user's status for a window is ``danger`` (with the latest danger time) if
any of its readings is dangerous, else ``safe``.  The status table keeps each
user's latest document; the change feed lists every document that changed a
user's value.  Per-user ordering uses the bucketed helpers in
``operators.sequence`` so that a user with very many documents is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockwatch.functions.rules import DANGER, SAFE, alert_message
from shockwatch.functions.times import MICROS_PER_SECOND, parse_wire_time, seconds_between
from shockwatch.operators.sequence import number_runs, previous_in_order

VALUE_TYPE = "struct<status:string,time:timestamp>"


# ---------------------------------------------------------------- per window
def active_users(windowed: DataFrame) -> DataFrame:
    """Distinct (window_start, userid) pairs with at least one reading."""
    return windowed.select("window_start", "userid").distinct()


def danger_users(labelled: DataFrame) -> DataFrame:
    """Distinct (window_start, userid) pairs with a danger reading."""
    return labelled.where(F.col("status") == F.lit(DANGER)).select("window_start", "userid").distinct()


def safe_users(labelled: DataFrame) -> DataFrame:
    """Active pairs with no danger reading: one aggregation, no anti join."""
    return (
        labelled.groupBy("window_start", "userid")
        .agg(F.max((F.col("status") == F.lit(DANGER)).cast("int")).alias("_any"))
        .where(F.col("_any") == 0)
        .select("window_start", "userid")
    )


def window_status(labelled: DataFrame) -> DataFrame:
    """One row per active (userid, window_start): danger with latest danger time, or safe."""
    latest = F.max(F.when(F.col("status") == F.lit(DANGER), F.col("time")))
    return (
        labelled.groupBy("userid", "window_start")
        .agg(latest.alias("time"))
        .select(
            "userid", "window_start",
            F.when(F.col("time").isNotNull(), F.lit(DANGER)).otherwise(F.lit(SAFE)).alias("status"),
            "time",
        )
    )


def latest_danger(labelled: DataFrame) -> DataFrame:
    """Every danger reading at its user-window's latest danger time (ties kept).

    The latest time comes from a two-phase aggregation over danger rows and
    is joined back, instead of ranking each window's rows in one task.
    """
    danger = labelled.where(F.col("status") == F.lit(DANGER))
    latest = danger.groupBy("userid", "window_start").agg(F.max("time").alias("time"))
    return danger.join(latest, ["userid", "window_start", "time"], "left_semi").select(
        "msg_id", "userid", "window_start", "time", "acc"
    )


def status_union(latest: DataFrame, safe: DataFrame) -> DataFrame:
    """Danger rows (ties repeated) followed by constant-filled safe rows."""
    danger_rows = latest.select("userid", "window_start", F.lit(DANGER).alias("status"), "time")
    safe_rows = safe.select(
        "userid", "window_start", F.lit(SAFE).alias("status"), F.lit(None).cast("timestamp").alias("time"))
    return danger_rows.unionByName(safe_rows)


def project_status_events(labelled: DataFrame) -> DataFrame:
    return labelled.select("msg_id", "userid", "time", "status")


# ------------------------------------------------------------ status documents
def status_documents(docs: DataFrame) -> DataFrame:
    """Distinct status documents with parsed time and their ordering key.

    Exact repeats (retries) count once.  A document's time text is parsed as
    a wire time; 'None' or any other text gives null.
    """
    return (
        docs.dropDuplicates(["userid", "status", "time", "batch_id", "written_at"])
        .withColumnRenamed("time", "time_text")
        .withColumn("time", parse_wire_time(F.col("time_text")))
        .withColumn("_rank", F.when(F.col("status") == F.lit(SAFE), 0).otherwise(1))
    )


def _doc_order() -> list[Column]:
    # batch, then write time, then 'safe' before 'danger', then time, nulls first
    return [F.col("batch_id"), F.col("written_at"), F.col("_rank"), F.col("time")]  # ascending puts nulls first


def latest_document(docs: DataFrame) -> DataFrame:
    """Each user's last document in document order (a two-phase max of structs)."""
    last = F.max(F.struct(
        "batch_id", "written_at", "_rank", "time", "status"
    ))
    return (
        status_documents(docs).groupBy("userid").agg(last.alias("_d"))
        .select("userid", "_d.status", "_d.time", "_d.batch_id", "_d.written_at")
    )


def current_status(docs: DataFrame) -> DataFrame:
    """The status table: each user's latest document, later batches replacing earlier."""
    return latest_document(docs)


def status_as_of(docs: DataFrame, instant) -> DataFrame:
    """Each user's status from the documents written at or before ``instant``."""
    cut = docs.where(F.col("written_at") <= F.lit(instant).cast("timestamp"))
    return latest_document(cut).select("userid", "status", "time", "batch_id")


def value_changes(rows: DataFrame, keys: list[str], bucket: str, order: list[Column]) -> DataFrame:
    """Rows whose (status, time) differs from the previous row of the same user.

    The first row of a user is always a change with a null ``old_val``; two
    null times compare equal.
    """
    with_prev = previous_in_order(rows, keys, bucket, order, ["status", "time"], out="old_val")
    new_val = F.struct(F.col("status"), F.col("time")).cast(VALUE_TYPE)
    same = (
        F.col("old_val").isNotNull()
        & F.col("old_val.status").eqNullSafe(F.col("status"))
        & F.col("old_val.time").eqNullSafe(F.col("time"))
    )
    return (
        with_prev.where(~same)
        .withColumn("old_val", F.col("old_val").cast(VALUE_TYPE))
        .withColumn("new_val", new_val)
    )


# Ordering buckets for per-user sequences: one bucket per 8640 arrival
# batches (a day of 10-second batches).
BATCHES_PER_BUCKET = 8640


def status_changes(docs: DataFrame) -> DataFrame:
    """Change feed of the status table, in document order per user."""
    ordered = status_documents(docs).withColumn(
        "_bucket", F.expr(f"batch_id div {BATCHES_PER_BUCKET}"))
    changes = value_changes(ordered, ["userid"], "_bucket", _doc_order())
    return changes.select("userid", "batch_id", "written_at", "old_val", "new_val")


def window_status_changes(statuses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Change records between consecutive active windows of each user."""
    day_us = 86_400 * MICROS_PER_SECOND
    ordered = statuses.withColumn("_bucket", F.expr(f"unix_micros(window_start) div {day_us}"))
    changes = value_changes(ordered, ["userid"], "_bucket", [F.col("window_start")])
    return changes.select("userid", "window_start", "old_val", "new_val", *(keep or []))


def danger_episodes(changes: DataFrame) -> DataFrame:
    """Group each user's change feed into danger episodes.

    An episode opens at a change into danger from nothing or safe and closes
    at the next change to safe.  Episode numbers are a running count of
    openings per user.
    """
    rows = (
        changes.withColumn("_open", (F.col("new_val.status") == F.lit(DANGER)) & (
            F.col("old_val").isNull() | (F.col("old_val.status") == F.lit(SAFE))))
        .withColumn("_rank", F.when(F.col("new_val.status") == F.lit(SAFE), 0).otherwise(1))
        .withColumn("_bucket", F.expr(f"batch_id div {BATCHES_PER_BUCKET}"))
    )
    order = [F.col("batch_id"), F.col("written_at"), F.col("_rank"), F.col("new_val.time")]
    numbered = number_runs(rows, ["userid"], "_bucket", order, ["_open"], lambda before, row: row["_open"], "_episode")
    is_danger = F.col("new_val.status") == F.lit(DANGER)
    return (
        numbered.groupBy("userid", "_episode")
        .agg(
            F.max(F.when(F.col("_open"), F.col("batch_id"))).alias("start_batch"),
            F.min(F.when(~is_danger, F.col("batch_id"))).alias("end_batch"),
            F.sum(is_danger.cast("long")).alias("danger_updates"),
            F.max(F.when(is_danger, F.col("new_val.time"))).alias("last_danger_time"),
        )
        # A user who starts out safe has changes before the first episode.
        .where(F.col("start_batch").isNotNull()).drop("_episode")
    )


def status_flapping(changes: DataFrame, max_flips: int = 6) -> DataFrame:
    """Users and hours with more than ``max_flips`` changes between safe and danger.

    A flip counts in the hour in which the new status was written.  A first
    status or a new danger time is no flip.
    """
    return (
        changes.where(F.col("old_val.status") != F.col("new_val.status"))
        .groupBy("userid", F.date_trunc("hour", "written_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("flips"), F.count_if(F.col("new_val.status") == F.lit(DANGER)).alias("to_danger"))
        .where(F.col("flips") > max_flips)
    )


def filter_watchlist(status: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Status rows of watched users (by default ids below 5)."""
    predicate = predicate if predicate is not None else F.col("userid") < 5
    return status.where(predicate).select("userid", "status", "time")


def alert_messages(status: DataFrame) -> DataFrame:
    return status.select("userid", "status", alert_message(F.col("status"), F.col("time")).alias("message"))


def status_board(wearers: DataFrame, status: DataFrame) -> DataFrame:
    """Every wearer with a status, 'safe' until a document is known."""
    st = F.coalesce(F.col("status"), F.lit(SAFE))
    return (
        wearers.select("userid", "nickname")
        .join(status.select("userid", "status", "time"), "userid", "left")
        .select("userid", "nickname", st.alias("status"), "time",
                alert_message(st, F.col("time")).alias("message"))
    )


def stale_statuses(docs: DataFrame, status: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Current statuses last written more than ``gap_seconds`` before the newest write.

    The newest write time is a scalar subquery, evaluated once and inlined.
    """
    newest = docs.agg(F.max("written_at")).scalar()
    return (
        status.where(F.col("written_at") < newest - F.expr(f"INTERVAL {int(gap_seconds)} SECONDS"))
        .select("userid", "status", "written_at", seconds_between(newest, F.col("written_at")).alias("age_seconds"))
    )


def watchlist_feed(changes: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Change feed of watched users with the dashboard text of the new value."""
    predicate = predicate if predicate is not None else F.col("userid") < 5
    return changes.where(predicate).select(
        "userid", "batch_id", "written_at", "new_val",
        alert_message(F.col("new_val.status"), F.col("new_val.time")).alias("message"),
    )


__all__ = [
    "active_users", "alert_messages", "current_status", "danger_episodes", "danger_users",
    "filter_watchlist", "latest_danger", "project_status_events", "safe_users", "stale_statuses",
    "status_as_of", "status_board", "status_changes", "status_flapping", "status_union", "watchlist_feed",
    "window_status", "window_status_changes",
]
