"""Named queries over a data folder holding the landed tables.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame;
nothing is collected.  Parameters the queries fix (k = 2, 10-second
windows, n = 100, watched users below 5, ...) are module constants and the
operators they call take them as arguments.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shockwatch.config import DEFAULT
from shockwatch.operators import activity, decode, delivery, detect, history, location, recovery, reports, status, tuning
from shockwatch.sources.tables import read_table, table_path

TRACE_USER = 11
TRACE_ROWS = 100
STATUS_INSTANT = datetime(2025, 3, 6, 12, 0, 0, tzinfo=timezone.utc)
SLOW_DELIVERY_SECONDS = 600.0
OUTLIER_PERIOD = 101
OUTLIER_OFFSET = 10.0
HELD_OUT_FROM = datetime(2025, 3, 8, tzinfo=timezone.utc)


# ------------------------------------------------------------------ inputs
def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its typed reading or reject reason, as written by the ingest job."""
    from shockwatch.plans import jobs

    root, version = ingested_root(spark, data_dir)
    jobs.ingest_messages(messages(spark, data_dir), root, version)
    return jobs.read_decoded(spark, root, version)


def ingested_root(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Output folder of the ingest job, and a name for the current content of the topic table."""
    from shockwatch.config import dataset_key, input_fingerprint, workspace_path

    topic = table_path(data_dir, "sensor_messages")
    return workspace_path(spark, "ingest", dataset_key(topic)), input_fingerprint(spark, topic)


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed accepted readings, decoded once by the ingest job and then read as Parquet.

    Every reading-level query starts here, so message text is parsed once per
    input and the statistics join reads narrow typed columns twice instead of
    parsing JSON twice.
    """
    from shockwatch.plans import jobs

    readings, _ = jobs.ensure_ingested(spark, messages(spark, data_dir), *ingested_root(spark, data_dir))
    return readings


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.label_anomalies(accepted(spark, data_dir), DEFAULT.k, DEFAULT.window_seconds)


def compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.compact_reading_store(read_table(spark, data_dir, "reading_store"))


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_docs")


# ---------------------------------------------------------------- decoding
def decode_readings(spark, data_dir):
    return decoded(spark, data_dir)


def project_readings(spark, data_dir):
    return decode.project_readings(accepted(spark, data_dir))


def cast_readings(spark, data_dir):
    return decode.cast_readings(messages(spark, data_dir))


def parse_reading_times(spark, data_dir):
    return decode.parse_reading_times(messages(spark, data_dir))


def inject_outliers(spark, data_dir, keep=()):
    return decode.inject_outliers(accepted(spark, data_dir), OUTLIER_PERIOD, OUTLIER_OFFSET, keep)


# --------------------------------------------------------------- detection
def tumbling_windows(spark, data_dir):
    return detect.tumbling_windows(accepted(spark, data_dir)).select(
        "msg_id", "userid", "time", "window_start", "window_end")


def window_moments(spark, data_dir):
    return detect.window_moments(detect.tumbling_windows(accepted(spark, data_dir)))


def window_stats(spark, data_dir):
    stats = detect.window_stats(detect.tumbling_windows(accepted(spark, data_dir)))
    return stats.select("userid", "window_start",
                        F.timestamp_micros(F.unix_micros("window_start") + DEFAULT.window_seconds * 1_000_000)
                        .alias("window_end"), "n", "mean", "std")


def attach_window_stats(spark, data_dir):
    return detect.attach_window_stats(detect.tumbling_windows(accepted(spark, data_dir))).select(
        "msg_id", "userid", "time", "acc", "window_start", "mean", "std")


def label_anomalies(spark, data_dir):
    return labelled(spark, data_dir)


def deviation_scores(spark, data_dir):
    return detect.deviation_scores(labelled(spark, data_dir), DEFAULT.k)


def filter_danger(spark, data_dir):
    return detect.filter_danger(labelled(spark, data_dir)).drop("window_end")


def flat_windows(spark, data_dir):
    return detect.flat_windows(detect.tumbling_windows(accepted(spark, data_dir)))


def threshold_sweep(spark, data_dir):
    return detect.threshold_sweep(accepted(spark, data_dir), read_table(spark, data_dir, "detector_settings"))


def tune_detection_threshold(spark, data_dir):
    """Per window length in use, the threshold that best tells injected outliers from ordinary readings."""
    from shockwatch.plans import jobs

    windows = read_table(spark, data_dir, "detector_settings").select("window_seconds")
    # Written, because the search for thresholds reads the counts several times.
    counts = jobs.write_table(tuning.deviation_counts(inject_outliers(spark, data_dir), windows),
                              jobs.run_folder(_job_root(spark, data_dir, "deviation_counts")))
    return tuning.best_thresholds(counts, windows, DEFAULT.k)


def stuck_sensor_runs(spark, data_dir):
    """Runs of 20 or more identical consecutive readings per user (stuck sensors)."""
    return detect.stuck_sensor_runs(accepted(spark, data_dir), 20)


def detect_anomalies_arrival(spark, data_dir):
    return detect.label_arrival(accepted(spark, data_dir), DEFAULT.k, DEFAULT.window_seconds)


def label_mode_disagreements(spark, data_dir):
    return detect.label_mode_disagreements(accepted(spark, data_dir), DEFAULT.k, DEFAULT.window_seconds)


def wearing_sessions(spark, data_dir):
    """Each user's wearing sessions, with the share of the configured reading rate that arrived."""
    return activity.wearing_sessions(accepted(spark, data_dir), read_table(spark, data_dir, "wearers"))


# ------------------------------------------------------------ window status
def active_users(spark, data_dir):
    return status.active_users(detect.tumbling_windows(accepted(spark, data_dir)))


def danger_users(spark, data_dir):
    return status.danger_users(labelled(spark, data_dir))


def safe_users(spark, data_dir):
    return status.safe_users(labelled(spark, data_dir))


def latest_danger(spark, data_dir):
    return status.latest_danger(labelled(spark, data_dir))


def window_status(spark, data_dir):
    return status.window_status(labelled(spark, data_dir))


def status_union(spark, data_dir):
    rows = labelled(spark, data_dir)
    return status.status_union(status.latest_danger(rows), status.safe_users(rows))


def project_status_events(spark, data_dir):
    return status.project_status_events(labelled(spark, data_dir))


# ------------------------------------------------------------ status table
def current_status(spark, data_dir):
    """The status table, written keyed by userid."""
    from shockwatch.plans import jobs

    return jobs.write_status_table(docs(spark, data_dir), jobs.run_folder(_job_root(spark, data_dir, "status")))


def status_changes(spark, data_dir):
    """The change feed, written as an append-only folder."""
    from shockwatch.plans import jobs

    return jobs.write_change_feed(docs(spark, data_dir), jobs.run_folder(_job_root(spark, data_dir, "changes")))


def filter_watchlist(spark, data_dir):
    return status.filter_watchlist(status.current_status(docs(spark, data_dir)))


def alert_messages(spark, data_dir):
    return status.alert_messages(status.current_status(docs(spark, data_dir)))


def watchlist_feed(spark, data_dir):
    return status.watchlist_feed(status.status_changes(docs(spark, data_dir)))


def status_board(spark, data_dir):
    return status.status_board(read_table(spark, data_dir, "wearers"), status.current_status(docs(spark, data_dir)))


def status_as_of(spark, data_dir):
    return status.status_as_of(docs(spark, data_dir), STATUS_INSTANT)


def danger_episodes(spark, data_dir):
    return status.danger_episodes(status.status_changes(docs(spark, data_dir)))


def status_flapping(spark, data_dir):
    return status.status_flapping(status.status_changes(docs(spark, data_dir)))


def stale_statuses(spark, data_dir):
    d = docs(spark, data_dir)
    return status.stale_statuses(d, status.current_status(d))


# ----------------------------------------------------------------- history
def compact_reading_store(spark, data_dir):
    """The compacted history store, written to a new folder."""
    from shockwatch.plans import jobs

    return jobs.write_table(compacted(spark, data_dir), jobs.run_folder(_job_root(spark, data_dir, "compacted")))


def user_history(spark, data_dir):
    return history.user_history(compacted(spark, data_dir), TRACE_USER)


def latest_readings(spark, data_dir):
    return history.latest_readings(compacted(spark, data_dir), TRACE_ROWS)


def chronological_trace(spark, data_dir):
    return history.chronological_trace(history.latest_readings(compacted(spark, data_dir), TRACE_ROWS))


def user_trace(spark, data_dir):
    # The user filter is applied before the per-user top-n so it reaches the scan.
    one_user = compacted(spark, data_dir).where(F.col("userid") == TRACE_USER)
    trace = history.chronological_trace(history.latest_readings(one_user, TRACE_ROWS))
    return history.user_trace(trace, TRACE_USER)


def trace_segments(spark, data_dir):
    return history.trace_segments(compacted(spark, data_dir))


def trace_bands(spark, data_dir):
    return history.trace_bands(compacted(spark, data_dir), DEFAULT.band_multiplier)


def trace_time_labels(spark, data_dir):
    return history.trace_time_labels(compacted(spark, data_dir))


def format_reading_times(spark, data_dir):
    return history.format_reading_times(read_table(spark, data_dir, "reading_store"))


def audit_stored_labels(spark, data_dir):
    return history.audit_stored_labels(compacted(spark, data_dir), DEFAULT.k)


def history_gaps(spark, data_dir):
    """Periods of activity whose readings are missing from the history table."""
    return activity.history_gaps(accepted(spark, data_dir), read_table(spark, data_dir, "history_keys"))


# ---------------------------------------------------------------- delivery
def batch_report(spark, data_dir):
    return delivery.batch_report(messages(spark, data_dir))


def preview_batch(spark, data_dir):
    return delivery.preview_batch(messages(spark, data_dir))


def partition_throughput(spark, data_dir):
    return delivery.partition_throughput(messages(spark, data_dir))


def reject_summary(spark, data_dir):
    return delivery.reject_summary(decoded(spark, data_dir))


def resume_after_restart(spark, data_dir):
    return delivery.resume_after_restart(messages(spark, data_dir), read_table(spark, data_dir, "offset_commits"))


def stream_resume(spark, data_dir):
    """Messages at or after their partition's resume offset, decoded."""
    resume = resume_after_restart(spark, data_dir).select("kafka_partition", "resume_offset")
    # One row per partition of the topic.
    return decoded(spark, data_dir).join(F.broadcast(resume), "kafka_partition").where("kafka_offset >= resume_offset") \
        .select("msg_id", "kafka_partition", "kafka_offset", "broker_ts", "userid", "time", "acc", "reject_reason")


def unprocessed_messages(spark, data_dir):
    return delivery.unprocessed_messages(messages(spark, data_dir), read_table(spark, data_dir, "offset_commits"))


def replayed_messages(spark, data_dir):
    return delivery.replayed_messages(messages(spark, data_dir), read_table(spark, data_dir, "offset_commits"))


def commit_delays(spark, data_dir):
    return delivery.commit_delays(messages(spark, data_dir), read_table(spark, data_dir, "offset_commits"))


def alert_delays(spark, data_dir):
    """How long after the danger each alert could be raised, and which alerts were missed."""
    dangers = detect.filter_danger(detect.label_readings(accepted(spark, data_dir), DEFAULT.k, DEFAULT.window_seconds))
    return delivery.alert_delays(dangers, read_table(spark, data_dir, "offset_commits"))


def offset_gaps(spark, data_dir):
    return delivery.offset_gaps(messages(spark, data_dir))


def duplicate_messages(spark, data_dir):
    return delivery.duplicate_messages(messages(spark, data_dir))


def retry_storms(spark, data_dir):
    return delivery.retry_storms(decode.decode_readings(messages(spark, data_dir), keep_value=True))


def key_clashes(spark, data_dir):
    return delivery.key_clashes(accepted(spark, data_dir))


def slow_deliveries(spark, data_dir):
    return delivery.slow_deliveries(accepted(spark, data_dir), SLOW_DELIVERY_SECONDS)


def clock_skew_readings(spark, data_dir):
    return delivery.clock_skew_readings(accepted(spark, data_dir))


def roster_coverage(spark, data_dir):
    return delivery.roster_coverage(read_table(spark, data_dir, "wearers"), accepted(spark, data_dir))


def delivery_lag_percentiles(spark, data_dir):
    return delivery.delivery_lag_percentiles(accepted(spark, data_dir))


# ----------------------------------------------------------------- reports
def hourly_danger_counts(spark, data_dir):
    return reports.hourly_danger_counts(labelled(spark, data_dir))


def danger_rate_by_user(spark, data_dir):
    return reports.danger_rate_by_user(labelled(spark, data_dir))


def top_danger_users(spark, data_dir):
    return reports.top_danger_users(reports.danger_rate_by_user(labelled(spark, data_dir)))


def user_day_summary(spark, data_dir):
    return reports.user_day_summary(labelled(spark, data_dir))


def acc_percentiles_by_user(spark, data_dir):
    return reports.acc_percentiles_by_user(accepted(spark, data_dir))


def approx_active_users(spark, data_dir):
    return reports.approx_active_users(accepted(spark, data_dir))


# ------------------------------------------------------------ writing jobs
def _job_root(spark: SparkSession, data_dir: str, job: str) -> str:
    from shockwatch.config import dataset_key, workspace_path

    return workspace_path(spark, dataset_key(data_dir), job)


def ingest_sensor_messages(spark, data_dir):
    """Readings table written by the ingest job (rejects are written beside it)."""
    from shockwatch.plans import jobs

    readings, _ = jobs.ensure_ingested(spark, messages(spark, data_dir), *ingested_root(spark, data_dir))
    return readings


def label_readings_batch(spark, data_dir):
    """History table written by the batch labelling job over the ingested readings.

    The table lies beside the ingested readings that it was made from, so new
    messages lead to a new history.
    """
    from shockwatch.plans import jobs

    readings = accepted(spark, data_dir)
    root, version = ingested_root(spark, data_dir)
    out = f"{root}/history/{version}-k{DEFAULT.k}-w{DEFAULT.window_seconds}"
    return jobs.write_history(readings, out, DEFAULT.k, DEFAULT.window_seconds)


def upsert_history(spark, data_dir):
    """Stored history merged with the batch job's new rows, written to a new folder."""
    from shockwatch.plans import jobs

    new = label_readings_batch(spark, data_dir)
    merged = history.upsert_history(compacted(spark, data_dir), new)
    return jobs.write_table(merged, jobs.run_folder(_job_root(spark, data_dir, "merged_history")))


def reset_history_table(spark, data_dir):
    from shockwatch.plans import jobs

    location = jobs.run_folder(_job_root(spark, data_dir, "history_table"))
    return jobs.reset_history_table(spark, compacted(spark, data_dir), location)


def export_trace_json(spark, data_dir):
    from shockwatch.plans import jobs

    docs_df = history.export_trace_json(history.latest_readings(compacted(spark, data_dir), TRACE_ROWS))
    return jobs.export_documents(docs_df, jobs.run_folder(_job_root(spark, data_dir, "trace_export")))


def publish_readings(spark, data_dir):
    from shockwatch.plans import jobs

    out = jobs.run_folder(_job_root(spark, data_dir, "published"))
    return jobs.publish(decode.publish_readings(accepted(spark, data_dir)), out)


def located_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from shockwatch.plans import jobs

    fixes = location.gps_fixes(messages(spark, data_dir), lambda rows: jobs.write_table(
        rows, jobs.run_folder(_job_root(spark, data_dir, "gps_messages"))))
    return location.locate_alerts(window_status(spark, data_dir), fixes)


def find_incidents(spark, data_dir):
    """Danger alerts close in time and place, merged into incidents and written for dispatchers."""
    from shockwatch.plans import jobs

    return jobs.write_incidents(located_alerts(spark, data_dir), jobs.run_folder(_job_root(spark, data_dir, "incidents")))


def locate_danger_users(spark, data_dir):
    """Danger alerts with the user's last known position, written for dispatchers."""
    from shockwatch.plans import jobs

    return jobs.write_table(located_alerts(spark, data_dir), jobs.run_folder(_job_root(spark, data_dir, "located_alerts")))


def recover_unprocessed(spark, data_dir):
    """History rows corrected for messages that no committed batch covered.

    The job also writes the whole history with these rows merged in, and the
    offset commits extended by the recovered ranges.
    """
    from shockwatch.plans import jobs

    commits = read_table(spark, data_dir, "offset_commits")
    return jobs.recover(accepted(spark, data_dir), messages(spark, data_dir), commits,
                        jobs.run_folder(_job_root(spark, data_dir, "recovery")), DEFAULT.k, DEFAULT.window_seconds)


def correct_device_clocks(spark, data_dir):
    """Readings of clocks that run ahead, set back to their real time and labelled again."""
    from shockwatch.plans import jobs

    return jobs.correct_clocks(accepted(spark, data_dir), jobs.run_folder(_job_root(spark, data_dir, "corrected_clocks")),
                               DEFAULT.k, DEFAULT.window_seconds)


def train_anomaly_model(spark, data_dir):
    """Held-out readings with the score of a model that learned from injected outliers."""
    from shockwatch.plans import jobs

    return jobs.train_anomaly_model(inject_outliers(spark, data_dir), jobs.run_folder(_job_root(spark, data_dir, "anomaly_model")),
                                    HELD_OUT_FROM, DEFAULT.k, DEFAULT.window_seconds)
