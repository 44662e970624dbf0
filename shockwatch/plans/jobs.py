"""Batch jobs that write tables.

Each job takes its input DataFrame(s) and an output folder, writes, and
returns the written table read back.  Jobs that replace a table write to
a fresh folder (the caller passes a new one per run) so that no plan ever
overwrites a path it reads; jobs that must leave their table unchanged on a
rerun find the committed folder and do not write again.  No job deletes
files.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shockwatch.operators.anomaly_model import compare_quality, reading_features, score_readings, train_model
from shockwatch.operators.clocks import arrival_runs, correct_times, label_corrected
from shockwatch.operators.decode import BROKER_COLUMNS, decode_readings
from shockwatch.operators.delivery import committed, join_ranges
from shockwatch.operators.detect import label_anomalies
from shockwatch.operators.history import HISTORY_COLUMNS, history_from_labelled, history_table_layout, upsert_history
from shockwatch.operators.incidents import find_incidents
from shockwatch.operators.recovery import recovered_history, recovered_ranges
from shockwatch.operators.status import current_status, status_changes
from shockwatch.sources import storage

ACCEPTED, REJECTED = "accepted", "rejected"
INGESTED = ("msg_id long, kafka_partition int, kafka_offset long, broker_ts timestamp, userid long, time timestamp, "
            "acc double, value string, reject_reason string, outcome string")


def run_folder(base: str) -> str:
    """A new, never used folder under ``base`` for one run of a job."""
    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


# ------------------------------------------------------------------ ingest
def file_state() -> Column:
    """Short name of an input file that changes with its content."""
    fields = ("file_path", "file_size", "file_modification_time")
    return F.substring(F.sha1(F.concat_ws("|", *[F.col("_metadata." + f).cast("string") for f in fields])), 1, 20)


def ingest_messages(messages: DataFrame, out: str, version: str) -> None:
    """Validate messages once and write readings and rejects in one pass.

    ``out/files`` has a folder for each input file in each state that it was
    seen in, with the decoded rows split by outcome: ``accepted`` holds typed
    readings with broker coordinates, ``rejected`` the raw value and reason.
    Only files without a folder are decoded, all in one job.  ``version`` names
    the topic's present content; its manifest lists the files that belong to it,
    so a file that was replaced or taken away no longer counts.
    """
    spark = messages.sparkSession
    manifest = _manifest(out, version)
    if storage.exists(spark, manifest):
        return
    # A file's first row stands for all of them, so that its name is made once and not for every row.
    path = F.col("_metadata.file_path").alias("_path")
    names = messages.where("_metadata.row_index = 0").select(path, file_state().alias("file")).collect()
    files = sorted(name["file"] for name in names)
    known = storage.folders(spark, f"{out}/files")
    new = [f for f in files if f"file={f}" not in known]
    if new:
        # The condition is on files alone, so that known ones aren't opened.
        pending = messages.where(file_state().isin(new)) if len(new) < len(files) else messages
        named = pending.select("*", path).join(F.broadcast(spark.createDataFrame(names, "_path string, file string")), "_path")
        decoded = decode_readings(named, keep_value=True, keep=("file",))
        ok = F.col("reject_reason").isNull()
        rows = decoded.withColumn("value", F.when(~ok, F.col("value"))) \
            .withColumn("outcome", F.when(ok, ACCEPTED).otherwise(REJECTED))
        draft = run_folder(f"{out}/drafts")
        storage.write_partitioned(rows, draft, ["file", "outcome"])
        for f in new:
            storage.move(spark, f"{draft}/file={f}", f"{out}/files/file={f}")
    storage.write_small_json(spark, manifest, {"files": files})


def _manifest(out: str, version: str) -> str:
    return f"{out}/versions/{version}.json"


def _ingested(spark: SparkSession, out: str, version: str) -> DataFrame:
    files = storage.read_small_json(spark, _manifest(out, version))["files"]
    if not files:
        return spark.createDataFrame([], storage.schema_of(INGESTED))
    return spark.read.schema(INGESTED).option("basePath", f"{out}/files").parquet(*[f"{out}/files/file={f}" for f in files])


def read_ingested(spark: SparkSession, out: str, version: str) -> tuple[DataFrame, DataFrame]:
    """Readings and rejects of an ingested topic; either may be empty."""
    rows = _ingested(spark, out, version)
    readings = rows.where(F.col("outcome") == ACCEPTED).select(*BROKER_COLUMNS, "userid", "time", "acc")
    rejects = rows.where(F.col("outcome") == REJECTED).select(*BROKER_COLUMNS, "value", "reject_reason")
    return readings, rejects


def read_decoded(spark: SparkSession, out: str, version: str) -> DataFrame:
    """Both outcomes of an ingested topic in the shape of ``decode_readings``."""
    return _ingested(spark, out, version).select(*BROKER_COLUMNS, "userid", "time", "acc", "reject_reason")


def ensure_ingested(spark: SparkSession, messages: DataFrame, out: str, version: str) -> tuple[DataFrame, DataFrame]:
    """Run the ingest job (a no-op when ``out`` already holds this version) and read its tables."""
    ingest_messages(messages, out, version)
    return read_ingested(spark, out, version)


# --------------------------------------------------------------- labelling
def write_history(readings: DataFrame, out: str, k: float, window_seconds: int) -> DataFrame:
    """Label typed readings and write the history table keyed by (userid, time)."""
    labelled = label_anomalies(readings, k, window_seconds)
    storage.write_once(history_from_labelled(labelled), out)
    return readings.sparkSession.read.parquet(out).select(*HISTORY_COLUMNS)


def recover(readings: DataFrame, messages: DataFrame, commits: DataFrame, out: str, k: float,
            window_seconds: int) -> DataFrame:
    """Process what committed batches left out; returns the corrected history rows.

    ``out/rows`` holds those rows, ``out/history`` the history of the committed
    messages with them merged in, and ``out/commits`` the offset commits with
    the recovered ranges added, from which the next run finds nothing lost.
    """
    rows = write_table(recovered_history(readings, commits, k, window_seconds), f"{out}/rows")
    processed = join_ranges(readings, committed(commits).select("kafka_partition", "from_offset", "until_offset"), "left_semi")
    before = history_from_labelled(label_anomalies(processed, k, window_seconds))
    upsert_history(before, rows).select(*HISTORY_COLUMNS).write.parquet(f"{out}/history")
    commits.unionByName(recovered_ranges(messages, commits)).write.parquet(f"{out}/commits")
    return rows


def train_anomaly_model(readings: DataFrame, out: str, held_out_from: datetime, k: float,
                        window_seconds: int) -> DataFrame:
    """Train on readings before ``held_out_from`` and score all later ones.

    ``readings`` carry ``injected``, the label.  ``out`` keeps the ``features``,
    the ``model``, the ``scored`` readings and the held-out ``quality`` of the
    model beside that of the fixed rule.
    """
    features = write_table(reading_features(readings, window_seconds), f"{out}/features")
    later = F.col("time") >= F.lit(held_out_from)
    model, threshold = train_model(features.where(~later))
    model.save(f"{out}/model")
    scored = write_table(score_readings(model, features.where(later))
                         .withColumn("flagged", F.col("score") >= F.lit(threshold)), f"{out}/scored")
    compare_quality(scored, k).write.parquet(f"{out}/quality")
    return scored.select("msg_id", "userid", "time", "injected", "score", "flagged")


def correct_clocks(readings: DataFrame, out: str, k: float, window_seconds: int) -> DataFrame:
    """Correct readings of clocks that run ahead and label them in the windows where they belong.

    ``out/runs`` holds the readings by run of arrivals, ``out/corrected`` both
    the original and the corrected times, and ``out/labelled`` the new labels.
    """
    runs = write_table(arrival_runs(readings), f"{out}/runs")
    corrected = write_table(correct_times(runs), f"{out}/corrected")
    return write_table(label_corrected(corrected, k, window_seconds), f"{out}/labelled")


def write_incidents(alerts: DataFrame, out: str) -> DataFrame:
    """Merge located alerts into incidents; ``out/incidents`` is the table for dispatchers."""
    alerts = write_table(alerts, f"{out}/alerts")
    return write_table(find_incidents(alerts, lambda df, name: write_table(df, run_folder(f"{out}/{name}"))), f"{out}/incidents")


def write_table(df: DataFrame, out: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back."""
    df.write.parquet(out)
    return df.sparkSession.read.parquet(out).select(*df.columns)


def reset_history_table(spark: SparkSession, rows: DataFrame, location: str,
                        name: str = "reading_history") -> DataFrame:
    """Drop and recreate the history table, partitioned by date, newest first per user.

    The table is external at ``location`` (a fresh folder), so dropping the
    old definition never deletes data another reader may still hold.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"""CREATE TABLE {name} (
              userid BIGINT, time TIMESTAMP, acc DOUBLE, mean DOUBLE, std DOUBLE, status STRING, date DATE)
            USING parquet PARTITIONED BY (date) LOCATION '{location}'"""
    )
    history_table_layout(rows).select(*HISTORY_COLUMNS, "date").write.insertInto(name)
    return spark.table(name)


def reset_status_table(spark: SparkSession, location: str, name: str = "user_status") -> DataFrame:
    """Drop the status table if present and recreate it empty, keyed by userid.

    The table is external at ``location`` (a fresh folder), so dropping the
    old definition deletes no data.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"""CREATE TABLE {name} (
              userid BIGINT, status STRING, time TIMESTAMP, batch_id BIGINT, written_at TIMESTAMP)
            USING parquet LOCATION '{location}'"""
    )
    return spark.table(name)


def write_status_table(docs: DataFrame, out: str) -> DataFrame:
    """The status table: each user's latest document, written keyed by userid."""
    return write_table(current_status(docs), out)


def write_change_feed(docs: DataFrame, out: str) -> DataFrame:
    """Append-only change feed folder that consumers can follow with ``readStream``."""
    return write_table(status_changes(docs), out)


def export_documents(docs: DataFrame, out: str) -> DataFrame:
    """Write per-user JSON documents: a table and a folder of JSON lines."""
    table = write_table(docs, f"{out}/table")
    table.select("doc").write.text(f"{out}/documents")
    return table


def publish(messages: DataFrame, out: str, kafka_options: dict | None = None) -> DataFrame:
    """Write wire messages to a folder, or to a Kafka topic when options are given.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) the
    messages go to the broker keyed by msg_id; the folder copy is kept
    either way so the publication can be audited.
    """
    written = write_table(messages, out)
    if kafka_options:
        (written.select(F.col("msg_id").cast("string").alias("key"), "value")
         .write.format("kafka").options(**kafka_options).save())
    return written


__all__ = [
    "correct_clocks", "ensure_ingested", "export_documents", "ingest_messages", "publish", "read_ingested", "recover",
    "reset_history_table", "reset_status_table", "run_folder", "train_anomaly_model", "write_change_feed", "write_history", "write_incidents",
    "write_status_table", "write_table",
]
