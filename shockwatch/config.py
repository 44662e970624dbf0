"""Detector settings, session settings and the shared work folder."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

# The labelling rule compares |acc - mean| with k * std * (1 + REL_TOL); the
# tolerance keeps a reading sitting exactly k deviations out ``safe`` no
# matter in which order the floating-point sums were taken.
REL_TOL = 1e-9


@dataclass(frozen=True)
class DetectorSettings:
    """Parameters of the anomaly detector.

    k               deviations beyond which a reading is ``danger``
    window_seconds  tumbling window length, windows aligned to 1970-01-01 UTC
    band_multiplier half-width of chart bands, in standard deviations
    watermark_seconds  event-time lateness bound of the streaming detector
    closing_seconds    the streaming detector closes windows in steps of this length
    """

    k: float = 2.0
    window_seconds: int = 10
    band_multiplier: float = 2.0
    watermark_seconds: int = 12 * 3600
    closing_seconds: int = 3600


DEFAULT = DetectorSettings()

# Session settings every job in this package is written for.  Timestamps are
# UTC throughout; AQE re-plans joins (broadcast of measured-small sides, skew
# splitting) and coalesces small shuffle partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for stream checkpoints and intermediate tables, shared by all executors.

    This is ``spark.checkpoint.dir``.  A session that names none uses the
    warehouse folder, which executors share as well, so lost executors never
    take state with them.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def code_fingerprint() -> str:
    """Short hash of this package's source, so outputs of older code are never reused."""
    import pathlib

    digest = hashlib.sha1()
    base = pathlib.Path(__file__).resolve().parent
    for path in sorted(base.rglob("*")):
        if path.suffix in (".py", ".sql"):
            digest.update(str(path.relative_to(base)).encode())
            digest.update(path.read_bytes())
    return digest.hexdigest()[:10]


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for one job's tables (per code version)."""
    return "/".join([checkpoint_root(spark), "shockwatch", code_fingerprint(), *parts])


def dataset_key(path: str) -> str:
    """Short stable name for an input folder, used to keep job outputs apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short name that changes whenever any file under ``paths`` changes.

    Built from each file's path, length and modification time as listed by
    the Hadoop file system, so outputs derived from an input are reused only
    while that input is unchanged.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1()
    for path in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(conf)
        files = fs.listFiles(jpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:12]
