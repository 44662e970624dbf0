"""Landed tables with declared schemas.

Every table is read with an explicit ``StructType`` so that a changed or
partially written file fails loudly instead of silently changing types, and
so that the Parquet reader only materialises the columns a plan asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw topic as landed by the broker connector.
SENSOR_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# History store write log (32-bit floats, millisecond times).
READING_STORE = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("acc", T.FloatType()),
    T.StructField("mean", T.FloatType()),
    T.StructField("std", T.FloatType()),
    T.StructField("status", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

# Every status document written, one per user and arrival batch.
STATUS_DOCS = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

WEARERS = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("enrolled_at", T.TimestampType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("sample_hz", T.DoubleType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

DETECTOR_SETTINGS = T.StructType([
    T.StructField("setting_name", T.StringType()),
    T.StructField("anomaly_k", T.DoubleType()),
    T.StructField("window_seconds", T.LongType()),
    T.StructField("band_multiplier", T.DoubleType()),
])

# Keys of the history table.
HISTORY_KEYS = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("time", T.TimestampType()),
])

SCHEMAS = {
    "sensor_messages": SENSOR_MESSAGES,
    "reading_store": READING_STORE,
    "history_keys": HISTORY_KEYS,
    "status_docs": STATUS_DOCS,
    "wearers": WEARERS,
    "offset_commits": OFFSET_COMMITS,
    "detector_settings": DETECTOR_SETTINGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
