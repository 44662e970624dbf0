"""Small helpers for per-batch folders on any Hadoop-compatible file system.

Stream outputs are written as one folder per micro-batch,
``<table>/micro_batch=<n>``, committed once: a retried batch finds the
folders its earlier attempt committed and writes only the missing ones.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Partition column naming the micro-batch that wrote a folder.
PART = "micro_batch"
# Files that a task writes to at once; beyond that, Spark sorts the remaining rows.
OPEN_FILES = 16


def schema_of(ddl: str) -> T.StructType:
    """A schema from its text form, without a Spark session."""
    types = {"int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
             "timestamp": T.TimestampType(), "boolean": T.BooleanType()}
    return T.StructType([T.StructField(name, types[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def folders(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies in a folder; none if it isn't there."""
    fs, jpath = _fs(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(jpath)} if fs.exists(jpath) else set()


def batch_ids(spark: SparkSession, table: str, marker: str | None = None) -> list[int]:
    """Batch ids with a folder under ``table`` (ascending), and with ``marker`` in it if one is named."""
    fs, jpath = _fs(spark, table)
    if not fs.exists(jpath):
        return []
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = re.fullmatch(PART + r"=(\d+)", name)
        if m and (marker is None or fs.exists(status.getPath().suffix("/" + marker))):
            ids.append(int(m.group(1)))
    return sorted(ids)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` unless that folder is already there.

    Rows go to a hidden folder first, which takes its final name once it is
    complete.  An attempt that dies at any moment therefore leaves no visible
    rows, and a retry never adds to what an earlier attempt wrote.  Inputs of
    every caller are deterministic, so a skipped write would have produced the
    same rows.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    draft = f"{parent}/_{name}-{uuid.uuid4().hex}"
    write_partitioned(df, draft, partition_by or [])
    move(spark, draft, path)


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``df`` to a new folder with one subfolder for each value of ``columns``.

    A task keeps the files of several subfolders open at once.  Otherwise Spark
    would sort all rows by ``columns`` first, and spill large tables to disk.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    conf = df.sparkSession.conf
    before = conf.get(setting)
    conf.set(setting, OPEN_FILES)
    try:
        df.write.partitionBy(*columns).parquet(path)
    finally:
        conf.set(setting, before)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder that this job wrote its final name."""
    fs, path = _fs(spark, source)
    fs.mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target).getParent())
    if not fs.rename(path, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise IOError(f"could not publish {target}")


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write the folder of one micro-batch; a retried batch finds it committed."""
    write_once(df, f"{table}/{PART}={batch_id}", partition_by)


def read_batches(spark: SparkSession, table: str, schema: T.StructType,
                 below: int | None = None) -> DataFrame:
    """All completed batch folders of ``table`` (optionally only ids below ``below``).

    Returns an empty frame of ``schema`` (plus ``micro_batch``) when there are none.
    """
    ids = [i for i in batch_ids(spark, table) if below is None or i < below]
    full = T.StructType(list(schema.fields) + [T.StructField(PART, T.LongType())])
    if not ids:
        return spark.createDataFrame([], full)
    paths = [f"{table}/{PART}={i}" for i in ids]
    return spark.read.schema(full).option("basePath", table).parquet(*paths)


def read_batch_ids(spark: SparkSession, table: str, schema: T.StructType, ids: list[int]) -> DataFrame:
    """The folders of the given batch ids only (plus ``micro_batch``); empty when none."""
    full = T.StructType(list(schema.fields) + [T.StructField(PART, T.LongType())])
    if not ids:
        return spark.createDataFrame([], full)
    paths = [f"{table}/{PART}={i}" for i in sorted(ids)]
    return spark.read.schema(full).option("basePath", table).parquet(*paths)


def read_batch(spark: SparkSession, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{table}/{PART}={batch_id}")


def write_small_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON document once, atomically (temporary name, then rename).

    Used for per-batch state of a few fields, where a Spark job per write
    would cost far more than the data.  An existing document is kept.
    """
    import json

    fs, target = _fs(spark, path)
    if fs.exists(target):
        return
    jvm = spark.sparkContext._jvm
    temp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    stream = fs.create(temp, False)
    try:
        stream.write(bytearray(json.dumps(payload).encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(temp, target) and not fs.exists(target):
        raise IOError(f"could not publish {path}")


def read_small_json(spark: SparkSession, path: str) -> dict:
    import json

    fs, target = _fs(spark, path)
    stream = fs.open(target)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine())
    finally:
        stream.close()
