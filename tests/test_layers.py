"""Tables kept as layers; rows are made up here."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shockwatch.sources import storage
from shockwatch.sources.storage import schema_of

ROW = schema_of("user long, at long")


def newest(rows):
    return rows.groupBy("user").agg(F.max("at").alias("at"))


def contents(frame):
    return {r["user"]: r["at"] for r in frame.collect()}


def test_partitioned_write_takes_more_folders_than_open_files(spark, tmp_path):
    setting, values = "spark.sql.maxConcurrentOutputFileWriters", storage.OPEN_FILES * 2
    before = spark.conf.get(setting)
    rows = spark.range(1000, numPartitions=2).selectExpr("id", f"id % {values} AS part")
    storage.write_partitioned(rows, str(tmp_path / "parts"), ["part"])
    assert spark.conf.get(setting) == before
    written = spark.read.parquet(str(tmp_path / "parts"))
    assert {(r["id"], r["part"]) for r in written.collect()} == {(i, i % values) for i in range(1000)}
