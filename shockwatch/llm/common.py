"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shockwatch.config import checkpoint_root
from shockwatch.operators.joins import join_groups

# A word is a run of characters other than ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text as an array (null text: null)."""
    return F.array_remove(F.split(text, SPACES), "")


def count_words(text: Column) -> Column:
    """Number of words of a text (null text: 0)."""
    return F.coalesce(F.size(words_of(text)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def text_slices(rows: pd.DataFrame, characters: int) -> Iterator[pd.DataFrame]:
    """Consecutive rows with about so many characters of ``text`` together, one row at least."""
    number = rows["text"].str.len().cumsum() // characters
    return (part for _, part in rows.groupby(number.to_numpy(), sort=False))


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables or files, in the place that all executors share."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Cuts the lineage: a lost executor costs a file read, not a recomputation.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(rows: DataFrame, group: list[str], order: list[str], amount: str, total: str,
                  position: Column, buckets: int) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the rows before this one in its group.

    ``position`` is a number in [0, 1) that rises with ``order``.  It cuts each
    group into ``buckets`` spans; rows are summed in order within a span, and
    spans through one row each, so no task holds a whole group.  ``buckets``
    near the square root of the row count keeps both steps equally small.
    """
    spans = rows.withColumn("_span", F.floor(position * buckets))
    sums = spans.groupBy(*group, "_span").agg(F.sum(amount).alias("_sum"))
    before = _window(group, ["_span"])
    starts = sums.select(*group, "_span", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inner = _window([*group, "_span"], order)
    within = spans.withColumn("_within", F.coalesce(F.sum(amount).over(inner), F.lit(0)))
    return (within.join(starts, [*group, "_span"])
            .withColumn(total, F.col("_start") + F.col("_within")).drop("_span", "_start", "_within"))


def _window(group: list[str], order: list[str]):
    from pyspark.sql import Window

    return (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))) \
        .orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
