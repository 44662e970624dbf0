"""Ordered, per-key sequence logic that scales past one hot key.

A ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into one
task; with one user sending a large share of all readings that task becomes
the job.  The helpers here split each key's sequence into ordered buckets
(for example an hour of time or a range of batch ids), do the ordered work
inside ``(key, bucket)`` partitions, and stitch buckets together through a
small per-bucket summary table whose size is bounded by the number of
buckets, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    values: Sequence[str],
    out: str = "prev",
) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the previous row of the same key.

    Rows are ordered by ``bucket`` then ``order``; ``bucket`` must be
    non-decreasing along that order.  ``out`` is null for a key's first row
    (a previous row whose values are null gives a struct of nulls instead).
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    value = F.struct(*[F.col(v) for v in values])
    staged = (
        df.withColumn("_seq_value", value)
        .withColumn("_seq_lag", F.lag("_seq_value").over(within))
        .withColumn("_seq_first", F.row_number().over(within) == 1)
    )
    # Last row of every (key, bucket), then the last row of the bucket before.
    last_per_bucket = staged.groupBy(*keys, bucket).agg(
        F.max_by("_seq_value", F.struct(*_cols(order))).alias("_seq_last")
    )
    carry = last_per_bucket.select(
        *keys, bucket,
        F.lag("_seq_last").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_seq_carry"),
    )
    joined = staged.join(carry, [*keys, bucket], "left")
    return joined.withColumn(
        out, F.when(F.col("_seq_first"), F.col("_seq_carry")).otherwise(F.col("_seq_lag"))
    ).drop("_seq_value", "_seq_lag", "_seq_first", "_seq_carry")


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    values: Sequence[str],
    starts: Callable[[Column, Column], Column],
    out: str,
) -> DataFrame:
    """Add ``out``: the number, from 1, of the run that a row belongs to within its key.

    ``starts(previous, row)`` says whether a row begins a new run; both are
    structs of ``values``.  A key's first row always belongs to run 1.  Rows
    are ordered by ``bucket`` then ``order``.
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))

    def begins(before: Column, row: Column) -> Column:
        return F.when(before.isNotNull() & starts(before, row), 1).otherwise(0).cast("long")

    staged = (
        df.withColumn("_run_row", F.struct(*[F.col(v) for v in values]))
        .withColumn("_run_before", F.lag("_run_row").over(within))
        .withColumn("_run_local", F.sum(begins(F.col("_run_before"), F.col("_run_row"))).over(
            within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    # One row per bucket; a run may also begin where two buckets meet.
    position = F.struct(*_cols(order))
    ends = staged.groupBy(*keys, bucket).agg(
        F.min_by("_run_row", position).alias("_first"), F.max_by("_run_row", position).alias("_last"),
        F.max("_run_local").alias("_inside"))
    along = Window.partitionBy(*keys).orderBy(bucket)
    offsets = (
        ends.withColumn("_new", begins(F.lag("_last").over(along), F.col("_first"))
                        + F.coalesce(F.lag("_inside").over(along), F.lit(0)))
        .select(*keys, bucket, F.sum("_new").over(along).alias("_run_offset"))
    )
    return (
        staged.join(offsets, [*keys, bucket])
        .withColumn(out, F.col("_run_offset") + F.col("_run_local") + 1)
        .drop("_run_row", "_run_before", "_run_local", "_run_offset")
    )


def last_known(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the latest ``value`` of the key that is not null, up to and including this row."""
    keys = list(keys)
    so_far = Window.partitionBy(*keys, bucket).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumn("_known", F.last(value, ignorenulls=True).over(so_far))
    position = F.when(F.col(value).isNotNull(), F.struct(*_cols(order)))
    ends = df.groupBy(*keys, bucket).agg(F.max_by(value, position).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, bucket, F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return (
        staged.join(carried, [*keys, bucket])
        .withColumn(out, F.coalesce("_known", "_carried")).drop("_known", "_carried")
    )


def dense_sequence(df: DataFrame, order_col: str, seq_col: str, keys_per_bucket: int = 1 << 20) -> DataFrame:
    """Number rows 0, 1, 2, ... in ascending ``order_col`` (unique, integral).

    Rows are bucketed by ``order_col`` ranges of ``keys_per_bucket`` values,
    so no bucket holds more than that many rows because the column is
    unique; bucket counts are prefix-summed over the bucket table and rows
    are numbered inside their bucket.
    """
    bounds = df.agg(F.min(order_col).alias("lo")).first()
    lo = bounds["lo"] if bounds is not None else None
    if lo is None:
        return df.withColumn(seq_col, F.lit(None).cast("long"))
    bucket = F.expr(f"({order_col} - {int(lo)}) div {int(keys_per_bucket)}")
    keyed = df.withColumn("_dense_bucket", bucket)
    counts = keyed.groupBy("_dense_bucket").agg(F.count(F.lit(1)).alias("_dense_n"))
    before = Window.orderBy("_dense_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_dense_bucket", F.coalesce(F.sum("_dense_n").over(before), F.lit(0)).alias("_dense_offset")
    )
    within = Window.partitionBy("_dense_bucket").orderBy(order_col)
    return (
        keyed.join(offsets, "_dense_bucket")
        .withColumn(seq_col, F.col("_dense_offset") + F.row_number().over(within) - 1)
        .drop("_dense_bucket", "_dense_offset")
    )
