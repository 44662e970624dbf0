"""Bucketed per-key sequence helpers agree with a plain per-key window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shockwatch.operators.sequence import dense_sequence, last_known, number_runs, previous_in_order


def _frame(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot key with most rows, a few cold keys, repeated values and nulls.
        key = 0 if rnd.random() < 0.6 else rnd.randint(1, 5)
        value = rnd.choice([None, 1.0, 1.0, 2.0, 3.0])
        rows.append((key, i * 7 + rnd.randint(0, 3), value))
    return spark.createDataFrame(rows, "k long, t long, v double").withColumn("b", F.expr("t div 500"))


def test_previous_matches_lag(spark):
    df = _frame(spark)
    mine = previous_in_order(df, ["k"], "b", [F.col("t")], ["v"], out="p").select("k", "t", "p.v",
                                                                                    F.col("p").isNull().alias("first"))
    w = Window.partitionBy("k").orderBy("t")
    plain = df.select("k", "t", F.lag("v").over(w).alias("v"),
                      (F.row_number().over(w) == 1).alias("first"))
    assert mine.exceptAll(plain).count() == 0 and plain.exceptAll(mine).count() == 0


def test_runs_match_window(spark):
    df = _frame(spark)
    mine = number_runs(df, ["k"], "b", ["t"], ["v"], lambda before, row: ~before["v"].eqNullSafe(row["v"]), "c").select("k", "t", "c")
    w = Window.partitionBy("k").orderBy("t")
    starts = df.withColumn("s", (~F.lag("v").over(w).eqNullSafe(F.col("v")) | (F.row_number().over(w) == 1)).cast("long"))
    plain = starts.select("k", "t", F.sum("s").over(w).alias("c"))
    assert mine.exceptAll(plain).count() == 0 and plain.exceptAll(mine).count() == 0


def test_last_known_matches_window(spark):
    df = _frame(spark)
    mine = last_known(df, ["k"], "b", ["t"], "v", "c").select("k", "t", "c")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.select("k", "t", F.last("v", ignorenulls=True).over(w).alias("c"))
    assert mine.exceptAll(plain).count() == 0 and plain.exceptAll(mine).count() == 0


def test_dense_sequence_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 3 + 11).alias("m"))
    mine = dense_sequence(df, "m", "seq", keys_per_bucket=97)
    plain = df.select("m", (F.row_number().over(Window.orderBy("m")) - 1).alias("seq"))
    assert mine.exceptAll(plain).count() == 0
