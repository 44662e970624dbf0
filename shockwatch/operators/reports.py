"""Reporting aggregates over labelled readings.

Distinct counts are computed as two aggregation levels (first per user and
bucket, then per bucket) instead of several ``COUNT(DISTINCT)`` expressions,
which keeps each level a plain two-phase aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockwatch.functions.rules import DANGER
from shockwatch.functions.times import floor_time, utc_date



def _danger() -> F.Column:
    return (F.col("status") == F.lit(DANGER)).cast("long")


def hourly_danger_counts(labelled: DataFrame) -> DataFrame:
    per_user = labelled.groupBy(floor_time(F.col("time"), 3600).alias("hour"), "userid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_danger()).alias("_d"))
    return per_user.groupBy("hour").agg(
        F.sum("_n").alias("readings"),
        F.sum("_d").alias("danger_readings"),
        F.count(F.lit(1)).alias("active_users"),
        F.sum((F.col("_d") > 0).cast("long")).alias("danger_users"),
    )


def danger_rate_by_user(labelled: DataFrame) -> DataFrame:
    per_window = labelled.groupBy("userid", "window_start").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_danger()).alias("_d"))
    return per_window.groupBy("userid").agg(
        F.sum("_n").alias("readings"),
        F.sum("_d").alias("danger_readings"),
        F.count(F.lit(1)).alias("windows"),
        F.sum((F.col("_d") > 0).cast("long")).alias("danger_windows"),
    ).withColumn("danger_rate", F.col("danger_readings") / F.col("readings"))


def top_danger_users(rates: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most danger windows (a distributed top-k)."""
    order = [F.col("danger_windows").desc(), F.col("danger_readings").desc(), F.col("userid").asc()]
    top = rates.where(F.col("danger_windows") > 0).orderBy(*order).limit(n)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "userid", "danger_windows", "danger_readings",
    )


def user_day_summary(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("userid", utc_date(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(_danger()).alias("danger_readings"),
        F.min("acc").alias("min_acc"),
        F.max("acc").alias("max_acc"),
        F.avg("acc").alias("mean_acc"),
    )


def acc_percentiles_by_user(accepted: DataFrame) -> DataFrame:
    q = F.percentile_approx("acc", [0.01, 0.5, 0.99], 10000)
    return accepted.groupBy("userid").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "userid", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"))


def approx_active_users(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per event-time hour, with exact reading counts."""
    return accepted.groupBy(floor_time(F.col("time"), 3600).alias("hour")).agg(
        F.approx_count_distinct("userid", rsd).alias("users_estimate"),
        F.count(F.lit(1)).alias("readings"),
    )
