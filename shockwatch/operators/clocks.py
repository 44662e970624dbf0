"""Setting readings of devices whose clocks run ahead back to their real time.

A device's clock drifts little while it sends without a pause, so the lead is
estimated once per run of arrivals and taken off every reading in the run.
Clocks that run behind can't be told from late delivery and are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockwatch.config import DEFAULT
from shockwatch.functions.times import MICROS_PER_SECOND
from shockwatch.operators.detect import label_readings
from shockwatch.operators.joins import join_groups
from shockwatch.operators.sequence import number_runs

RUN_PAUSE_SECONDS = 60
# Values are narrowed down to one of these steps first, so no group to order holds more values than a step.
MEDIAN_STEP = 1 << 20


def arrival_runs(accepted: DataFrame, pause_seconds: int = RUN_PAUSE_SECONDS) -> DataFrame:
    """Readings with ``run``: a user's arrivals in order, cut wherever none came for ``pause_seconds``."""
    rows = accepted.select("msg_id", "userid", "time", "acc", "broker_ts").withColumn(
        "_hour", F.expr(f"unix_micros(broker_ts) div {3600 * MICROS_PER_SECOND}"))
    pause = F.lit(pause_seconds * MICROS_PER_SECOND)
    return number_runs(
        rows, ["userid"], "_hour", ["broker_ts", "msg_id"], ["broker_ts"],
        lambda before, row: F.unix_micros(row["broker_ts"]) - F.unix_micros(before["broker_ts"]) > pause, "run").drop("_hour")


def lower_medians(rows: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """The exact median of an integer column per group; of an even number of rows, the lower middle one.

    Rows are only ever counted by value: first in steps of ``MEDIAN_STEP``,
    then within the step that holds the median.  A group of any size is
    therefore aggregated where its rows lie.
    """
    stepped = rows.withColumn("_step", F.expr(f"{value} div {MEDIAN_STEP}"))

    def up_to(order: str):
        return F.sum("_n").over(Window.partitionBy(*keys).orderBy(order))

    middle = F.expr("(_all + 1) div 2")
    steps = (
        stepped.groupBy(*keys, "_step").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_all", F.sum("_n").over(Window.partitionBy(*keys))).withColumn("_up_to", up_to("_step"))
        .where((F.col("_up_to") >= middle) & (F.col("_up_to") - F.col("_n") < middle))
        .select(*keys, "_step", (middle - F.col("_up_to") + F.col("_n")).alias("_rank"))
    )
    return (
        join_groups(stepped, steps, [*keys, "_step"])
        .groupBy(*keys, "_rank", value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_up_to", up_to(value))
        .where((F.col("_up_to") >= F.col("_rank")) & (F.col("_up_to") - F.col("_n") < F.col("_rank")))
        .select(*keys, F.col(value).alias(out))
    )


def correct_times(runs: DataFrame) -> DataFrame:
    """Readings of ``arrival_runs`` with ``lead_seconds`` of their run and the ``corrected_time``.

    The lead is the median of how far readings are stamped after their
    arrival, or 0 if most are stamped before it.
    """
    ahead = runs.withColumn("_ahead", F.unix_micros("time") - F.unix_micros("broker_ts"))
    leads = lower_medians(ahead, ["userid", "run"], "_ahead", "_lead")
    lead = F.greatest("_lead", F.lit(0))
    return join_groups(runs, leads, ["userid", "run"]).select(
        *runs.columns, F.timestamp_micros(F.unix_micros("time") - lead).alias("corrected_time"),
        (lead / MICROS_PER_SECOND).alias("lead_seconds"))


def label_corrected(corrected: DataFrame, k: float = DEFAULT.k, window_seconds: int = DEFAULT.window_seconds) -> DataFrame:
    """Label readings in the windows of their corrected times; the original times stay beside them."""
    moved = corrected.withColumnRenamed("time", "sent_time").withColumnRenamed("corrected_time", "time")
    return label_readings(moved, k, window_seconds).select(
        "msg_id", "userid", F.col("sent_time").alias("time"), F.col("time").alias("corrected_time"), "lead_seconds", "status")
