"""Finding the detector threshold that tells known outliers from ordinary readings best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockwatch.config import DEFAULT, REL_TOL
from shockwatch.functions.times import floor_time
from shockwatch.operators.anomaly_model import f1_score
from shockwatch.operators.detect import window_stats
from shockwatch.operators.joins import join_groups

# Deviations are ordered within steps of one part in so many.
STEPS = 100_000


def deviation_counts(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Per window length and ``ratio``: ``n`` readings and how many of them are ``injected``.

    ``ratio`` is a reading's distance from its window's mean in standard
    deviations; 0 where the window has none, as the rule never flags those.
    """
    lengths = windows.agg(F.collect_set("window_seconds")).scalar()
    spread = readings.select("userid", "time", "acc", "injected", F.explode(lengths).alias("window_seconds")).select(
        "window_seconds", "userid", floor_time(F.col("time"), F.col("window_seconds")).alias("window_start"), "acc", "injected")
    keys = ["window_seconds", "userid", "window_start"]
    rows = join_groups(spread, window_stats(spread, keys).drop("n"), keys)
    ratio = F.when(F.col("std") > 0, F.nanvl(F.abs(F.col("acc") - F.col("mean")) / F.col("std"), F.lit(0.0))).otherwise(0.0)
    return rows.groupBy("window_seconds", ratio.alias("ratio")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("injected").alias("hits"))


def threshold_cuts(counts: DataFrame) -> DataFrame:
    """Every threshold ``k`` that flags another set of readings, with the numbers ``found`` and rightly found (``both``).

    A cut lies midway between two neighbouring ratios.  Ratios are ordered in
    steps, and a summary of the steps carries the numbers from one to the
    next, so no task orders all of them.  Ratios that differ by rounding only
    are not cut apart.
    """
    stepped = counts.where("ratio > 0").withColumn("_step", F.floor(F.log("ratio") * STEPS))
    downwards = Window.partitionBy("window_seconds").orderBy(F.desc("_step"))
    higher = downwards.rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        stepped.groupBy("window_seconds", "_step")
        .agg(F.sum("n").alias("_n"), F.sum("hits").alias("_hits"), F.max("ratio").alias("_top"))
        .select("window_seconds", "_step", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_found"),
                F.coalesce(F.sum("_hits").over(higher), F.lit(0)).alias("_both"), F.lead("_top").over(downwards).alias("_next"))
    )
    within = Window.partitionBy("window_seconds", "_step").orderBy(F.desc("ratio"))
    below = F.coalesce(F.lead("ratio").over(within), F.col("_next"), F.lit(0.0))
    return (
        stepped.join(steps, ["window_seconds", "_step"])
        .select("window_seconds", "ratio", below.alias("_below"), (F.col("_found") + F.sum("n").over(within)).alias("found"),
                (F.col("_both") + F.sum("hits").over(within)).alias("both"))
        .where(F.col("ratio") > F.col("_below") * (1 + REL_TOL))
        .select("window_seconds", ((F.col("ratio") + F.col("_below")) / 2 / (1 + REL_TOL)).alias("k"), "found", "both")
    )


def best_thresholds(counts: DataFrame, windows: DataFrame, default_k: float = DEFAULT.k) -> DataFrame:
    """Per window length of ``windows``, the ``k`` with the greatest F1 and that of ``default_k`` beside it.

    ``counts`` comes from ``deviation_counts``.  Of equally good thresholds the
    greatest counts.  Where no threshold flags anything, k is ``default_k``,
    F1 is 0 and precision is null.
    """
    flagged = F.col("ratio") > default_k * (1 + REL_TOL)
    totals = counts.groupBy("window_seconds").agg(
        F.sum("hits").alias("wanted"), F.coalesce(F.sum(F.when(flagged, F.col("n"))), F.lit(0)).alias("_found"),
        F.coalesce(F.sum(F.when(flagged, F.col("hits"))), F.lit(0)).alias("_both"))
    f1 = f1_score(F.col("found"), F.col("wanted"), F.col("both"))
    best = (
        threshold_cuts(counts).join(totals.select("window_seconds", "wanted"), "window_seconds")
        .groupBy("window_seconds").agg(F.max(F.struct(f1.alias("f1"), "k", "found", "both")).alias("best"))
    )
    default_f1 = F.when(F.col("_found") + F.col("wanted") > 0, f1_score(F.col("_found"), F.col("wanted"), F.col("_both")))
    return (
        windows.select(F.col("window_seconds").cast("long")).distinct()
        .join(totals, "window_seconds", "left").join(best, "window_seconds", "left")
        .select("window_seconds", F.coalesce("best.k", F.lit(float(default_k))).alias("k"),
                F.coalesce("best.f1", F.lit(0.0)).alias("best_f1"), (F.col("best.both") / F.col("best.found")).alias("precision"),
                F.when(F.col("wanted") > 0, F.coalesce("best.both", F.lit(0)) / F.col("wanted")).alias("recall"),
                F.coalesce(default_f1, F.lit(0.0)).alias("default_f1"))
    )
