"""Laws that tie queries together, checked over the real tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shockwatch.plans import catalog


def test_safe_and_danger_partition_active(spark, sf001):
    active = catalog.active_users(spark, sf001)
    danger = catalog.danger_users(spark, sf001)
    safe = catalog.safe_users(spark, sf001)
    assert safe.intersect(danger).count() == 0
    union = safe.unionByName(danger)
    assert union.exceptAll(active).count() == 0 and active.exceptAll(union).count() == 0


def test_status_union_distinct_equals_window_status(spark, sf001):
    union = catalog.status_union(spark, sf001).distinct()
    status = catalog.window_status(spark, sf001).select("userid", "window_start", "status", "time")
    assert union.exceptAll(status).count() == 0 and status.exceptAll(union).count() == 0


def test_replaying_the_feed_rebuilds_the_status_table(spark, sf001):
    feed = catalog.status_changes(spark, sf001)
    last = Window.partitionBy("userid").orderBy(F.col("batch_id").desc(), F.col("written_at").desc(),
                                                (F.col("new_val.status") == "danger").desc(),
                                                F.col("new_val.time").desc_nulls_last())
    rebuilt = feed.withColumn("_r", F.row_number().over(last)).where("_r = 1").select(
        "userid", "new_val.status", "new_val.time")
    current = catalog.current_status(spark, sf001).select("userid", "status", "time")
    assert rebuilt.exceptAll(current).count() == 0 and current.exceptAll(rebuilt).count() == 0


def test_status_as_of_after_last_write_is_current(spark, sf001):
    from datetime import datetime, timezone

    from shockwatch.operators.status import current_status, status_as_of

    docs = catalog.docs(spark, sf001)
    late = status_as_of(docs, datetime(2100, 1, 1, tzinfo=timezone.utc))
    now = current_status(docs).select("userid", "status", "time", "batch_id")
    assert late.exceptAll(now).count() == 0 and now.exceptAll(late).count() == 0


def test_flat_windows_are_never_flagged(spark, sf001):
    flat = catalog.flat_windows(spark, sf001).select("userid", "window_start")
    danger = catalog.danger_users(spark, sf001).select("userid", "window_start")
    assert flat.intersect(danger).count() == 0


def test_moments_merge_over_disjoint_inputs(spark, sf001):
    from shockwatch.operators.detect import tumbling_windows, window_moments

    windowed = tumbling_windows(catalog.accepted(spark, sf001))
    whole = window_moments(windowed)
    halves = window_moments(windowed.where(F.col("msg_id") % 2 == 0)).unionByName(
        window_moments(windowed.where(F.col("msg_id") % 2 == 1)))
    merged = halves.groupBy("userid", "window_start").agg(
        F.sum("n").alias("m"), F.sum("sum_acc").alias("s"), F.sum("sum_sq").alias("q"))
    joined = whole.join(merged, ["userid", "window_start"])
    assert joined.count() == whole.count()
    bad = joined.where((F.col("m") != F.col("n")) | (F.abs(F.col("s") - F.col("sum_acc")) > 1e-9 * (1 + F.abs("s")))
                       | (F.abs(F.col("q") - F.col("sum_sq")) > 1e-9 * (1 + F.abs("q"))))
    assert bad.count() == 0
