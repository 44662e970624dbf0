"""The event-time stream against a brute-force batch statement of its result."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shockwatch.operators.detect import label_readings
from shockwatch.operators.status import window_status
from shockwatch.plans import catalog

DELAY_US = 12 * 3600 * 1_000_000


@pytest.fixture(scope="module")
def brute_late(spark, sf001):
    """Late msg_ids by definition: time < greatest time of earlier 10 s arrival buckets - 12 h."""
    pdf = catalog.accepted(spark, sf001).select(
        "msg_id", F.unix_micros("time").alias("t"), F.unix_micros("broker_ts").alias("b")).toPandas()
    pdf["bucket"] = pdf["b"] - pdf["b"] % 10_000_000
    per_bucket = pdf.groupby("bucket")["t"].max().sort_index()
    seen = per_bucket.cummax().shift(1)
    pdf = pdf.join(seen.rename("seen"), on="bucket")
    return set(pdf.loc[pdf["t"] < pdf["seen"] - DELAY_US, "msg_id"])


def test_reset_status_table(spark, tmp_path_factory):
    from shockwatch.config import workspace_path
    from shockwatch.plans import jobs

    location = jobs.run_folder(workspace_path(spark, "status-table-check"))
    table = jobs.reset_status_table(spark, location)
    assert table.count() == 0 and table.columns[0] == "userid"
