"""Status table and change feed over made-up status sequences."""

from __future__ import annotations

from datetime import datetime, timedelta

from shockwatch.operators.status import current_status, status_changes, window_status_changes

T0 = datetime(2024, 1, 1)


def test_window_status_sequence(spark):
    # Made-up window statuses of one user: safe, safe, danger@25, danger@31, (silent), safe.
    rows = [
        (1, T0, "safe", None), (1, T0 + timedelta(seconds=10), "safe", None),
        (1, T0 + timedelta(seconds=20), "danger", T0 + timedelta(seconds=25)),
        (1, T0 + timedelta(seconds=30), "danger", T0 + timedelta(seconds=31)),
        (1, T0 + timedelta(seconds=50), "safe", None),
    ]
    df = spark.createDataFrame(rows, "userid long, window_start timestamp, status string, time timestamp")
    out = sorted(window_status_changes(df).collect(), key=lambda r: r["window_start"])
    got = [(r["window_start"], None if r["old_val"] is None else tuple(r["old_val"]), tuple(r["new_val"]))
           for r in out]
    assert got == [
        (T0, None, ("safe", None)),
        (T0 + timedelta(seconds=20), ("safe", None), ("danger", T0 + timedelta(seconds=25))),
        (T0 + timedelta(seconds=30), ("danger", T0 + timedelta(seconds=25)), ("danger", T0 + timedelta(seconds=31))),
        (T0 + timedelta(seconds=50), ("danger", T0 + timedelta(seconds=31)), ("safe", None)),
    ]


def test_documents_ordering_and_repeats(spark):
    w = datetime(2025, 3, 3, 1, 0, 0)
    # Made-up status documents, including a retry and an unparseable time text.
    docs = [
        (3, "safe", "None", 1, w),
        (3, "safe", "None", 1, w),  # exact retry
        (3, "danger", "2025-03-03 00:59:58 5", 2, w + timedelta(seconds=10)),
        (3, "safe", "None", 2, w + timedelta(seconds=10)),  # same batch and write: safe sorts first
        (3, "danger", "not a time", 3, w + timedelta(seconds=20)),
    ]
    df = spark.createDataFrame(docs, "userid long, status string, time string, batch_id long, written_at timestamp")
    cur = current_status(df).collect()
    assert len(cur) == 1 and cur[0]["status"] == "danger" and cur[0]["time"] is None and cur[0]["batch_id"] == 3
    feed = sorted(status_changes(df).collect(), key=lambda r: (r["batch_id"], r["written_at"]))
    assert [tuple(r["new_val"]) for r in feed] == [
        ("safe", None), ("danger", datetime(2025, 3, 3, 0, 59, 58, 500000)), ("danger", None)]
    assert tuple(feed[-1]["new_val"]) == (cur[0]["status"], cur[0]["time"])
