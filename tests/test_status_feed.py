"""The change feed of status documents that arrive in any order; documents are made up here."""

import random
from datetime import datetime, timedelta

import pytest

from shockwatch.operators.status import current_status, status_changes, watchlist_feed
from shockwatch.sources.tables import STATUS_DOCS
from shockwatch.streaming.feeds import StatusFollower

START = datetime(2025, 3, 3)


def documents():
    """Four users' documents, with repeated values, exact repeats and two documents at one instant."""
    rng, rows = random.Random(8), []
    for user in (1, 2, 7, 8):
        for batch in range(12):
            danger = rng.random() < 0.5
            rows.append((user, "danger" if danger else "safe", f"2025-03-03 00:00:0{rng.randint(1, 2)} 5" if danger else "None",
                         batch, START + timedelta(seconds=10 * batch)))
    return rows + rows[5:9] + [(1, "safe", "None", 3, rows[3][4]), (1, "danger", "2025-03-03 00:00:09 1", 3, rows[3][4])]


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_every_arrival_order_gives_the_same_feed(spark, tmp_path, seed):
    rows = documents()
    docs = spark.createDataFrame(rows, STATUS_DOCS)
    if seed is None:
        rows = rows[::-1]  # every document is late
    else:
        random.Random(seed).shuffle(rows)
    follower = StatusFollower(spark, str(tmp_path / "run"))
    for batch_id, at in enumerate(range(0, len(rows), 14)):
        for _ in range(2 if batch_id == 1 else 1):  # one batch runs twice
            follower.process_batch(spark.createDataFrame(rows[at: at + 14], STATUS_DOCS), batch_id)
    expected = status_changes(docs)
    for found, wanted in ((follower.changes(), expected), (follower.feed(), watchlist_feed(expected)),
                          (follower.status(), current_status(docs))):
        assert found.columns == wanted.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
