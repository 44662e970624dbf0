"""Incidents against a comparison of all pairs of alerts, on made-up and on given alerts."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from shockwatch.operators.incidents import EARTH_RADIUS, find_incidents
from shockwatch.operators.location import gps_fixes
from shockwatch.sources.tables import SENSOR_MESSAGES
from shockwatch.plans import catalog, jobs

ALERT = "userid long, time timestamp, lat double, lon double, fix_time timestamp"


def metres(a, b):
    """Distance through the positions' unit vectors."""
    def vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    return 2 * EARTH_RADIUS * math.asin(min(1, math.dist(vector(*a), vector(*b)) / 2))


def expected(alerts):
    alerts = sorted(alerts, key=lambda r: (r[1], r[0]))
    root = list(range(len(alerts)))

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, a in enumerate(alerts):
        for j in range(i + 1, len(alerts)):
            b = alerts[j]
            if b[1] - a[1] > timedelta(seconds=300):
                break
            if a[0] == b[0] or (a[2] is not None and b[2] is not None and metres(a[2:4], b[2:4]) <= 200):
                root[find(j)] = find(i)
    groups = defaultdict(list)
    for i, alert in enumerate(alerts):
        groups[find(i)].append(alert)
    rows = set()
    for group in groups.values():
        first = min(group, key=lambda r: (r[1], r[0]))
        placed = [r for r in group if r[2] is not None]
        place = max(placed, key=lambda r: (r[4], -r[0]))[2:4] if placed else (None, None)
        rows.add((first[0], first[1], max(r[1] for r in group), len(group), len({r[0] for r in group}), *place))
    return rows


# Ordinary places, the date line, the equator's origin and a pole.
@pytest.mark.parametrize("lat, lon", [(48.1, 11.5), (-17.0, 180.0), (0.0, 0.0), (89.999, 40.0)])
def test_made_up_alerts(spark, tmp_path, lat, lon):
    rng = random.Random(7)
    start = datetime(2025, 3, 3)
    wide = 0.012 / max(math.cos(math.radians(lat)), 1e-4)
    alerts = []
    for i in range(400):
        time = start + timedelta(seconds=rng.randrange(40_000))
        place = (None, None, None)
        if rng.random() < 0.9:
            east = (lon + rng.uniform(-wide, wide) + 180) % 360 - 180
            place = (min(90.0, lat + rng.uniform(-0.006, 0.006)), east, time - timedelta(microseconds=i))
        alerts.append((rng.randrange(60), time, *place))
    found = find_incidents(spark.createDataFrame(alerts, ALERT),
                           lambda df, name: jobs.write_table(df, jobs.run_folder(f"{tmp_path}/{name}")))
    assert {tuple(r) for r in found.collect()} == expected(alerts)
    assert len(expected(alerts)) < len(alerts)


def test_given_alerts(spark, sf001):
    alerts = [tuple(r) for r in catalog.located_alerts(spark, sf001).select("userid", "time", "lat", "lon", "fix_time").collect()]
    assert {tuple(r) for r in catalog.find_incidents(spark, sf001).collect()} == expected(alerts)


def test_messages_with_positions_are_parsed_once(spark):
    """The messages are made up for the test."""
    text = '{"userid": "%s", "time": "2025-03-03 00:00:01 5", "acc": "1", "gps": {"lat": %s, "lon": 2}}'
    rows = [(i, "t", 0, i, None, text % pair) for i, pair in enumerate([("7", "1"), ("u7", "1"), ("7", "91")])]
    saved = []

    def save(parsed):
        saved.append(spark.createDataFrame(parsed.collect(), parsed.schema))
        return saved[-1]

    fixes = gps_fixes(spark.createDataFrame(rows, SENSOR_MESSAGES), save)
    assert [(r["msg_id"], r["lat"], r["lon"]) for r in fixes.collect()] == [(0, 1.0, 2.0)]
    assert len(saved) == 1 and saved[0].count() == 3  # conditions apply to what was written
