"""Randomised messages: Spark decoding agrees with a plain-Python statement of the rules."""

from __future__ import annotations

import json
import math
import random
import re
from datetime import datetime, timedelta, timezone

from shockwatch.operators.decode import decode_readings

TIME_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{1,6}")
NUMBER_SHAPE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected(value):
    """(userid, time, acc, reason) by the wire rules, written independently of Spark."""
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return None, None, None, "malformed_json"
    u, t, a = obj.get("userid"), obj.get("time"), obj.get("acc")
    u_text = u if isinstance(u, str) else (str(u) if isinstance(u, int) and not isinstance(u, bool) else None)
    if u_text is None or not re.fullmatch(r"[0-9]+", u_text) or int(u_text) > 2**63 - 1:
        return None, None, None, "bad_userid"
    ts = None
    if isinstance(t, str) and TIME_SHAPE.fullmatch(t):
        try:
            base = datetime.strptime(t[:19], "%Y-%m-%d %H:%M:%S")
            ts = base + timedelta(microseconds=int(t[20:].ljust(6, "0")))
        except ValueError:
            ts = None
    if ts is None:
        return None, None, None, "bad_time"
    if isinstance(a, bool) or a is None:
        return None, None, None, "bad_acc"
    if isinstance(a, (int, float)):
        x = float(a)
    elif isinstance(a, str) and NUMBER_SHAPE.fullmatch(a):
        x = float(a)
    else:
        return None, None, None, "bad_acc"
    if math.isnan(x) or math.isinf(x):
        return None, None, None, "bad_acc"
    return int(u_text), ts, x, None


def random_message(rnd: random.Random):
    """A made-up device message, sometimes broken in one of the ways devices break them."""
    fields = {}
    if rnd.random() > 0.05:
        fields["userid"] = rnd.choice([str(rnd.randint(0, 60)), rnd.randint(0, 60), "00" + str(rnd.randint(0, 9)),
                                       "u" + str(rnd.randint(0, 9)), None, "", " 7", "7.0"])
    if rnd.random() > 0.05:
        t = datetime(2025, 3, 3) + timedelta(seconds=rnd.randint(0, 600000), microseconds=rnd.randint(0, 999999))
        fields["time"] = rnd.choice([
            t.strftime("%Y-%m-%d %H:%M:%S ") + f"{t.microsecond:06d}",
            t.strftime("%Y-%m-%d %H:%M:%S ") + str(rnd.randint(0, 9)),
            t.strftime("%Y-%m-%dT%H:%M:%S.%f"), t.strftime("%Y-%m-%d %H:%M:%S"),
            t.strftime("%Y-%m-%d %H:%M:%S.%f"), "2025-02-30 00:00:00 5", "1970-01-01 00:00:00 000001",
        ])
    if rnd.random() > 0.05:
        v = rnd.gauss(0, 3)
        fields["acc"] = rnd.choice([repr(v), v, f"{v:.3f}", f"{v:e}", "nan", "inf", "-inf", "", "x", "+1.5", ".5",
                                    "1.", round(v, 2), None, True])
    if rnd.random() < 0.2:
        fields["gps"] = {"lat": rnd.random(), "lon": rnd.random()}
    keys = list(fields)
    rnd.shuffle(keys)
    text = json.dumps({k: fields[k] for k in keys}, separators=rnd.choice([(",", ":"), (", ", ": ")]))
    roll = rnd.random()
    if roll < 0.03:
        return text[: rnd.randint(1, max(1, len(text) - 1))]
    if roll < 0.04:
        return None
    if roll < 0.05:
        return "not json"
    return text


def test_random_messages_match_rules(spark):
    rnd = random.Random(20250303)
    values = [random_message(rnd) for _ in range(3000)]
    rows = [(i, "data", 0, i, datetime(2025, 3, 3), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(
        rows, "msg_id long, topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, value string")
    got = {r["msg_id"]: r for r in decode_readings(df).collect()}
    mismatched = []
    for i, value in enumerate(values):
        want = expected(value)
        row = got[i]
        have = (row["userid"], row["time"], row["acc"], row["reject_reason"])
        if have[3] != want[3] or (want[3] is None and (have[0], have[1], have[2]) != want[:3]):
            mismatched.append((value, have, want))
    assert not mismatched, mismatched[:5]
