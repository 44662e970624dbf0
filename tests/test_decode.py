"""Wire decoding: accepted forms, reject reasons and the encode/decode round trip."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from shockwatch.functions.wire import is_plain, typed_acc, typed_userid
from shockwatch.operators.decode import accepted_readings, decode_readings, inject_outliers, parsed_messages, publish_readings

BASE = '{"userid": "7", "time": "2024-01-01 00:00:01 123456", "acc": "1.5"}'

# Messages below are made up for the test, including deliberately broken ones.
CASES = [
    (BASE, (7, datetime(2024, 1, 1, 0, 0, 1, 123456), 1.5), None),
    ('{"userid": 7, "time": "2024-01-01 00:00:01 123456", "acc": 1.5}', (7, datetime(2024, 1, 1, 0, 0, 1, 123456), 1.5), None),
    ('{"acc": "1.5", "fw": "2.0", "userid": "07", "time": "2024-01-01 00:00:01 123456", "gps": {"lat": 1}}',
     (7, datetime(2024, 1, 1, 0, 0, 1, 123456), 1.5), None),
    ('{"userid": "0000017", "time": "2024-01-01 00:00:01 5", "acc": "1e-05"}', (17, datetime(2024, 1, 1, 0, 0, 1, 500000), 1e-05), None),
    ('{"userid": "7", "time": "1970-01-01 00:00:00 000001", "acc": "-2"}', (7, datetime(1970, 1, 1, 0, 0, 0, 1), -2.0), None),
    ("not json at all", None, "malformed_json"),
    ('{"userid": "7", "time": "2', None, "malformed_json"),
    ("[1, 2]", None, "malformed_json"),
    ('{"userid": "7"} trailing', None, "malformed_json"),
    (None, None, "malformed_json"),
    ('{"time": "2024-01-01 00:00:01 123456", "acc": "1.5"}', None, "bad_userid"),
    ('{"userid": "u7", "time": "2024-01-01 00:00:01 123456", "acc": "1.5"}', None, "bad_userid"),
    ('{"userid": null, "time": "2024-01-01 00:00:01 123456", "acc": "1.5"}', None, "bad_userid"),
    ('{"userid": "7", "time": "2024-01-01T00:00:01.123456", "acc": "1.5"}', None, "bad_time"),
    ('{"userid": "7", "time": "2024-01-01 00:00:01", "acc": "1.5"}', None, "bad_time"),
    ('{"userid": "7", "time": "2024-01-01 00:00:01.123456", "acc": "1.5"}', None, "bad_time"),
    ('{"userid": "7", "time": "2024-1-1 0:0:1 5", "acc": "1.5"}', None, "bad_time"),
    ('{"userid": "7", "time": "2024-02-30 00:00:01 5", "acc": "1.5"}', None, "bad_time"),
    ('{"userid": "7", "time": "2024-01-01 00:00:01 123456"}', None, "bad_acc"),
    ('{"userid": "7", "time": "2024-01-01 00:00:01 123456", "acc": "x"}', None, "bad_acc"),
    ('{"userid": "7", "time": "2024-01-01 00:00:01 123456", "acc": "nan"}', None, "bad_acc"),
    ('{"userid": "7", "time": "2024-01-01 00:00:01 123456", "acc": "inf"}', None, "bad_acc"),
    ('{"userid": "7", "time": "2024-01-01 00:00:01 123456", "acc": ""}', None, "bad_acc"),
    ('{"userid": "x", "time": "bad", "acc": "x"}', None, "bad_userid"),
]


def _messages(spark, values):
    rows = [(i, "data", 0, i, datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "msg_id long, topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, value string")


def test_golden_messages(spark):
    out = {r["msg_id"]: r for r in decode_readings(_messages(spark, [c[0] for c in CASES])).collect()}
    for i, (value, expected, reason) in enumerate(CASES):
        row = out[i]
        assert row["reject_reason"] == reason, value
        if expected is None:
            assert (row["userid"], row["time"], row["acc"]) == (None, None, None)
        else:
            assert (row["userid"], row["time"], row["acc"]) == expected, value


def test_publish_round_trip(spark, sf001):
    from shockwatch.plans import catalog

    readings = catalog.accepted(spark, sf001)
    encoded = publish_readings(readings).withColumnRenamed("value", "v")
    again = decode_readings(
        readings.select("msg_id", "kafka_partition", "kafka_offset", "broker_ts").join(encoded, "msg_id")
        .withColumnRenamed("v", "value"))
    assert again.where(F.col("reject_reason").isNotNull()).count() == 0
    diff = accepted_readings(again).select("msg_id", "userid", "time", "acc").exceptAll(
        readings.select("msg_id", "userid", "time", "acc"))
    assert diff.count() == 0


def test_readings_and_rejects_partition_input(spark, sf001):
    from shockwatch.plans import catalog, jobs

    root, version = catalog.ingested_root(spark, sf001)
    catalog.accepted(spark, sf001)
    readings, rejects = jobs.read_ingested(spark, root, version)
    total = catalog.messages(spark, sf001).count()
    assert readings.count() + rejects.count() == total
    assert readings.select("msg_id").intersect(rejects.select("msg_id")).count() == 0
    # Rerunning the job over the same input leaves both tables unchanged.
    def snapshot(df):
        return sorted(tuple(r) for r in df.collect())

    before = (snapshot(readings), snapshot(rejects))
    jobs.ingest_messages(catalog.messages(spark, sf001), root, version)  # rerun: finds the committed run
    readings2, rejects2 = jobs.read_ingested(spark, root, version)
    assert (snapshot(readings2), snapshot(rejects2)) == before


def test_plain_messages_give_what_the_json_parser_gives(spark):
    # Messages made up for the test; a further space at the end takes them to the parser.
    values = [f'{{"userid":{s}"{user}",{s}"time":{s}"{time}",{s}"acc":{s}"{acc}"}}' for s in ("", " ")
              for user in ("7", "007", "99999999999999999999") for time in ("2025-03-03 00:00:01 5", "2025-02-30 00:00:01 123456")
              for acc in ("0.53", "-1.", "+2", "9" * 400)]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string")
    assert rows.where(is_plain(F.col("value"))).count() == len(values)
    plain, parsed = (parsed_messages(frame, "msg_id").drop("value") for frame in (rows, rows.withColumn("value", F.concat("value", F.lit(" ")))))
    assert sorted(plain.collect()) == sorted(parsed.collect())


def test_plain_messages_are_typed_like_others_and_checked_once(spark):
    # Messages made up for the test; a further space at the end takes them to the parser.
    values = [f'{{"userid": "{user}", "time": "{time}", "acc": "{acc}"}}' for user in ("7", "99999999999999999999")
              for time in ("2025-03-03 00:00:01 5", "2025-02-30 00:00:01 123456", "2025-03-03 24:00:01 5") for acc in ("0.53", "-1.", "9" * 400)]
    rows = spark.createDataFrame([(i, 0, i, None, v) for i, v in enumerate(values)],
                                 "msg_id long, kafka_partition int, kafka_offset long, broker_ts timestamp, value string")
    plain, parsed = (decode_readings(frame) for frame in (rows, rows.withColumn("value", F.concat("value", F.lit(" ")))))
    found = plain.orderBy("msg_id").collect()
    assert found == parsed.orderBy("msg_id").collect()
    assert {r["reject_reason"] for r in found} == {None, "bad_userid", "bad_time", "bad_acc"}
    # The shape of a plain message's fields is known, so it isn't checked a second time.
    unchecked = [typed(F.lit(text), F.lit(True)).isNotNull() for typed, text in ((typed_userid, " 7"), (typed_acc, " 0.5"))]
    assert spark.range(1).select(*unchecked).first()[:] == (True, True)


def test_readings_with_outliers_keep_the_columns_asked_for(spark):
    rows = spark.createDataFrame([(i, 1, None, 0.5, f"kept {i}") for i in range(5)], "msg_id long, userid long, time timestamp, acc double, more string")
    found = inject_outliers(rows, 3, 10.0, ("more",)).collect()
    assert {(r["msg_id"], r["acc"], r["more"]) for r in found} == {(i, 0.5 if i % 3 else 10.5, f"kept {i}") for i in range(5)}
