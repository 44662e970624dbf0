"""From raw topic messages to typed readings.

``decode_readings`` is the single place where message text is parsed; every
other operator starts from its output.  All checks are built-in expressions
evaluated inside whole-stage codegen, and the JSON text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockwatch.functions.times import parse_wire_time
from shockwatch.functions.wire import (
    encode_message,
    is_json_object,
    is_plain,
    parse_message,
    plain_fields,
    typed_acc,
    typed_userid,
)

BROKER_COLUMNS = ["msg_id", "kafka_partition", "kafka_offset", "broker_ts"]
# A bare (unquoted) number as an acc field, captured as sent.
BARE_ACC = r'"acc"\s*:\s*(-?[0-9][0-9.eE+-]*)'
# An object inside the message, whose fields are not the message's own.
NESTED = r"(?s)(?<=[:,\[\s])\{[^{}]*\}"
READING_COLUMNS = ["userid", "time", "acc"]


def _parsed(messages: DataFrame, *columns: str) -> DataFrame:
    """``parsed_messages`` and whether a message is ``_plain``.

    Only messages that are not plain need the JSON parser, which takes several times as long.
    """
    value, plain = F.col("value"), F.col("_plain")
    parsed = messages.select(*columns, "value", is_plain(value).alias("_plain")).select(
        *columns, "value", "_plain", F.when(plain, F.split(value, '"')).alias("_parts"),
        F.when(~plain, parse_message(value)).alias("_wires"))
    return parsed.select(*columns, "value", F.when(plain, plain_fields(F.col("_parts"))).otherwise(F.get("_wires", F.lit(0))).alias("_wire"),
                         (plain | is_json_object(value, F.col("_wires"))).alias("_object"), "_plain")


def parsed_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """``columns``, the value, its fields as ``_wire``, and whether it is an ``_object``; parsed once."""
    return _parsed(messages, *columns).drop("_plain")


def decode_readings(messages: DataFrame, keep_value: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every message into ``(userid, time, acc)`` or a reject reason.

    One output row per input row, with the broker coordinates and the columns named in ``keep``.
    ``reject_reason`` is the first failing of malformed_json, bad_userid,
    bad_time and bad_acc; the typed fields are null on rejected rows.  Works
    on batch and streaming DataFrames alike.
    """
    extra = [*keep, "value"] if keep_value else keep
    parsed, plain = _parsed(messages, *BROKER_COLUMNS, *keep), F.col("_plain")
    typed = parsed.select(
        *BROKER_COLUMNS, *keep,
        "value", "_object",
        typed_userid(F.col("_wire.userid"), plain).alias("_userid"),
        parse_wire_time(F.col("_wire.time"), plain).alias("_time"),
        typed_acc(F.col("_wire.acc"), plain).alias("_acc"),
    )
    reason = (
        F.when(~F.col("_object"), F.lit("malformed_json"))
        .when(F.col("_userid").isNull(), F.lit("bad_userid"))
        .when(F.col("_time").isNull(), F.lit("bad_time"))
        .when(F.col("_acc").isNull(), F.lit("bad_acc"))
    )
    with_reason = typed.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return with_reason.select(
        *BROKER_COLUMNS,
        *extra,
        F.when(ok, F.col("_userid")).alias("userid"),
        F.when(ok, F.col("_time")).alias("time"),
        F.when(ok, F.col("_acc")).alias("acc"),
        "reject_reason",
    )


def accepted_readings(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_readings`` that passed every check."""
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_readings`` that failed, with their reason."""
    return decoded.where(F.col("reject_reason").isNotNull())


def project_readings(accepted: DataFrame) -> DataFrame:
    """The reading triple only; repeated messages stay repeated rows."""
    return accepted.select(*READING_COLUMNS)


def own_fields(value: Column) -> Column:
    """A message's text without the objects nested in it, two levels deep."""
    text = F.trim(value)
    inside = F.substring(text, F.lit(2), F.length(text))
    for _ in range(2):
        inside = F.regexp_replace(inside, NESTED, "0")
    return inside


def cast_readings(messages: DataFrame) -> DataFrame:
    """Type userid and acc of each JSON object message independently.

    Keeps the raw field texts (a JSON string's content or a number's
    literal) beside the typed values; non-object messages give no row.
    """
    parsed = parsed_messages(messages, "msg_id")
    # The JSON parser re-renders a bare number (0.000594 becomes 5.94E-4); the
    # literal as sent is taken from the message text instead.
    bare = F.regexp_extract(own_fields(F.col("value")), BARE_ACC, 1)
    acc_text = F.when(F.col("_wire.acc").isNotNull() & (bare != ""), bare).otherwise(F.col("_wire.acc"))
    return (
        parsed.where("_object")
        .select(
            "msg_id",
            F.col("_wire.userid").alias("userid_text"),
            typed_userid(F.col("_wire.userid")).alias("userid"),
            acc_text.alias("acc_text"),
            typed_acc(F.col("_wire.acc")).alias("acc"),
        )
    )


def parse_reading_times(messages: DataFrame) -> DataFrame:
    """Wire time text of each JSON object message and its UTC instant (or null).

    Only messages whose ``time`` field is a JSON string qualify; a bare JSON
    number or nested value in that field gives no row.
    """
    quoted = F.regexp_like(own_fields(F.col("value")), F.lit(r'"time"\s*:\s*"'))
    parsed = parsed_messages(messages, "msg_id")
    return (
        parsed.where(F.col("_object") & F.col("_wire.time").isNotNull() & quoted)
        .select("msg_id", F.col("_wire.time").alias("time_text"),
                parse_wire_time(F.col("_wire.time")).alias("time"))
    )


def publish_readings(accepted: DataFrame) -> DataFrame:
    """Encode accepted readings back into wire messages, one per msg_id."""
    return accepted.select("msg_id", encode_message(F.col("userid"), F.col("time"), F.col("acc")).alias("value"))


def inject_outliers(accepted: DataFrame, period: int = 101, offset: float = 10.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Test copy of the readings with ``offset`` added to every ``period``-th one.

    Readings are numbered ``seq = 0, 1, ...`` in ascending msg_id with a
    distributed numbering over msg_id ranges, never by pulling rows to one
    task.  Columns named in ``keep`` stay.
    """
    from shockwatch.operators.sequence import dense_sequence

    numbered = dense_sequence(accepted, order_col="msg_id", seq_col="seq")
    hit = F.pmod(F.col("seq"), F.lit(period)) == 0
    return numbered.select(
        "msg_id", "seq", "userid", "time",
        F.when(hit, F.col("acc") + F.lit(float(offset))).otherwise(F.col("acc")).alias("acc"),
        hit.alias("injected"), *keep,
    )


__all__ = [
    "accepted_readings",
    "cast_readings",
    "decode_readings",
    "inject_outliers",
    "parse_reading_times",
    "project_readings",
    "publish_readings",
    "rejected_messages",
]
