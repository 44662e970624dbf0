"""Decoding and encoding of wire messages.

A message value is UTF-8 JSON sent by a device, e.g.
``{"userid": "7", "time": "2025-03-03 00:00:01 123456", "acc": "0.53"}``.
Devices send numbers quoted or bare, pad ids with zeros, add extra fields
and sometimes send garbage.  The value is parsed once with ``from_json``
into an all-string struct (a bare number arrives as its literal text), and
each field is then validated with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shockwatch.functions.times import format_wire_time

# Every field as text: quoted and bare numbers are both accepted this way.
WIRE_SCHEMA = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("acc", T.StringType()),
])

JSON_OPTIONS = {
    # Strict JSON: no single-quoted strings, no leading zeros on numbers.
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}

# A message as most devices write it: the three fields in order, quoted and in the shape of their type.  Such a
# message is valid JSON without escapes, so its fields are found between the quotation marks.
PLAIN_MESSAGE = (r'^\{"userid": ?"[0-9]+", ?"time": ?"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{1,6}", ?'
                 r'"acc": ?"[+-]?[0-9]+(\.[0-9]*)?"\}\z')

# A user id is only ASCII digits, read as a base-10 integer.  (\z: a final line break counts as text.)
USERID_SHAPE = r"^[0-9]+\z"
# A signed decimal number with an optional exponent.
NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

REJECT_REASONS = ("malformed_json", "bad_userid", "bad_time", "bad_acc")


def _end_mark(value: Column) -> Column:
    """Text that follows ``value`` in the parsed array; no value holds its own hash."""
    return F.xxhash64(value).cast("string")


def parse_message(value: Column) -> Column:
    """Array of the JSON objects in ``value``, as structs ``<userid, time, acc>`` of strings; null if malformed.

    The parser ignores text after a complete JSON value.  So the message is
    read as the first element of an array that ends with a mark of its own:
    the mark is found right after it only if nothing else follows the message.
    """
    text = F.concat(F.lit("["), value, F.lit(',{"userid":"'), _end_mark(value), F.lit('"}]'))
    return F.from_json(text, T.ArrayType(WIRE_SCHEMA), JSON_OPTIONS)


def is_plain(value: Column) -> Column:
    return F.coalesce(F.regexp_like(value, F.lit(PLAIN_MESSAGE)), F.lit(False))


def plain_fields(parts: Column) -> Column:
    """The fields of a plain message, split at its quotation marks, as a struct like those of ``parse_message``."""
    return F.struct(*[F.get(parts, F.lit(4 * i + 3)).alias(name) for i, name in enumerate(WIRE_SCHEMA.names)])


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` is one JSON object and nothing else."""
    one = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull()
    return F.coalesce(one & (F.get(parsed, F.lit(1))["userid"] == _end_mark(value)), F.lit(False))


def typed_userid(text: Column, plain: Column | bool = False) -> Column:
    """BIGINT of an all-digit id text; null otherwise (or on overflow).  The shape of ``plain`` texts is known."""
    return F.when(plain | F.regexp_like(text, F.lit(USERID_SHAPE)), text.try_cast("bigint"))


def typed_acc(text: Column, plain: Column | bool = False) -> Column:
    """DOUBLE of a finite decimal number text; null for nan, inf, '' or junk.  The shape of ``plain`` texts is known."""
    number = text.try_cast("double")
    return F.when((plain | F.regexp_like(text, F.lit(NUMBER_SHAPE))) & (F.abs(number) < F.lit(float("inf"))), number)


def encode_message(userid: Column, time: Column, acc: Column) -> Column:
    """Wire message with keys userid, time, acc in that order, all strings.

    Doubles are rendered with Java's shortest round-trip representation, so
    decoding the message gives back the identical double.
    """
    return F.to_json(F.struct(
        userid.cast("string").alias("userid"),
        format_wire_time(time).alias("time"),
        acc.cast("string").alias("acc"),
    ))
