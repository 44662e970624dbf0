"""Time parsing, formatting and flooring, independent of the session time zone.

Wire times look like ``2025-03-03 00:00:01 123456``: a space, not a dot,
before one to six fraction digits, and no zone (they are UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a wire time: two-digit fields and 1 to 6 fraction digits.
WIRE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{1,6}\z"
# Render pattern: always six fraction digits.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss SSSSSS"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_OF_DAY_FORMAT = "HH:mm:ss"

MICROS_PER_SECOND = 1_000_000


def parse_wire_time(text: Column, plain: Column | bool = False) -> Column:
    """UTC timestamp of a wire time string, or null when it is not one.

    The shape check rejects ISO forms (``T``, a dot before the fraction),
    missing fractions and unpadded fields; the cast rejects dates that do not
    exist, and takes half the time of parsing by a pattern.  The literal ``Z``
    pins the zone to UTC whatever the session time zone is.  The shape of ``plain``
    texts is known and not checked.
    """
    iso = F.concat(F.substring(text, 1, 19), F.lit("."), F.substring(text, 21, 6), F.lit("Z"))
    return F.when(plain | F.regexp_like(text, F.lit(WIRE_TIME_SHAPE)), iso.try_cast("timestamp"))


def utc_wall_clock(ts: Column) -> Column:
    """Shift ``ts`` so that formatting in the session zone shows UTC fields."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def format_utc(ts: Column, pattern: str) -> Column:
    """Render a timestamp's UTC fields with a datetime pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)


def format_wire_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss ffffff`` in UTC, six fraction digits."""
    return format_utc(ts, WIRE_TIME_FORMAT)


def floor_time(ts: Column, seconds: int | Column) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` counted from the epoch.

    Integer arithmetic on epoch microseconds: half-open buckets, correct for
    times before 1970, and free of the session time zone.
    """
    width = F.lit(seconds) if isinstance(seconds, int) else seconds
    width_us = width.cast("long") * F.lit(MICROS_PER_SECOND)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width_us))


def add_seconds(ts: Column, seconds: int | Column) -> Column:
    width = F.lit(seconds) if isinstance(seconds, int) else seconds
    return F.timestamp_micros(F.unix_micros(ts) + width.cast("long") * F.lit(MICROS_PER_SECOND))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (microsecond exact)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
