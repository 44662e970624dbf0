"""The labelling rule and the dashboard texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shockwatch.config import REL_TOL
from shockwatch.functions.times import SECONDS_FORMAT, format_utc

SAFE = "safe"
DANGER = "danger"


def is_danger(acc: Column, mean: Column, std: Column, k: float | Column) -> Column:
    """``std > 0 and |acc - mean| > k * std * (1 + REL_TOL)``.

    The ``std > 0`` guard keeps constant windows safe even when the mean is
    off by one ulp; the relative tolerance keeps a reading exactly k
    deviations out safe regardless of summation order.  Null inputs give
    false.
    """
    kk = k if isinstance(k, Column) else F.lit(float(k))
    return F.coalesce(
        (std > 0) & (F.abs(acc - mean) > kk * std * F.lit(1.0 + REL_TOL)),
        F.lit(False),
    )


def status_of(acc: Column, mean: Column, std: Column, k: float | Column) -> Column:
    return F.when(is_danger(acc, mean, std, k), F.lit(DANGER)).otherwise(F.lit(SAFE))


def alert_message(status: Column, time: Column) -> Column:
    """'safe', 'danger: yyyy-MM-dd HH:mm:ss' (UTC, fraction dropped) or 'danger'."""
    return (
        F.when(status == F.lit(DANGER),
               F.when(time.isNull(), F.lit(DANGER))
               .otherwise(F.concat(F.lit("danger: "), format_utc(time, SECONDS_FORMAT))))
        .otherwise(status)
    )
