"""A join that copes with very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with one row per group, where one group may hold most rows.

    ``groups`` usually comes out of an aggregation on ``keys`` and would be
    joined in place, which pins each group to one task.  The further join
    column, a function of the keys, makes Spark deal both sides anew, and then
    adaptive execution can split a large group over several tasks.  Null keys
    don't match.
    """
    half = F.pmod(F.xxhash64(*keys), F.lit(2))
    return (rows.withColumn("_half", half)
            .join(groups.withColumn("_half", half), [*keys, "_half"], how).drop("_half"))
