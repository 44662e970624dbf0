"""Connected components of a graph given as links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockwatch.operators.joins import join_groups


def connected_components(links: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node, root`` for every node of ``links`` (a, b): the smallest node it is connected with.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Chains halve
    in length each time, and the links never grow in number.  Self-links and
    links with a null end are ignored.  ``save`` writes the links of each step
    to shared storage under a name and reads them back.
    """
    links = save(_down(links, "a", "b"), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        links = save(_down(join_groups(both.where("b > a"), least, ["a"]).unionByName(
            least.withColumn("b", F.col("a"))), "b", "m"), "links")
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = save(_down(join_groups(links, least, ["a"]).unionByName(
            least.withColumn("b", F.col("a"))), "b", "m"), "links")
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _down(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links as (larger, smaller)."""
    return links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
