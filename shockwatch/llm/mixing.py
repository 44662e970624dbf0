"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order, as often as its target
needs.  A document's virtual finish time is its source's words so far divided
by the source's target, so sources with larger targets advance faster.  The
mix takes documents by finish time until the total budget is reached; at that
moment each source has sent its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shockwatch.llm.common import count_words, running_total, written
from shockwatch.operators.joins import join_groups

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``weight`` and ``target`` to one row per source (``source, source_size``).

    Sources in code-point order, null last, take the weights in turn.  They
    share ``budget`` times all words by weight.  No source goes beyond
    ``repeats`` times its size; what is cut off is shared out again.  Sources
    are capped in order of size per weight, so the fair level follows from two
    running sums.
    """
    everywhere = Window.partitionBy(F.lit(0))  # one row per source
    by_name = everywhere.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    weighted = weighted.withColumn("most", F.lit(float(repeats)) * F.col("source_size")).withColumn(
        "full_at", F.col("most") / F.col("weight"))
    earlier = everywhere.orderBy("full_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = budget * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    still = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = weighted.withColumn("level", left / still)
    # The level at the first source that isn't full; without one, all are full.
    level = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level"))).over(everywhere)["level"]
    return levels.withColumn("fair", level).withColumn(
        "target", F.least("most", F.coalesce(F.col("fair") * F.col("weight"), F.col("most")))
    ).select("source", "source_size", "weight", "target")


def shuffled(seed: int, by: str = "doc_id") -> Column:
    """A document's place in the shuffle, in [0, 1); the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(by, F.lit(seed)), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                repeats: int = MAX_REPEATS, seed: int = SEED, shuffle_by: str = "doc_id") -> DataFrame:
    """How much of each document the mix takes: ``doc_id, source, size, source_size, target, taken``.

    ``docs`` has doc_id, text and source; other columns are ignored.  ``size``
    is the number of words; null texts have none and add nothing.  A document
    is taken whole, ``repeats`` times at most, so a source misses its target by
    about one document.  A null source is a source of its own.  Rows that
    repeat a doc_id are documents of their own and keep a fixed order by size.
    The shuffle depends on the column ``shuffle_by``.  An empty table gives an
    empty result.
    """
    sized = written(docs.select("doc_id", count_words(F.col("text")).alias("size"),
                                F.to_json(F.struct("source")).alias("key"), "source",
                                shuffled(seed, shuffle_by).alias("place")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(totals, weights, budget, repeats)
                      .withColumn("key", F.to_json(F.struct("source"))), "targets")
    buckets = int(sized.count() ** 0.5) + 1
    queued = running_total(sized.drop("source").where("size > 0"), ["key"],
                           ["place", "doc_id", "size"], "size", "words_before", F.col("place"), buckets)
    copies = join_groups(queued, targets, ["key"]).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    finish = (F.col("turn") * F.col("source_size") + F.col("words_before") + F.col("size")) / F.col("target")
    timed = written(copies.select("doc_id", "key", "size", "words_before", finish.alias("finish")), "queue")
    latest, total = timed.agg(F.max("finish")).first()[0] or 1.0, targets.agg(F.sum("target")).first()[0] or 0.0
    merged = running_total(timed, [], ["finish", "key", "words_before"], "size", "sent",
                           F.col("finish") / F.lit(latest * (1 + 1e-9)), buckets)
    # The last document may end a rounding error beyond the budget.
    fits = F.col("sent") + F.col("size") <= total * (1 + 1e-9)
    # Where a document's words begin in its source's queue tells it from every other.
    taken = merged.groupBy("key", "words_before", "doc_id", "size").agg(
        F.sum(F.when(fits, F.col("size")).otherwise(0)).alias("taken"))
    empty = sized.where("size = 0").select("key", "doc_id", "size", F.lit(0).cast("long").alias("taken"))
    return join_groups(taken.drop("words_before").unionByName(empty), targets, ["key"]).select(
        "doc_id", "source", "size", "source_size", "target", "taken")
