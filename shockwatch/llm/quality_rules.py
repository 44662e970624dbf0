"""Quality rules: plain limits first, then robust outliers in several text statistics at once.

For each language and source, a minimum-covariance-determinant estimate gives
the centre and spread of the bulk of its documents: starting from a robust
guess, the half that lies closest is re-estimated until it settles.  Documents
whose Mahalanobis distance from that centre is too large are rejected.
Outliers can't widen the spread they are judged by while they are fewer than half.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shockwatch.llm.common import words_of, written
from shockwatch.operators.joins import join_groups

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of a group's documents that its centre and spread rest on, and the factor
# that makes up for the tails this leaves out (five statistics, normal bulk).
CORE, CONSISTENCY = 0.5, 1.91
# A group has settled when another step shrinks the logarithm of its spread by less than this.
SETTLED = 0.01
# Every group's estimate contains so many documents' worth of the whole corpus.
PRIOR_ROWS = 20.0
# Transformed statistics and the least standard deviation of each; smaller differences mean nothing.
FLOOR = {"word_length": 0.10, "symbols": 0.30, "capitals": 0.05, "repeated_lines": 0.08, "repeated_words": 0.07}
NAMES = list(FLOOR)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
# Documents further than this many standard deviations from the centre are rejected.
MAX_DISTANCE = 7.0
# Squared distances are ranked in bins, this many for each doubling.
BINS = 32


def text_statistics(docs: DataFrame) -> DataFrame:
    """Count words, symbols and repetitions of every whole text (null text: none)."""
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", "lang", "source", text.alias("text"), words_of(text).alias("words"))
    keyed = base.select(
        "doc_id", "lang", "source", "words",
        F.length("text").alias("chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("capitals"),
        F.filter(F.split("text", "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                    lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"),
    )
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    # Start positions of windows that occur twice or more, in order; looked up only where there are any.
    sorted_windows = keyed.select("*", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda k, i: F.struct(k.alias("k"), i.alias("i"))))).alias("ranked"))
    starts = sorted_windows.select("*", F.sort_array(F.transform(
        F.filter("ranked", lambda p, j: (p["k"] == F.get("ranked", j - 1)["k"]) | (p["k"] == F.get("ranked", j + 1)["k"])),
        lambda p: p["i"])).alias("starts"))
    # Each such window adds the words up to the next one, three at most.
    covered = F.aggregate(F.transform("starts", lambda s, j: F.least(
        F.lit(3), F.coalesce(F.get("starts", j + 1) - s, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return starts.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), "capitals")


def transformed(stats: DataFrame) -> DataFrame:
    """``doc_id, group`` and the transformed statistics; a group is one language and source, null included."""
    chars = F.greatest("word_chars", F.lit(1))
    return stats.select(
        "doc_id", F.to_json(F.struct("lang", "source")).alias("group"),
        F.log(chars / F.greatest("n_words", F.lit(1))).alias("word_length"),
        F.log1p(100 * F.col("n_symbols") / chars).alias("symbols"),
        (F.col("capitals") / chars).alias("capitals"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("repeated_lines"),
        (F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))).alias("repeated_words"))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance from the group's centre."""
    joined = join_groups(rows, estimates, ["group"])
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        joined = joined.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    d2 = reduce(Column.__add__, [F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(NAMES))])
    return joined.select(*rows.columns, d2.alias("d2"))


def _factored(estimates: DataFrame) -> DataFrame:
    """Replace each covariance (c00, c10, c11, ...) by its Cholesky factor (l00, l10, l11, ...).

    ``volume`` is the logarithm of the spread in all statistics together.
    """
    for i, j in PAIRS:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    volume = reduce(Column.__add__, [F.log(f"l{i}{i}") for i in range(len(NAMES))])
    return estimates.select("group", *[f"m{i}" for i in range(len(NAMES))], *[f"l{i}{j}" for i, j in PAIRS],
                            volume.alias("volume"))


def _start(rows: DataFrame) -> DataFrame:
    """First estimates: medians to two decimals, which keeps their state small, and the least deviations."""
    medians = rows.groupBy("group").agg(*[F.median(F.round(n, 2)).alias(f"m{i}") for i, n in enumerate(NAMES)])
    return medians.select("*", *[F.lit(FLOOR[NAMES[i]] if i == j else 0.0).alias(f"l{i}{j}") for i, j in PAIRS],
                          F.lit(float("inf")).alias("volume"))


def _closest(rows: DataFrame) -> DataFrame:
    """The ``CORE`` share of each group with the smallest distances, in whole bins."""
    binned = rows.withColumn("bin", F.floor(BINS * F.log2(1 + F.col("d2"))))
    counts = binned.groupBy("group", "bin").agg(F.count(F.lit(1)).alias("n"))
    ranked = Window.partitionBy("group").orderBy("bin")  # a few hundred bins a group
    cut = (counts.withColumn("up_to", F.sum("n").over(ranked))
           .withColumn("all", F.sum("n").over(Window.partitionBy("group")))
           .where(F.col("up_to") >= CORE * F.col("all")).groupBy("group").agg(F.min("bin").alias("cut")))
    return join_groups(binned, cut, ["group"]).where("bin <= cut")


def _estimate(core: DataFrame) -> DataFrame:
    """Centre and spread of each group's core, drawn a little towards the whole corpus."""
    own = written(core.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(n).alias(f"m{i}") for i, n in enumerate(NAMES)],
        *[F.covar_pop(NAMES[i], NAMES[j]).alias(f"c{i}{j}") for i, j in PAIRS]), "text-spread")
    moments = [f"m{i}" for i in range(len(NAMES))] + [f"c{i}{j}" for i, j in PAIRS]
    corpus = own.agg(*[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in moments]).first()

    def drawn(c):
        return (F.col(c) * F.col("n") + F.lit(corpus[c] or 0.0) * PRIOR_ROWS) / (F.col("n") + PRIOR_ROWS)

    return _factored(own.select(
        "group", *[drawn(f"m{i}").alias(f"m{i}") for i in range(len(NAMES))],
        *[(CONSISTENCY * drawn(f"c{i}{j}") + (FLOOR[NAMES[i]] ** 2 if i == j else 0.0)).alias(f"c{i}{j}")
          for i, j in PAIRS]))


def _bulk(rows: DataFrame) -> DataFrame:
    """Centre and spread of each group's bulk: steps that shrink the spread, until no group has one left.

    The spread can't fall below ``FLOOR``, so the steps come to an end.
    """
    estimates, moving = written(_start(rows), "text-spread"), True
    while moving:
        nxt = _estimate(_closest(_with_distance(rows, estimates)))
        smaller = F.col("next.volume") < F.col("last.volume") - SETTLED
        stepped = written(estimates.alias("last").join(nxt.alias("next"), "group").select(
            "group", smaller.alias("moved"),
            *[F.when(smaller, F.col(f"next.{c}")).otherwise(F.col(f"last.{c}")).alias(c) for c in nxt.columns[1:]]),
            "text-spread")
        estimates, moving = stepped.drop("moved"), not stepped.where("moved").isEmpty()
    return estimates


def check_quality(docs: DataFrame) -> DataFrame:
    """Judge every document: ``doc_id``, its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` has doc_id, text, lang and source; other columns are ignored.  A
    text fails outright with fewer than 50 words, or with more than half of its
    words in repeated three-word windows.  The others are judged within their
    language and source, null being a value of its own, and are kept up to a
    distance of ``MAX_DISTANCE``.  A null text has no words and so fails.
    Repeated rows are judged alike, each as one row.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = written(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    rows = transformed(stats.where("not base_failed"))
    estimates = _bulk(rows)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    values = transformed(stats.withColumn("doc_id", F.struct(*columns)))
    judged = _with_distance(values.where("not doc_id.base_failed"), estimates)
    distance = F.sqrt("d2")
    return judged.select("doc_id.*", distance.alias("distance"), (distance <= MAX_DISTANCE).alias("kept")).unionByName(
        stats.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
