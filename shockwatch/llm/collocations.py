"""Words that belong together: frequent phrases whose parts rarely go without each other.

Tasks count the phrases of their own texts and report each once for several
million characters, so the rows that are summed up can't outnumber the places in
the corpus, however many phrases are frequent.

One- and two-word phrases come first, longer ones only where all their pairs
are frequent.  Frequent pairs are told by a bit map of fixed size.  It can only
let further phrases through, which are then counted as well and do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shockwatch.llm.common import text_slices, written
from shockwatch.operators.joins import join_groups

SUPPORT = 100
LONGEST = 5
TOP = 2000
UNKNOWN_LANGUAGE = "und"
# Characters of the texts whose phrases a task counts at once.
TEXT_AT_ONCE = 8 << 20
ROWS_AT_ONCE = 1 << 18
MAP_BITS = 26

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
# A-Z become lower-case, separators a line break, tabs a space.
BYTES = bytes(10 if b in SEPARATORS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so that hashing a further word loses nothing


def split_words(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The texts' words as numbers into a vocabulary; pieces of text are set apart by -1."""
    data = "\n".join(texts).encode().translate(BYTES).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([data], pa.large_binary()).cast(pa.large_string()), " ").flatten()
    coded = words.filter(pc.not_equal(pc.binary_length(words), 0)).dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int64)
    at = pc.index(coded.dictionary, pa.scalar("\n", pa.large_string())).as_py()
    ids[ids == at] = -1
    return ids, coded.dictionary


def count_phrases(texts: list[str], lang: str, longest: int, known: np.ndarray | None = None,
                  known_length: int = 0) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Count all phrases of the texts: their length in words, names, hashes and numbers.

    Phrases of up to ``known_length`` words are left out unless their hash is
    in the bit map ``known``, and with them all that contain them.  The phrase of no
    words comes first; it occurs once per word.
    """
    words, vocabulary = split_words(texts)
    yield 0, pa.array([""], pa.large_string()), np.zeros(1, np.int64), np.array([(words >= 0).sum()])
    word_hash = pd.util.hash_array(np.array([lang, *vocabulary.to_pylist()], object), categorize=False)
    hashes = word_hash = word_hash[1:] ^ word_hash[0] * MULTIPLIER
    # For each position, the number of the phrase that begins there, or -1.
    phrase, names = words, vocabulary
    for length in range(1, longest + 1):
        if length == 1:
            here = np.flatnonzero(phrase >= 0)
            codes, before, word = phrase[here], np.arange(len(vocabulary)), None
        else:  # both the phrase without its last word and that without its first must have been kept
            here = np.flatnonzero((phrase[:-1] >= 0) & (phrase[1:] >= 0))
            codes, pairs = pd.factorize(phrase[here] * len(vocabulary) + words[length - 1:][here])
            before, word = np.divmod(pairs, len(vocabulary))
            hashes = hashes[before] * MULTIPLIER + word_hash[word]
        counts = np.bincount(codes, minlength=len(before))
        kept = counts > 0
        if length <= known_length:
            kept &= in_map(known, hashes)
        number = np.where(kept, np.cumsum(kept) - 1, -1)
        phrase = np.full(len(words) - length + 1, -1)
        phrase[here] = number[codes]
        hashes, counts = hashes[kept], counts[kept]
        names = names.take(pa.array(before[kept]))
        if word is not None:
            names = pc.binary_join_element_wise(names, vocabulary.take(pa.array(word[kept])), pa.scalar(" ", names.type))
        if not len(hashes):
            return
        yield length, names, hashes.view(np.int64), counts


def in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - MAP_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bit_map(phrases: DataFrame) -> np.ndarray:
    """2**MAP_BITS bits, set where a phrase's hash begins: 8 MB whatever the number of phrases."""
    place = F.shiftrightunsigned("hash", 64 - MAP_BITS)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    rows = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toPandas()
    bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language each, about ``TEXT_AT_ONCE`` characters together at most."""
    for batch in batches:
        for part in text_slices(batch.to_pandas(), TEXT_AT_ONCE):
            yield from ((lang, rows.tolist()) for lang, rows in part.groupby("lang")["text"])


def _batches(**columns) -> Iterator[pa.RecordBatch]:
    """Equally long columns as record batches; a single value stands for a whole column."""
    rows = max(len(c) for c in columns.values() if isinstance(c, (np.ndarray, pa.Array)))
    for at in range(0, rows, ROWS_AT_ONCE):
        n = min(ROWS_AT_ONCE, rows - at)
        parts = [c[at: at + n] if isinstance(c, (np.ndarray, pa.Array)) else pa.repeat(c, n) for c in columns.values()]
        parts = [p.cast(pa.string()) if isinstance(p, pa.LargeStringArray) else pa.array(p) for p in parts]
        yield pa.RecordBatch.from_arrays(parts, names=list(columns))


def phrase_hashes(phrases: DataFrame, longest: int) -> DataFrame:
    """Hashes of the phrases (lang, phrase) of up to ``longest`` words, and of all that they contain."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches):
            for length, _, hashes, _ in count_phrases(rows, lang, longest):
                if length:
                    yield from _batches(hash=hashes)

    return phrases.select("lang", F.col("phrase").alias("text")).mapInArrow(hashed, "hash bigint")


def count_frequent(texts: DataFrame, support: int, lengths: tuple[int, int], known: np.ndarray | None) -> DataFrame:
    """Exact counts of the frequent phrases of some lengths: ``lang, phrase, n``; that of no words counts as frequent.

    Shorter phrases than these must be in the bit map ``known`` if they are frequent.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)
    first, longest = lengths

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches):
            for length, names, _, counts in count_phrases(rows, lang, longest, shared.value, max(first - 1, 0)):
                if length >= first:
                    yield from _batches(lang=lang, phrase=names, n=counts)

    return texts.mapInArrow(count, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n")) \
        .where((F.col("n") >= support) | (F.col("phrase") == ""))


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """Exact counts of all phrases that occur ``support`` times or more in a language: ``lang, phrase, words, n``.

    Texts are split into pieces at ``.,;:!?`` and line breaks, and those into
    words at spaces and tabs; A-Z are lower-cased.  The phrase of no words is
    there for every language, with the number of all its words.  A null text is
    empty and a null language ``und``.  Repeated rows count repeatedly, other
    columns are ignored, and an empty table gives no phrases.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    short = written(count_frequent(texts, support, (0, 2), None), "short-phrases")
    known = bit_map(phrase_hashes(short, 2))
    counted = written(short.unionByName(count_frequent(texts, support, (3, longest), known)), "phrases")
    return counted.withColumn("words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).cast("long"))


def collocations(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """Each language's best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its first and
    last part do when it is cut where they belong together least, and ``n`` the
    language's words; the score is 1000 a n / (l r), rounded down.  A phrase that
    only occurs inside one longer phrase is left out.
    """
    counts = frequent_phrases(docs, support, longest)
    phrases = counts.where("words > 1")
    words = F.split("phrase", " ")
    # If a phrase is never without a longer one, then neither is it without one of a single further word.
    inner = phrases.where("words > 2").select("lang", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("words") - 1), " "),
        F.array_join(F.slice(words, F.lit(2), F.col("words") - 1), " "))).alias("phrase"), "n").distinct()
    whole = phrases.join(inner, ["lang", "phrase", "n"], "left_anti")

    parts = whole.select("lang", "phrase", F.col("n").alias("a"), "words", F.posexplode(F.sequence(F.lit(1), F.col("words") - 1)).alias("p", "k")) \
        .withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ")) \
        .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " "))
    for part, count in (("left", "l"), ("right", "r")):
        parts = join_groups(parts, counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    total = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    # Products may pass 64 bits.
    big = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    scored = join_groups(parts, total, ["lang"]).withColumn("up", big["a"] * big["n"]).withColumn("down", big["l"] * big["r"]) \
        .withColumn("score", F.expr("CAST((CAST(up AS DECIMAL(34,0)) * CAST(1000 AS DECIMAL(4,0))) DIV down AS LONG)"))
    worst = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("w")).select("lang", "phrase", "w.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return worst.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
