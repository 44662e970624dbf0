"""A quality classifier from supervised subword embeddings.

Every word, word pair and character n-gram of a text is hashed to a learned
vector; their average is the document's vector, and a softmax over it gives
the classes' probabilities.  Stochastic gradient descent in numpy trains the
vectors and the output layer together.

The softmax layer is linear, so once training ends each n-gram's vector folds
into one number: its share of the log-odds.  Scoring looks these up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
DIMENSIONS = 16
CHARACTERS = (3, 4)
EPOCHS = 6
RATE = 0.5
# Labelled documents that the model is fitted on, taken by the hash of their id.
TRAINING_DOCUMENTS = 4000
# Characters whose n-grams are hashed at once; longer texts are cut between words.
CHARACTERS_AT_ONCE = 1 << 19
SEED = 29
# Documents that score lower are of low quality.
THRESHOLD = 0.7

# Odd, so that powers can be undone modulo 2**64.
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of ``BASE``, and the numbers that undo them."""
    tables = [np.full(1 << bits, base, np.uint64) for base in (BASE, pow(BASE, -1, 2**64))]
    for table in tables:
        table[0] = 1
        table.cumprod(dtype=np.uint64, out=table)
    return tables[0], tables[1]


def _is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashes + np.uint64(kind)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def ngrams(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash all n-grams of several texts laid end to end as code points.

    Yields, for each kind of n-gram, the buckets and the range of them that
    belongs to each text.  White space counts as one kind of character and ends
    words.  Word hashes are differences of one running sum.
    """
    space = _is_space(codes)
    powers, undo = _power_tables(max(20, len(codes).bit_length()))
    values = np.where(space, 32, codes).astype(np.uint64) + np.uint64(1)
    rolling = values
    for n in range(2, max(CHARACTERS) + 1):
        rolling = rolling[:-1] * np.uint64(BASE) + values[n - 1:]
        if n in CHARACTERS:
            low = np.minimum(starts, len(rolling))
            yield _bucket(rolling, n), low, np.maximum(ends - n + 1, low)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    first, last = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)], dtype=np.uint64)])
    words = (sums[last] - sums[first]) * undo[first]
    low, high = np.searchsorted(first, starts), np.searchsorted(first, ends)
    yield _bucket(words, 0), low, high
    pairs = words[:-1] * np.uint64(BASE) + words[1:]
    low = np.minimum(low, len(pairs))
    yield _bucket(pairs, 1), low, np.maximum(high - 1, low)


def _pieces(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """A text's code points and a final space, in pieces that together have exactly the text's n-grams.

    Pieces end after white space.  Each but the first begins with the last word
    of the one before, and that word comes once more with -1, to be subtracted.
    """
    codes = np.frombuffer(((text or "") + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    if len(codes) <= CHARACTERS_AT_ONCE:
        yield 1, codes
        return
    space = _is_space(codes)
    spaces, letters = np.flatnonzero(space), np.flatnonzero(~space)
    start = lead = 0
    while start < len(codes):
        end = spaces[min(np.searchsorted(spaces, start + CHARACTERS_AT_ONCE), len(spaces) - 1)] + 1
        yield 1, codes[lead:end]
        if lead < start:
            yield -1, codes[lead:start]
        last = np.searchsorted(letters, end) - 1
        word = np.searchsorted(spaces, letters[last]) - 1 if last >= 0 else -1
        start, lead = end, max(0, min(end - max(CHARACTERS), spaces[word] + 1 if word >= 0 else 0))


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and each one's share of its n-grams."""
    found = [(b, sign) for sign, piece in _pieces(text) for b, _, _ in ngrams(piece, np.array([0]), np.array([len(piece)]))]
    buckets, place = np.unique(np.concatenate([b for b, _ in found]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([np.full(len(b), sign) for b, sign in found]))
    return buckets.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS, seed: int = SEED) -> tuple[np.ndarray, float]:
    """Fit the model; returns each bucket's share of the log-odds for label 1, and the bias."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    bags = [_bag(text) for text in texts]
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for i in draw.permutation(len(texts)):
            buckets, shares = bags[i]
            rate = np.float32(RATE * (1 - step / steps))
            step += 1
            rows = vectors[buckets]
            mean = shares @ rows
            scores = output @ mean + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= rate * np.outer(error, mean)
            bias -= rate * error
            # An n-gram's gradient is its share of the average; scaled up so that long texts teach as much as short ones.
            vectors[buckets] = rows - rate * np.outer(shares / shares.max(initial=1e-9), back)
    return (vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0])


def _sums(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Sum of ``values[low:high]`` for each pair of bounds."""
    edges = np.column_stack([low, high]).ravel()
    return np.where(high > low, np.add.reduceat(np.append(values, 0.0), edges)[::2], 0.0)


def score_texts(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for each text; short texts are hashed together."""
    totals, counts = np.zeros(len(texts)), np.zeros(len(texts))

    def add(owners: list[int], signs: list[int], parts: list[np.ndarray]) -> None:
        ends = np.cumsum([len(p) for p in parts])
        starts = np.concatenate([[0], ends[:-1]])
        for buckets, low, high in ngrams(np.concatenate(parts), starts, ends):
            np.add.at(totals, owners, signs * _sums(weights[buckets], low, high))
            np.add.at(counts, owners, signs * np.maximum(high - low, 0))

    owners, signs, parts, held = [], [], [], 0
    for i, text in enumerate(texts):
        for sign, piece in _pieces(text):
            if parts and held + len(piece) > CHARACTERS_AT_ONCE:
                add(owners, signs, parts)
                owners, signs, parts, held = [], [], [], 0
            owners.append(i)
            signs.append(sign)
            parts.append(piece)
            held += len(piece)
    if parts:
        add(owners, signs, parts)
    return 1 / (1 + np.exp(-(totals / np.maximum(counts, 1) + bias)))


def fold(doc_id: Column) -> Column:
    """Quarter of the documents that a row belongs to; quarter 2 is held out from training."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(4))


def fit_quality(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS):
    """Learn quality from ``labels`` (doc_id, quality); returns a function that scores a text column.

    The model sees texts only, of ``training_documents`` labelled documents
    outside the held-out quarter at most.  Null labels are ignored.  Unless
    both labels occur in training, every score is 0.5.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != 2))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(sample), "doc_id")  # bounded by the limit
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(training_documents).collect())
    fitted = train([r["text"] for r in rows], [r["quality"] for r in rows]) if len({r["quality"] for r in rows}) == 2 \
        else (np.zeros(BUCKETS, np.float32), 0.0)
    model = docs.sparkSession.sparkContext.broadcast(fitted)  # one number for each bucket

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts.tolist(), *model.value))

    return score


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                  training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability of quality 1, and ``predicted`` is 1 from
    ``threshold`` on.  A null text counts as empty, and all empty texts get the
    same score.  Repeated rows are scored alike; other columns are ignored.
    """
    score = fit_quality(docs, labels, training_documents)
    return docs.select("doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
