"""Pipeline stages on rows that repeat, share a doc_id or have none; all made up here."""

from collections import Counter

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"


def words(name, n=30):
    return " ".join(f"{name}{i}" for i in range(n))


def kept(docs):
    return Counter((r["doc_id"], r["text"]) for r in docs.collect())


def test_copies_leave_one_row_each(spark):
    a, b, c, d = map(words, "abcd")
    rows = [(1, a)] * 5 + [(2, b), (2, c), (3, c), (None, d), (None, d), (None, a), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], DOCS)
    assert kept(corpus_pipeline.drop_exact_copies(spark, docs, "")) == Counter([(1, a), (2, b), (3, c), (None, d), (None, None)])
    assert kept(corpus_pipeline.drop_near_copies(spark, docs, "")) == Counter([(1, a), (2, b), (2, c), (None, d), (None, None)])


def test_mix_takes_each_row_twice_at_most(spark):
    rows = [(1, words("a"))] * 20 + [(None, words(f"n{i}_")) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], DOCS)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    found = kept(mixed)
    assert sum(found.values()) == 60  # one and a half times the words
    assert all(found[row] <= 2 * n for row, n in Counter(rows).items())
    assert len(found) == 21
