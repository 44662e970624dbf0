"""Collocations against brute force, on texts made up here."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shockwatch.llm.collocations import collocations, frequent_phrases

DOCS = "doc_id long, text string, lang string, phrase string, n string"


def made_up_docs():
    rng = random.Random(4)
    words = ["New", "york", "city", "the", "of", "É", "a\x00b", "\x1cx", "\x85"] + [f"w{i}" for i in range(40)]
    phrases = ["New York city", "of the", "w1 w2 w3 w4 w5", "w1 w2", "x x x x x x x"]
    texts = []
    for _ in range(150):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        texts.append("".join(p + rng.choice([" "] * 12 + ["\t ", ". ", ",", "\n", " ! "]) for p in parts))
    texts += texts[:5] * 4 + [None, "", "...", "new york " * 5000]
    return [(i, t, rng.choice(["en", "en", "de", None]), "clash", "clash") for i, t in enumerate(texts)]


def counted(rows, longest=5):
    counts = {}
    for _, text, lang, *_ in rows:
        count = counts.setdefault(lang or "und", Counter({(): 0}))
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            count[()] += len(words)
            count.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts


def expected(rows, support, top):
    out = []
    for lang, f in counted(rows).items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= support]
        inside = {(q[i:i + k], f[q]) for q in frequent for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        found = []
        for p in frequent:
            if (p, f[p]) not in inside:
                score, k = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, f[()], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("tasks", [1, 40])
def test_collocations_match_brute_force(spark, tasks):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, DOCS).repartition(tasks)
    found = collocations(docs, support=12, top=25).collect()
    assert sorted(map(tuple, found)) == expected(rows, 12, 25)


def test_texts_are_counted_once_for_short_and_once_for_long_phrases(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(text):
        read.add(1)
        return text

    docs = spark.createDataFrame(made_up_docs(), DOCS)
    found = frequent_phrases(docs.withColumn("text", F.udf(noted, "string")("text")), support=12).where("words > 0")
    expected_counts = {(lang, " ".join(p)): n for lang, f in counted(made_up_docs()).items() for p, n in f.items() if p and n >= 12}
    assert {(r["lang"], r["phrase"]): r["n"] for r in found.collect()} == expected_counts
    assert read.value == 2 * docs.count()


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert frequent_phrases(empty).count() == 0
    assert collocations(empty).count() == 0
