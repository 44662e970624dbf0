"""Exact and near duplicates against brute force, on rows made up here."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shockwatch.llm.components import connected_components
from shockwatch.llm.exact_dedup import build_index, exact_duplicates
from shockwatch.llm.simhash import fingerprint, simhash_groups

DOCS = "doc_id long, text string, keep_id string, word string"


def odd_docs(spark, seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    texts += [t + " end" for t in texts[:20]] + texts[:15] * 3 + [None, "", " \n", "a", "A", "ß", "x" * 50_000]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-4:-2], DOCS), rows + rows[-4:-2]


def expected_groups(rows):
    ids = {}
    for doc, text, *_ in rows:
        ids.setdefault(text or "", []).append(doc)
    return sorted((doc, max(g), len(g), doc == max(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in ids.items() for doc in g)


# With a share of 1 no key is hot, with the other one every repeated key is.
@pytest.mark.parametrize("hot_share", [1, 1000])
def test_exact_duplicates_match_brute_force(spark, hot_share):
    docs, rows = odd_docs(spark)
    assert sorted(map(tuple, exact_duplicates(docs, 8, hot_share=hot_share).collect())) == expected_groups(rows)


@pytest.mark.parametrize("hot_share", [1, 4, 1000])
def test_colliding_keys_are_told_apart_by_their_bytes(spark, hot_share):
    docs, rows = odd_docs(spark)
    found = exact_duplicates(docs, 2, lambda t: F.shiftleft(F.pmod(F.xxhash64(t), F.lit(4)), 61), hot_share)
    assert sorted(map(tuple, found.collect())) == expected_groups(rows)


def test_buckets_are_split_until_their_keys_fit(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("key"), F.lit("t").alias("text"), F.col("id").alias("doc_id"))
    index, buckets = build_index(keys, 100)
    sizes = index.groupBy("depth", "bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 3000 and max(r["count"] for r in sizes) <= 100
    # Every bucket has one place in the directory, and its sibling could not have been left in it.
    held = {(r["depth"], r["bucket"]): r["count"] for r in sizes}
    assert all(held[d, b] + sum(n for (e, c), n in held.items() if e >= d and c >> (e - d) == b ^ 1) > 100 for d, b in held)
    assert buckets.select("slot").distinct().count() == buckets.count()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_duplicates(empty).count() == 0
    assert simhash_groups(empty).count() == 0


def brute_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    docs, rows = odd_docs(spark)
    prints = {doc: brute_fingerprint(text) for doc, text, *_ in rows}
    assert all(fingerprint(text, 4) == prints[doc] for doc, text, *_ in rows)
    group = {doc: doc for doc in prints}
    while True:
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        if new == group:
            break
        group = new
    expected = sorted((doc, f"{prints[doc]:016x}", group[doc]) for doc, *_ in rows)
    for tile in (4096, 5):  # small tiles, so that groups are split over many pairs
        assert sorted(map(tuple, simhash_groups(docs, tile=tile).collect())) == expected


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (7, None)]
    links += [(int(a), int(b)) for a, b in rng.integers(200, 260, (40, 2))]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {n: n for pair in links if None not in pair and pair[0] != pair[1] for n in pair}
    for _ in root:
        for a, b in links:
            if b is not None and a != b:
                root[a] = root[b] = min(root[a], root[b])
    assert found == root
