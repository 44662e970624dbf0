"""The conversation trie against brute force, on conversations made up here."""

import hashlib
import random

import pytest

from shockwatch.llm import queries

TURNS = "conv_id long, turn int, role string, text string, node string, depth string"


def brute_trie(conversations):
    """Every node's row, from each conversation's list of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n[:len(n) - 1] for n in members if n}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in children for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def found_trie(spark, conversations, rows=None):
    if rows is None:
        rows = [(c, i, *t, "clash", "clash") for c, turns in conversations.items() for i, t in enumerate(turns)]
        random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = queries.shared_prefixes(spark.createDataFrame(rows, TURNS), ids)
    return sorted((tuple(r) for r in found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()), key=str)


@pytest.mark.parametrize("longest", [6, 70])
def test_trie_matches_brute_force(spark, longest):
    rng = random.Random(longest)
    conversations = {0: [], 3: []}
    for conv in range(5, 45):
        start = conversations[rng.choice(list(conversations))]
        start = start[:rng.randint(0, len(start))]
        conversations[conv] = start + [(rng.choice(["user", "assistant", ""]), rng.choice(["é", "b", ""]))
                                       for _ in range(rng.randint(0, longest - len(start)))]
    conversations |= {100 + i: conversations[7] for i in range(30)}  # copies
    assert found_trie(spark, conversations) == brute_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "", ""), (1, 2, "user", "x", "", ""), (1, 2, "user", "x", "", ""),
            (2, 5, "", "", "", ""), (2, 6, "user", "x", "", ""), (None, 0, "user", "lost", "", "")]
    same = [("", ""), ("user", "x")]
    assert found_trie(spark, {1: [], 2: []}, rows) == brute_trie({1: same + same[1:], 2: same})


def test_no_conversations(spark):
    assert found_trie(spark, {}, []) == []
