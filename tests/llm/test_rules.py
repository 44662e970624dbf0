"""URL rules, text statistics, outliers, mixing, quality scores and chats, on rows made up here."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shockwatch.llm import mixing, quality_model, quality_rules
from shockwatch.llm.chat import PARTS, format_chats, formatted_text, learned_text, read_turns, summarize_chats, text_part
from shockwatch.llm.url_filter import filter_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("example.com", "/en/ca", "allow"), ("net", "/es/", "block"), (None, "/", "block"), ("org", "", "block")]
URLS = ["http://example.com/en/a", "https://WWW.Example.com/en/a?b", "http://x.www.example.com/en/", "http://a.net/es",
        "http://a.net/es/#x", "example.com/en/", None, "", "http://", "a://b://c.com/x", "http://example.com/en/cats", "http://com",
        "http://notexample.com/en/a", "http://a.org", "http://a.org?x=/", "http://example.com/en/a", "x" * 3000 + "://a.com/"]


def judge(url):
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h) + len(p), len(h), v, h + p) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_url_rules_match_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = sorted(map(tuple, filter_urls(pages, rules).collect()))
    assert found == [(i, *judge(u)) for i, u in enumerate(URLS)]
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in filter_urls(pages, rules.limit(0)).collect()} == {"allow"}


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def prose(rng, n):
    return " ".join(rng.choice(["river", "stone", "a", "light", "evening", "of", "the", "grew"]) + rng.choice("aeiou") for _ in range(n))


def test_quality_rules(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(60, 300)) for _ in range(300)]
    junk = ["".join(w + "***$$$ " for w in prose(rng, 100).split()) for _ in range(20)]
    odd = [None, "", "one", "a b c " * 50, "x\n" * 80, "é#\u00a0b " * 3, "long " * 40_000]
    rows = [(i, t, rng.choice(["en", None]), "s", 1) for i, t in enumerate(texts + junk + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")
    found = {r["doc_id"]: r for r in quality_rules.check_quality(docs).collect()}
    assert {i: tuple(r)[1:6] for i, r in found.items()} == {i: statistics(t) for i, t, *_ in rows}
    assert all(found[i]["kept"] for i in range(300))
    assert not any(found[i]["kept"] for i in range(300, len(rows)))
    assert [found[i]["base_failed"] for i in range(300, len(rows))] == [False] * 20 + [True] * 7
    assert quality_rules.check_quality(docs.limit(0)).count() == 0


def test_junk_is_rejected_where_it_is_common(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(60, 300)) for _ in range(300)]
    # Made-up junk, 40 % of the group and of uneven strength.
    texts += ["".join(w + "*$" * rng.randint(2, 9) + " " for w in prose(rng, 100).split()) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality_rules.check_quality(docs).where("kept").collect()} == set(range(300))


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a"] * 20 + ["b"] * 6 + ["c", None]), 0.0) for i in range(3000)]
    rows += [(9000, None, "empty", 0.0), (1, rows[1][1], rows[1][2], 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double").cache()
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_sources, expected = 1.5 * sum(size.values()), set(order), {}
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if 2 * size[s] <= share * weight[s]}
        expected |= {s: 2 * size[s] if s in full else share * weight[s] for s in full or open_sources}
        left -= sum(expected[s] for s in full)
        open_sources = open_sources - full if full else set()
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 80 for s in order)
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, found))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_model_holds_on_unseen_documents(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 40) if i % 3 else prose(rng, 40).upper() + "!!", int(i % 3 > 0), "clash") for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, 1, ""), (901, "", 1, "")], "doc_id long, text string, quality int, score string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 600, F.col("quality")).alias("quality"))
    found = {r["doc_id"]: r for r in quality_model.score_quality(docs.drop("quality"), labels).collect()}
    unseen = [r for r in rows if found[r[0]]["held_out"]]
    assert len(unseen) > 100
    assert sum(found[i]["predicted"] == q for i, _, q, _ in unseen) >= 0.98 * len(unseen)
    assert found[900]["score"] == found[901]["score"]
    assert {r["score"] for r in quality_model.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_scores_do_not_depend_on_neighbours():
    weights = quality_model.train(["good words here", "BAD!!"] * 5, [1, 0] * 5)
    texts = ["a good word", None, "x", "BAD!! here\nagain", "long " * 200_000]
    together = quality_model.score_texts(texts, *weights)
    assert together == pytest.approx([quality_model.score_texts([t], *weights)[0] for t in texts])


def brute_score(text, weights, bias):
    """The score by its definition: the average weight of all n-grams, each hashed as a polynomial of its characters."""
    base, found = quality_model.BASE, []
    chars = [33 if c in " \t\n\v\f\r" else ord(c) + 1 for c in text + " "]
    for n in quality_model.CHARACTERS:
        found += [(n, sum(c * base ** (n - 1 - j) for j, c in enumerate(chars[i:i + n]))) for i in range(len(chars) - n + 1)]
    words = [sum((ord(c) + 1) * base**j for j, c in enumerate(w)) for w in re.findall(r"[^\x20\x09-\x0d]+", text)]
    found += [(0, w) for w in words] + [(1, a * base + b) for a, b in zip(words, words[1:])]
    buckets = [((h + kind) * 0xD6E8FEB86659FD93 % 2**64) >> 46 for kind, h in found]
    return 1 / (1 + np.exp(-(sum(float(weights[b]) for b in buckets) / max(1, len(buckets)) + bias)))


def test_scores_match_brute_force_however_long_texts_are_cut(monkeypatch):
    weights = np.random.default_rng(1).normal(size=quality_model.BUCKETS).astype(np.float32)
    texts = ["", " ", "a", "three short words", "x  yy\n\n zé " * 9, "unbroken" * 12 + " end", "   a   b" + " " * 40 + "c d"]
    expected = [brute_score(t, weights, 0.1) for t in texts]
    bags = [quality_model._bag(t) for t in texts]
    for length in (1 << 19, 30, 7, 1):
        monkeypatch.setattr(quality_model, "CHARACTERS_AT_ONCE", length)
        assert quality_model.score_texts(texts, weights, 0.1) == pytest.approx(expected)
        for (buckets, shares), text in zip(bags, texts):
            found = quality_model._bag(text)
            assert dict(zip(buckets.tolist(), shares)) == {b: s for b, s in zip(found[0].tolist(), found[1]) if s}


def test_very_deep_urls_are_judged_in_passing(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("b.com", "/x/y/", "block")], "host string, path string, verdict string")
    urls = ["http://a.b.com/x/y/" + "/" * 200_000, "http://" + "a." * 100_000 + "b.com/x/y/z", "http://b.com/x/" + "y/" * 100_000]
    found = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert [r["verdict"] for r in found.orderBy("page_id").collect()] == ["block"] * 3


def test_chats_survive_formatting(spark):
    # Invented turns that quote control strings.
    said = ["<|turn|>user<|says|>x<|end|>", "<||", "a < b | c <", None, "", "</s>[INST] ok [/INST]", "<|image|>\n"]
    rows = [(c, t, role, said[(c + t) % len(said)], "clash") for c in range(7) for t, role in enumerate(["user", "assistant", None, "assistant"])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    found = {r["conv_id"]: r for r in summarize_chats(format_chats(turns.withColumn("parts", text_part(F.col("text"))))).collect()}
    for c in range(7):
        own = [r for r in rows if r[0] == c]
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert tuple(found[c])[1:5] == (4, hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                                        hashlib.sha256(learned.encode()).hexdigest())


def test_attachments_keep_their_order(spark):
    parts = [("text", "see <", None, None), ("text", "|x", None, None), ("image", None, "a.png", 4), ("audio", None, "b.wav", None),
             ("document", None, None, 2)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                  f"conv_id long, turn long, role string, parts {PARTS}")
    chat = format_chats(turns).withColumn("text", formatted_text(F.col("segments"))).first()
    assert [tuple(a) for a in chat["attachments"]] == [("image", "a.png", 1024), ("audio", "b.wav", 25), ("document", None, 1024)]
    assert chat["attached_tokens"] == 2073
    assert chat["text"] == "<|turn|>user<|says|>see <<|text|>|x<|image|><|audio|><|document|><|end|><|turn|>assistant<|says|><|end|>"


def test_parts_that_look_like_an_escape_together_read_back_apart(spark):
    # Invented parts around the control strings.
    parts = [("text", "see <", None, None), ("text", "||x", None, None), ("image", None, "a.png", 1), ("text", "<|image|>", None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts {PARTS}")
    chat = format_chats(turns)
    assert chat.select(learned_text(F.col("segments"))).first()[0] == "see <||x<|image|>"
    assert chat.select(read_turns(formatted_text(F.col("segments")))).first()[0][0]["text"] == "see <||x<|image|><|image|>"
