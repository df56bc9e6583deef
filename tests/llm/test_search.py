"""Ranked search against scores of every document taken one by one."""

import math
import random
import re
from collections import Counter

import pytest

from wheelyard.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, items, k):
    found = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in found if c)
    total = sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        ranked = []
        for i, c in found:
            score = 0
            for t in terms(text):
                if c[t]:
                    m = 100 - 25 + 25 * sum(c.values()) * n_docs // total
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                ranked.append((-score, i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(ranked)[:k])]
    return sorted(out)


@pytest.mark.parametrize("step", [2, 1024])
def test_equals_scores_of_all_documents(spark, table, monkeypatch, step):
    monkeypatch.setattr(search, "_STEP", step)
    monkeypatch.setattr(search, "_SHARD", 64)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "日本", "A1"]

    def text(n):
        return " ".join(rng.choices(vocabulary, weights=range(1, 64), k=n)) + rng.choice([".", "", " --"])

    docs = [(i, text(rng.randint(1, 60))) for i in range(300)] + [(300 + i, "w3 w4 w5") for i in range(30)]
    docs += [(400, None), (401, ""), (402, "..."), (None, "w1 w2 w3"), (403, "w9 " * 5000)]
    items = [(1, text(12)), (2, "W3 w3 w4!"), (3, "unknown"), (4, None), (5, ""), (6, "w9 É日本 a1"), (7, text(80))]
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = search.rank_documents(table(docs).repartition(3), asked, k=7).collect()
    assert sorted(tuple(r) for r in found) == brute(docs, items, 7)


def test_empty_tables(spark, table):
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.rank_documents(table([]), asked).count() == 0
    assert search.rank_documents(table([(1, "word")]), asked.limit(0)).count() == 0
