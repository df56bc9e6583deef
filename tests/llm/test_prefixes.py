"""The tree of shared prefixes against sets of whole prefixes."""

import hashlib
import random

import pytest

from wheelyard.llm import prefixes

TURNS = "conv_id long, position long, role string, text string, node string"


def brute(convs):
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], set()).add(c)

    def sha(ids):
        return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()

    out = []
    for p, m in members.items():
        under = [q for q in members if q[:len(p)] == p]
        leaves = [q for q in under if not any(len(r) == len(q) + 1 and r[:-1] == q for r in under)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in under if q)
        out.append((min(m), len(p), min(members[p[:-1]]) if p else None, len(m),
                    sum(len(q) == len(p) + 1 for q in under), len(leaves), saved, sha(c for c in m if convs[c] == p)))
    return sorted(out, key=str)


@pytest.mark.parametrize(("conversations", "turns"), [(4096, 1 << 16), (7, 1 << 16), (4096, 11), (1, 2)])
def test_equals_sets_of_prefixes(spark, monkeypatch, conversations, turns):
    monkeypatch.setattr(prefixes, "_CONVERSATIONS", conversations)
    monkeypatch.setattr(prefixes, "_TURNS", turns)
    rng = random.Random(conversations)
    # made-up turns; few different ones, so that conversations share beginnings
    convs = {c: tuple((rng.choice(["user", "assistant"]), rng.choice(["", "é", "yes", "no"])) for _ in range(rng.randint(0, 5)))
             for c in [*range(70), 10 ** 12, -4]}
    convs[71] = (("user", "long"),) * 60
    rows = [(c, 0, None, None, "x") for c in convs]
    rows += [(c, i + 1, r, t or None, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    found = prefixes.shared_prefixes(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], TURNS)).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute(convs)


def test_empty_table(spark):
    assert prefixes.shared_prefixes(spark.createDataFrame([], TURNS)).count() == 0
