"""Repeated passages against a plain statement of the rule."""

import hashlib
import random

from conftest_llm import prose

from wheelyard.llm import repeats


def brute(rows, window):
    """Words that stay, by looking up every window in the documents before."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for a in range(len(w) - window + 1):
            run = tuple(w[a:a + window])
            if i is not None:
                first[run] = min(first.get(run, i), i)
    out = []
    for i, w in words:
        gone = set()
        for a in range(len(w) - window + 1):
            source = first.get(tuple(w[a:a + window]))
            if source is not None and (i is None or source < i):
                gone |= set(range(a, a + window))
        kept = b" ".join(x for a, x in enumerate(w) if a not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    return sorted(out, key=str)


def sample():
    """Made-up texts that share passages, with odd rows among them."""
    rng = random.Random(3)
    passages = [prose(seed, 40) for seed in range(4)]
    rows = []
    for i in range(60):
        parts = [prose(100 + i, rng.randint(0, 30)), rng.choice(passages)[rng.randint(0, 80):], prose(200 + i, 9)]
        rows.append((i, rng.choice([" ", "\n", "  ", "\t\r"]).join(parts)))
    same = prose(9, 13)
    return rows + [(70, None), (71, ""), (72, same), (73, same), (74, same + " " + same), (75, same.upper()),
                   (76, prose(9, 12)), (None, same), (None, passages[0]), (72, same), (72, "x " + same), (77, "a " * 300)]


def test_equals_brute_force(spark, table):
    every = sample()
    alone = [r for r in every if r[0] is not None and r[0] != 72]
    for parts, rows in ((1, every), (5, every), (3, alone)):
        found = repeats.remove_repeats(table(rows).repartition(parts), window=13).collect()
        assert sorted((tuple(r) for r in found), key=str) == brute(rows, 13)


def test_paths_that_differ_from_their_source_are_dropped(spark, table, monkeypatch):
    rows = [(1, prose(1, 30)), (2, prose(2, 30)), (3, prose(1, 30))]
    right = repeats.repeated_paths

    def with_a_false_path(docs, window):
        key = {r["id"]: r["key"] for r in docs.collect()}
        return right(docs, window).unionByName(spark.createDataFrame([(key[2], 4, 3, key[1], 5)], repeats._PATHS))

    monkeypatch.setattr(repeats, "repeated_paths", with_a_false_path)
    found = repeats.remove_repeats(table(rows)).orderBy("doc_id").collect()
    assert [r["n_removed"] for r in found] == [0, 0, 30]


def test_empty_table(spark, table):
    assert repeats.remove_repeats(table([])).count() == 0
