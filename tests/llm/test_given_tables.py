"""Jobs over the test tables, whole tables each, against plain statements of their rules in Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest

from wheelyard.llm import queries

LICENCES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such table folder next to the test data")
    return path


def rows(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_licence_phrases_and_their_places(spark, folder):
    want = []
    for doc, text in rows(spark, folder, "documents", "doc_id", "text"):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))
        places = [(i, label) for phrase, label in LICENCES.items() for of in [phrase.split()]
                  for i in range(len(words)) if words[i:i + len(of)] == of]
        at = [i for i, _ in places]
        want.append((doc, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
    found = queries.licence_scan(spark, folder).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(want, key=str)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in found)


def test_conversations_come_back_whole(spark, folder):
    turns = defaultdict(list)
    for conv, turn, role, text in rows(spark, folder, "conversations", "conv_id", "turn", "role", "text"):
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    want = set()
    for conv, said in turns.items():
        said = [t[2:] for t in sorted(said)]
        learnt = "".join(text for role, text in said if role == "assistant")
        want.add((conv, len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(),
                  len(learnt), hashlib.sha256(learnt.encode()).hexdigest()))
    found = queries.conversation_round_trip(spark.read.parquet(f"{folder}/conversations.parquet")).collect()
    assert {tuple(r)[:5] for r in found} == want and len(found) == len(want)


def tiled_share(item, text, least):
    """Share of ``item`` under tiles, trying every pair of places for each tile."""
    item, text, size = list(item), list(text), len(item)
    while True:
        longest = (0, 0, 0)
        ends = {}
        for i, word in enumerate(item):
            ends = {j: ends.get(j - 1, 0) + 1 for j, other in enumerate(text) if word is not None and word == other}
            for j, n in ends.items():
                if n > longest[0]:
                    longest = (n, i, j)
        n, i, j = longest
        if n < least:
            return sum(w is None for w in item) / size
        item[i - n + 1:i + 1] = [None] * n
        text[j - n + 1:j + 1] = [False] * n


def test_leaks_are_those_that_tiling_all_pairs_finds(spark, folder):
    def seeds(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    items = [(i, re.findall(r"[^\W_]+", folded(t))) for i, t in rows(spark, folder, "benchmark", "item_id", "text") if i is not None]
    items = [(i, words, seeds(words)) for i, words in items]
    want = {}
    for doc, text in rows(spark, folder, "documents", "doc_id", "text"):
        words = re.findall(r"[^\W_]+", folded(text))
        mine = seeds(words)
        for item, of, their in items:
            if doc is not None and mine & their:
                share = tiled_share(of, words, 5)
                if share >= 0.5:
                    want[doc, item] = max(share, want.get((doc, item), 0))
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in queries.benchmark_contamination(spark, folder).collect()}
    assert want and found == pytest.approx(want)


def shared_out(tree, budget):
    """Budget of every leaf: nodes take part by weight, and what one cannot use goes to its siblings."""
    def most(node):
        return node if isinstance(node, (int, float)) else sum(most(n) for _, n in node.values())

    out, open_nodes = {}, dict(tree)
    while open_nodes:
        unit = budget / sum(w for w, _ in open_nodes.values())
        full = {k for k, (w, n) in open_nodes.items() if most(n) <= unit * w}
        for k in full or set(open_nodes):
            weight, node = open_nodes.pop(k)
            given = most(node) if full else unit * weight
            budget -= given if full else 0
            out |= {(k,): given} if isinstance(node, (int, float)) else {(k, *p): b for p, b in shared_out(node, given).items()}
    return out


def test_sources_give_their_budgets(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("text", *[c.alias(n) for n, c in queries.source_tree().items()])
    supply = defaultdict(int)
    for text, *path in docs.collect():
        supply[tuple(p if p is not None else "(none)" for p in path)] += len(re.findall(r"[^ \t\n\v\f\r]+", text or ""))
    tree = {}
    for path, tokens in supply.items():
        node = tree
        for d in range(1, 3):
            node = node.setdefault(path[d - 1], (queries.WEIGHTS.get(path[:d], 1.0), {}))[1]
        if tokens:
            node[path[2]] = (queries.WEIGHTS.get(path, 1.0), 4 * tokens)
    want = shared_out(tree, 0.8 * sum(supply.values()))
    taken = defaultdict(int)
    for r in queries.source_mixture(spark, folder).collect():
        taken[r["domain"], r["lang"], r["source"]] += r["taken"]
    assert dict(taken) == pytest.approx(want, abs=1.5)


def test_shards_hold_every_document_once(spark, folder):
    found = queries.document_shards(spark, folder).collect()
    want = [(doc, len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
            for doc, text in rows(spark, folder, "documents", "doc_id", "text")]
    assert sorted((tuple(r)[:3] for r in found), key=str) == sorted(want, key=str)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in found)


def test_classifiers_are_right_on_texts_they_never_saw(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lang = dict(rows(spark, folder, "documents", "doc_id", "lang"))
    seen = [r for r in queries.document_languages(spark, folder).collect() if r["held_out"] and lang[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in seen) >= 0.95 * len(seen) > 100
    quality = dict(rows(spark, folder, "labels", "doc_id", "quality"))
    scored = [r for r in queries.document_quality(spark, folder).collect() if r["held_out"] and quality.get(r["doc_id"]) is not None]
    good, bad = ([r["score"] for r in scored if quality[r["doc_id"]] == q] for q in (1, 0))
    ordered = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert ordered >= 0.9 and len(scored) > 50
