"""Token budgets against a small tree worked by hand; shards of odd tables."""

import zlib

from pyspark.sql import functions as F

from conftest_llm import prose
from wheelyard.llm import mixture as module
from wheelyard.llm.mixture import leaf_budgets, mix_sources
from wheelyard.llm.shards import shard_by_metadata


def test_shortage_goes_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 10, 1), ("a", "y", 500, 5), ("b", "x", 500, 5), ("b", "y", 500, 5), ("c", "x", 20, 1),
                                    ("d", "x", 470, 9), (None, "x", 0, 3)], "l0 string, l1 string, tokens long, n long")
    found = {(r["l0"], r["l1"]): round(r["budget"], 6) for r in leaf_budgets(
        supply, ["l0", "l1"], {("b",): 2.0, ("b", "x"): 3.0, ("d",): 0.0}, share=0.31, epochs=1).collect()}
    # 620 tokens at weights 1, 2, 1: c has 20 only, so a and b share 600 as 1 to 2; x of a has 10, y takes its rest
    assert found == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 300, ("b", "y"): 100, ("c", "x"): 20}


def test_epochs_and_prefix(spark, table, monkeypatch):
    monkeypatch.setattr(module, "_PART", 7)
    docs = table([(i, prose(i, 1 + i % 9)) for i in range(90)] + [(200, None), (201, " "), (7, prose(7, 8)), (None, "a b")])
    levels = {"source": F.when(F.col("source") != "src1", F.col("source"))}
    found = mix_sources(docs, levels, {}, share=1.2, epochs=3).collect()
    total = sum(len(prose(i, 1 + i % 9).split()) for i in range(90)) + 8 + 2
    assert abs(sum(r["taken"] for r in found) - 1.2 * total) <= 2
    assert {r["source"] for r in found} == {"src0", "src2", "(none)"}
    assert not {200, 201} & {r["doc_id"] for r in found}
    cut = [r for r in found if r["taken"] < r["tokens"]]
    assert len(cut) <= 3 and all(r["taken"] > 0 for r in found)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(docs, levels, {}, share=1.2, epochs=3).collect()), key=str)
    assert mix_sources(table([]), levels, {}).collect() == []


def test_shards(table):
    same = prose(1, 30)
    rows = [(i, prose(i, 5 + i % 40)) for i in range(600)] + [(1000 + i, same) for i in range(300)] + [(2000, None), (2001, ""), (None, "x"), (5, "x")]
    dims = {"chars": F.length("text"), "id": F.col("n")}
    found = shard_by_metadata(table(rows), dims, shards=6).collect()
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in found) == sorted(
        (-1 if i is None else i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) if i != 0 else (-1, len(t) + 1, zlib.crc32(t.encode()))
        for i, t in rows)
    shards = {}
    for r in found:
        shards.setdefault(r["shard"], []).append(r)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert sorted(shards) == list(range(6)) and max(sizes) < 1.15 * min(sizes)
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    assert shard_by_metadata(table([]), dims).collect() == []
    assert [tuple(r)[1:] for r in shard_by_metadata(table([(1, "a")]), dims).collect()] == [(2, zlib.crc32(b"a"), 0, 0)]
