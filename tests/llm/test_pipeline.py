"""Every stage of the corpus pipeline on rows without ids, repeated rows, null texts and clashing column names."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from conftest_llm import prose

ITEM = prose(900, 40)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(i, int(i % 4 > 0), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def docs(table):
    """Every fourth text is made-up junk; 1, 500 and a text without an id are repeated."""
    rows = [(i, prose(i, 60) if i % 4 else "|#$ 99 " * 30) for i in range(80)]
    rows += [(1, prose(1, 60)), (500, prose(2, 60)), (500, prose(2, 60)), (501, ITEM + " " + prose(3, 10)),
             (None, prose(4, 60)), (None, prose(4, 60)), (502, None), (503, "")]
    extra = table(rows)
    return extra.withColumn("shard", F.lit("old")).withColumn("size", F.lit("s")).withColumn("class_id", F.lit(1.5))


def _ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_quality(spark, docs, folder):
    kept = pipeline.good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = _ids(kept)
    assert ids[None] == 2 and ids[1] == 2 and all((i in ids) == (i % 4 > 0) for i in range(80))


def test_one_of_each_class(spark, docs, folder):
    kept = pipeline.one_of_each_class(spark, docs, folder)
    assert kept.columns == docs.columns
    # junk texts are copies of the first, 500 of 2, the empty text of the null one, and the texts without an id of each other
    assert _ids(kept) == Counter([i for i in range(80) if i % 4 or not i] + [501, None, 502])


def test_documents_without_an_id_or_with_a_shared_one(spark, table, folder):
    copied, alone = prose(700, 60), prose(701, 60)
    docs = table([(None, copied), (7, copied), (None, alone), (None, alone + " more"), (None, ITEM), (9, copied + " more"), (9, prose(702, 60))])
    kept = pipeline.one_of_each_class(spark, docs, folder)
    assert _ids(kept) == Counter([7, None, None, 9])
    assert prose(702, 60) in {r["text"] for r in kept.collect()}
    assert ITEM not in {r["text"] for r in pipeline.without_leaks(spark, docs, folder).collect()}
    assert _ids(docs) - _ids(pipeline.without_leaks(spark, docs, folder)) == Counter([None])


def test_leaks(spark, docs, folder):
    kept = pipeline.without_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _ids(docs) - _ids(kept) == Counter([501])


def test_mixture(spark, docs, folder):
    kept = pipeline.mixture(spark, docs, folder)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count() and not _ids(kept) - _ids(docs)


def test_shards_hold_every_row_once(spark, docs, folder):
    found = pipeline.sharded(spark, docs, folder)
    assert found.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    assert _ids(found) == _ids(docs)
    slots = {}
    for r in found.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark, docs, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_mixture_of_documents_without_an_id_keeps_to_its_budget(spark, table, folder):
    docs = table([(None, prose(i, 60)) for i in range(200)])
    assert abs(pipeline.mixture(spark, docs, folder).count() - 160) <= 1
