"""Nearest neighbours against all inner products."""

import numpy as np
import pytest

from wheelyard.llm import neighbours as module
from wheelyard.llm.neighbours import nearest_neighbours


@pytest.mark.parametrize("blocks", [(4096, 32768), (3, 40)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "QUERIES", blocks[0])
    monkeypatch.setattr(module, "CANDIDATES", blocks[1])
    x = np.random.default_rng(3).normal(size=(300, 8)).round(2)
    x[100:160] = x[7]  # ties
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(x)]
    odd = [(1000, None, ""), (1020, [0.0] * 8, ""), (1040, [1.0] * 7 + [None], ""), (1060, [float("nan")] * 8, ""),
           (1080, [float("inf")] * 8, ""), (None, [9.0] * 8, ""), (1100, [1.0, 2.0], ""), (0, rows[0][1], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=10).collect()
    want = {}
    for q in range(0, 300, 20):
        score = module._exact(np.broadcast_to(x[q], x.shape), x)
        want[q] = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:10]
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == want


def test_few_and_no_candidates(spark):
    schema = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], schema)
    assert [tuple(r) for r in nearest_neighbours(two, two, k=5).orderBy("query_id").collect()] == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    none = spark.createDataFrame([], schema)
    assert nearest_neighbours(none, none).collect() == []
    assert nearest_neighbours(two.where("vec_id = 0"), two.where("vec_id = 0")).collect() == []
