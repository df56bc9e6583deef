"""Benchmark passages planted in made-up texts, and tiles of small word lists."""

import numpy as np

from conftest_llm import prose
from wheelyard.llm.decontaminate import benchmark_leaks, greedy_tiles


def test_finds_whole_reordered_and_half_passages_only(spark, table):
    item = prose(1, 40).split()
    filler = [prose(100 + i, 60) for i in range(6)]
    reordered = item[24:] + ["between"] + item[8:24] + ["after"] + item[:8]
    rows = [(1, f"{filler[0]} {' '.join(item).upper()}. {filler[1]}"), (2, f"{filler[2]} {' '.join(reordered)}"),
            (3, f"{filler[3]} {' '.join(item[:22])}"), (4, f"{filler[4]} {' '.join(item[:15])}"), (5, filler[5]), (6, None), (7, ""),
            (8, (" ".join(item) + " ") * 400), (None, " ".join(item)), (1, f"{filler[0]} {' '.join(item).upper()}. {filler[1]}")]
    items = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, "too short"), (3, prose(50, 30)), (None, "no id for this one here")],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (round(r["coverage"], 3), r["tiles"]) for r in benchmark_leaks(table(rows), items).collect()}
    assert found == {(1, 0): (1.0, 1), (2, 0): (1.0, 3), (3, 0): (0.55, 1), (8, 0): (1.0, 1)}


def test_empty_tables(spark, table):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(table([(1, prose(1, 20))]), none).collect() == []
    assert benchmark_leaks(table([]), none).collect() == []


def test_tiles_are_longest_first_and_never_overlap():
    item, text = np.arange(10, dtype=np.uint64), np.array([5, 6, 7, 8, 9, 50, 0, 1, 2, 3, 4, 5, 6, 60, 0, 1, 2], np.uint64)
    tiles = greedy_tiles(item, text, np.arange(len(text)), 3)
    assert tiles == [(0, 6, 7), (7, 2, 3)]
    assert greedy_tiles(item, item, np.arange(10) * 2, 3) == []  # words that do not stand together


def test_passages_in_scripts_without_spaces(spark, table):
    passage = "".join(chr(0x4E00 + 37 * i % 5000) for i in range(40))
    docs = table([(1, f"{prose(1, 30)}\u3002{passage}\u3002{prose(2, 30)}"), (2, passage[:9]), (3, passage[::-1])])
    items = spark.createDataFrame([(0, passage)], "item_id long, text string")
    assert [(r["doc_id"], r["coverage"]) for r in benchmark_leaks(docs, items).collect()] == [(1, 1.0)]
