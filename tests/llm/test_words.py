"""Word hashes against words found by a regular expression."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wheelyard.llm import words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB1 é.\n", max_size=40)), max_size=6), st.sampled_from([5, 1 << 20]))
def test_equal_words_have_equal_hashes(texts, block):
    was, words._BLOCK = words._BLOCK, block
    try:
        hashes, rows = words.word_hashes(pa.array(texts, pa.string()))
    finally:
        words._BLOCK = was
    want = [(r, w) for r, t in enumerate(texts) for w in WORD.findall(lower(t or ""))]
    assert rows.tolist() == [r for r, _ in want]
    assert len({(h, w) for h, (_, w) in zip(hashes.tolist(), want)}) == len({w for _, w in want}) == len(set(hashes.tolist()))


def test_shingles_stay_inside_a_row():
    found, of = words.shingles(*words.word_hashes(pa.array(["a b c d", "e f", "", "a b c"])), 4, 3)
    assert of.tolist() == [0, 0, 1, 3]
    assert found[0] == found[3] and len(np.unique(found)) == 3


def test_comparable_texts_in_any_script(spark):
    from pyspark.sql import functions as F

    from wheelyard.llm.words import comparable

    rows = [("\u201cone\u201d\u2014two\u00a0three",), ("\u65e5\u672c\u8a9e\u3002ok",), ("\u2026",), (None,), ("plain, text",)]
    found = [r[0] for r in spark.createDataFrame(rows, "text string").select(comparable(F.col("text"))).collect()]
    assert [t and t.split() for t in found] == [["one", "two", "three"], ["\u65e5", "\u672c", "\u8a9e", "ok"], ["\u2026"], None,
                                                ["plain,", "text"]]
