"""Indexed label patterns against every pair of a label and a pattern; proposals for unknown labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wheelyard.operators import rules
from wheelyard.operators.rules import required_text

CELLS = "source_file string, id long, a string"


@pytest.mark.parametrize(("pattern", "text"), [
    ("(?i)^carriage no \\d+$", "carriage no "), ("^4\\. Beam", "4. Beam"), ("axles? worn", " worn"), ("ab|abcdef", ""), ("(one|two) three+x", " three"),
    ("[xyz]abc{2}", "ab"), ("\\Qabc\\E", ""), ("a.b", "a"), ("", ""), ("x[]a]yy", "yy"), ("(?iu)strasse", ""), ("(a(b)c)*def", "def")])
def test_text_that_matches_must_hold(pattern, text):
    assert required_text(pattern) == text


def test_many_rules_equal_every_pair(spark, monkeypatch):
    rng = random.Random(4)
    words = ["axle", "rim", "Frame", "beam", "Übergang", "maker", "no", "12", "x"]
    labels = [" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(150)] + [None, "", "axle axle", "ÜBERGANG"]
    patterns = ["(?i)" * (i % 2) + "^" * (i % 3 == 0) + " ?".join(rng.choices(words, k=1 + i % 3)) for i in range(300)]
    patterns += [".", "^x", "axle|rim", patterns[0], "(?i)AXLE", None]
    cells = [(f"f{i % 5}", i, a) for i, a in enumerate(labels)] + [("f0", 0, labels[0])]
    table = [(f"k{i % 290}", p) for i, p in enumerate(patterns)]
    want = Counter()
    for f, i, a in cells:
        hits = [k for k, p in table if a is not None and p is not None and re.search(p, a)]
        want.update((f, i, a, k) for k in hits or [None])
    df, known = spark.createDataFrame(cells, CELLS), spark.createDataFrame(table, "key string, initial string")
    for most in (0, 1000):
        monkeypatch.setattr(rules, "LITERAL_RULES", most)
        assert Counter(tuple(r) for r in rules.label_classify(df, known).collect()) == want


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("block", [1, 2000])
def test_suggestions(spark, monkeypatch, block):
    """Made-up sheets with misspelt labels."""
    monkeypatch.setattr(rules, "_KNOWN_FORMS", block)
    labels = ["Axle number 1", "Axel  number", "Right rim", "Rigth rim 22", "rigth RIM 7", "Left rim", "remarks", " ", None, "Eft rim", "axle NUMBER 33"]
    cells = [(f"f{i % 3}", i, a) for i, a in enumerate(labels)] + [("f0", 3, "Rigth rim 22")]
    known = [("axle", "^Axle number"), ("right", "^Right"), ("left", "^Left"), ("a_left", "^Left rim$")]
    found = {r["label"]: tuple(r)[1:] for r in rules.label_suggestions(
        spark.createDataFrame(cells, CELLS), spark.createDataFrame(known, "key string, initial string")).collect()}
    forms = {"axle number #": "axle", "right rim": "right", "left rim": "a_left"}
    best = min((distance("remarks", f), k) for f, k in forms.items())
    assert found == {"axel number": (1, 1, 4, "axle"), "rigth rim #": (3, 2, 4, "right"), "remarks": (1, 1, *best),
                     "eft rim": (1, 1, 1, "a_left"), "axle number #": (1, 1, 0, "axle")}
    nothing = rules.label_suggestions(spark.createDataFrame(cells, CELLS), spark.createDataFrame([], "key string, initial string"))
    assert {(r["distance"], r["key"]) for r in nothing.collect()} == {(None, None)}
