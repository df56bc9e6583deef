"""Language and quality models on held-out, made-up texts."""

import random

import numpy as np
import pyarrow as pa

from conftest_llm import prose
from wheelyard.llm.languages import identify_languages, learn_languages
from wheelyard.llm import quality
from wheelyard.llm.quality import drop_poor, learn_quality, quality_scores, rules_of

SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["stra", "öl", "gen"], "cc": ["ka", "öl", "zu"]}


def speech(lang, seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_languages(spark, table):
    rows = [(speech(lang, i), lang) for lang in SYLLABLES for i in range(60)] + [(None, "aa"), ("text", None), ("", "bb")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    langs = sorted(SYLLABLES)
    unseen = [(i, speech(langs[i % 3], 1000 + i)) for i in range(90)]
    odd = [(100, None), (101, "12 — 34"), (102, ""), (103, "x"), (104, speech("bb", 5, 50_000)), (None, speech("aa", 9)), (105, "日本語")]
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(table(unseen + odd), model).collect()}
    assert sum(found[i][0] == langs[i % 3] for i, _ in unseen) >= 88
    assert found[100] == found[101] == found[102] == ("und", 0.0)
    assert found[103][0] in langs and found[105][0] in langs and found[104][0] == "bb" and found[None][0] == "aa"
    assert all(0 <= s <= 1 for _, s in found.values())


def test_no_labelled_text_gives_no_language(spark, table):
    model = learn_languages(spark.createDataFrame([(None, None), (None, "aa"), ("text", None)], "text string, lang string"))
    assert [tuple(r) for r in identify_languages(table([(1, "text")]), model).collect()] == [(1, "und", 0.0)]
    assert identify_languages(table([]), model).collect() == []


def test_a_hundred_languages(spark, table):
    alphabet = [chr(0x4E00 + i) for i in range(300)]
    rows = [("".join(random.Random(i * 7 + j).choices(alphabet[3 * i:3 * i + 3], k=60)), f"l{i:03}") for i in range(100) for j in range(3)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = identify_languages(table([(i, "".join(alphabet[3 * i:3 * i + 3]) * 9) for i in range(100)]), model).collect()
    assert {(r["doc_id"], r["lang_pred"]) for r in found} == {(i, f"l{i:03}") for i in range(100)}


def poor(seed):
    """Made-up junk: shouting with symbols, or a few words over and over."""
    text = prose(seed, 60)
    return " ".join(w.upper() + "$$$" for w in text.split()) if seed % 2 else " ".join(text.split()[:3] * 20)


def labelled(spark, table, rows):
    """Documents and their labels."""
    return table([(i, t) for i, (t, _) in enumerate(rows)]), spark.createDataFrame(
        [(i, q) for i, (_, q) in enumerate(rows)], "doc_id long, quality int")


def test_quality(spark, table):
    rows = [(prose(i, 30 + i % 50), 1) for i in range(200)] + [(poor(i), 0) for i in range(60)] + [(None, 0), ("odd label", 7), ("none", None)]
    model = learn_quality(*labelled(spark, table, rows))
    unseen = [(i, prose(1000 + i, 50) if i % 2 else poor(1000 + i // 2)) for i in range(80)]
    docs = table(unseen + [(100, None), (101, ""), (102, "\n\n"), (103, prose(5, 50_000)), (None, "no id")])
    scores = {r["doc_id"]: r["score"] for r in quality_scores(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i, _ in unseen) >= 78
    assert len(scores) == 85 and all(0 <= s <= 1 for s in scores.values())
    kept = drop_poor(docs, model, 0.5)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.5}
    alike = learn_quality(*labelled(spark, table, [("a", 1), ("b", 1)]))
    assert alike.rules == [] and quality_scores(table([(1, "a")]), alike).first()["score"] > 0.5


def test_rules_are_paths():
    forest = """RandomForestClassificationModel
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 2 <= 0.25)
      Predict: 0.0
     Else (feature 2 > 0.25)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0"""
    assert rules_of(forest) == [(("chars", "<=", 1.5),), (("chars", "<=", 1.5), ("upper", "<=", 0.25)),
                                (("chars", "<=", 1.5), ("upper", ">", 0.25)), (("chars", ">", 1.5),)]


def test_equal_texts_with_mixed_labels_give_the_share_of_good_ones(spark, table):
    model = learn_quality(*labelled(spark, table, [("the same text", int(i % 4 > 0)) for i in range(40)]))
    assert model.rules == [] and abs(quality_scores(table([(1, "x")]), model).first()["score"] - 0.75) < 0.02
    nothing = learn_quality(*labelled(spark, table, []))
    assert quality_scores(table([(1, "x")]), nothing).first()["score"] == 0.5


def test_statistics_do_not_depend_on_blocks(monkeypatch):
    texts = pa.array([prose(1, 50) + "\nline | two\nline | two\n", None, "", "\n\n", "A1 $$$\t" * 9, "last"])
    whole = quality.text_statistics(texts)
    assert whole["distinct_lines"].tolist()[:4] == [2 / 3, 0, 0, 0.5]
    monkeypatch.setattr(quality, "_BLOCK", 7)
    assert all(np.array_equal(whole[s], v) for s, v in quality.text_statistics(texts).items())
