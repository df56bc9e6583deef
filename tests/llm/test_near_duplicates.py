"""Near-duplicate classes against all pairs of small tables."""

import re

import pytest

from conftest_llm import prose
from wheelyard.llm import near_duplicates as module
from wheelyard.llm.near_duplicates import near_duplicates


def brute_force(rows, threshold=0.8):
    sets = {}
    for i, t in rows:
        w = re.findall(r"\w+", (t or "").lower())
        sets[i] = {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))} if w else {t or ""}
    links = {i: [j for j in sets if j != i and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])] for i in sets}
    out = {}
    for i in sorted(sets):
        todo, seen = [i], {i}
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[i] = (min(seen), len(links[i]))
    return out


def copies_and_edits():
    rows, i = [], 1
    for seed in range(12):
        base = prose(seed, 120).split()
        for edits in range(seed % 5 + 1):  # each edit changes five shingles
            text = base.copy()
            for e in range(edits):
                text[10 + 20 * e] = f"edit{seed}x{edits}"
            rows.append((i, " ".join(text)))
            i += 1
    rows += [(i, rows[3][1].upper()), (i + 1, rows[3][1]), (i + 2, ""), (i + 3, None), (i + 4, "!!"), (i + 5, "?"), (i + 6, "two words"),
             (i + 7, "Two words!"), (i + 8, prose(1, 120) + " " + prose(99, 60_000))]
    return rows


@pytest.mark.parametrize("most", [1000, 3])
def test_equals_all_pairs(spark, table, monkeypatch, most):
    monkeypatch.setattr(module, "MOST", most)  # with 3, groups are split into levels and compared in blocks
    rows = copies_and_edits()
    found = near_duplicates(table(rows)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == brute_force(rows)


def test_rows_without_id_and_empty_table(table):
    text = prose(5, 40)
    found = near_duplicates(table([(None, text), (3, text), (4, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["class_id"] or 0, r["n_links"]) for r in found) == [(0, 0, 0), (3, 3, 1), (4, 3, 1)]
    assert near_duplicates(table([])).collect() == []


def test_texts_that_share_an_id_are_told_apart(table):
    """Versions of one page under one id, a row that is repeated, and another text under the id of a version."""
    page = prose(300, 120)
    rows = [(5, page), (5, page), (5, page + " first edit"), (8, page + " second edit"), (8, prose(301, 120)), (4, page + " third edit")]
    found = near_duplicates(table(rows)).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == [
        (4, 4, 4), (5, 4, 4), (5, 4, 4), (5, 4, 4), (8, 4, 4), (8, 8, 0)]
