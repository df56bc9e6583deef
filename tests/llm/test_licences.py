"""Licence phrases and notices in made-up texts."""

from conftest_llm import prose
from wheelyard.llm.licences import scan_licences


def test_phrases_and_notices(table):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    rows = [(1, f"CC-BY 4.0 and cc by; {prose(1, 20)} All rights\nreserved."), (2, None), (3, ""), (4, "one"), (5, "cc xby general public"),
            (6, f"{prose(2, 30)} {mit.replace('free of charge', 'wholly free of any charge')} {prose(3, 30)}"),
            (7, "general public license " * 20_000), (8, mit[:40]), (9, "ccé by")]
    found = {r["doc_id"]: tuple(r)[1:] for r in scan_licences(table(rows)).collect()}
    assert found[1] == (30, 3, 0, 27, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert found[2] == found[3] == (0, 0, None, None, "", "", 0.0)
    assert found[4][:2] == (1, 0) and found[5][:2] == (4, 0) and found[8][5] == "" and found[9][:2] == (2, 0)
    assert found[6][1] == 0 and found[6][5] == "mit" and 0.6 <= found[6][6] < 1
    assert found[7][:5] == (60_000, 20_000, 0, 59_997, "gpl")
    assert scan_licences(table([])).collect() == []


def test_rows_that_share_an_id_are_texts_of_their_own(table):
    rows = [(1, "a general public"), (1, "b x public license"), (None, "cc by"), (None, "all rights reserved"), (2, "cc by"), (2, "cc by")]
    found = sorted((r["doc_id"] or 0, r["n_words"], r["labels"]) for r in scan_licences(table(rows)).collect())
    assert found == [(0, 2, "cc-by"), (0, 3, "reserved"), (1, 3, ""), (1, 4, ""), (2, 2, "cc-by"), (2, 2, "cc-by")]
