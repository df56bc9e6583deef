"""Register edits: latest value wins, ties by greatest value, blanks clear, unknown carriages insert."""

from __future__ import annotations

import datetime as dt

from wheelyard.operators.registers import carriage_edits_apply, carriage_edits_latest

REG = ("carriage_code long, type string, owner string, decommission string, factory string, "
       "release_date string, model string, caliber string, capacity string, is_ignored int")
EDITS = "carriage_code long, edited_at timestamp_ntz, field string, value string, edited_by string"


def test_edits(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    reg = spark.createDataFrame([
        (1, "tank", "A", "0", "0001", "01.01.2000", "m1", "c1", "60", 0),
        (2, "flat", "B", "0", "0002", "01.01.2001", "m2", "c2", "70", 1),
    ], REG)
    # made-up edit batch for the test
    edits = spark.createDataFrame([
        (1, t1, "owner", "Old", "u1"),
        (1, t2, "owner", "New", "u2"),
        (1, t2, "model", "x", "u1"),
        (1, t2, "model", "y", "u2"),          # tie on time: greatest value wins
        (1, t2, "model", "y", "u2"),          # exact repeat counts once
        (1, t1, "caliber", "   ", "u1"),     # blank clears the field
        (1, t1, "colour", "red", "u1"),       # not an editable field
        (2, t1, "is_ignored", " 0x", "u1"),   # leading integer is stored
        (3, t2, "type", "hopper", "u3"),      # unknown carriage is inserted
    ], EDITS)
    out = {r["carriage_code"]: r for r in carriage_edits_apply(reg, edits).collect()}
    assert out[1]["owner"] == "New" and out[1]["model"] == "y" and out[1]["caliber"] is None
    assert out[1]["type"] == "tank" and out[1]["capacity"] == "60"
    assert out[2]["is_ignored"] == 0 and out[2]["owner"] == "B"
    assert out[3]["type"] == "hopper" and out[3]["owner"] is None and out[3]["is_ignored"] is None
    latest = {r["carriage_code"]: r for r in carriage_edits_latest(edits).collect()}
    assert latest[1]["edits"] == 5 and latest[1]["last_edited_at"] == t2
    assert latest[1]["caliber"] == "   " and latest[1]["model"] == "y"
    assert set(latest) == {1, 2, 3}
