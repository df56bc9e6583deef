"""Pairings of removed and installed components: hand-made visits, and all permutations on the small tables."""

from __future__ import annotations

import datetime as dt
import re
from itertools import permutations

from helpers import axles, visits_df
from test_near_miss import brute_near
from wheelyard import queries
from wheelyard.operators.pairing import UNRELATED, component_pairings


def test_typing_error_meets_its_component_and_slots_decide_the_rest(spark):
    def visit(n, *serials):
        return {"order_number": n, "carriage_code": 7, "repair_date_iso": dt.date(2020, n, 1), "repair_type": "1", **axles(*serials)}

    # made-up serials: 100200 turns up as 100201 in another slot, the other three are replaced in place
    rows = component_pairings(visits_df(spark, [visit(1, "100200", "311111", "422222", "533333"),
                                                visit(2, "644444", "755555", "866666", "100201")])).collect()
    found = {(r["new_num"], r["old_num"], r["cost"]) for r in rows if r["visit_no"] == 2 and r["group"] == "axis"}
    assert (4, 1, 2) in found and len(found) == 4
    assert sum(cost for _, _, cost in found) == 2 + 3 * UNRELATED + 2  # one of the others changes its truck
    assert component_pairings(visits_df(spark, [])).collect() == []


def least_cost(new, old):
    """Least total over all ways to pair the smaller side with the larger one."""
    def digits(label):
        return re.sub("[^0-9]", "", label[label.index("-"):label.rindex("-")]).lstrip("0") or "0"

    def cost(n, o):
        a, b = digits(n[1]), digits(o[1])
        same = a == b != "0" or brute_near(a, b)
        return (0 if same else UNRELATED) + (0 if n[0] == o[0] else 1 if (n[0] + 1) // 2 == (o[0] + 1) // 2 else 2)

    few, many = sorted((new, old), key=len)
    return min(sum(cost(a, b) for a, b in zip(few, way)) for way in permutations(many, len(few)))
