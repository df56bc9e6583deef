"""The cleaned history equals a plain Python statement of the cleaning rules."""

from __future__ import annotations

import re
from collections import defaultdict

from test_near_miss import brute_near
from wheelyard.operators.changes import SERIALS
from wheelyard.operators.visits import date_problem
from wheelyard.plans.cleanup import clean_history
from wheelyard.sources.tables import Tables


def _code(text):
    if text is None:
        return None
    found = re.match(r"\s*([+-]?[0-9]+)", text)
    return int(found[1]) if found else 0


def _alike(x: str, y: str) -> bool:
    plain = [re.sub("[^0-9]", "", s).lstrip("0") for s in (x, y)]
    return plain[0] == plain[1] or brute_near(x, y)


def test_equals_brute_force(spark, small):
    visits = Tables(spark, small).repair_visits
    result = clean_history(visits)

    rows = visits.withColumn("problem", date_problem()).collect()
    bad = {r["order_number"] for r in rows if r["problem"] is not None}
    loads = defaultdict(list)
    for r in rows:
        if r["order_number"] not in bad:
            loads[r["carriage_code"], r["repair_date"], _code(r["repair_type"]), _code(r["factory"])].append(r["order_number"])
    repeats = {(n, min(group)) for group in loads.values() for n in group if n != min(group)}
    kept = {min(group) for group in loads.values()}

    carriages = defaultdict(list)
    for r in rows:
        if r["order_number"] in kept:
            carriages[r["carriage_code"]].append(r)
    serials, corrected = {}, 0
    for of in carriages.values():
        of.sort(key=lambda r: (r["repair_date_iso"], r["order_number"]))
        for i, r in enumerate(of):
            now = [r[s] for s in SERIALS]
            for j, s in enumerate(SERIALS):
                if 0 < i < len(of) - 1:
                    before, own, after = of[i - 1][s], r[s], of[i + 1][s]
                    digits = all(x is not None and re.search("[0-9]", x) for x in (before, own))
                    if digits and before == after != own and _alike(own, before):
                        now[j] = before
                        corrected += 1
            serials[r["order_number"]] = (i + 1, *now)

    assert {r["order_number"] for r in result.quarantine.collect()} == bad
    assert {tuple(r) for r in result.repeats.select("order_number", "kept_order_number").collect()} == repeats
    got = {r[0]: tuple(r)[1:] for r in result.history.select("order_number", "visit_no", *SERIALS).collect()}
    assert corrected and got == serials
