"""The component register, wear lines and service lives against plain Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from test_near_miss import brute_near
from wheelyard import queries
from wheelyard.config import SLOTS
from wheelyard.operators import wear


def register(rows):
    """All pairs of readings, compared one by one."""
    seen = defaultdict(list)
    for r in rows:
        for s in SLOTS:
            if re.search("[0-9]", r[s.name] or ""):
                number = re.sub("[^0-9]", "", r[s.name]).lstrip("0") or "0"
                seen[s.group, r[s.maker], r[s.year], number].append(r)
    when = {k: {(r["carriage_code"], r["repair_date"]) for r in v} for k, v in seen.items()}
    groups = defaultdict(list)
    for k in seen:
        groups[k[:3]].append(k)
    home = {}
    for k in seen:
        if len(when[k]) == 1 and None not in k[1:3]:
            hosts = [h for h in groups[k[:3]] if len(when[h]) > 1 and brute_near(k[3], h[3]) and not when[k] & when[h]]
            if len(hosts) == 1:
                home[k] = hosts[0]
    belong = defaultdict(list)
    for k in seen:
        belong[home.get(k, k)].append(k)
    latest = defaultdict(lambda: dt.date.min)
    for r in rows:
        latest[r["carriage_code"]] = max(latest[r["carriage_code"]], r["repair_date_iso"] or dt.date.min)
    out = []
    for k, members in belong.items():
        mine = [r for m in members for r in seen[m]]
        dates = [r["repair_date_iso"] for r in mine if r["repair_date_iso"]]
        last = max(mine, key=lambda r: (r["repair_date_iso"] or dt.date.min, r["order_number"]))["carriage_code"]
        out.append((*k, sorted(m[3] for m in members if m != k), len(set().union(*(when[m] for m in members))),
                    len({r["carriage_code"] for r in mine}), min(dates, default=None), max(dates, default=None), last,
                    latest[last] <= max(dates) if dates else None))
    return sorted(out, key=str)


SIGHTINGS = "axis string, axis_number string, repair_date_iso date, r_rim int, l_rim int"


def test_wear_lines_of_known_slopes(spark):
    def day(n):
        return dt.date(2010, 1, 1) + dt.timedelta(days=n)

    worn = [("A", "1", day(73 * i), 75 - i, None) for i in range(10)]  # made-up rims that lose 5 mm in 365 days
    new = [("A", "1", day(1000), 75, 40), ("A", "1", day(1365), 73, None), ("A", "1", day(1365), 71, None)]
    odd = [("B", "none", day(1), 50, 50), ("C", "2", None, 50, 50)]
    found = {(r["axis"], r["side"], r["period"]): tuple(r)[3:] for r in wear.wheel_wear_trend(
        spark.createDataFrame(worn + new + odd, SIGHTINGS), day(1730)).collect()}
    assert set(found) == {("A", "r", 1), ("A", "r", 2), ("A", "l", 1)}
    assert found["A", "r", 1][:3] == (day(0), day(657), 10) and found["A", "r", 1][4] is None
    assert found["A", "r", 1][3] == pytest.approx(5) and found["A", "r", 2][3:] == pytest.approx((3, 69))
    assert found["A", "l", 1] == (day(1000), day(1000), 1, None, None)


def survival(rows):
    sets = {}
    for r in rows:
        old = sets.get(r["axis"])
        if old is None or (r["end_date_iso"] and r["end_date_iso"] < old["end_date_iso"]):
            sets[r["axis"]] = r
    ages = defaultdict(list)
    for axis, r in sets.items():
        if "--" not in axis and r["start_date_iso"] and r["e_date_iso"] >= r["start_date_iso"]:
            ages[axis.split("-")[0]].append(((r["e_date_iso"] - r["start_date_iso"]).days, r["end_date_iso"] is not None))
    out = []
    for maker, found in ages.items():
        alive = 1.0
        for days, removed in sorted(Counter(d for d, gone in found if gone).items()):
            at_risk = sum(d >= days for d, _ in found)
            alive *= 1 - removed / at_risk
            out.append((maker, days, at_risk, removed, round(alive, 9)))
    return sorted(out)
