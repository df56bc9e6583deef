"""Damage that spreads over moved components, against a search that follows one event after the other."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from wheelyard import queries


def test_trace_equals_a_search(spark, small):
    stays = queries.component_stays(spark, small).collect()
    dates = defaultdict(set)
    for r in spark.read.parquet(f"{small}/repair_visits.parquet").select("carriage_code", "repair_date_iso").collect():
        if r["repair_date_iso"]:
            dates[r["carriage_code"]].add(r["repair_date_iso"])
    chains = defaultdict(dict)
    for r in stays:
        chains[r["group"], r["label"]][r["stay_no"]] = r
    moves = []
    for chain in chains.values():
        for no, r in chain.items():
            if no + 1 in chain:
                then = chain[no + 1]
                left = min([d for d in dates[r["carriage_code"]] if d > r["last_date_iso"]] + [then["first_date_iso"]])
                moves.append((r["carriage_code"], left, then["carriage_code"], then["first_date_iso"]))
    since = dt.date(2006, 1, 1)
    exposed = {49999999: since}
    while True:
        before = dict(exposed)
        for a, left, b, day in moves:
            if exposed.get(a, dt.date.max) < left:
                exposed[b] = min(exposed.get(b, dt.date.max), day)
        if exposed == before:
            break
    arrivals = defaultdict(int)
    for a, left, b, _ in moves:
        arrivals[b] += exposed.get(a, dt.date.max) < left
    found = {r["carriage_code"]: (r["exposed_from"], r["arrivals"]) for r in queries.damage_trace(spark, small, since=str(since)).collect()}
    assert found == {c: (d, arrivals[c]) for c, d in exposed.items()} and len(found) > 2
