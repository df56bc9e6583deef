"""Change codes and near-miss scores on small hand-made histories."""

from __future__ import annotations

import datetime as dt

from wheelyard.operators.changes import analyse_visits, component_changes, serial_typo_candidates

from helpers import axles, visits_df


def _codes(spark, rows):
    df = component_changes(visits_df(spark, rows))
    got = {}
    for r in df.where("slot like 'axis%'").collect():
        got.setdefault(r["order_number"], {})[r["slot"]] = r["action"]
    return {k: [v[s] for s in ("axis11", "axis12", "axis21", "axis22")] for k, v in got.items()}


def test_golden_codes(spark):
    d = dt.date
    rows = [
        # three visits of one carriage
        {"order_number": 1, "carriage_code": 7, "repair_date_iso": d(2010, 1, 1), **axles("11", "12", "13", "14")},
        {"order_number": 2, "carriage_code": 7, "repair_date_iso": d(2012, 1, 1), **axles("12", "11", "13", "15")},
        {"order_number": 3, "carriage_code": 7, "repair_date_iso": d(2014, 1, 1), **axles("11", "12", "13", "16")},
        # a single visit with an empty slot
        {"order_number": 4, "carriage_code": 8, "repair_date_iso": d(2011, 5, 5), **axles("11", "12", None, "14")},
        # the middle visit's whole set is seen only there
        {"order_number": 5, "carriage_code": 9, "repair_date_iso": d(2010, 1, 1), **axles("1", "2", "3", "4")},
        {"order_number": 6, "carriage_code": 9, "repair_date_iso": d(2011, 1, 1), **axles("21", "22", "23", "24")},
        {"order_number": 7, "carriage_code": 9, "repair_date_iso": d(2012, 1, 1), **axles("1", "2", "3", "4")},
    ]
    got = _codes(spark, rows)
    assert got[1] == [0, 0, 0, 2]
    assert got[2] == [0, 0, 0, 3]
    assert got[3] == [0, 0, 0, 1]
    assert got[4] == [0, 0, -2, 0]
    assert got[6] == [4, 4, 4, 4]


def test_numbering_puts_undated_first_and_breaks_ties(spark):
    d = dt.date
    rows = [
        {"order_number": 30, "carriage_code": 1, "repair_date_iso": d(2015, 1, 1), **axles("5", None, None, None)},
        {"order_number": 10, "carriage_code": 1, "repair_date_iso": d(2015, 1, 1), **axles("5", None, None, None)},
        {"order_number": 20, "carriage_code": 1, "repair_date_iso": None, "repair_date": "03/02/2015",
         **axles("5", None, None, None)},
    ]
    a = analyse_visits(visits_df(spark, rows))
    got = {r["order_number"]: r["visit_no"] for r in a.collect()}
    assert got == {20: 1, 10: 2, 30: 3}


def test_typo_candidates_and_scores(spark):
    d = dt.date
    # made-up serials: 123465 at the middle visit is a swap of 123456
    rows = [
        {"order_number": 1, "carriage_code": 3, "repair_date_iso": d(2010, 1, 1), **axles("123456", "777", None, None)},
        {"order_number": 2, "carriage_code": 3, "repair_date_iso": d(2011, 1, 1), **axles("123465", "777", None, None)},
        {"order_number": 3, "carriage_code": 3, "repair_date_iso": d(2012, 1, 1), **axles("123456", "777", None, None)},
    ]
    v = visits_df(spark, rows)
    a = {r["order_number"]: r for r in analyse_visits(v).collect()}
    assert a[2]["axis11_err"] == 2 and a[2]["axis11_action"] == 3
    assert a[1]["axis11_err"] == 1 and a[3]["axis11_err"] == 1
    assert a[2]["axis12_err"] == 0
    cands = {(r["order_number"], r["direction"], r["neighbour_serial"])
             for r in serial_typo_candidates(v).collect()}
    assert cands == {(2, "prev", "123456"), (2, "next", "123456"), (1, "next", "123465"),
                     (3, "prev", "123465")}


def test_code_range_property(spark, small):
    from wheelyard.sources.tables import read_table
    df = component_changes(read_table(spark, small, "repair_visits"))
    codes = {r["action"] for r in df.select("action").distinct().collect()}
    assert codes <= {-2, 0, 1, 2, 3, 4}
    firsts = df.where("visit_no = 1 and action in (1, 3, 4)").count()
    assert firsts == 0
