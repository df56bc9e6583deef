"""Component stays, event revisions and the cleaning job on small hand-made histories."""

from __future__ import annotations

import datetime as dt

from helpers import axles, visits_df
from wheelyard.operators.stays import component_stays
from wheelyard.plans.cleanup import clean_history, slot_changes, write_cleanup


def _visit(number: int, carriage: int, day: dt.date | None, *serials, **more) -> dict:
    return {"order_number": number, "carriage_code": carriage, "repair_date_iso": day,
            **axles(*(list(serials) + [None] * 4)[:4]), **more}


def test_stays_across_days_and_carriages(spark):
    d = dt.date
    rows = [
        _visit(1, 10, d(2010, 1, 1), "77"),
        _visit(2, 10, d(2010, 1, 1), "77", "77"),  # two slots of one visit
        _visit(3, 20, d(2010, 1, 1), "77"),        # moves within the day
        _visit(4, 20, d(2011, 1, 1), "77"),        # and stays on the next
        _visit(5, 10, d(2012, 1, 1), "77"),        # comes back
        _visit(6, 30, None, "77", repair_date="03/02/2015"),
        _visit(7, 30, d(2013, 1, 1), "none"),      # no digit, no component
    ]
    got = [tuple(r)[2:] for r in component_stays(visits_df(spark, rows)).orderBy("stay_no").collect()]
    assert got == [
        (1, 10, d(2010, 1, 1), d(2010, 1, 1), 3, 20),
        (2, 20, d(2010, 1, 1), d(2011, 1, 1), 2, 10),
        (3, 10, d(2012, 1, 1), d(2012, 1, 1), 1, None),
    ]


def test_cleanup(spark, tmp_path):
    d = dt.date
    # made-up serials: 1243 and 0055 are the mistyped forms of 1234 and 55
    same = {"repair_type": "1", "factory": "0012"}
    rows = [
        _visit(1, 1, d(2010, 1, 1), "1234", "55", "8"),
        _visit(2, 1, d(2011, 1, 1), "1243", "0055", "9000", **same),
        _visit(3, 1, d(2012, 1, 1), "1234", "55", "8"),
        _visit(4, 1, d(2011, 1, 1), "1243", "0055", "9000", repair_type="01", factory="12"),  # loaded again
        _visit(5, 1, d(2011, 6, 1), "999", repair_date="31.02.2011"),
    ]
    result = clean_history(visits_df(spark, rows))
    write_cleanup(result, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "repair_visits.parquet"))
    got = {(r["order_number"], r["slot"]): tuple(r)[4:] for r in slot_changes(stored).collect()}
    assert {k[0] for k in got} == {1, 2, 3} and len(got) == 30
    assert got[2, "axis11"] == ("1243", "1234", 0)
    assert got[2, "axis12"] == ("0055", "55", 0)
    assert got[2, "axis21"] == ("9000", "9000", 3)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "dropped_loads.parquet")).collect()] == [(4, 2)]
    bad = spark.read.parquet(str(tmp_path / "visit_quarantine.parquet")).select("order_number", "problem").collect()
    assert [tuple(r) for r in bad] == [(5, "unparseable")]
