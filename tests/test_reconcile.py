"""Header reconciliation rules on hand-made section rows (NULL dates and codes included)."""

from __future__ import annotations

from wheelyard.operators.intake import section_reconcile

COLS = "source_file string, section int, repair_type string, repair_type_id string, repair_date string, " \
       "factory_name string, factory_id string, inquiry_date string"


def test_reconcile_rules(spark):
    rows = [
        # agree on date and integer site code ('0012' and '12')
        ("agree", 1, "Depot", "01", "01.02.2020", "North", "0012", "05.02.2020"),
        ("agree", 2, "Depot", "01", "01.02.2020", "North", "12", "05.02.2020"),
        # disagree on the date
        ("differ", 1, "Depot", "01", "01.02.2020", "North", "0012", "05.02.2020"),
        ("differ", 2, "Depot", "01", "02.02.2020", "North", "0012", "05.02.2020"),
        # NULL dates never agree
        ("nulls", 1, "Depot", "01", None, "North", "0012", "05.02.2020"),
        ("nulls", 2, "Depot", "01", None, "North", "0012", "05.02.2020"),
        # confirmed later: section 2 type 5, section 1 without a date
        ("later", 1, "Depot", "01", None, "South", "0034", "06.03.2021"),
        ("later", 2, "Confirmed", "05", "03.03.2021", "Other", "0099", "06.03.2021"),
        # type 0 in section 1 is not accepted although the sections agree
        ("zero", 1, "Check", "00", "01.01.2019", "East", "0007", "02.01.2019"),
        ("zero", 2, "Check", "00", "01.01.2019", "East", "0007", "02.01.2019"),
    ]
    out = section_reconcile(spark.createDataFrame(rows, COLS)).collect()
    status = {}
    for r in out:
        status.setdefault(r["source_file"], set()).add(r["status"])
    assert status == {"agree": {"accepted"}, "differ": {"rejected"}, "nulls": {"rejected"},
                      "later": {"accepted"}}
    # the kept file gives its plain section-1 row and the confirmed pairing
    later = sorted((r["repair_type_id"], r["repair_date"], r["factory_id"])
                   for r in out if r["source_file"] == "later")
    assert later == [("01", None, "0034"), ("05", "03.03.2021", "0034")]
