"""Sheets that describe one visit: the greatest file name stays, also for undated sheets."""

from __future__ import annotations

from wheelyard.operators.intake import duplicate_intake


def test_greatest_name_stays(spark):
    # made-up file names
    rows = [("a_v1", "77", "01.02.2020", "01", "0012"), ("a_v2", "77", "01.02.2020", "1", "12"),
            ("a_v3", "77", "01.02.2020", "2", "12"), ("b_v1", "78", None, "01", "0012"), ("b_v2", "78", None, "01", "0012"),
            ("c_v9", "77", "01.02.2020", "01", "0012")]
    wide = spark.createDataFrame(rows, "source_file string, carriage_number string, last_maintenance_date string, "
                                       "last_maintenance_type string, last_maintenance_factory string")
    got = duplicate_intake(wide, wide.where("source_file = 'c_v9'").select("source_file"))
    assert {tuple(r) for r in got.collect()} == {("a_v2", "a_v1", "77", "01.02.2020"), ("b_v2", "b_v1", "78", None)}
