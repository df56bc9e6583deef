"""Sections, headers, blocks and parameters of two small sheets, written out by hand."""

from __future__ import annotations

import pytest

from wheelyard.operators import intake

# label patterns and sheets are made up for these tests
PATTERNS = {
    "carriage_data": "(?i)^carriage no \\d+$", "inquiry_tag_#0": "^Part 1", "inquiry_tag_#1": "^Part 2", "inquiry_tag_#2": "^Part 3",
    "repair_work_type": "^Work type", "repair_work_factory": "^Work site", "repair_work_date": "^Work date",
    "inquiry_tag_truck": "^Truck \\d\\d$", "axis_block": "^1\\. Wheel", "frame_block": "^2\\. Frame", "beam_block": "^4\\. ",
    "axis_year": "^Axle year", "axis_number": "^Axle number", "axis_manufacturer": "^Axle maker",
    "right_wheel_rim": "^Right rim", "left_wheel_rim": "^Left rim", "right_wheel_ridge": "^Right flange",
    "left_wheel_ridge": "^Left flange", "beam_year": "^Beam year", "beam_number": "^Beam number", "beam_manufacturer": "^Beam maker",
    "frame_year": "^Frame year", "frame_number": "^Frame number", "frame_manufacturer": "^Frame maker",
}
WHOLE = [
    ("05.02.2020 inquiry 7", None, None), ("Carriage No 50001234", None, None),
    ("Part 1", None, None), ("Work type", "Depot repair (1)", None), ("Work site", "North yard (12)", None),
    ("Work date", "01.02.2020", None),
    ("Part 2", None, None), ("Work type", "Depot repair (1)", None), ("Work site", "North yard (0012)", None),
    ("Work date", "01.02.2020", None),
    ("Part 3", None, None),
    ("Truck 01", None, None),
    ("1. Wheel sets", None, None), ("Axle number", " 0123 ", "77"), ("Axle maker", "Works 38 (38)", "Works"), ("Right rim", "62 mm", "x7"),
    ("2. Frames", None, None), ("Frame number", "900", "901"), ("Frame number", "999", "998"),
    ("4. Bolster", None, None), ("Beam year", None, "1999"),
    ("Truck 02", None, None), ("4. Beam", None, None), ("Beam maker", "Works (0007)", "Other (0008)"),
]
# no inquiry date, no codes, no work date, and a second section without a site
PARTIAL = [(None, None, None), ("Part 1", None, None), ("Work type", "Check", None), ("Work site", "South", None),
           ("Part 2", None, None), ("Work type", "Check", None), ("Part 3", None, None)]


@pytest.fixture(scope="module")
def cells(spark):
    rows = [(name, i, a, None, c, d, None) for name, sheet in (("whole", WHOLE), ("partial", PARTIAL))
            for i, (a, c, d) in enumerate(sheet, start=1)]
    return spark.createDataFrame(rows, "source_file string, id long, a string, b string, c string, d string, e string")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_sections(cells):
    assert _rows(intake.sheet_sections(cells, PATTERNS)) == [
        ("partial", 1, "Check", None, None, "South", None, None),
        ("whole", 1, "Depot repair", "01", "01.02.2020", "North yard", "0012", "05.02.2020"),
        ("whole", 2, "Depot repair", "01", "01.02.2020", "North yard", "0012", "05.02.2020")]


def test_repeated_rows_multiply_sections(cells):
    twice = cells.unionByName(cells.where("source_file = 'whole' and id = 4"))
    assert intake.sheet_sections(twice, PATTERNS).where("source_file = 'whole' and section = 1").count() == 2


def test_headers(cells):
    reconciled = intake.section_reconcile(intake.sheet_sections(cells, PATTERNS))
    assert [r["source_file"] for r in reconciled.where("status = 'rejected'").collect()] == ["partial"]
    assert _rows(intake.intake_headers(reconciled, intake.sheet_asset_ids(cells, PATTERNS))) == [
        ("whole", "05.02.2020", "50001234", 0, "01", "Depot repair", "01.02.2020", "0012", "North yard")]


def test_blocks(cells):
    assert _rows(intake.sheet_blocks(cells, PATTERNS)) == [
        ("whole", "01", "axis", 13, 16), ("whole", "01", "beam", 20, 22), ("whole", "01", "frame", 17, 19),
        ("whole", "02", "beam", 23, None)]


def test_parameters(cells):
    assert _rows(intake.wheelset_params(cells, PATTERNS)) == [
        ("whole", 14, "axis_number11", "0123", "0123"), ("whole", 14, "axis_number12", "77", "77"),
        ("whole", 15, "axis_manufacturer11", "Works 38 (38)", "0038"), ("whole", 15, "axis_manufacturer12", "Works", None),
        ("whole", 16, "right_wheel_rim11", "62 mm", "62"), ("whole", 16, "right_wheel_rim12", "x7", None)]
    assert _rows(intake.beam_params(cells, PATTERNS)) == [
        ("whole", 21, "beam1_year", None, None), ("whole", 24, "beam2_manufacturer", "Works (0007)", "0007")]
    # the repeated label of rows 18 and 19 counts once
    assert _rows(intake.frame_params(cells, PATTERNS)) == [
        ("whole", 18, "left_frame1_number", "900", "900"), ("whole", 18, "right_frame1_number", "901", "901")]


def test_wide_row(cells):
    (row,) = intake.wide_intake(cells, PATTERNS).collect()
    assert (row["axis_number11"], row["right_wheel_rim11"], row["right_wheel_rim12"]) == ("0123", "62", "0")
    assert (row["left_frame1_number"], row["beam1_year"], row["beam2_manufacturer"], row["beam2_number"]) == ("900", "0", "0007", None)


def test_sections_and_wide_row_of_an_odd_sheet(spark):
    """A made-up sheet with repeated, empty and misplaced rows."""
    sheet = [("05.02.2020 inquiry 7", None, None), ("Carriage No 77", None, None), (None, "1", "2"), ("Part 1", None, None),
             ("Work type", None, None), ("Work site", "Yard", None), ("Work date", "30.02.2020", None),
             ("Part 2", None, None), ("Work type", "Later (5)", None), ("Work site", "Yard (7)", None), ("Work date", " ", None),
             ("Part 3", None, None), ("Axle number", "outside", "outside"), ("Truck 02", None, None), ("1. Wheel sets", None, None),
             ("Axle number", None, "0"), ("Axle number", "5", "6"), ("Left rim", "", "thin"), ("", "7", "8"), ("1. Wheel sets", None, None),
             ("Axle year", "1999", None)]
    rows = [("odd", i, a, None, c, d, None) for i, (a, c, d) in enumerate(sheet, start=1)]
    cells = spark.createDataFrame(rows, "source_file string, id long, a string, b string, c string, d string, e string")
    assert _rows(intake.sheet_sections(cells, PATTERNS)) == [
        ("odd", 1, None, None, "30.02.2020", "Yard", None, "05.02.2020"), ("odd", 2, "Later", "05", " ", "Yard", "0007", "05.02.2020")]
    assert intake.section_reconcile(intake.sheet_sections(cells, PATTERNS)).count() == 0
    values = {(r["id"], r["param"]): r["value"] for r in intake.sheet_params_with_id(cells, PATTERNS).collect()}
    assert (13, "axis_number21") not in values and values[16, "axis_number22"] == "0" and values[17, "axis_number21"] == "5"
    header = spark.createDataFrame([("odd",) + (None,) * 8], ", ".join(
        f"{c} {'int' if c.endswith('build_year') else 'string'}" for c in intake.HEADER_COLUMNS))
    (wide,) = intake.widen(header, intake.sheet_params_with_id(cells, PATTERNS)).collect()
    assert (wide["axis_number21"], wide["axis_number22"], wide["axis_year21"], wide["axis_number11"]) == ("0", "0", "1999", None)
