"""Checks, numbers, status and log of one load of made-up sheets, written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import visits_df
from test_sheet_parts import PARTIAL, PATTERNS, WHOLE
from wheelyard.operators import intake
from wheelyard.plans.load import REGISTER_COLUMNS, load_sheets

REGISTER = ("order_number long, carriage_number string, last_maintenance_date string, last_maintenance_type string, "
            "last_maintenance_factory string, performed int")
NUMBERS = {"order_number": "long", "carriage_build_year": "int", "performed": "int"}


def sheet(carriage, date="01.02.2020", site="12"):
    """The whole sheet for another carriage, date and site."""
    def changed(text):
        return text and text.replace("50001234", carriage).replace("01.02.2020", date).replace("(12)", f"({site})").replace("(0012)", f"({site})")
    return [tuple(changed(x) for x in row) for row in WHOLE]


SHEETS = {"a_v1": sheet("1"), "a_v2": sheet("1"), "b": sheet("2"), "c": sheet("3"), "d": sheet("4", site="99"), "e": sheet("5", "31.12.2019"),
          "unlike": sheet("6")[:7] + sheet("6", "02.02.2020")[7:], "partial": PARTIAL}


@pytest.fixture(scope="module")
def load(spark):
    rows = [(name, i, a, None, c, d, None) for name, lines in SHEETS.items() for i, (a, c, d) in enumerate(lines, start=1)]
    cells = spark.createDataFrame(rows, "source_file string, id long, a string, b string, c string, d string, e string")
    register = spark.createDataFrame([(70, "2", "01.02.2020", "1", "0012", 1), (71, "3", "01.02.2020", "01", "12", 0)], REGISTER)
    # the history holds the visit of sheet c
    visits = visits_df(spark, [{"order_number": 80, "carriage_code": 3, "repair_date_iso": dt.date(2020, 2, 1), "repair_type": "1", "factory": "012"}])
    s = {"cells": cells, "register": register, "visits": visits, "assets": intake.sheet_asset_ids(cells, PATTERNS),
         "reconciled": intake.section_reconcile(intake.sheet_sections(cells, PATTERNS)), "wide": intake.wide_intake(cells, PATTERNS)}
    s["loaded"] = intake.already_loaded(s["wide"], register)
    s["duplicates"] = intake.duplicate_intake(s["wide"], s["loaded"])
    s["remaining"] = intake.remaining_intake(s["wide"], s["loaded"], s["duplicates"])
    return s


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_file_status(load):
    status = intake.sheet_file_status(load["cells"], load["assets"], load["reconciled"], load["loaded"], load["duplicates"])
    assert {r["source_file"]: r["status"] for r in status.collect()} == {
        "a_v1": "duplicate", "a_v2": "ready", "b": "already_loaded", "c": "ready", "d": "ready", "e": "ready", "unlike": "rejected",
        "partial": "no_carriage"}


def test_order_numbers_follow_the_register(load):
    assert found(intake.order_number_assign(load["remaining"], load["register"])) == [("a_v2", 72), ("c", 73), ("d", 74), ("e", 75)]
    assert found(intake.order_number_assign(load["remaining"], load["register"], load["visits"]))[0] == ("a_v2", 81)


def test_new_sites(spark, load):
    sites = spark.createDataFrame([("012", "North"), (None, "x")], "factory_code string, factory_name string")
    assert found(intake.new_factories(load["remaining"], sites)) == [("0099", "North yard")]


def test_log(load):
    new = intake.new_visits_with_file(load["remaining"], None, load["visits"])
    log = intake.load_outcome_log(load["reconciled"], load["assets"], load["loaded"], load["duplicates"], new)
    assert found(log) == [
        ("error", "rejected", "partial", None, None), ("error", "rejected", "unlike", "6", None),
        ("info", "loaded", "a_v2", "1", "01.02.2020"), ("info", "loaded", "d", "4", "01.02.2020"), ("info", "loaded", "e", "5", "31.12.2019"),
        ("warning", "already_loaded", "b", "2", "01.02.2020"), ("warning", "duplicate", "a_v1", "1", "01.02.2020")]
    nothing = intake.load_outcome_log(*(load[k].limit(0) for k in ("reconciled", "assets", "loaded", "duplicates")), new.limit(0))
    assert found(nothing) == [("info", "nothing_to_load", None, None, None)]


def test_load_reads_the_deliveries_once(spark, load, tmp_path, monkeypatch):
    """Every step after the scan reads the sheet rows that the scan wrote, not the deliveries again."""
    load["cells"].withColumn("file_mtime", F.lit(dt.datetime(2020, 3, 1)).cast("timestamp_ntz")).write.parquet(str(tmp_path / "cells"))
    delivered, read = spark.read.parquet(str(tmp_path / "cells")), []
    for step in ("sheet_asset_ids", "sheet_sections", "sheet_blocks"):
        monkeypatch.setattr(intake, step, lambda cells, patterns, run=getattr(intake, step): read.append(cells) or run(cells, patterns))
    rules = spark.createDataFrame(list(PATTERNS.items()), "key string, initial string")
    register = spark.createDataFrame([], ", ".join(f"{c} {'string' if c not in NUMBERS else NUMBERS[c]}" for c in REGISTER_COLUMNS))
    sites = spark.createDataFrame([("0012", "North")], "factory_code string, factory_name string")
    result = load_sheets(delivered, rules, register, load["visits"], sites)
    assert sorted(r[0] for r in result.new_visits.select("carriage_code").collect()) == [1, 2, 4, 5]
    assert len(read) == 3 and not {f for cells in read for f in cells.inputFiles()} & set(delivered.inputFiles())
