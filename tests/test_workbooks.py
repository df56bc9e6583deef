"""Workbook reader: sheet rows from small workbooks built here, bad files reported."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest

from wheelyard.plans.load import archive_workbooks

WB = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
      'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
      '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')


def _sheet(rows: list[list[str | None]]) -> tuple[str, str]:
    strings: list[str] = []
    xml_rows = []
    for r, cells in enumerate(rows, start=1):
        cs = []
        for c, v in enumerate(cells):
            if v is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if v.isdigit():
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                strings.append(v)
                cs.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cs)}</row>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             + "".join(xml_rows) + "</sheetData></worksheet>")
    sst = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return sheet, sst


def _write(path: str, rows) -> None:
    sheet, sst = _sheet(rows)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WB)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)


def test_archive_keeps_what_is_there(spark, tmp_path):
    new, day = tmp_path / "new", dt.date(2024, 2, 1)
    new.mkdir()
    for text in ("one", "two"):
        (new / "sheet.xlsx").write_text(text)
        if text == "one":
            assert archive_workbooks(spark, str(new), str(tmp_path / "archive"), day) == 1
        else:
            with pytest.raises(FileExistsError):
                archive_workbooks(spark, str(new), str(tmp_path / "archive"), day)
    assert (tmp_path / "archive" / "2024-02-01" / "sheet.xlsx").read_text() == "one"
    assert (new / "sheet.xlsx").read_text() == "two"


def test_archive_moves_the_other_workbooks_if_one_name_is_taken(spark, tmp_path):
    new, day = tmp_path / "new", dt.date(2024, 2, 1)
    archive = tmp_path / "archive" / "2024-02-01"
    new.mkdir()
    archive.mkdir(parents=True)
    (archive / "a.xlsx").write_text("archived before")
    for name in ("a.xlsx", "b c.xlsx", "d.xlsx", "notes.txt"):
        (new / name).write_text(name)
    with pytest.raises(FileExistsError):
        archive_workbooks(spark, str(new), str(tmp_path / "archive"), day)
    assert {f.name: f.read_text() for f in archive.glob("*.xlsx")} == {
        "a.xlsx": "archived before", "b c.xlsx": "b c.xlsx", "d.xlsx": "d.xlsx"}
    assert sorted(f.name for f in new.glob("[a-z]*")) == ["a.xlsx", "notes.txt"]
