"""Workbook scanning: first sheet, first row as header, stacked by header name."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pytest
from xlsx_writer import workbook_bytes

from sitescout.sources.workbooks import scan_cells, scan_workbooks, workbook_cells


def test_scan_workbooks(spark, tmp_path):
    # Made-up registry rows; the second file has its columns in another order,
    # shared strings, an empty cell, a number, a boolean and a blank row.
    (tmp_path / "a.xlsx").write_bytes(workbook_bytes([
        ["PF_NAME", "CAPACITY", "STATUS_CODE"],
        ["Acme Fuel", "10,000", "C"],
        ["Béla's Garage", 550, None],
    ]))
    (tmp_path / "b.xlsx").write_bytes(workbook_bytes([
        ["STATUS_CODE", " PF_NAME ", "ACTIVE"],
        ["T", "Zeta Oil", True],
        [None, None, None],
        ["C", "Omega", False],
    ], shared=True))
    (tmp_path / "broken.xlsx").write_bytes(b"not a zip file")
    (tmp_path / "notes.txt").write_text("ignored")
    df = scan_workbooks(spark, str(tmp_path))
    assert df.columns == ["source_file", "row_no", "ACTIVE", "CAPACITY", "PF_NAME", "STATUS_CODE"]
    rows = {(r["source_file"].rsplit("/", 1)[-1], r["row_no"]): tuple(r)[2:] for r in df.collect()}
    assert rows == {
        ("a.xlsx", 2): (None, "10,000", "Acme Fuel", "C"),
        ("a.xlsx", 3): (None, "550", "Béla's Garage", None),
        ("b.xlsx", 2): ("TRUE", None, "Zeta Oil", "T"),
        ("b.xlsx", 4): ("FALSE", None, "Omega", "C"),
    }
    assert scan_cells(spark, str(tmp_path)).filter("source_file like '%broken%'").count() == 0


@pytest.mark.parametrize("shared", [False, True])
def test_long_sheet_is_read_as_a_stream(shared):
    # Made-up rows; their sheet is about 4 MB of XML, which a tree of elements would multiply.
    content = workbook_bytes([["NAME", "CITY", "CODE"], *[[f"Site {k}", "Torwick", f"C{k}"] for k in range(20_000)]], shared)
    tracemalloc.start()
    cells = sum(1 for _ in workbook_cells("long.xlsx", content))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cells == 60_003
    assert peak < 3_000_000


def test_workbook_that_breaks_off_gives_nothing(spark, tmp_path):
    # Made-up rows; the second file has a cell whose shared string is missing.
    (tmp_path / "a.xlsx").write_bytes(workbook_bytes([["NAME"], ["Acme"]]))
    cut = workbook_bytes([["OTHER"], *[[f"Site {k}"] for k in range(6000)]], shared=True)
    with zipfile.ZipFile(io.BytesIO(cut)) as old, zipfile.ZipFile(tmp_path / "b.xlsx", "w") as new:
        for part in old.namelist():
            new.writestr(part, old.read(part).replace(b"<si><t xml:space=\"preserve\">Site 5999</t></si>", b""))
    df = scan_workbooks(spark, str(tmp_path))
    assert df.columns == ["source_file", "row_no", "NAME"]
    assert [r["NAME"] for r in df.collect()] == ["Acme"]
