"""Workbooks read from their bytes. The small workbooks here are made up for these tests."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from cohortlens.plans import ingest
from cohortlens.sources import workbooks

SHEET = (
    '<worksheet><sheetData><row r="1"><c r="B1" t="s"><v>0</v></c><c r="A1" t="inlineStr"><is><t>Date Intake</t></is></c>'
    '<c r="AA1" t="inlineStr"><is><t>Result</t></is></c></row>'
    '<row r="2"><c r="A2" s="1"><v>45292</v></c><c r="B2" t="s"><v>1</v></c><c r="AA2"><v>3.25</v></c></row>'
    '<row r="4"><c r="A4" t="inlineStr"><is><t> 3/4/2024</t></is></c><c r="B4" t="s"><v>2</v></c><c r="AA4" t="e"><v>#N/A</v></c></row>'
    "</sheetData></worksheet>"
)


def workbook():
    parts = {
        "xl/workbook.xml": '<workbook xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                           '<sheet name="Rows" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<R><r Id="a" Target="worksheets/sheet1.xml"/><r Id="b" Target="/xl/worksheets/sheet2.xml"/></R>',
        "xl/sharedStrings.xml": "<sst><si><t>Name</t></si><si><r><t>Ann </t></r><r><t>Lee</t></r></si><si><t></t></si></sst>",
        "xl/worksheets/sheet1.xml": "<worksheet/>", "xl/worksheets/sheet2.xml": SHEET,
    }
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return file.getvalue()


def test_folder_of_workbooks_with_a_damaged_one(spark, tmp_path):
    (tmp_path / "good.xlsx").write_bytes(workbook())
    (tmp_path / "bad.xlsx").write_bytes(b"not a workbook")
    rows = workbooks.read_first_sheets(workbooks.workbook_folder(spark, str(tmp_path))).orderBy("sheet_row").collect()
    assert [(r["sheet_row"], r["Name"], r["Date_Intake"], r["Result"], r["error"] is None) for r in rows] == [
        (0, None, None, None, False), (1, "Ann Lee", "2024-01-01", 3.25, True), (3, None, " 3/4/2024", None, True)]


def test_delivered_workbooks(spark, data_root):
    for size in ("sf0.001", "odd"):
        rows = ingest.ingest_workbooks(spark, f"{data_root}/{size}")
        assert rows.columns == ingest.INGESTED_COLUMNS
        seen = rows.agg(F.count("*").alias("rows"), *[F.count(c).alias(c) for c in rows.columns]).first()
        assert all(seen[c] > 0.8 * seen["rows"] > 0 for c in rows.columns)
