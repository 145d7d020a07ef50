"""Intake rows from the bytes of .xlsx workbooks.

A workbook is a zip archive of XML parts. Each one is read on its own, by the
task that holds it, so reading spreads over the cluster with the workbooks. Only
the first sheet counts, and its columns are found by their header.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.schema import INTAKE_ROWS_SCHEMA, SHEET_COLUMNS

# Ship this module's Python helpers to executors by value, so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: Day 0 of date cells in the 1900 date system.
_DAY_ZERO = date(1899, 12, 30)


def _text(item: ElementTree.Element) -> str:
    """A string item's text; the runs of a rich text are joined, phonetic hints left out."""
    return "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in item.findall(path))


def _column(reference: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    number = 0
    for letter in re.match("[A-Z]*", reference)[0]:
        number = number * 26 + ord(letter) - 64
    return number - 1


def _cells(row: ElementTree.Element, shared: list[str]) -> dict[int, str | float]:
    """Texts and numbers of a row by column; empty and error cells are left out."""
    found, at = {}, -1
    for cell in row.findall("{*}c"):
        at = _column(cell.get("r")) if cell.get("r") else at + 1
        kind, value = cell.get("t", "n"), cell.findtext("{*}v")
        if kind == "inlineStr" and cell.find("{*}is") is not None:
            value = _text(cell.find("{*}is"))
        elif kind == "s" and value:
            value = shared[int(value)]
        elif kind == "n" and value:
            value = float(value)
        if value not in (None, "") and kind != "e":
            found[at] = value
    return found


def _typed(name: str, value: str | float | None) -> str | float | None:
    """A cell's value as its column holds it."""
    if name == "Result":
        return value if isinstance(value, float) else None
    if isinstance(value, float):
        return (_DAY_ZERO + timedelta(days=int(value))).isoformat() if name == "Date_Intake" else f"{value:.15g}"
    return value


def first_sheet(content: bytes) -> list[tuple]:
    """``(sheet_row, *SHEET_COLUMNS)`` of the first sheet's rows; row 1 is just below the header."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part = lambda name: ElementTree.fromstring(archive.read(name))
        relation = part("xl/workbook.xml").find("{*}sheets/{*}sheet").get(_RELATION)
        targets = {r.get("Id"): r.get("Target") for r in part("xl/_rels/workbook.xml.rels")}
        shared = [_text(item) for item in part("xl/sharedStrings.xml")] if "xl/sharedStrings.xml" in archive.namelist() else []
        sheet = part(posixpath.join("/xl", targets[relation]).lstrip("/"))
    rows, number, header = [], 0, {}
    for row in sheet.findall("{*}sheetData/{*}row"):
        number = int(row.get("r") or number + 1)
        cells = _cells(row, shared)
        if number == 1:
            header = {str(name).strip().replace(" ", "_"): at for at, name in cells.items()}
        else:
            rows.append((number - 1, *[_typed(name, cells.get(header.get(name))) for name in SHEET_COLUMNS]))
    return rows


def read_first_sheets(workbooks: DataFrame) -> DataFrame:
    """First-sheet rows of workbooks given as bytes in ``content``, beside the other columns.

    A workbook that can't be read gives one row with ``sheet_row`` 0 and the
    reason in ``error``, which is null everywhere else.
    """
    kept = [f for f in workbooks.schema.fields if f.name != "content"]
    cells = [f for f in INTAKE_ROWS_SCHEMA.fields if f.name != "file_id"] + [T.StructField("error", T.StringType())]
    names = [f.name for f in [*kept, *cells]]
    kinds = [pa.int32() if f.name == "sheet_row" else pa.float64() if f.name == "Result" else pa.string() for f in cells]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch.column(len(kept))):
                try:
                    rows = [(*row, None) for row in first_sheet(content.as_py() or b"")]
                except Exception as reason:  # any damage to a file from outside
                    rows = [(0, *[None] * len(SHEET_COLUMNS), f"{type(reason).__name__}: {reason}")]
                beside = [batch.column(c).take(pa.array([i] * len(rows), pa.int32())) for c in range(len(kept))]
                values = [pa.array([row[c] for row in rows], kind) for c, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([*beside, *values], names=names)

    return workbooks.select(*[f.name for f in kept], "content").mapInArrow(read, T.StructType([*kept, *cells]))


def workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, content)`` of the .xlsx files under a folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.xlsx")
    return files.load(folder).select("path", "content")
