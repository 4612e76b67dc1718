"""Read the survey rows of annotation workbooks.

An ``.xlsx`` file is a ZIP of XML, which Spark cannot read.  One Arrow-batched step
takes the cell values of the first sheet; nothing else of a workbook is used.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
#: Number formats of the workbook standard that show a date.
_DATE_FORMATS = {14, 15, 16, 17, 22}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
#: An error value: a cell that is not blank but has nothing to report.
ERROR = object()

CELL = "struct<name:string,text:string,number:double,flag:boolean>"
ROWS = f"path string, row_idx long, cells array<{CELL}>, error string"
_ROWS = pa.schema(
    [
        ("path", pa.string()),
        ("row_idx", pa.int64()),
        (
            "cells",
            pa.list_(
                pa.struct([("name", pa.string()), ("text", pa.string()), ("number", pa.float64()), ("flag", pa.bool_())])
            ),
        ),
        ("error", pa.string()),
    ]
)
UNREADABLE = "unreadable"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_member(z: zipfile.ZipFile, book: ET.Element) -> str:
    rid = book.find("m:sheets/m:sheet", _NS).get(_REL)
    for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")):
        if rel.get("Id") == rid:
            return posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
    return "xl/worksheets/sheet1.xml"


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indices of the cell styles that show a number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for own in styles.iterfind("m:numFmts/m:numFmt", _NS):
        code = _FORMAT_LITERALS.sub("", own.get("formatCode", "")).lower()
        if "y" in code or "d" in code:
            dates.add(int(own.get("numFmtId")))
    return {i for i, xf in enumerate(styles.iterfind("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in dates}


def _text(node: ET.Element) -> str | None:
    """Plain text or the runs of a formatted one, without reading aids."""
    parts = [*node.iterfind("m:t", _NS), *node.iterfind("m:r/m:t", _NS)]
    return "".join(t.text or "" for t in parts) or None


def _plain(number: float) -> str:
    return str(int(number)) if number.is_integer() else str(number)


def sheet_cells(content: bytes) -> list[dict[int, object]]:
    """The cells of every row of the first sheet down to the last with a value, by
    column: text, a float, a truth value or ``ERROR``.  Blank cells are left out."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
        dates = _date_styles(z)
        sheet = ET.fromstring(z.read(_first_sheet_member(z, book)))
    since_1904 = book.find("m:workbookPr[@date1904='1']", _NS) is not None
    epoch = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)

    def value(c: ET.Element) -> object:
        kind = c.get("t", "n")
        if kind == "inlineStr":
            node = c.find("m:is", _NS)
            return None if node is None else _text(node)
        raw = c.findtext("m:v", None, _NS)
        if kind == "e":
            return ERROR
        if not raw:
            return None
        if kind == "n" and int(c.get("s", 0)) in dates:
            return str(epoch + dt.timedelta(seconds=round(float(raw) * 86400)))
        if kind == "d":
            return str(dt.datetime.fromisoformat(raw).replace(tzinfo=None, microsecond=0))
        return {"n": float, "s": lambda i: shared[int(i)], "b": lambda b: b == "1"}.get(kind, str)(raw)

    rows: dict[int, dict[int, object]] = {}
    number = 0
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        number = int(row.get("r") or number + 1)
        cells, column = rows.setdefault(number, {}), -1
        for c in row.iterfind("m:c", _NS):
            place = _CELL_REF.match(c.get("r") or "")
            column = _column_index(place.group(1)) if place else column + 1
            found = value(c)
            if found is not None:
                cells[column] = found
    return [rows.get(i, {}) for i in range(1, max((i for i, c in rows.items() if c), default=0) + 1)]


def headers(row: dict[int, object], width: int) -> list[str]:
    """Column names: the header as written, ``Unnamed: N`` for a blank one, and .1, .2
    after one that repeats."""
    written = [row.get(i) for i in range(width)]
    written = [_plain(h) if isinstance(h, float) else None if h is ERROR else h for h in written]
    names: list[str] = []
    for i, header in enumerate(written):
        name = base = f"Unnamed: {i}" if header is None else str(header)
        repeat = 0
        while name in names or (repeat and name in written):
            repeat += 1
            name = f"{base}.{repeat}"
        names.append(name)
    return names


def sheet_rows(content: bytes) -> list[list[dict]]:
    """The rows below the header, blank ones included, up to the last with a value.

    Each has every column up to the last with a header or value, as name, text, number
    and flag, of which one is set at most.
    """
    table = sheet_cells(content)
    if not table:
        return []
    width = max(max(row, default=-1) for row in table) + 1
    names = headers(table[0], width)
    out = []
    for row in table[1:]:
        cells = []
        for i, name in enumerate(names):
            value = row.get(i)
            if name == "date" and isinstance(value, float):
                value = _plain(value)
            cells.append({
                "name": name,
                "text": value if isinstance(value, str) else None,
                "number": value if isinstance(value, float) else None,
                "flag": value if isinstance(value, bool) else None,
            })
        out.append(cells)
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for book in batch.to_pylist():
            try:
                rows = [{"path": book["path"], "row_idx": i, "cells": c} for i, c in enumerate(sheet_rows(book["content"]))]
            except Exception:  # any damage to a workbook is reported as a row, and the others are read
                rows = [{"path": book["path"], "error": UNREADABLE}]
            yield pa.RecordBatch.from_pylist(rows, _ROWS)


def read_user_metadata(books: DataFrame) -> DataFrame:
    """The rows of the first sheet of every workbook (path, content).

    Returns path, row_idx (from 0, below the header), cells in sheet order and error.
    A cell has its column's name and a text, a number or a flag; blank cells, error
    values and formulas without a stored result have none.  Date cells are text, as are
    numbers in the column ``date``.  A workbook that can't be read is one row with only
    its path and the error ``unreadable``.
    """
    return books.select("path", "content").mapInArrow(_read, ROWS)
