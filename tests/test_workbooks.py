"""Annotation workbooks, built here cell by cell with made-up values."""

from __future__ import annotations

import io
import json
import zipfile

import pytest

from flightcatalog.plans import user_sync
from flightcatalog.sources.workbooks import read_user_metadata, sheet_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"
#: Cell styles 1 to 3: a standard date, a date and time, a format of its own.
STYLES = f'''<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>'''
SHARED = ["survey_uid", "folder", "date", "note", " padded ", "<r><t>in </t></r><r><t>runs</t></r><rPh><t>aid</t></rPh>"]


def workbook(rows: dict[int, str]) -> bytes:
    """A workbook from the cells of each row, whose first sheet is the second file."""
    body = "".join(f'<row r="{number}">{cells}</row>' for number, cells in rows.items())
    shared = "".join(f"<si>{s if s.startswith('<') else f'<t>{s}</t>'}</si>" for s in SHARED)
    members = {
        "xl/workbook.xml": f'<workbook {NS} xmlns:r="{OFFICE}"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}"><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": STYLES,
        "xl/sharedStrings.xml": f"<sst {NS}>{shared}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {NS}/>",
        "xl/worksheets/sheet2.xml": f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>",
    }
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return file.getvalue()


def inline(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


HEADER = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for c, i in zip("ABCD", range(4), strict=True))


def test_every_kind_of_cell():
    rows = sheet_rows(workbook({
        1: HEADER + inline("F1", "note") + inline("G1", "note") + '<c r="H1"><v>2024</v></c>',
        2: '<c r="A2" t="s"><v>4</v></c><c r="C2"><v>20240101</v></c><c r="D2" t="s"><v>5</v></c><c r="E2"><v>1.5</v></c>'
        '<c r="F2" t="b"><v>0</v></c><c r="G2"><f>1+1</f><v>2</v></c><c r="H2" t="e"><v>#REF!</v></c>',
        4: '<c r="C4" s="1"><v>45292</v></c><c r="D4" s="2"><v>45292.75</v></c><c r="E4"><f>NOW()</f></c><c r="F4" s="3"><v>45292</v></c>',
        5: '<c r="C5"><v>45.5</v></c><c r="I5" t="str"><f>A1</f><v>past the headers</v></c>',
        6: '<c r="A6" s="1"/><c r="B6"><f>NOW()</f></c>',
    }))
    assert len(rows) == 4
    names = ["survey_uid", "folder", "date", "note", "Unnamed: 4", "note.1", "note.2", "2024", "Unnamed: 8"]
    assert all([c["name"] for c in row] == names for row in rows)

    def values(row):
        return [next((c[k] for k in ("text", "number", "flag") if c[k] is not None), None) for c in row]

    assert values(rows[0]) == [" padded ", None, "20240101", "in runs", 1.5, False, 2.0, None, None]
    assert values(rows[1]) == [None] * 9
    assert values(rows[2]) == [None, None, "2024-01-01 00:00:00", "2024-01-01 18:00:00", None, "2024-01-01 00:00:00", None, None, None]
    assert values(rows[3]) == [None, None, "45.5", None, None, None, None, None, "past the headers"]


@pytest.fixture(scope="module")
def rows(spark):
    crew = HEADER + inline("E1", 'crew "A"') + inline("F1", "open_folder")
    books = {
        "a": workbook({
            1: crew,
            2: inline("A2", "u") + inline("B2", "/m/a") + '<c r="E2"><v>3</v></c>' + inline("F2", "open"),
            4: inline("A4", "u") + inline("B4", "\\m\\a\\") + '<c r="E4" t="b"><v>1</v></c>' + inline("D4", "2nd &lt;b&gt;"),
            5: inline("A5", "v") + inline("B5", "/m/b"),
            6: inline("D6", "neither uid nor folder"),
            7: inline("A7", "w"),
            8: inline("A8", "w") + inline("B8", "/m/none"),
        }),
        "b": b"not a workbook",
        "c": b"",
        "d": workbook({}),
    }
    return read_user_metadata(spark.createDataFrame(list(books.items()), "path string, content binary"))


def test_unreadable_workbooks_are_rows(rows):
    found = rows.filter("error IS NOT NULL").orderBy("path").collect()
    assert [tuple(r) for r in found] == [("b", None, None, "unreadable"), ("c", None, None, "unreadable")]
    assert rows.count() == 9


@pytest.mark.parametrize("overwrite, statuses, kept", [
    (False, ["written", "skipped", "skipped"], {"/m/a/metadata/u_user.json": {"date": None, "note": None, 'crew "A"': 3}}),
    (True, ["written", "written", "written"], {
        "/m/a/metadata/u_user.json": {"date": None, "note": "2nd <b>", 'crew "A"': True},
        "/m/b/metadata/v_user.json": {"date": None, "note": None, 'crew "A"': None},
    }),
])
def test_records_keep_every_free_column(spark, tmp_path, rows, overwrite, statuses, kept):
    listing = spark.createDataFrame(
        [("/m/a/metadata", True), ("/m/b/metadata", True), ("/m/b/metadata/v_user.json", False)], "path string, is_dir boolean"
    )
    outcomes = user_sync.workbook_outcomes(rows, listing, overwrite).cache()
    found = outcomes.orderBy("path", "row_idx").collect()
    assert [(r.row_idx, r.status) for r in found[:3]] == list(zip([0, 2, 3], statuses, strict=True))
    assert [r.reason for r in found[3:]] == ["no_uid", "no_folder", "no_metadata", "unreadable", "unreadable"]
    assert [c.name for c in found[0].record] == ["survey_uid", "date", "note", 'crew "A"']
    user_sync.publish_workbook_records(outcomes, overwrite, str(tmp_path))
    files = {f"/{p.relative_to(tmp_path)}": json.loads(p.read_text()) for p in tmp_path.rglob("*.json")}
    assert files == {path: {"survey_uid": path.split("/")[-1][0], **record} for path, record in kept.items()}
