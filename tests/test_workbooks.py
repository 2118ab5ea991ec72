"""Workbook decoding: shared strings, sparse cells, booleans and date-formatted serials."""

from __future__ import annotations

import base64
import datetime as dt
import io
import os
import zipfile

from renewal_health.jobs import workbook_jobs
from renewal_health.sources.workbooks import read_first_sheet, scan_workbooks

# A hand-written two-sheet workbook (made up for the test); only the first sheet counts.
_FILES = {
    "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
    "xl/workbook.xml": (
        '<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="A" sheetId="1" r:id="rId7"/><sheet name="B" sheetId="2" r:id="rId8"/></sheets></workbook>'),
    "xl/_rels/workbook.xml.rels": (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId8" Target="worksheets/sheet2.xml" Type="ws"/>'
        '<Relationship Id="rId7" Target="worksheets/data.xml" Type="ws"/></Relationships>'),
    "xl/sharedStrings.xml": (
        '<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        '<si><t>客户代码</t></si><si><t>数据日期</t></si><si><r><t>使用</t></r><r><t>次数</t></r></si>'
        '<si><t>C1</t></si><si><t>NA</t></si></sst>'),
    "xl/styles.xml": (
        '<?xml version="1.0"?><styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        '<numFmts><numFmt numFmtId="164" formatCode="yyyy/m/d"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>'),
    "xl/worksheets/data.xml": (
        '<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" s="1"><v>46249</v></c><c r="D2"><v>12</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>C2</t></is></c><c r="B4" s="2"><v>46250</v></c>'
        '<c r="C4" t="b"><v>1</v></c><c r="D4" t="s"><v>4</v></c></row>'
        '</sheetData></worksheet>'),
    "xl/worksheets/sheet2.xml": (
        '<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        '<sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>'),
}


def _workbook(files: dict[str, str] = _FILES) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_read_first_sheet():
    grid = read_first_sheet(_workbook())
    assert grid[0] == ["客户代码", "数据日期", None, "使用次数"]
    assert grid[1] == ["C1", "2026-08-15", None, "12"]
    # Row 3 is absent from the sheet; absent rows are not rows.
    assert grid[2] == ["C2", "2026-08-16", "True", "NA"]
    assert len(grid) == 3


def test_scan_workbooks(spark, scratch):
    with open(os.path.join(scratch, "book.xlsx"), "wb") as fh:
        fh.write(_workbook())
    cells = {(r["line_no"], r["column"]): r["value"] for r in scan_workbooks(spark, scratch).collect()}
    assert cells[(1, "数据日期")] == "2026-08-15"
    assert cells[(2, "客户代码")] == "C2"
    assert cells[(2, "使用次数")] is None
    assert cells[(2, "Unnamed: 2")] == "True"
    assert len(cells) == 8


def test_histories_and_problems(spark, scratch):
    book = base64.b64encode(_workbook()).decode()
    uploaded = dt.datetime(2026, 9, 1, 12)
    confirmed = [("customer_id", "数据日期"), ("customer_id", "客户代码"), ("use_times", "使用次数"),
                 ("week_5", "使用次数"), ("industry", None), ("city_tier", "missing")]
    rows = [(1, uploaded, book, []), (2, uploaded, book, confirmed), (3, uploaded, book[:400], []),
            (4, uploaded, "no workbook", []), (5, None, None, None)]
    spark.createDataFrame(rows, "workbook_id bigint, uploaded_at timestamp, content_base64 string, "
                          "mapping array<struct<field:string,header:string>>").write.parquet(
        f"{scratch}/upload_workbooks.parquet")
    history = {(r["workbook_id"], r["customer_id"]): r
               for r in workbook_jobs.ingest_workbooks(spark, scratch).collect()}
    assert set(history) == {(1, "C1"), (1, "C2"), (2, "C1"), (2, "C2")}
    assert history[1, "C1"]["data_date"] == dt.date(2026, 8, 15)
    assert history[2, "C1"]["data_date"] == dt.date(2026, 9, 1)  # the mapping names no date
    assert history[1, "C1"]["use_times"] == history[2, "C1"]["use_times"] == 12
    assert history[1, "C1"]["two_week_trend"] == 0 != history[2, "C1"]["two_week_trend"]
    problems = {r["workbook_id"]: r["reason"]
                for r in workbook_jobs.empty_workbooks(spark, scratch).collect()}
    assert problems == dict.fromkeys((3, 4, 5), "unreadable")


def test_phonetic_text_and_the_1904_calendar():
    """Hints on how to read a word aren't part of it; days may count from 1904."""
    files = dict(_FILES)
    files["xl/workbook.xml"] = files["xl/workbook.xml"].replace("<sheets>", '<workbookPr date1904="1"/><sheets>')
    files["xl/sharedStrings.xml"] = files["xl/sharedStrings.xml"].replace(
        "<si><t>C1</t></si>", '<si><r><t>東</t></r><r><t>京</t></r><rPh sb="0" eb="2"><t>トウキョウ</t></rPh></si>')
    files["xl/worksheets/data.xml"] = files["xl/worksheets/data.xml"].replace("46249", "44787.75")
    grid = read_first_sheet(_workbook(files))
    assert grid[1] == ["東京", "2026-08-15", None, "12"]
