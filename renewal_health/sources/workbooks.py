"""Spreadsheet workbooks (.xlsx): first sheet, row one as header.

Workbooks come from a folder, listed with Spark's `binaryFile` source, or from a table's
binary column. Each is decoded on an executor (`mapInPandas`) with the standard library's
zipfile and XML parser: shared and inline strings, sparse cells, booleans and
date-formatted serial numbers. Sheets are read row by row. The result has the same layout as uploaded CSV files, so the
same mapping and history steps apply.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zlib
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.config import FIELDS, WEEK_FIELDS
from renewal_health.sources.headers import match_headers
from renewal_health.sources.uploads import NULL_TOKENS, unique_headers

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# What a damaged workbook raises while it is decoded.
_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError,
           ET.ParseError, LookupError, AttributeError, ValueError, OverflowError)
UNREADABLE = "unreadable"
NO_DATA_ROWS = "no data rows"


def _tag(name: str) -> str:
    return f"{{{_NS['m']}}}{name}"


def _elements(z: zipfile.ZipFile, path: str, name: str) -> Iterator[ET.Element]:
    """The elements of one name in a part of the workbook, each dropped after use."""
    with z.open(path) as part:
        events = ET.iterparse(part, ("start", "end"))
        _, root = next(events)
        for event, node in events:
            if event == "end" and node.tag == _tag(name):
                yield node
                root.clear()
                node.clear()


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node: ET.Element) -> str:
    """The text of a string as it is shown: plain or in runs, without phonetic hints."""
    return "".join(t.text or "" for part in (node, *node.findall("m:r", _NS))
                   for t in part.findall("m:t", _NS))


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, dt.datetime]:
    """Path of the first sheet, and the day that the workbook's dates count from."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    settings = wb.find("m:workbookPr", _NS)
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    day_0 = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}", day_0
    return "xl/worksheets/sheet1.xml", day_0


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in st.findall("m:numFmts/m:numFmt", _NS)}
    out = set()
    for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fid, "")).lower()
        if fid in _DATE_FORMAT_IDS or (fid in custom and re.search(r"[yd]|m{1,2}(?!s)", code)):
            out.add(i)
    return out


def _number_text(v: str) -> str:
    """A number in plain digits, without exponent or closing zeros."""
    try:
        text = format(Decimal(v), "f")
    except InvalidOperation:
        return v
    return text.rstrip("0").rstrip(".") if "." in text else text


def read_first_sheet(data: bytes) -> list[list[str | None]]:
    """The first sheet of an .xlsx workbook as rows of cell texts (None if empty)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in _elements(z, "xl/sharedStrings.xml", "si")]
        dates = _date_styles(z)
        path, day_0 = _first_sheet(z)

        def cell_text(c: ET.Element) -> str | None:
            kind = c.get("t", "n")
            if kind == "inlineStr":
                inline = c.find("m:is", _NS)
                return None if inline is None else _text(inline)
            v = c.findtext("m:v", None, _NS)
            if not v:
                return None
            if kind == "s":
                return shared[int(v)]
            if kind == "b":
                return "True" if v == "1" else "False"
            if kind != "n":
                return v
            if int(c.get("s", "0")) in dates:
                return (day_0 + dt.timedelta(days=float(v))).date().isoformat()
            return _number_text(v)

        rows: dict[int, dict[int, str | None]] = {}
        for row in _elements(z, path, "row"):
            place = int(row.get("r")) - 1 if row.get("r") else len(rows)
            rows[place] = {_column_index(c.get("r")) if c.get("r") else i: cell_text(c)
                           for i, c in enumerate(row.findall("m:c", _NS))}
    if not rows:
        return []
    width = max((max(c) + 1 for c in rows.values() if c), default=0)
    return [[rows[i].get(j) for j in range(width)] for i in sorted(rows)]


def read_table(content: bytes | None) -> tuple[list[str], list[list[str | None]], str | None]:
    """(headers, data rows, problem) of a workbook's first sheet; null tokens become None.

    problem is None, UNREADABLE or NO_DATA_ROWS. Rows without any text are left out.
    """
    try:
        grid = read_first_sheet(bytes(content or b""))
    except _DAMAGE:
        return [], [], UNREADABLE
    grid = [row for row in grid if any(v not in (None, "") for v in row)]
    if not grid:
        return [], [], NO_DATA_ROWS
    headers = unique_headers([h or "" for h in grid[0]])
    rows = [[None if v in NULL_TOKENS else v for v in row] for row in grid[1:]]
    return headers, rows, None if rows else NO_DATA_ROWS


def _cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for book, content in zip(batch["book"], batch["content"]):
            headers, rows, _ = read_table(content)
            yield pd.DataFrame(
                [(book, n, header, value) for n, row in enumerate(rows, start=1)
                 for header, value in zip(headers, row)],
                columns=["book", "line_no", "column", "value"])


def workbook_cells(books: DataFrame, id_col: str) -> DataFrame:
    """(id_col, line_no, column, value) for each data row and header of `books`, a table
    with the bytes of each workbook in `content`."""
    kind = books.schema[id_col].dataType.simpleString()
    cells = books.select(F.col(id_col).alias("book"), "content").mapInPandas(
        _cells, f"book {kind}, line_no int, column string, value string")
    return cells.withColumnRenamed("book", id_col)


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Cells (path, line_no, column, value) of every .xlsx workbook under folder."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder))
    return workbook_cells(files, "path")


def _problems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"workbook_id": batch["workbook_id"],
                            "reason": [read_table(c)[2] for c in batch["content"]]})


def workbook_problems(books: DataFrame) -> DataFrame:
    """(workbook_id, reason) of the workbooks that give no lines."""
    found = books.select("workbook_id", "content").mapInPandas(
        _problems, "workbook_id bigint, reason string")
    return found.filter(F.col("reason").isNotNull())


def _field_headers(headers: list[str], fields, sources) -> dict[str, str | None]:
    """The header of each field: as confirmed by the uploader, else by resemblance."""
    if fields is None or not len(fields):
        return match_headers(headers)
    return dict(zip(fields, sources))


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = (*FIELDS, *WEEK_FIELDS)
    for batch in batches:
        for book in batch.itertuples(index=False):
            headers, rows, _ = read_table(book.content)
            mapping = _field_headers(headers, book.fields, book.sources)
            place = {header: i for i, header in enumerate(headers)}
            places = [place.get(mapping.get(name)) for name in names]
            yield pd.DataFrame(
                [(book.workbook_id, book.run_date, n,
                  *[None if i is None else row[i] for i in places])
                 for n, row in enumerate(rows, start=1)],
                columns=["workbook_id", "run_date", "position", *names])


def workbook_lines(books: DataFrame) -> DataFrame:
    """Each data row projected onto the canonical fields and weeks, as text.

    books: workbook_id, run_date, content and mapping, a list of (field, header) that alone
    decides if it is not empty; the last entry of a field counts.
    """
    text = ", ".join(f"{name} string" for name in (*FIELDS, *WEEK_FIELDS))
    return books.select("workbook_id", "run_date", "content", F.col("mapping.field").alias("fields"),
                        F.col("mapping.header").alias("sources")).mapInPandas(
        _lines, f"workbook_id bigint, run_date date, position bigint, {text}")
