"""Uploaded CSV files stored as whole-file text (upload_id, file_name, body).

Each file carries its own header line, so files cannot go through one CSV scan
with a shared schema. The per-file decoding (quotes, line breaks inside fields,
byte-order mark, null tokens) runs in `mapInPandas` on the executors, one Arrow
batch of files at a time; everything after decoding is ordinary Spark work.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewal_health.config import FIELDS
from renewal_health.sources.headers import match_headers

# Cell texts read as missing values (the null tokens of common spreadsheet exports).
NULL_TOKENS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])

CELL_SCHEMA = "upload_id bigint, line_no int, column string, value string"
INFO_SCHEMA = ("upload_id bigint, headers array<string>, raw_rows bigint, readable boolean, "
               "mapping map<string,string>")
LINE_SCHEMA = ("upload_id bigint, position bigint, "
               + ", ".join(f"{f} string" for f in FIELDS))


def unique_headers(names: list[str]) -> list[str]:
    """Header names made unique: an empty name becomes 'Unnamed: i', and a repeated
    name gets '.1', '.2', ... in order of appearance."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for i, raw in enumerate(names):
        name = raw if raw != "" else f"Unnamed: {i}"
        if name in seen:
            k = seen[name]
            candidate = f"{name}.{k}"
            while candidate in seen:
                k += 1
                candidate = f"{name}.{k}"
            seen[name] = k + 1
            seen[candidate] = 1
            name = candidate
        else:
            seen[name] = 1
        out.append(name)
    return out


def parse_csv_text(body: str | None, limit: int | None = None
                   ) -> tuple[list[str] | None, list[list[str | None]]]:
    """(header, data lines) of one CSV text; header None when the text has none. With a
    limit, reading stops after so many data lines.

    A leading byte-order mark is dropped; LF or CRLF ends lines; double-quoted fields
    may hold delimiters, line breaks and doubled quotes; empty lines are skipped.
    Cells are kept as written, except null tokens and empty cells, which become
    None; cells may be of any length; short lines are padded with None, surplus cells are dropped.
    """
    if body is None:
        return None, []
    csv.field_size_limit(max(csv.field_size_limit(), len(body) + 1))
    text = body[1:] if body.startswith("\ufeff") else body
    try:
        lines = filter(None, csv.reader(io.StringIO(text, newline=""), strict=False))
        rows = list(islice(lines, None if limit is None else limit + 1))
    except csv.Error:
        return None, []
    if not rows:
        return None, []
    header = unique_headers(rows[0])
    width = len(header)
    data = []
    for r in rows[1:]:
        cells = [None if c in NULL_TOKENS else c for c in r[:width]]
        cells += [None] * (width - len(cells))
        data.append(cells)
    return header, data


def _cells(batches: Iterator[pd.DataFrame], limit: int | None) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, lines, cols, vals = [], [], [], []
        for uid, body in zip(pdf["upload_id"], pdf["body"]):
            header, data = parse_csv_text(body, limit)
            if header is None:
                continue
            for n, cells in enumerate(data, start=1):
                for h, v in zip(header, cells):
                    ids.append(uid)
                    lines.append(n)
                    cols.append(h)
                    vals.append(v)
        yield pd.DataFrame({"upload_id": pd.Series(ids, dtype="int64"),
                            "line_no": pd.Series(lines, dtype="int32"),
                            "column": pd.Series(cols, dtype="object"),
                            "value": pd.Series(vals, dtype="object")})


def _info(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for uid, body in zip(pdf["upload_id"], pdf["body"]):
            header, data = parse_csv_text(body)
            mapping = match_headers(header) if header else {}
            rows.append({
                "upload_id": uid, "headers": header or [], "raw_rows": len(data),
                "readable": bool(header) and len(data) > 0,
                "mapping": {f: h for f, h in mapping.items() if h is not None},
            })
        yield pd.DataFrame({
            "upload_id": pd.Series([r["upload_id"] for r in rows], dtype="int64"),
            "headers": pd.Series([r["headers"] for r in rows], dtype="object"),
            "raw_rows": pd.Series([r["raw_rows"] for r in rows], dtype="int64"),
            "readable": pd.Series([r["readable"] for r in rows], dtype="bool"),
            "mapping": pd.Series([r["mapping"] for r in rows], dtype="object")})


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out: dict[str, list] = {"upload_id": [], "position": []}
        out.update({f: [] for f in FIELDS})
        for uid, body in zip(pdf["upload_id"], pdf["body"]):
            header, data = parse_csv_text(body)
            if not header:
                continue
            mapping = match_headers(header)
            index = {h: i for i, h in enumerate(header)}
            src = {f: index.get(mapping[f]) if mapping[f] is not None else None for f in FIELDS}
            for n, cells in enumerate(data, start=1):
                out["upload_id"].append(uid)
                out["position"].append(n)
                for f in FIELDS:
                    i = src[f]
                    out[f].append(cells[i] if i is not None else None)
        yield pd.DataFrame({
            "upload_id": pd.Series(out["upload_id"], dtype="int64"),
            "position": pd.Series(out["position"], dtype="int64"),
            **{f: pd.Series(out[f], dtype="object") for f in FIELDS}})


def _bodies(files: DataFrame) -> DataFrame:
    return files.select(F.col("upload_id").cast("bigint"), "body")


def scan_cells(files: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per (upload_id, data line, header column) with the raw cell text, of the
    first `limit` data lines if given."""
    return _bodies(files).mapInPandas(partial(_cells, limit=limit), CELL_SCHEMA)


def file_info(files: DataFrame) -> DataFrame:
    """Per file: its unique headers, data-line count, readability and header mapping
    (canonical field -> header, mapped fields only)."""
    return _bodies(files).mapInPandas(_info, INFO_SCHEMA)


def canonical_lines(files: DataFrame) -> DataFrame:
    """Each data line of each file projected onto the 17 fields by that file's own
    header mapping; position is the line's number in its file. Week columns are
    absent (null)."""
    lines = _bodies(files).mapInPandas(_lines, LINE_SCHEMA)
    return lines.select("upload_id", "position", *FIELDS,
                        *[F.lit(None).cast("string").alias(f"week_{i}") for i in range(1, 9)])
