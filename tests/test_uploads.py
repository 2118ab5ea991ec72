"""Uploaded CSV files: decoding, header mapping and per-file histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from renewal_health.operators.history import build_history
from renewal_health.operators.lines import featured_lines
from renewal_health.sources.uploads import canonical_lines, file_info, parse_csv_text, scan_cells
from tests import rules_model

# Made-up upload bodies for the test: BOM, CRLF, quotes, doubled quotes, line breaks
# inside a field, NA tokens, a short line, blank lines, header-only and empty files.
BODIES = [
    (1, "﻿客户代码,数据日期,购买产品,使用次数,距到期天数,年合同金额\r\n"
        "C1,2026-08-01,\"a,b\",10,20,100\r\n"
        "C2,2026/8/1,\"x \"\"q\"\" y\",NA,,200\r\n"
        "\r\n"
        "C3,20260801,\"l1\nl2\",5\r\n"),
    (2, "Customer ID,Snapshot-Date,年合同金额（元）,renewal_days,备注\n"
        "C1,2026-08-08,300,45,note\nC1,2026-08-08,100,10,\n"),
    (3, "customer_id,data_date\n"),
    (4, ""),
]


def test_parse_csv_text():
    header, data = parse_csv_text(BODIES[0][1])
    assert header[0] == "客户代码"
    assert len(data) == 3
    assert data[0][2] == "a,b"
    assert data[1][2] == 'x "q" y' and data[1][3] is None and data[1][4] is None
    assert data[2][2] == "l1\nl2" and data[2][4] is None and data[2][5] is None
    assert parse_csv_text("a,a,\n1,2,3\n")[0] == ["a", "a.1", "Unnamed: 2"]


def test_cells_and_info(spark):
    files = spark.createDataFrame(BODIES, "upload_id bigint, body string")
    cells = scan_cells(files)
    assert cells.filter(F.col("upload_id") == 1).count() == 3 * 6
    assert cells.filter(F.col("upload_id").isin(3, 4)).isEmpty()
    info = {r["upload_id"]: r for r in file_info(files).collect()}
    assert info[1]["raw_rows"] == 3 and info[1]["readable"]
    assert not info[3]["readable"] and not info[4]["readable"]
    assert info[2]["mapping"]["annual_value"] == "年合同金额（元）"
    assert info[2]["mapping"]["renewal_days"] == "renewal_days"
    assert "renewal_type" not in info[2]["mapping"]


def test_per_file_history_matches_model(spark):
    as_of = dt.date(2026, 6, 20)
    files = spark.createDataFrame(BODIES, "upload_id bigint, body string")
    lines = canonical_lines(files)
    hist = build_history(lines, as_of, scope=("upload_id",)).collect()
    for uid in (1, 2):
        own = featured_lines(lines.filter(F.col("upload_id") == uid), as_of)
        model = rules_model.merged([r.asDict() for r in own.collect()])
        mine = [r for r in hist if r["upload_id"] == uid]
        assert len(mine) == len(model)
        by_key = {(m["customer_id"], m["data_date"]): m for m in model.to_dict("records")}
        for r in mine:
            m = by_key[(r["customer_id"], r["data_date"])]
            assert list(r["package_products"]) == m["package_products"]
            assert r["value_tier"] == m["value_tier"]
    # File 1 has no repeated key: its lists keep their order; file 2 merges C1.
    c1 = [r for r in hist if r["upload_id"] == 2]
    assert len(c1) == 1 and c1[0]["use_times"] == 0.0 and c1[0]["renewal_days"] == 10.0


def test_long_cells_and_open_quotes_keep_the_file():
    long = "x" * 200_000
    assert parse_csv_text(f"a,b\n1,{long}\n2,3\n")[1] == [["1", long], ["2", "3"]]
    header, data = parse_csv_text('a,b\n1,"never closed\n' + "2,3\n" * 50_000)
    assert header == ["a", "b"] and len(data) == 1 and data[0][0] == "1"
