"""Results of jobs over a small extract and a few uploads, worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import os
import subprocess
import sys
import tempfile

import pytest

from renewal_health.jobs import extract_jobs, pool_jobs, upload_jobs

JUNE_6, JUNE_13 = dt.date(2026, 6, 6), dt.date(2026, 6, 13)
FIRST_RUN, SECOND_RUN = dt.datetime(2026, 6, 15), dt.datetime(2026, 6, 22)
EXTRACT = ("row_no long, customer_id string, data_date string, industry string, package_products string, "
           "used_products string, use_times string, type_cnt string, renewal_days string, "
           "annual_value string, extracted_at timestamp")
LINES = [
    (1, "QY1", "2026-06-06", "IT", "智能邀约,B", "B", "10", "1", "40", "100", FIRST_RUN),
    (2, "QY1", "2026/6/6", "IT", "", "", "x", "1,5", "40", "300", SECOND_RUN),
    (3, "QY2", "2026-06-13", "IT", "超级聊聊", "", "0", "0", "10", "1e2", FIRST_RUN),
    (4, None, "20260613", " ", "B", "B,C", "7", "2", "80", "50", FIRST_RUN),
    (5, "QY3", "2026-06-13", "Bank", "B", "B", "7", "1", "400", "10", FIRST_RUN),
]
# Made-up uploads: a byte-order mark, a quoted line break, nine lines, no line, no text.
UPLOADS = [
    (1, "﻿customer_id,data_date,使用产品,使用次数\r\nC1,2026-06-06,\"a,b\",NA\r\nC1,2026-06-13,\"a\nb\",3\r\n"),
    (2, "customer_id,note\n" + "".join(f"C{i},n{i}\n" for i in range(9))),
    (3, "customer_id,data_date\n"),
    (4, ""),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="rh-values-")
    spark.createDataFrame(LINES, EXTRACT).write.parquet(f"{path}/usage_extract.parquet")
    at = dt.datetime(2026, 6, 20)
    spark.createDataFrame([(i, f"{i}.csv", at, body) for i, body in UPLOADS],
                          "upload_id long, file_name string, uploaded_at timestamp, body string"
                          ).write.parquet(f"{path}/upload_files.parquet")
    return path


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_repeated_keys_and_batches(spark, folder):
    assert rows(extract_jobs.duplicate_keys(spark, folder)) == {("QY1", JUNE_6, 2)}
    assert rows(extract_jobs.snapshot_batches(spark, folder)) == {
        (JUNE_6, FIRST_RUN, 1, False), (JUNE_6, SECOND_RUN, 1, True), (JUNE_13, FIRST_RUN, 3, False)}


def test_quality_counts(spark, folder):
    found = {(r["field"], r["issue"]): r["lines"]
             for r in extract_jobs.extract_quality_counts(spark, folder).collect()}
    assert len(found) == 1 + 25 + 16
    assert found["*", "lines"] == 5 and found["customer_id", "missing"] == 1
    assert found["industry", "missing"] == 1 and found["used_products", "missing"] == 2
    assert found["use_times", "invalid"] == 1 and found["type_cnt", "invalid"] == 1
    assert found["annual_value", "invalid"] == found["data_date", "invalid"] == 0
    assert found["week_1", "missing"] == 5 and found["week_1", "invalid"] == 0


def test_numbers_by_date(spark, folder):
    levels = {(r["data_date"], r["risk_level"]): r["customers"]
              for r in pool_jobs.risk_distribution_by_date(spark, folder).collect()}
    assert len(levels) == 10
    assert sum(n for (day, _), n in levels.items() if day == JUNE_13) == 2  # QY3 isn't due yet
    changes = pool_jobs.weekly_changes_all_dates(spark, folder).collect()
    assert [tuple(r)[:3] for r in changes] == [(JUNE_13, JUNE_6, 1)]
    idle = {r["product"]: (r["buyers"], r["idle"])
            for r in pool_jobs.idle_product_counts(spark, folder).collect()}
    assert idle == {"简历快读": (0, 0), "智能邀约": (0, 0), "超级聊聊": (1, 1)}


def test_uploads(spark, folder):
    preview = {tuple(r)[:3]: r["value"] for r in upload_jobs.preview_rows(spark, folder).collect()}
    assert len(preview) == 2 * 4 + 8 * 2
    assert preview[1, 1, "使用次数"] == "" and preview[1, 2, "使用产品"] == "a\nb"
    assert preview[2, 8, "note"] == "n7"
    assert rows(upload_jobs.empty_uploads(spark, folder).select("upload_id")) == {(3,), (4,)}
    summary = {r["upload_id"]: tuple(r)[1:] for r in upload_jobs.ingest_summary(spark, folder).collect()}
    assert summary == {
        1: (2, 2, ["customer_id", "data_date", "used_products", "use_times"], True),
        2: (9, 1, ["customer_id"], True), 3: (0, 0, ["customer_id", "data_date"], False),
        4: (0, 0, [], False)}


def test_report_of_each_upload(spark, folder):
    report = {tuple(r)[:4]: r["value"] for r in upload_jobs.auto_report(spark, folder).collect()}
    assert {key[0] for key in report} == {1, 2}
    # The newest date of the first file has one customer, with one product over two lines.
    assert report[1, "kpis", "", "customers"] == 1 and report[1, "kpis", "", "total_uses"] == 3
    assert report[1, "products", "a\nb", "use_times"] == 3
    assert report[2, "kpis", "", "customers"] == 9 and report[2, "segments", "industry/未提供", "customers"] == 9


def test_history_without_a_checkpoint_folder(folder, scratch):
    """A plain session has no shared folder set; the library then uses one of its own."""
    code = ("from renewal_health.session import local_session\n"
            "from renewal_health.jobs.extract_jobs import build_history\n"
            "spark = local_session(2)\n"
            "print(spark.conf.get('spark.checkpoint.dir', None), "
            f"build_history(spark, {folder!r}).count())\n")
    plain = {**os.environ, "SPARK_CONF_DIR": scratch, "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", code], env=plain, capture_output=True, text=True,
                          timeout=300)
    assert "None 4" in done.stdout, done.stderr[-2000:]
