"""Value changes, weekly series, restatements, reconciliation and merged uploads against
plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F
from renewal_health.jobs import conform_jobs, extract_jobs, pool_jobs, upload_jobs, workbook_jobs
from renewal_health.operators.history import HISTORY_COLUMNS, build_history
from renewal_health.operators.reconcile import reconcile_extracts, unmatched_lines
from renewal_health.operators.restatements import report_restatements
from renewal_health.operators.use_series import weekly_use_series
from renewal_health.operators.value_changes import contract_value_changes
from renewal_health.sources.extracts import spread
from tests.rules_model import number, snapshot, tier

DAYS = [dt.date(2026, 6, 6) + dt.timedelta(7 * k) for k in range(3)]


def test_value_changes_by_hand(spark):
    values = [("A", 0, 100.0), ("A", 1, 150.0), ("A", 2, 120.0),  # grows, then shrinks
              ("B", 0, 40.0), ("B", 2, 60.0),                     # lost, then won again
              ("C", 0, 0.0), ("C", 1, 30.0), ("C", 2, 0.0),       # unclear both times
              ("ROW-7", 1, 999.0)]
    history = spark.createDataFrame([(c, DAYS[d], v) for c, d, v in values],
                                    "customer_id string, data_date date, annual_value double")
    got = {tuple(r) for r in contract_value_changes(history).collect()}
    assert got == {(DAYS[1], DAYS[0], 140.0, 0.0, 50.0, 0.0, 40.0, 30.0, 180.0, 150 / 140),
                   (DAYS[2], DAYS[1], 180.0, 60.0, 0.0, 30.0, 0.0, -30.0, 180.0, 150 / 180)}
    assert contract_value_changes(history.limit(0)).count() == 0


def test_value_changes_add_up(spark, small_dir):
    rows = pool_jobs.contract_value_changes(spark, small_dir).orderBy("data_date").collect()
    assert len(rows) == extract_jobs.snapshot_dates(spark, small_dir).count() - 1
    for r, after in zip(rows, rows[1:] + [None]):
        total = r["opening"] + r["won"] + r["grown"] - r["shrunk"] - r["lost"] + r["unclear"]
        assert math.isclose(total, r["closing"], rel_tol=1e-9)
        assert after is None or after["opening"] == r["closing"]


def test_restatements_equal_reports_of_their_day(spark, small_dir):
    """Each revision is what a history of only the lines known by then gives."""
    got = {(r["data_date"], r["batch_day"]): r
           for r in extract_jobs.report_restatements(spark, small_dir).collect()}
    numbers = lambda r: (r["customers"], r["high_risk"], r["upsell"], r["avg_coverage"])
    last = {}
    for (day, batch), r in sorted(got.items()):
        assert r["revision"] == (last[day]["revision"] + 1 if day in last else 1)
        last[day] = r
    assert {day: numbers(r) for day, r in last.items()} == {
        r["data_date"]: numbers(r) for r in pool_jobs.pool_summary_by_date(spark, small_dir).collect()}
    batches = sorted({batch for _, batch in got})
    known_by = batches[len(batches) // 2]
    text = extract_jobs.main_extract_text(spark, small_dir).filter(
        F.to_date("extracted_at") <= F.lit(known_by)).drop("extracted_at")
    early = pool_jobs.M.pool_summary(build_history(text, extract_jobs.RUN_DATE), by=("data_date",),
                                     cond=F.col("renewal_days") <= 90).collect()
    assert {r["data_date"]: numbers(r) for r in early} == {
        day: numbers(r) for (day, batch), r in sorted(got.items()) if batch <= known_by}


def test_restatement_of_an_empty_pool(spark):
    rows = [("A", DAYS[0], DAYS[1], 400.0, 0.5), ("A", DAYS[0], DAYS[2], 10.0, 1.0)]
    lines = spark.createDataFrame(rows, "customer_id string, data_date date, batch_day date, "
                                        "renewal_days double, coverage double").withColumns(
        {"type_cnt": F.lit(1.0), "idle_high_value": F.lit(0), "two_week_trend": F.lit(1e300)})
    assert {tuple(r) for r in report_restatements(lines).collect()} == {
        (DAYS[0], DAYS[1], 1, 0, 0, 0, 0.0), (DAYS[0], DAYS[2], 2, 1, 1, 0, 0.75)}


def test_reconciliation_covers_every_line(spark, small_dir):
    found = conform_jobs.reconcile_extracts(spark, small_dir)
    assert found.groupBy("customer_id", "data_date").count().filter("count > 1").isEmpty()
    assert {r[0] for r in found.select("found_in").distinct().collect()} >= {"both", "main"}
    reasons = conform_jobs.unmatched_extract_lines(spark, small_dir)
    missing = spark.read.parquet(f"{small_dir}/usage_extract.parquet").filter(
        "coalesce(customer_id, '') = ''").count()
    assert reasons.filter("source = 'usage_extract' AND reason = 'no_customer'").count() == missing


def test_merged_uploads(spark, small_dir):
    want = {}
    for source, table, key, history in (
            ("file", "upload_files", "upload_id", upload_jobs.ingest_upload_files),
            ("workbook", "upload_workbooks", "workbook_id", workbook_jobs.ingest_workbooks)):
        times = {r[0]: r[1] for r in spark.read.parquet(f"{small_dir}/{table}.parquet")
                 .select(key, "uploaded_at").collect()}
        for r in history(spark, small_dir).collect():
            if not r["customer_id"].startswith("ROW-"):
                rank = times[r[key]], source, r[key]
                place = r["customer_id"], r["data_date"]
                if place not in want or want[place][0] < rank:
                    want[place] = rank, r
    values = defaultdict(list)
    for (_, day), (_, r) in want.items():
        values[day].append(r["annual_value"])
    values = {day: sorted(v) for day, v in values.items()}
    got = workbook_jobs.merge_uploads(spark, small_dir).collect()
    assert len(got) == len(want)
    for r in got:
        rank, row = want[r["customer_id"], r["data_date"]]
        assert (r["source"], r["source_id"]) == rank[1:]
        assert r["value_tier"] == tier(r["annual_value"], values[r["data_date"]])
        assert all(r[c] == row[c] for c in HISTORY_COLUMNS if c != "value_tier")


def test_scan_with_splits_for_half_of_the_slots_is_not_moved(spark):
    slots = spark.sparkContext.defaultParallelism
    enough = spark.range(0, 100, 1, slots // 2)
    assert spread(enough).rdd.getNumPartitions() == slots // 2
    assert spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == slots
