"""Incremental history: commits in any grouping, restarts and streams end equal to
the batch build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from renewal_health.jobs.common import RUN_DATE, main_extract_text
from renewal_health.operators.history import (
    FIRST_LINE_FIELDS, add_parts, build_history, key_parts, merge_lines, merged_keys,
    write_history,
)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_added_parts_equal_one_aggregation(spark):
    """Made-up lines; sums of the last key are too large for a decimal."""
    rows = [(n, "ABC"[n % 3], 0.1 * n if n % 3 < 2 else 6e19, f"p{n % 4}") for n in range(24)]
    lines = spark.createDataFrame(rows, "position long, customer_id string, v double, p string").select(
        "position", "customer_id", F.lit(dt.date(2026, 8, 1)).alias("data_date"),
        *[F.col("p").alias(c) for c in FIRST_LINE_FIELDS],
        F.array("p").alias("package_products"), F.array(F.lit("x"), "p").alias("used_products"),
        *[F.col("v").alias(c) for c in (
            "use_times", "coverage", "two_week_trend", "max_cnt", "type_cnt", "use_period",
            "max_success_day", "renewal_days", "annual_value", "idle_high_value")])
    parts = [key_parts(lines.filter(F.col("position") % 5 == k)) for k in range(5)]
    total = parts[4]
    for part in parts[:4]:
        total = add_parts(total, part)
    assert _same(merged_keys(total), merge_lines(lines))


def test_stored_keys_are_not_dealt_out_again(spark, scratch):
    """Rows read by date are written by the tasks that read them: one file for each of them."""
    spark.range(100).selectExpr("concat('C', id) AS customer_id", "date'2026-06-06' AS data_date"
                                ).repartition(3).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows").repartition(3)
    write_history(rows, f"{scratch}/kept", by_date=True)
    write_history(rows, f"{scratch}/dealt")
    assert [len(spark.read.parquet(f"{scratch}/{t}").inputFiles()) for t in ("kept", "dealt")] == [3, 1]
