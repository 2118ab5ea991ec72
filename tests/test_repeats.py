"""Lines with a key of their own are told apart and not shuffled; results stay the same."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from renewal_health.jobs.common import RUN_DATE, main_extract_text, main_history
from renewal_health.jobs.conform_jobs import conform_extracts, conformed_text
from renewal_health.operators.history import (
    add_parts, build_history, build_large_history, key_parts, merged_keys, text_parts,
)
from renewal_health.operators.lines import featured_lines
from renewal_health.operators.repeats import split_repeats


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_no_row_of_a_repeated_key_is_single(spark):
    """Made-up keys: every tenth occurs twice, one 500 times, null twice."""
    ids = spark.range(20_000).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))
    rows = ids.unionAll(ids.filter("v % 10 = 0")).unionAll(
        spark.range(500).selectExpr("'group'", "id")).unionAll(spark.range(2).selectExpr("null", "id"))
    parts = split_repeats(rows, ["k"], {"v": F.col("v")})
    single, shared = parts.single.collect(), parts.shared.collect()
    assert len(single) + len(shared) == rows.count()
    assert all(r["k"] is not None and r["k"] != "group" and r["v"] % 10 for r in single)
    assert len(single) > 0.9 * 18_000
    assert parts.repeated.count() == 2_000 + 2
    assert parts.values.count() == 18_000


@pytest.mark.parametrize("lines", ["true", "position % 97 = 0"])
def test_large_build_equals_the_plain_one(spark, small_dir, lines):
    text = main_extract_text(spark, small_dir).drop("extracted_at").filter(lines)
    large = build_large_history(text, RUN_DATE)
    assert large.count() and _same(large, build_history(text, RUN_DATE))
    assert _same(merged_keys(text_parts(text, RUN_DATE)),
                 merged_keys(key_parts(featured_lines(text, RUN_DATE))))


def _written_to_shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_single_lines_are_not_shuffled_by_key(spark, small_dir):
    text = main_extract_text(spark, small_dir).drop("extracted_at")
    plan = build_large_history(text, RUN_DATE)._jdf.queryExecution().executedPlan().toString()
    assert "customer_id" not in _written_to_shuffles(plan)
    lines = featured_lines(text, RUN_DATE)
    earlier, later = (key_parts(lines.filter(f"position % 2 = {k}")) for k in (0, 1))
    assert _same(merged_keys(add_parts(earlier, later)), merged_keys(key_parts(lines)))


@pytest.fixture()
def hints(spark, monkeypatch):
    """The names of all hints given to data frames during a test."""
    frame, names = type(spark.range(1)), []
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, name, *more: (
        names.append(name), hint(df, name, *more))[1])
    return names


def test_conformed_history_is_written_where_its_lines_are_read(spark, small_dir, hints):
    folder = f"{small_dir}/."  # written like this, it has no stored history yet
    stored = conform_extracts(spark, folder)
    assert "rebalance" not in hints
    assert _same(stored, build_history(conformed_text(spark, folder), RUN_DATE))


def test_main_history_is_written_where_its_lines_are_read(spark, small_dir, hints):
    day = dt.date(2026, 6, 21)  # a run date without a stored history
    stored = main_history(spark, small_dir, day)
    text = main_extract_text(spark, small_dir).drop("extracted_at")
    assert "rebalance" not in hints
    assert _same(stored, build_history(text, day))
