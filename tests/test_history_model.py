"""The history build against a plain merge of its lines."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from renewal_health.jobs.common import RUN_DATE, main_extract_text
from renewal_health.jobs import extract_jobs
from renewal_health.operators import metrics
from renewal_health.operators.history import MERGED_COLUMNS, build_history
from renewal_health.operators.lines import featured_lines
from tests import rules_model

def main_extract_text_schema(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return main_extract_text(spark, folder).drop("extracted_at").schema.fields


def _lines(text):
    return [r.asDict() for r in featured_lines(text, RUN_DATE).collect()]


def _compare(spark_rows, model_df):
    model = {(r["customer_id"], r["data_date"]): r for r in model_df.to_dict("records")}
    assert len(spark_rows) == len(model)
    for r in spark_rows:
        m = model[(r["customer_id"], r["data_date"])]
        for c in MERGED_COLUMNS + ("value_tier",):
            a, b = r[c], m[c]
            if isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (c, r, m)
            elif isinstance(b, list):
                assert list(a) == b, (c, a, b)
            else:
                assert a == b, (c, a, b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_model(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    text = main_extract_text(spark, path).drop("extracted_at")
    _compare(build_history(text, RUN_DATE).collect(), rules_model.merged(_lines(text)))


def test_stored_history_keys_unique_and_in_range(spark, small_dir):
    h = extract_jobs.build_history(spark, small_dir)
    n = h.count()
    assert h.select("customer_id", "data_date").distinct().count() == n
    bad = h.filter((F.col("coverage") < 0) | (F.col("coverage") > 1)
                   | (F.col("risk_score") < 4) | (F.col("risk_score") > 75))
    assert bad.isEmpty()


def test_repartitioning_changes_nothing(spark, small_dir):
    text = main_extract_text(spark, small_dir).drop("extracted_at")
    a = build_history(text, RUN_DATE)
    b = build_history(text.repartition(3, "industry").sortWithinPartitions(F.rand(7)), RUN_DATE)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_extreme_numbers_pass_through(spark):
    # Made-up lines with the largest numbers that still read as valid.
    rows = [(i, "C1", "2026-06-13", "A", "a|b", "a", value, "40", value)
            for i, value in enumerate(["1e30", "5", "1e25"])]
    names = ["position", "customer_id", "data_date", "industry", "package_products",
             "used_products", "use_times", "renewal_days", "week_7"]
    columns = [f.name for f in main_extract_text_schema(spark)]
    text = spark.createDataFrame(rows, names).select(
        *[F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in columns])
    history = build_history(text, RUN_DATE)
    row = history.first()
    assert math.isclose(row["use_times"], 1e30 + 1e25 + 5, rel_tol=1e-12)
    assert metrics.segment_breakdowns(history).count() == 4
    assert metrics.report_kpis(history).first()["total_uses"] == 2 ** 63 - 1
    assert metrics.product_usage(history).first()["use_times"] == 2 ** 63 - 1
