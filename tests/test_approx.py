"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from renewal_health.jobs import extract_jobs


def test_customers_by_date_within_two_percent(spark, small_dir):
    approx = {r["data_date"]: r["customers"]
              for r in extract_jobs.approx_customers_by_date(spark, small_dir).collect()}
    exact = {r["data_date"]: r["n"] for r in extract_jobs.build_history(spark, small_dir)
             .groupBy("data_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.02 * n, (d, approx[d], n)


def test_dimension_cardinality(spark, small_dir):
    history = extract_jobs.build_history(spark, small_dir)
    got = {(r["data_date"], r["field"]): r["distinct_values"]
           for r in extract_jobs.approx_dimension_cardinality(spark, small_dir).collect()}
    for field in ("industry", "company_size", "renewal_type", "active_type"):
        for r in history.groupBy("data_date").agg(F.count_distinct(field).alias("n")).collect():
            n = r["n"]
            est = got[(r["data_date"], field)]
            assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_approx_tiers_rarely_differ(spark, small_dir):
    exact = extract_jobs.value_tier(spark, small_dir)
    approx = extract_jobs.approx_value_tier(spark, small_dir).withColumnRenamed("value_tier", "a")
    j = exact.join(approx, ["customer_id", "data_date"])
    assert j.count() == exact.count()
    assert j.filter(F.col("value_tier") != F.col("a")).count() <= 0.02 * j.count()
