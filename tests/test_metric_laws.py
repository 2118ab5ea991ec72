"""Laws the pool metrics must keep, checked on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from renewal_health.jobs import extract_jobs, pool_jobs
from renewal_health.jobs.common import default_pool

TIER_ORDER = {"普通": 0, "重点": 1, "高价值": 2}


def test_counts_add_up(spark, small_dir):
    pool = default_pool(spark, small_dir)
    n = pool.count()
    risk = pool_jobs.risk_distribution(spark, small_dir).collect()
    assert [r["position"] for r in risk] == [1, 2, 3, 4, 5]
    assert sum(r["customers"] for r in risk) == n
    seg = pool_jobs.segment_breakdowns(spark, small_dir)
    for r in seg.groupBy("field").agg(F.sum("customers").alias("n")).collect():
        assert r["n"] == n
    summary = pool_jobs.pool_summary(spark, small_dir).first()
    assert summary["customers"] == n


def test_products_by_industry_sum_to_products(spark, small_dir):
    total = {r["product"]: (r["use_times"], r["customers"])
             for r in pool_jobs.product_usage(spark, small_dir).collect()}
    split = (pool_jobs.product_usage_by_industry(spark, small_dir).groupBy("product")
             .agg(F.sum("use_times").alias("u"), F.sum("customers").alias("c")).collect())
    assert {r["product"]: (r["u"], r["c"]) for r in split} == total


def test_tiers_rise_with_value(spark, small_dir):
    rows = extract_jobs.build_history(spark, small_dir).select(
        "data_date", "annual_value", "value_tier").collect()
    by_date: dict = {}
    for r in rows:
        by_date.setdefault(r["data_date"], []).append((r["annual_value"], TIER_ORDER[r["value_tier"]]))
    for items in by_date.values():
        items.sort()
        tiers = [t for _, t in items]
        assert tiers == sorted(tiers)


def test_priority_order(spark, small_dir):
    rows = pool_jobs.priority_customers(spark, small_dir).collect()
    keys = [(-r["risk_score"], -r["annual_value"], r["customer_id"]) for r in rows]
    assert keys == sorted(keys)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == min(200, default_pool(spark, small_dir).count())


def test_by_date_rows_equal_latest_rows(spark, small_dir):
    latest = pool_jobs.pool_summary(spark, small_dir).first()
    day = extract_jobs.latest_snapshot(spark, small_dir).first()["data_date"]
    row = pool_jobs.pool_summary_by_date(spark, small_dir).filter(F.col("data_date") == day).first()
    assert tuple(row)[1:] == tuple(latest)


def test_risk_transitions_match_pairs(spark, small_dir):
    history = extract_jobs.build_history(spark, small_dir).select(
        "customer_id", "data_date", "risk_level").collect()
    dates = sorted({r["data_date"] for r in history})
    before = dict(zip(dates[1:], dates[:-1]))
    level = {(r["customer_id"], r["data_date"]): r["risk_level"] for r in history}
    want: dict = {}
    for (cid, day), lvl in level.items():
        if day in before and (cid, before[day]) in level:
            k = (day, level[(cid, before[day])], lvl)
            want[k] = want.get(k, 0) + 1
    got = {(r["data_date"], r["from_level"], r["to_level"]): r["customers"]
           for r in pool_jobs.risk_transitions(spark, small_dir).collect()}
    assert got == want
