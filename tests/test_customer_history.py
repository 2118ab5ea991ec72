"""Each customer's risk over time."""

from __future__ import annotations

from collections import defaultdict

from renewal_health.jobs import extract_jobs, pool_jobs


def test_risk_history_lists_every_snapshot(spark, small_dir):
    expected = defaultdict(list)
    for r in extract_jobs.build_history(spark, small_dir).collect():
        expected[r["customer_id"]].append((r["data_date"], r["risk_level"], r["risk_score"]))
    got = pool_jobs.customer_risk_history(spark, small_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        entries = sorted(expected[r["customer_id"]])
        assert [tuple(e) for e in r["risk_history"]] == entries
        assert r["snapshots"] == len(entries)
        assert r["weeks_at_risk"] == sum(e[1] in ("高危流失", "中危预警") for e in entries)
