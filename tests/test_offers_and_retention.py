"""Cross-sell offers and retention against plain counting."""

from __future__ import annotations

from collections import Counter
from renewal_health.jobs import extract_jobs, pool_jobs


def test_retention_counts_pairs_of_dates(spark, small_dir):
    history = extract_jobs.build_history(spark, small_dir).select(
        "customer_id", "data_date", "risk_level").collect()
    dates = {r["data_date"] for r in history}
    rows = {(r["customer_id"], r["data_date"]) for r in history}
    customers, present = Counter(), Counter()
    for r in history:
        if r["customer_id"].startswith("ROW-"):
            continue
        for later in dates:
            if later > r["data_date"]:
                key = r["risk_level"], (later - r["data_date"]).days
                customers[key] += 1
                present[key] += (r["customer_id"], later) in rows
    got = {(r["risk_level"], r["days_later"]): (r["customers"], r["present"], r["retention"])
           for r in pool_jobs.risk_retention(spark, small_dir).collect()}
    assert got == {k: (n, present[k], present[k] / n) for k, n in customers.items()}
