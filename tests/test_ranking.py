"""Exact tiers agree with pandas, and places of lines with counting."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from renewal_health.operators import ranking
from renewal_health.operators.numbering import with_invented_ids


def _pandas_tiers(rows):
    df = pd.DataFrame(rows, columns=["id", "g", "v"])
    pct = df.groupby("g")["v"].rank(method="average", pct=True)
    df["tier"] = ["普通" if p <= 0.5 else "重点" if p <= 0.8 else "高价值" for p in pct]
    return dict(zip(df["id"], df["tier"]))


@pytest.mark.parametrize("accuracy", [10_000, 10])
def test_tiers_match_average_rank(spark, monkeypatch, accuracy):
    monkeypatch.setattr(ranking, "SKETCH_ACCURACY", accuracy)
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        g = rnd.choice(["a", "b", "c", "lone"]) if i else "lone2"
        v = float(rnd.choice([rnd.randint(0, 40) * 1000, rnd.random() * 1e5, -5.0, 0.0]))
        rows.append((i, g, v))
    rows += [(5000 + i, "ties", 7.0) for i in range(4)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["id"]: r["value_tier"] for r in
           ranking.with_value_tier(df, ["g"], "v").select("id", "value_tier").collect()}
    assert got == _pandas_tiers(rows)
    assert got[0] == "高价值" and got[5000] == "重点"


def test_places_of_unnamed_lines(spark):
    """Line numbers with gaps, also from 0 and over several blocks, in two sources."""
    rnd = random.Random(2)
    rows = [(source, n, rnd.choice(["c", "", None]))
            for source, size in ((0, 300_000), (1, 70_000)) for n in rnd.sample(range(size), 2_000)]
    rows += [(1, 0, None)] if (1, 0) not in {r[:2] for r in rows} else []
    lines = spark.createDataFrame(rows, "source int, number long, customer_id string").select(
        F.struct("source", "number").alias("position"), "customer_id").repartition(7)
    got = {tuple(r["position"]): r["customer_id"] for r in with_invented_ids(lines).collect()}
    assert len(got) == len(rows)
    for place, (source, number, customer) in enumerate(sorted(rows, key=lambda r: r[:2]), 1):
        assert got[source, number] == (customer or f"ROW-{place}")
