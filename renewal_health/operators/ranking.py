"""Exact value tiers without sorting a snapshot.

A tier ends at some percentile of the contract values. A quantile sketch gives two values
that enclose it, a few thousandths of the rows apart. Rows outside are only counted, so that
just the distinct values between the two are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_health.config import TIER_CUTS, TIER_HIGH, TIER_KEY, TIER_STANDARD
from renewal_health.session import written

# A sketch's value may be off by one row in so many.
SKETCH_ACCURACY = 10_000


def tier_cutoffs(rows: DataFrame, groups: list[str], value: str = "annual_value") -> DataFrame:
    """Per group, the largest values still inside the two lower tiers (null if none is).

    With ties sharing their mean rank, a value with t ties and c rows at or below it has
    percentile p = (2c - t + 1) / (2n). It rises with the value, so each tier is a range.
    The result, one row per group, is written: joins with it leave large tables in place.
    """
    v = F.col(value)
    around = [min(1.0, max(0.0, cut + side * 2 / SKETCH_ACCURACY))
              for cut in TIER_CUTS for side in (-1, 1)]
    edges = written(rows.groupBy(*groups).agg(
        F.percentile_approx(value, around, SKETCH_ACCURACY).alias("_edges")), "tier-edges")
    low, low_end, high, high_end = (F.col("_edges")[i] for i in range(4))
    near = v.between(low, low_end) | v.between(high, high_end)
    # Zones without single values: 0 below both cuts, 1 between them, 2 above both.
    zone = F.when(~near, F.when(v < low, 0).when(v < high, 1).otherwise(2))
    counts = rows.join(edges, groups).groupBy(
        *groups, zone.alias("_zone"), F.when(near, v).alias("_value")).agg(
        F.max(value).alias("_last"), F.count("*").alias("_ties"))
    whole = Window.partitionBy(*groups)
    up_to = whole.orderBy("_last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(*groups, "_zone", "_last", F.sum("_ties").over(whole).alias("_n"),
                           (2 * F.sum("_ties").over(up_to) - F.col("_ties") + 1).alias("_m"))
    single = F.col("_zone").isNull()
    standard = (F.col("_zone") == 0) | (single & (F.col("_m") <= F.col("_n")))
    key = (F.col("_zone") <= 1) | (single & (5 * F.col("_m") <= 8 * F.col("_n")))
    return written(ranked.groupBy(*groups).agg(
        F.max(F.when(standard, F.col("_last"))).alias("_cut_standard"),
        F.max(F.when(key, F.col("_last"))).alias("_cut_key")), "tier-cuts")


def tier_from_cuts(v: Column, cut_standard: Column, cut_key: Column) -> Column:
    return (F.when(cut_standard.isNotNull() & (v <= cut_standard), F.lit(TIER_STANDARD))
            .when(cut_key.isNotNull() & (v <= cut_key), F.lit(TIER_KEY))
            .otherwise(F.lit(TIER_HIGH)))


def with_value_tier(rows: DataFrame, groups: list[str], value: str = "annual_value",
                    values: DataFrame | None = None) -> DataFrame:
    """Add value_tier: 普通 up to the 50th percentile, 重点 up to the 80th, else 高价值.

    The cut-off table has one row per group (snapshot date) and is broadcast. `values` are the
    groups and values of all rows where these are cheaper to read than the rows.
    """
    cuts = tier_cutoffs(rows if values is None else values, groups, value)
    tier = tier_from_cuts(F.col(value), F.col("_cut_standard"), F.col("_cut_key"))
    return (rows.join(cuts, groups, "left").withColumn("value_tier", tier)
            .drop("_cut_standard", "_cut_key"))


def with_approx_value_tier(rows: DataFrame, groups: list[str], value: str = "annual_value",
                           accuracy: int = 20000) -> DataFrame:
    """value_tier from approximate percentiles: two aggregation passes, no sort.

    Pass 1 finds approximate 50th and 80th percentile values q per group. Pass 2 counts
    rows below and equal to each q, which settles the tier of q's own tie group
    exactly. Only rows whose exact percentile lies within the sketch's rank error
    (1 / accuracy) of a cut can land on the other side; equal values share a tier.
    """
    v = F.col(value)
    q = written(rows.groupBy(*groups).agg(
        F.percentile_approx(value, [0.5, 0.8], accuracy).alias("_q")), "approx-cuts")
    q50, q80 = F.col("_q")[0], F.col("_q")[1]
    stats = written(rows.join(q, groups, "left").groupBy(*groups).agg(
        F.first("_q").alias("_q"), F.count(F.lit(1)).alias("_n"),
        F.count_if(v < q50).alias("_b50"), F.count_if(v == q50).alias("_t50"),
        F.count_if(v < q80).alias("_b80"), F.count_if(v == q80).alias("_t80")), "approx-counts")
    std_has_q = (2 * F.col("_b50") + F.col("_t50") + 1) <= F.col("_n")
    key_has_q = 5 * (2 * F.col("_b80") + F.col("_t80") + 1) <= 8 * F.col("_n")
    tier = (F.when((v < q50) | ((v == q50) & std_has_q), F.lit(TIER_STANDARD))
            .when((v < q80) | ((v == q80) & key_has_q), F.lit(TIER_KEY))
            .otherwise(F.lit(TIER_HIGH)))
    return (rows.join(stats, groups, "left").withColumn("value_tier", tier)
            .drop("_q", "_n", "_b50", "_t50", "_b80", "_t80"))
