"""Pool metrics: summaries, risk mix, segment rollups, product usage and report KPIs.

Every metric is one aggregation (partial aggregation map-side, one shuffle at most);
only results of a few rows per group ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_health.config import (
    ACTION_ADVICE, CHANGE_LABELS, DIMENSION_LABELS, DIMENSION_VALUE_LIMIT, EMPTY_POOL_TEXT,
    FLAT_TEXT, HIGH_VALUE_PRODUCTS, LOW_ACTIVITY_LEVELS, NOT_PROVIDED, PRIORITY_LIST_SIZE,
    RISK_HIGH, RISK_LEVELS, RISK_MEDIUM, RISK_UPSELL, SEGMENT_FIELDS, SOURCE_DERIVED,
    SOURCE_MAPPED,
)
from renewal_health.functions.cleaning import is_blank
from renewal_health.functions.scoring import is_at_risk, round_half_even, whole_number
from renewal_health.operators.history import HISTORY_COLUMNS

SUMMARY_METRICS = ("customers", "high_risk", "upsell", "avg_coverage")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


# ----------------------------------------------------------------------------
# Headline numbers

def summary_columns(cond: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates of pool_summary over the rows where cond holds (all rows if None).

    Conditional aggregates let one pass summarise several pools (dates, windows).
    """
    c = F.lit(True) if cond is None else cond
    return [
        _count_if(c).alias(f"{prefix}customers"),
        _count_if(c & is_at_risk("risk_level")).alias(f"{prefix}high_risk"),
        _count_if(c & (F.col("risk_level") == RISK_UPSELL)).alias(f"{prefix}upsell"),
        F.coalesce(round_half_even(F.avg(F.when(c, F.col("coverage"))), 3),
                   F.lit(0.0)).alias(f"{prefix}avg_coverage"),
    ]


def pool_summary(pool: DataFrame, by: tuple[str, ...] = (),
                 cond: Column | None = None) -> DataFrame:
    """customers, high_risk, upsell, avg_coverage (half-even, 3 places); zeros if empty."""
    if by:
        return pool.groupBy(*by).agg(*summary_columns(cond))
    return pool.agg(*summary_columns(cond))


def risk_distribution(pool: DataFrame, by: tuple[str, ...] = (),
                      cond: Column | None = None) -> DataFrame:
    """Five rows per group in fixed order (position, risk_level, customers), zeros included.

    One aggregation with a conditional count per level, unpivoted: no label table and
    no join. With cond only rows where it holds are counted (every group still
    gets its five rows).
    """
    c = F.lit(True) if cond is None else cond
    counts = [_count_if(c & (F.col("risk_level") == lvl)).alias(f"_r{i}")
              for i, lvl in enumerate(RISK_LEVELS, start=1)]
    agg = pool.groupBy(*by).agg(*counts) if by else pool.agg(*counts)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(lvl).alias("risk_level"),
                 F.col(f"_r{i}").alias("customers"))
        for i, lvl in enumerate(RISK_LEVELS, start=1)]))
    return agg.select(*by, stacked.alias("_s")).select(*by, "_s.*")


def _group_metrics() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        round_half_even(F.avg("coverage"), 3).alias("avg_coverage"),
        round_half_even(F.avg("use_times"), 3).alias("avg_usage"),
        _count_if(is_at_risk("risk_level")).alias("high_risk"),
    ]


def segment_breakdowns(pool: DataFrame, dims: tuple[str, ...] = SEGMENT_FIELDS,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Per dimension separately: (field, label, value, customers, avg_coverage,
    avg_usage, high_risk). All dimensions share one Expand and one shuffle."""
    dims = tuple(d for d in dims if d in SEGMENT_FIELDS)
    if not dims:
        return pool.limit(0).select(
            *by, F.lit(None).cast("string").alias("field"),
            F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("value"),
            *[F.lit(None).cast(t).alias(n) for n, t in
              (("customers", "bigint"), ("avg_coverage", "double"),
               ("avg_usage", "double"), ("high_risk", "bigint"))])
    sets = [[*by, d] for d in dims]
    g = pool.groupingSets(sets, *by, *dims).agg(*_group_metrics(), F.grouping_id().alias("_gid"))
    k = len(dims)
    field = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << k) - 1 - (1 << (k - 1 - i))
        field = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(field)
        value = F.when(F.col("_gid") == gid, F.col(d)).otherwise(value)
    label = F.create_map(*[x for d in dims for x in (F.lit(d), F.lit(DIMENSION_LABELS[d]))])
    return g.select(*by, field.alias("field"), label[field].alias("label"), value.alias("value"),
                    "customers", "avg_coverage", "avg_usage", "high_risk")


def industry_rollup(pool: DataFrame) -> DataFrame:
    """Per industry text: customers, avg_coverage, avg_idle, high_risk."""
    return pool.groupBy("industry").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(F.avg("coverage"), 3).alias("avg_coverage"),
        round_half_even(F.avg("idle_high_value"), 3).alias("avg_idle"),
        _count_if(is_at_risk("risk_level")).alias("high_risk"),
    )


def product_credits(pool: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per used-product element with its credited uses:
    max(1, whole part of use_times / max(type_cnt, 1))."""
    credit = F.greatest(
        F.lit(1), whole_number(F.col("use_times") / F.greatest(F.col("type_cnt"), F.lit(1.0))))
    return pool.select(*keep, F.explode("used_products").alias("product"),
                       credit.cast("long").alias("credit"))


def product_usage(pool: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per product: use_times (sum of credits) and customers (credited elements)."""
    return (product_credits(pool, keep=by).groupBy(*by, "product")
            .agg(whole_number(F.sum(F.col("credit").cast("decimal(38,0)"))).alias("use_times"), F.count(F.lit(1)).alias("customers")))


def coverage_text(avg: Column) -> Column:
    """Mean coverage as a percentage with one decimal and '%' ('0%' when empty)."""
    pct = F.bround((avg * 100).cast("decimal(38,9)"), 1)
    return F.when(avg.isNull(), F.lit("0%")).otherwise(
        F.concat(F.format_string("%.1f", pct.cast("double")), F.lit("%")))


def report_kpis(pool: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """customers, active_customers, total_uses (truncated), coverage_text, at_risk."""
    cols = [F.count(F.lit(1)).alias("customers"),
            _count_if(F.col("use_times") > 0).alias("active_customers"),
            whole_number(F.coalesce(F.sum("use_times"), F.lit(0.0))).alias("total_uses"),
            F.avg("coverage").alias("_avg_cov"),
            _count_if(is_at_risk("risk_level")).alias("at_risk")]
    agg = pool.groupBy(*by).agg(*cols) if by else pool.agg(*cols)
    return agg.select(*by, "customers", "active_customers", "total_uses",
                      coverage_text(F.col("_avg_cov")).alias("coverage_text"),
                      "at_risk", F.col("_avg_cov").alias("mean_coverage"))


def action_summary(pool: DataFrame) -> DataFrame:
    """Follow-up group counts and the action headline of the report."""
    agg = pool.agg(F.count(F.lit(1)).alias("total"),
                   _count_if(F.col("risk_level") == RISK_HIGH).alias("high"),
                   _count_if(F.col("risk_level") == RISK_MEDIUM).alias("medium"),
                   _count_if(F.col("risk_level") == RISK_UPSELL).alias("upsell"))
    headline = F.format_string(
        "本批客户共 %s 家：高危流失 %d 家，中危预警 %d 家，续费/增购机会 %d 家。",
        F.format_number("total", 0), F.col("high"), F.col("medium"), F.col("upsell"))
    empty = F.col("total") == 0
    return agg.select("total", "high", "medium", "upsell",
                      F.when(empty, F.lit(EMPTY_POOL_TEXT)).otherwise(headline).alias("headline"),
                      F.when(empty, F.lit("")).otherwise(F.lit(ACTION_ADVICE)).alias("advice"))


def priority_customers(pool: DataFrame, size: int = PRIORITY_LIST_SIZE) -> DataFrame:
    """The first `size` rows by risk_score desc, annual_value desc, customer_id asc.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its best `size` rows,
    so no full sort of the pool. rank is numbered over those rows only.
    """
    order = [F.col("risk_score").desc(), F.col("annual_value").desc(), F.col("customer_id").asc()]
    top = pool.orderBy(*order).limit(size)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *HISTORY_COLUMNS)


def idle_product_counts(pool: DataFrame) -> DataFrame:
    """Per high-value product: buyers and idle (bought, not used)."""
    cols = []
    for i, p in enumerate(HIGH_VALUE_PRODUCTS):
        bought = F.array_contains("package_products", p)
        cols += [_count_if(bought).alias(f"_b{i}"),
                 _count_if(bought & ~F.array_contains("used_products", p)).alias(f"_i{i}")]
    agg = pool.agg(*cols)
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).alias("product"), F.col(f"_b{i}").alias("buyers"),
                 F.col(f"_i{i}").alias("idle"))
        for i, p in enumerate(HIGH_VALUE_PRODUCTS)]))
    return agg.select(rows.alias("_r")).select("_r.*")


# ----------------------------------------------------------------------------
# Snapshot profile and dimensions

def _dimension_cells(snapshot: DataFrame, dims: tuple[str, ...] = SEGMENT_FIELDS) -> DataFrame:
    return snapshot.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("field"), F.col(d).cast("string").alias("value")) for d in dims
    ])).alias("_c")).select("_c.*")


def dimension_values(snapshot: DataFrame, mapped: tuple[str, ...] = SEGMENT_FIELDS,
                     limit: int = DIMENSION_VALUE_LIMIT) -> DataFrame:
    """Filterable values per dimension: (field, label, source, value, position <= limit).

    Values leave out NOT_PROVIDED and blank texts and sort by code point. The
    per-field limit is planned as a window group limit, so each task keeps only its
    first `limit` values per field before the shuffle.
    """
    cells = _dimension_cells(snapshot).filter(
        (F.col("value") != NOT_PROVIDED) & ~is_blank("value")).distinct()
    w = Window.partitionBy("field").orderBy("value")
    ranked = cells.withColumn("position", F.row_number().over(w).cast("int")).filter(
        F.col("position") <= limit)
    label = F.create_map(*[x for d in SEGMENT_FIELDS for x in (F.lit(d), F.lit(DIMENSION_LABELS[d]))])
    mapped_set = F.array(*[F.lit(m) for m in mapped]) if mapped else F.array().cast("array<string>")
    source = F.when(F.array_contains(mapped_set, F.col("field")), F.lit(SOURCE_MAPPED)).otherwise(
        F.lit(SOURCE_DERIVED))
    return ranked.select("field", label[F.col("field")].alias("label"), source.alias("source"),
                         "value", "position")


def dimension_profile(snapshot: DataFrame) -> DataFrame:
    """Per dimension that has filterable values: customer_coverage and cardinality."""
    cells = _dimension_cells(snapshot)
    prof = cells.groupBy("field").agg(
        round_half_even(F.avg((F.col("value") != NOT_PROVIDED).cast("double")), 3)
        .alias("customer_coverage"),
        F.count_distinct("value").alias("cardinality"),
        F.max(((F.col("value") != NOT_PROVIDED) & ~is_blank("value")).cast("int")).alias("_has"))
    return prof.filter(F.col("_has") == 1).select("field", "customer_coverage", "cardinality")


def pool_profile(snapshot: DataFrame) -> DataFrame:
    """Profile of a whole snapshot (no filter)."""
    return snapshot.agg(
        F.max("data_date").alias("snapshot_date"),
        F.count(F.lit(1)).alias("customers"),
        _count_if(F.col("renewal_days") <= 90).alias("expiring_within_90_days"),
        _count_if(is_at_risk("risk_level")).alias("high_medium_risk"),
        F.coalesce(round_half_even(F.avg("coverage"), 3), F.lit(0.0)).alias("average_coverage"),
        _count_if(F.col("active_type").isin(*LOW_ACTIVITY_LEVELS)).alias("silent_or_low_active"),
    )


# ----------------------------------------------------------------------------
# Week-over-week comparison

def with_deltas(j: DataFrame, keys: list[str]) -> DataFrame:
    """From current and prev_* summary columns: prev_* and delta_* = current - prev.

    The averages are already rounded; the coverage delta is rounded half-even again.
    """
    return j.select(
        *keys, *[f"prev_{m}" for m in SUMMARY_METRICS],
        (F.col("customers") - F.col("prev_customers")).alias("delta_customers"),
        (F.col("high_risk") - F.col("prev_high_risk")).alias("delta_high_risk"),
        (F.col("upsell") - F.col("prev_upsell")).alias("delta_upsell"),
        round_half_even(F.col("avg_coverage").cast("decimal(38,9)")
                        - F.col("prev_avg_coverage").cast("decimal(38,9)"), 3)
        .alias("delta_avg_coverage"),
    )


def delta_direction(comparison: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per metric: delta, direction (up/down/flat), good, shown text."""
    rows = []
    for m in SUMMARY_METRICS:
        d = F.col(f"delta_{m}").cast("double")
        higher_worse = m == "high_risk"
        direction = F.when(d == 0, "flat").when(d > 0, "up").otherwise("down")
        good = F.when(d == 0, F.lit(None).cast("boolean")).otherwise(
            (d < 0) if higher_worse else (d > 0))
        sign = F.when(d > 0, "+").otherwise("")
        if m == "avg_coverage":
            pct = F.bround((d * 100).cast("decimal(38,9)"), 1).cast("double")
            shown_val = F.concat(sign, F.format_string("%.1f", pct), F.lit("pt"))
        else:
            shown_val = F.concat(sign, d.cast("long").cast("string"))
        shown = F.when(d == 0, F.lit(FLAT_TEXT)).otherwise(shown_val)
        rows.append(F.struct(F.lit(m).alias("metric"), F.lit(CHANGE_LABELS[m]).alias("label"),
                             d.alias("delta"), direction.alias("direction"),
                             good.alias("good"), shown.alias("shown")))
    return comparison.select(*by, F.explode(F.array(*rows)).alias("_r")).select(*by, "_r.*")


# ----------------------------------------------------------------------------
# Chart series

def chart_series(products: DataFrame, risk: DataFrame, segments: DataFrame,
                 segment_field: str | None = "industry", by: tuple[str, ...] = ()) -> DataFrame:
    """(chart, position, label, value) behind the report charts.

    Products by use_times ascending, risk levels in fixed order, a dimension's
    segments by high_risk ascending; ties by label. Without a segment_field every dimension
    of `segments` has a chart. Each input has one row per product, level or segment value,
    so the windows run over small tables.
    """
    def series(df: DataFrame, chart: Column, label: str, value: str, order: str) -> DataFrame:
        return df.select(*by, chart.alias("chart"), F.col(label).alias("label"),
                         F.col(value).cast("double").alias("value"),
                         F.col(order).cast("double").alias("_o"))

    if segment_field is not None:
        segments = segments.filter(F.col("field") == segment_field)
    allrows = series(products, F.lit("products"), "product", "use_times", "use_times").unionByName(
        series(risk, F.lit("risk"), "risk_level", "customers", "position")).unionByName(
        series(segments, F.concat(F.lit("segment:"), "field"), "value", "high_risk", "high_risk"))
    w = Window.partitionBy(*by, "chart").orderBy("_o", "label")
    return allrows.select(*by, "chart", F.row_number().over(w).cast("int").alias("position"),
                          "label", "value")
