"""Jobs over the default pool: the newest snapshot with the 90-day renewal window.

They all read the stored history of the main extract, so the newest date is one
partition of that table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from renewal_health.config import (
    AT_RISK_LEVELS, DEFAULT_POOL, DEFAULT_RENEWAL_MAX, RISK_UPSELL, SEGMENT_FIELDS, PoolRequest,
)
from renewal_health.jobs.common import default_pool, main_history
from renewal_health.operators import history as H
from renewal_health.operators import metrics as M
from renewal_health.operators import offers, retention, value_changes
from renewal_health.operators.history import build_history
from renewal_health.sources.extracts import apply_mapping
from renewal_health.sources.headers import match_headers


def pool_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of the default pool."""
    return M.pool_summary(default_pool(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per risk level in the default pool, all five levels."""
    return M.risk_distribution(default_pool(spark, data_dir))


def segment_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default pool broken down by each segment dimension separately."""
    return M.segment_breakdowns(default_pool(spark, data_dir), SEGMENT_FIELDS)


def industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which industries have the most at-risk customers due within 90 days."""
    return M.industry_rollup(default_pool(spark, data_dir))


def product_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated uses and customers per used product in the default pool."""
    return M.product_usage(default_pool(spark, data_dir))


def product_usage_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product usage estimates split by industry."""
    return M.product_usage(default_pool(spark, data_dir), by=("industry",))


def idle_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and idle buyers of each high-value product in the default pool."""
    return M.idle_product_counts(default_pool(spark, data_dir))


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five headline KPIs of the weekly report."""
    return M.report_kpis(default_pool(spark, data_dir)).drop("mean_coverage")


def action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up group counts and the action headline."""
    return M.action_summary(default_pool(spark, data_dir))


def priority_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 customers to contact first."""
    return M.priority_customers(default_pool(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered series behind the report charts."""
    pool = default_pool(spark, data_dir)
    return M.chart_series(M.product_usage(pool), M.risk_distribution(pool),
                          M.segment_breakdowns(pool, ("industry",)))


COMPARISON_SCHEMA = (
    "previous_date date, prev_customers bigint, prev_high_risk bigint, prev_upsell bigint, "
    "prev_avg_coverage double, delta_customers bigint, delta_high_risk bigint, "
    "delta_upsell bigint, delta_avg_coverage double")


def comparison_table(history: DataFrame, request: PoolRequest = DEFAULT_POOL) -> DataFrame:
    """The requested pool's summary against the same filters on the previous date.

    Both pools are summarised in one conditional aggregation over the two date
    partitions; no row when there is no earlier date.
    """
    day = H.resolve_snapshot(history, request.snapshot)
    before = None
    if day is not None:
        before = H.latest_date(history.filter(F.col("data_date") < F.lit(day)))
    if before is None:
        return history.sparkSession.createDataFrame([], COMPARISON_SCHEMA)
    wanted = H.pool_condition(request)
    both = history.filter(F.col("data_date").isin(day, before))
    agg = both.agg(*M.summary_columns(wanted & (F.col("data_date") == F.lit(day))),
                   *M.summary_columns(wanted & (F.col("data_date") == F.lit(before)),
                                      prefix="prev_"))
    return M.with_deltas(agg, []).select(F.lit(before).cast("date").alias("previous_date"), "*")


def snapshot_comparison(spark: SparkSession, data_dir: str,
                        request: PoolRequest = DEFAULT_POOL) -> DataFrame:
    """The requested pool against the previous snapshot: previous values and deltas."""
    return comparison_table(main_history(spark, data_dir), request)


def delta_direction(spark: SparkSession, data_dir: str,
                    request: PoolRequest = DEFAULT_POOL) -> DataFrame:
    """Each week-over-week change marked up, down or flat, and good or bad."""
    return M.delta_direction(comparison_table(main_history(spark, data_dir), request))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filterable values per segment dimension on the latest snapshot (at most 40)."""
    return M.dimension_values(H.latest_snapshot(main_history(spark, data_dir)))


def dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-value share and cardinality per segment dimension on the latest snapshot."""
    return M.dimension_profile(H.latest_snapshot(main_history(spark, data_dir)))


def pool_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the whole latest snapshot."""
    return M.pool_profile(H.latest_snapshot(main_history(spark, data_dir)))


def pool_summary_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline pool numbers (90-day window) for every snapshot date.

    Conditional aggregates over all history rows, so a date whose window is empty
    still gets its row of zeros without a join.
    """
    history = main_history(spark, data_dir)
    window = F.col("renewal_days") <= DEFAULT_RENEWAL_MAX
    return M.pool_summary(history, by=("data_date",), cond=window)


def risk_distribution_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-level counts for every snapshot date within the 90-day window."""
    history = main_history(spark, data_dir)
    window = F.col("renewal_days") <= DEFAULT_RENEWAL_MAX
    return M.risk_distribution(history, by=("data_date",), cond=window).select(
        "data_date", "risk_level", "customers")


def weekly_changes_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week changes of the headline numbers for every date with a predecessor."""
    sums = pool_summary_by_date(spark, data_dir)
    prev = H.previous_dates(main_history(spark, data_dir)).filter(
        F.col("previous_date").isNotNull())
    cur = prev.join(sums, "data_date", "inner")
    before = sums.withColumnRenamed("data_date", "previous_date")
    prev_cols = before.select("previous_date",
                              *[F.col(m).alias(f"prev_{m}") for m in M.SUMMARY_METRICS])
    d = M.with_deltas(cur.join(prev_cols, "previous_date", "inner"),
                      ["data_date", "previous_date"])
    return d.select("data_date", "previous_date", "delta_customers", "delta_high_risk",
                    "delta_upsell", "delta_avg_coverage")


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between risk levels from each snapshot to the next.

    One window per customer (a single shuffle by customer_id) gives each row the
    customer's previous row; it is a transition when that row lies on the previous
    history date (the small per-date table joined in). No self-join of history.
    """
    history = main_history(spark, data_dir).select("customer_id", "data_date", "risk_level")
    prev = H.previous_dates(history).filter(F.col("previous_date").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("data_date")
    tagged = history.select(
        "data_date", F.col("risk_level").alias("to_level"),
        F.lag("data_date").over(w).alias("_row_before"),
        F.lag("risk_level").over(w).alias("from_level"))
    pairs = tagged.join(prev, "data_date", "inner").filter(
        F.col("_row_before") == F.col("previous_date"))
    return pairs.groupBy("data_date", "from_level", "to_level").agg(
        F.count(F.lit(1)).alias("customers"))


def customer_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each customer's risk developed, and in how many snapshots it was at risk.

    A customer has one row per snapshot date, so the list that is gathered per customer is
    no longer than the list of dates.
    """
    entry = F.struct("data_date", "risk_level", "risk_score")
    return main_history(spark, data_dir).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(entry)).alias("risk_history"),
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("risk_level").isin(*AT_RISK_LEVELS)).alias("weeks_at_risk"))


def risk_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk level, the share of customers still present any number of days later."""
    return retention.risk_retention(main_history(spark, data_dir))


def contract_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won, grown, shrunk and lost contract value from each snapshot to the next."""
    return value_changes.contract_value_changes(main_history(spark, data_dir))


def cross_sell_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to offer each customer that is due to renew or ready to buy more."""
    candidates = default_pool(spark, data_dir).filter(F.col("risk_level") == RISK_UPSELL)
    return offers.cross_sell_offers(H.latest_snapshot(main_history(spark, data_dir)), candidates)


def extract_industry_rollup(raw: DataFrame, position: str, as_of: _dt.date) -> DataFrame:
    """Industry rollup of the default pool for any raw extract DataFrame.

    Headers are matched to the canonical fields (week columns by their own names),
    history is built with `as_of` as the run date, and the newest snapshot with the
    90-day window is rolled up by industry.
    """
    text = apply_mapping(raw, match_headers(raw.columns, with_weeks=True), position)
    history = build_history(text, as_of)
    pool, _ = H.select_pool(history, DEFAULT_POOL)
    return M.industry_rollup(pool)
