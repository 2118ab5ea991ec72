"""How late and re-sent lines changed each snapshot's headline numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_health.config import DEFAULT_RENEWAL_MAX, RISK_UPSELL
from renewal_health.functions.scoring import (
    exact_parts, exact_total, is_at_risk, risk_level, round_half_even,
)

_EXACT = "decimal(38,18)"
_AVERAGED = ("coverage", "two_week_trend")


def _running_mean(c: str, so_far) -> Column:
    """The mean of all lines so far, summed exactly unless a value is too large for that."""
    lines = F.sum("_lines").over(so_far)
    return exact_total(F.try_sum(f"_{c}_exact").over(so_far), F.sum(f"_{c}_fits").over(so_far),
                       F.sum(f"_{c}_sum").over(so_far), lines) / lines


def report_restatements(lines: DataFrame) -> DataFrame:
    """(data_date, batch_day, revision, customers, high_risk, upsell, avg_coverage)

    lines: featured extract lines with the batch_day on which each was extracted. A row gives
    the headline numbers of data_date as known after that day's batch.

    Lines are merged once per customer, date and batch. Running aggregates then give each
    customer's state after every batch that has lines of it; a batch changes a date's numbers
    by the new states less the ones they replace. No batch reads earlier lines again.
    """
    batches = lines.groupBy("customer_id", "data_date", "batch_day").agg(
        F.count("*").alias("_lines"), F.min("renewal_days").alias("renewal_days"),
        F.max("type_cnt").alias("type_cnt"), F.max("idle_high_value").alias("idle_high_value"),
        *[part for c in _AVERAGED for part in exact_parts(c)])
    order = Window.partitionBy("customer_id", "data_date").orderBy("batch_day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = batches.select(
        "customer_id", "data_date", "batch_day",
        F.min("renewal_days").over(so_far).alias("renewal_days"),
        F.max("type_cnt").over(so_far).alias("type_cnt"),
        F.max("idle_high_value").over(so_far).alias("idle_high_value"),
        *[_running_mean(c, so_far).alias(c) for c in _AVERAGED])
    level = risk_level("renewal_days", "type_cnt", "idle_high_value", "two_week_trend")
    in_pool = F.col("renewal_days") <= DEFAULT_RENEWAL_MAX
    counted = {"customers": F.lit(True), "high_risk": is_at_risk("_level"),
               "upsell": F.col("_level") == RISK_UPSELL}
    states = merged.withColumn("_level", level).select(
        "customer_id", "data_date", "batch_day",
        *[(in_pool & holds).cast("long").alias(m) for m, holds in counted.items()],
        F.when(in_pool, F.col("coverage")).otherwise(0.0).cast(_EXACT).alias("_coverage"))
    numbers = (*counted, "_coverage")
    changes = states.select("data_date", "batch_day", *[
        (F.col(m) - F.coalesce(F.lag(m).over(order), F.lit(0))).alias(m) for m in numbers])
    # One row per date and batch from here on.
    by_date = Window.partitionBy("data_date").orderBy("batch_day")
    totals = changes.groupBy("data_date", "batch_day").agg(*[F.sum(m).alias(m) for m in numbers])
    known = totals.select(
        "data_date", "batch_day", F.row_number().over(by_date).alias("revision"),
        *[F.sum(m).over(by_date).alias(m) for m in numbers])
    mean = F.when(F.col("customers") > 0, F.col("_coverage").cast("double") / F.col("customers"))
    return known.select("data_date", "batch_day", "revision", *counted,
                        F.coalesce(round_half_even(mean, 3), F.lit(0.0)).alias("avg_coverage"))
