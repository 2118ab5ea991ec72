"""Jobs over the main weekly extract: line cleaning, merging, tiers and history.

Each job takes (spark, data_dir) where data_dir holds the extract tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.config import PoolRequest
from renewal_health.functions import cleaning as C
from renewal_health.jobs.common import (
    RUN_DATE, main_extract_text, main_history, main_lines,
)
from renewal_health.operators import history as H
from renewal_health.operators import restatements, use_series
from renewal_health.operators.lines import with_risk
from renewal_health.operators.ranking import with_approx_value_tier, with_value_tier

CLEAN_COLUMNS = (
    "row_no", "customer_id", "data_date", "industry", "company_size", "ownership",
    "city_tier", "package_products", "used_products", "type_cnt", "use_times", "max_cnt",
    "use_period", "max_success_day", "renewal_days", "annual_value",
    "week_1", "week_2", "week_3", "week_4", "week_5", "week_6", "week_7", "week_8",
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return main_lines(spark, data_dir).withColumnRenamed("position", "row_no")


def clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line cleaned into typed canonical fields (no merging)."""
    return _lines(spark, data_dir).select(*CLEAN_COLUMNS)


# The customer key rule in plain SQL over the main extract (runs in Spark or DuckDB).
CUSTOMER_KEY_SQL = """
SELECT row_no,
  CASE WHEN customer_id IS NULL OR customer_id = '' THEN 'ROW-' || CAST(row_no AS VARCHAR)
       ELSE customer_id END AS customer_id
FROM usage_extract
"""


def fill_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer key per line; a missing id becomes 'ROW-<row_no>'."""
    text = main_extract_text(spark, data_dir)
    return text.select(F.col("position").alias("row_no"),
                       C.customer_key("customer_id", "position").alias("customer_id"))


def parse_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot date per line, the run date when missing or unreadable."""
    text = main_extract_text(spark, data_dir)
    return text.select(F.col("position").alias("row_no"),
                       C.date_or_default("data_date", RUN_DATE).alias("data_date"))


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric text fields of each line as doubles (unreadable counts as 0)."""
    names = ("use_times", "max_cnt", "use_period", "max_success_day", "renewal_days",
             "annual_value") + tuple(f"week_{i}" for i in range(1, 9))
    text = main_extract_text(spark, data_dir)
    return text.select(F.col("position").alias("row_no"),
                       *[C.number_or_zero(n).alias(n) for n in names])


def fill_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four segment labels of each line, missing ones as 未提供."""
    return _lines(spark, data_dir).select("row_no", "industry", "company_size", "ownership",
                                          "city_tier")


def product_type_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product kinds used per line: the supplied count, else the used-list length."""
    return _lines(spark, data_dir).select("row_no", "type_cnt")


def weekly_usage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight weekly use counts of each line as numbers (unreadable as 0)."""
    return _lines(spark, data_dir).select("row_no", *[f"week_{i}" for i in range(1, 9)])


def split_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both product texts of each line split into lists."""
    text = main_extract_text(spark, data_dir)
    return text.select(F.col("position").alias("row_no"),
                       C.split_products("package_products").alias("package_list"),
                       C.split_products("used_products").alias("used_list"))


def package_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bought products per line, the used list standing in for an empty one."""
    return _lines(spark, data_dir).select("row_no", "package_products")


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product kinds used and the share of the package they cover, per line."""
    return _lines(spark, data_dir).select("row_no", "type_cnt", "coverage")


def two_week_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use in the last two weeks against the two weeks before, per line."""
    return _lines(spark, data_dir).select("row_no", "two_week_trend")


def renewal_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewal band per line (supplied label, else from days to expiry)."""
    return _lines(spark, data_dir).select("row_no", "renewal_type")


def active_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity band per line (supplied label, else from uses and coverage)."""
    return _lines(spark, data_dir).select("row_no", "active_type")


def idle_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value products bought but not used, per line."""
    return _lines(spark, data_dir).select("row_no", "idle_high_value")


def row_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn-risk class and score of each line from its own values."""
    return with_risk(_lines(spark, data_dir)).select("row_no", "risk_level", "risk_score")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, data_date) keys on two or more lines, with their line count."""
    text = main_extract_text(spark, data_dir)
    keys = text.select(C.customer_key("customer_id", "position").alias("customer_id"),
                       C.date_or_default("data_date", RUN_DATE).alias("data_date"))
    return (keys.groupBy("customer_id", "data_date").agg(F.count(F.lit(1)).alias("lines"))
            .filter(F.col("lines") > 1))


def collapse_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged row per (customer_id, data_date) with the fixed aggregate per column.

    These are the stored history's rows without the tier and risk columns, which the
    history build adds after this same merge.
    """
    return main_history(spark, data_dir).select(*H.MERGED_COLUMNS)


def product_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct union of bought and of used products per key."""
    lines = _lines(spark, data_dir).withColumnRenamed("row_no", "position")
    merged = H.resolve_merge(H.merge_lines(lines), F.lit(True))
    return merged.select("customer_id", "data_date", "package_products", "used_products")


def value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact value tier per merged row, ranked within its snapshot date.

    Ranked afresh over the merged rows of the stored history (its own tier column is
    not read), so the job exercises the ranking on its own.
    """
    merged = main_history(spark, data_dir).select(*H.MERGED_COLUMNS)
    return with_value_tier(merged, ["data_date"]).select("customer_id", "data_date", "value_tier")


def approx_value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value tier from approximate percentiles: no sort, two aggregation passes."""
    merged = main_history(spark, data_dir).select(*H.MERGED_COLUMNS)
    return with_approx_value_tier(merged, ["data_date"]).select(
        "customer_id", "data_date", "value_tier")


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored history of the main extract, one row per (customer_id, data_date).

    The table is written partitioned by data_date (dynamic partition overwrite) and
    the result is read back from it.
    """
    return main_history(spark, data_dir)


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """History dates newest first, with label and position."""
    return H.snapshot_dates(main_history(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of the newest date of the whole table."""
    return H.latest_snapshot(main_history(spark, data_dir))


SNAPSHOT_EXAMPLE = "2026-08-01"


def snapshot_at(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT_EXAMPLE) -> DataFrame:
    """History rows of one named date; unknown dates raise ValueError."""
    return H.snapshot_at(main_history(spark, data_dir), snapshot)


# An analyst's filter: manufacturing, large companies; ownership is not a dimension
# and an empty value is ignored.
FILTER_EXAMPLE = PoolRequest(
    industry="制造", filters=(("company_size", "大型"), ("ownership", "国企"), ("active_type", "")))


def filter_pool(spark: SparkSession, data_dir: str,
                request: PoolRequest = FILTER_EXAMPLE) -> DataFrame:
    """Pool of the latest snapshot after an analyst's filters."""
    pool, _ = H.select_pool(main_history(spark, data_dir), request)
    return pool


def previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history date with the nearest earlier history date."""
    return H.previous_dates(main_history(spark, data_dir))


def approx_customers_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per snapshot date, straight from the raw lines."""
    text = main_extract_text(spark, data_dir)
    keys = text.select(C.customer_key("customer_id", "position").alias("customer_id"),
                       C.date_or_default("data_date", RUN_DATE).alias("data_date"))
    return keys.groupBy("data_date").agg(
        F.approx_count_distinct("customer_id", 0.01).alias("customers"))


# Below this estimate a group's distinct values are counted exactly.
EXACT_BELOW = 200


def approx_dimension_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of each segment dimension per history date.

    A HyperLogLog sketch per (date, field) estimates every group; groups estimated
    below EXACT_BELOW are then counted exactly from their distinct values, a bounded
    amount of work, so small cardinalities are exact and large ones cost no shuffle
    of their values.
    """
    history = main_history(spark, data_dir)
    cells = history.select("data_date", F.explode(F.array(*[
        F.struct(F.lit(d).alias("field"), F.col(d).alias("value"))
        for d in ("industry", "company_size", "renewal_type", "active_type")])).alias("c")
    ).select("data_date", "c.field", "c.value")
    approx = cells.groupBy("data_date", "field").agg(
        F.approx_count_distinct("value", 0.01).alias("estimate"))
    small = approx.filter(F.col("estimate") < EXACT_BELOW).select("data_date", "field")
    exact = (cells.join(small, ["data_date", "field"], "left_semi")
             .groupBy("data_date", "field").agg(F.count_distinct("value").alias("exact")))
    return approx.join(exact, ["data_date", "field"], "left").select(
        "data_date", "field",
        F.coalesce("exact", "estimate").cast("bigint").alias("distinct_values"))


def snapshot_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (data_date, extracted_at) and whether an earlier batch carried the date.

    `late` needs only the first batch per date: one small aggregate joined back.
    """
    text = main_extract_text(spark, data_dir)
    lines = text.select(C.date_or_default("data_date", RUN_DATE).alias("data_date"),
                        "extracted_at")
    per_batch = lines.groupBy("data_date", "extracted_at").agg(F.count(F.lit(1)).alias("lines"))
    first = per_batch.groupBy("data_date").agg(F.min("extracted_at").alias("_first"))
    return (per_batch.join(first, "data_date", "left")
            .select("data_date", "extracted_at", "lines",
                    (F.col("extracted_at") > F.col("_first")).alias("late")))


QUALITY_TEXT_FIELDS = (
    "customer_id", "data_date", "industry", "company_size", "renewal_type", "active_type",
    "ownership", "city_tier", "package_products", "used_products", "use_times", "max_cnt",
    "type_cnt", "use_period", "max_success_day", "renewal_days", "annual_value",
) + tuple(f"week_{i}" for i in range(1, 9))
QUALITY_NUMERIC_FIELDS = ("use_times", "max_cnt", "type_cnt", "use_period", "max_success_day",
                          "renewal_days", "annual_value") + tuple(f"week_{i}" for i in range(1, 9))


def extract_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field: lines with a missing value and lines with an unreadable one.

    A single aggregation over all lines; nothing is dropped or changed.
    """
    text = main_extract_text(spark, data_dir)
    cols = [F.count(F.lit(1)).alias("_lines")]
    rows = [F.struct(F.lit("*").alias("field"), F.lit("lines").alias("issue"),
                     F.col("_lines").alias("lines"))]
    for f in QUALITY_TEXT_FIELDS:
        cols.append(F.count_if(C.is_blank(f)).alias(f"_m_{f}"))
        rows.append(F.struct(F.lit(f).alias("field"), F.lit("missing").alias("issue"),
                             F.col(f"_m_{f}").alias("lines")))
    cols.append(F.count_if(~C.is_blank("data_date") & C.read_date("data_date").isNull())
                .alias("_i_data_date"))
    rows.append(F.struct(F.lit("data_date").alias("field"), F.lit("invalid").alias("issue"),
                         F.col("_i_data_date").alias("lines")))
    for f in QUALITY_NUMERIC_FIELDS:
        cols.append(F.count_if(~C.is_blank(f) & C.read_number(f).isNull()).alias(f"_i_{f}"))
        rows.append(F.struct(F.lit(f).alias("field"), F.lit("invalid").alias("issue"),
                             F.col(f"_i_{f}").alias("lines")))
    return text.agg(*cols).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def weekly_use_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly uses of each customer as one series, with the trend at every week."""
    return use_series.weekly_use_series(main_extract_text(spark, data_dir), RUN_DATE)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's headline numbers as known after every day that brought lines of it."""
    days = F.floor(F.unix_seconds("extracted_at") / 86_400).cast("int")
    return restatements.report_restatements(
        main_lines(spark, data_dir).withColumn("batch_day", F.date_from_unix_date(days)))
