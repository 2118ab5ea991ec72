"""Per-line cleaning and features of a canonical text extract.

Input: a DataFrame with a `position` column (the line's place in the export), the 17
canonical fields and week_1..week_8 as text, plus any pass-through columns (such as
upload_id). Everything here is a narrow projection: no shuffle, no Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewal_health.config import LABEL_FIELDS, PLAIN_NUMERIC_FIELDS, WEEK_FIELDS
from renewal_health.functions import cleaning as C
from renewal_health.functions import scoring as S


def clean_lines(text: DataFrame, as_of: _dt.date | Column,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed canonical fields of every line; no line is dropped or merged.

    Lines without a readable snapshot date get as_of, a date or one of the columns in keep.

    Supplied renewal and activity labels stay as raw text (renewal_type_raw,
    active_type_raw) for the band rules. The work is split into two projections
    (parse, finish) so that each cell is parsed once: Catalyst does not inline a
    costly expression into a consumer that uses it twice.
    """
    numeric = ("type_cnt",) + PLAIN_NUMERIC_FIELDS + WEEK_FIELDS
    base = [F.col("position")] + [F.col(k) for k in keep]
    parsed = text.select(
        *base, C.customer_key("customer_id", "position").alias("customer_id"),
        C.read_date("data_date").alias("_date"),
        *[C.label_or_missing(f).alias(f) for f in LABEL_FIELDS],
        F.col("renewal_type").alias("renewal_type_raw"),
        F.col("active_type").alias("active_type_raw"),
        C.split_products("used_products").alias("used_products"),
        C.split_products("package_products").alias("_package_list"),
        *[C.parse_number(f).alias(f"_n_{f}") for f in numeric])
    return parsed.select(
        *base, "customer_id",
        F.coalesce(F.col("_date"), F.lit(as_of)).alias("data_date"),
        *LABEL_FIELDS, "renewal_type_raw", "active_type_raw", "used_products",
        F.when(F.size("_package_list") > 0, F.col("_package_list"))
         .otherwise(F.col("used_products")).alias("package_products"),
        F.coalesce(C.finite("_n_type_cnt"), F.size("used_products").cast("double"))
         .alias("type_cnt"),
        *[F.coalesce(C.finite(f"_n_{f}"), F.lit(0.0)).alias(f)
          for f in PLAIN_NUMERIC_FIELDS + WEEK_FIELDS])


def line_features(clean: DataFrame) -> DataFrame:
    """Add coverage, idle high-value count, two-week trend and the two bands."""
    with_cov = clean.withColumn("coverage", S.coverage("type_cnt", "package_products"))
    return with_cov.select(
        *[c for c in with_cov.columns if c not in ("renewal_type_raw", "active_type_raw")],
        S.idle_high_value("package_products", "used_products").alias("idle_high_value"),
        S.two_week_trend(F.col("week_5"), F.col("week_6"), F.col("week_7"),
                         F.col("week_8")).alias("two_week_trend"),
        S.renewal_band("renewal_type_raw", "renewal_days").alias("renewal_type"),
        S.active_band("active_type_raw", "use_times", "coverage").alias("active_type"),
    )


def with_risk(df: DataFrame) -> DataFrame:
    """Add risk_level and risk_score from renewal_days, type_cnt, idle count and trend."""
    return df.withColumns({
        "risk_level": S.risk_level("renewal_days", "type_cnt", "idle_high_value",
                                   "two_week_trend"),
        "risk_score": S.risk_score("renewal_days", "type_cnt", "idle_high_value"),
    })


def featured_lines(text: DataFrame, as_of: _dt.date | Column,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """clean_lines followed by line_features."""
    return line_features(clean_lines(text, as_of, keep=keep))
