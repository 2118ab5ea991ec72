"""Two extracts of the same customers set against each other, before they are merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewal_health.functions.cleaning import read_date
from renewal_health.operators.history import KEY, merged_keys, resolve_merge, text_parts

COMPARED_EXACTLY = ("industry", "company_size", "ownership", "city_tier", "package_products",
                    "used_products")
COMPARED_NUMBERS = ("use_times", "type_cnt", "renewal_days", "annual_value")
TOLERANCE = 1e-9


def _missing_key() -> Column:
    """Why a line can't be matched: no_customer, no_date, or null if it can."""
    no_customer = F.col("customer_id").isNull() | (F.col("customer_id") == "")
    return F.when(no_customer, "no_customer").when(read_date("data_date").isNull(), "no_date")


def unmatched_lines(text: DataFrame) -> DataFrame:
    """(position, customer_id, data_date, reason) of lines without a customer or a date."""
    return text.select("position", "customer_id", "data_date",
                       _missing_key().alias("reason")).filter("reason IS NOT NULL")


def _merged(text: DataFrame, side: str) -> DataFrame:
    parts = text_parts(text.filter(_missing_key().isNull()), None)
    merged = resolve_merge(merged_keys(parts), F.lit(True))
    return merged.select(*KEY, F.struct(*COMPARED_EXACTLY, *COMPARED_NUMBERS).alias(side))


def reconcile_extracts(main: DataFrame, regional: DataFrame) -> DataFrame:
    """(customer_id, data_date, found_in, differing) over the keys of both extracts.

    Each extract (canonical text lines) is merged on its own. found_in is main, regional or
    both; differing names the fields whose merged values disagree. Only lines that share a key
    are merged before the join; all others are cleaned where they are read.
    """
    both = _merged(main, "_main").join(_merged(regional, "_regional"), list(KEY), "full")

    def differs(name: str) -> Column:
        left, right = F.col(f"_main.{name}"), F.col(f"_regional.{name}")
        if name in COMPARED_EXACTLY:
            return ~left.eqNullSafe(right)
        return F.abs(left - right) > TOLERANCE * F.greatest(F.abs(left), F.abs(right))

    fields = F.array_compact(F.array(*[
        F.when(differs(f), F.lit(f)) for f in COMPARED_EXACTLY + COMPARED_NUMBERS]))
    found_in = (F.when(F.col("_regional").isNull(), "main")
                .when(F.col("_main").isNull(), "regional").otherwise("both"))
    return both.select(*KEY, found_in.alias("found_in"),
                       F.when(found_in == "both", fields)
                       .otherwise(F.array().cast("array<string>")).alias("differing"))
