"""Shared inputs of the jobs: the main extract, its lines, its stored history."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from renewal_health.config import DEFAULT_POOL, PoolRequest
from renewal_health.operators.history import build_large_history, select_pool
from renewal_health.operators.lines import featured_lines
from renewal_health.operators.store import stored_history
from renewal_health.sources.extracts import apply_mapping, read_table, spread
from renewal_health.sources.headers import match_headers

# Run date of the stored extracts: lines whose snapshot date is missing or unreadable
# are filed under it.
RUN_DATE = _dt.date(2026, 6, 20)
MAIN_EXTRACT = "usage_extract"
REGIONAL_EXTRACT = "usage_extract_cn"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def main_extract_text(spark: SparkSession, data_dir: str,
                      mapping: dict[str, str | None] | None = None) -> DataFrame:
    """The main extract as canonical text, position = row_no, extracted_at kept.

    mapping names the header of each canonical field; by default headers are matched.
    """
    raw = spread(read_table(spark, data_dir, MAIN_EXTRACT))
    if mapping is None:
        mapping = match_headers(raw.columns, with_weeks=True)
    return apply_mapping(raw, mapping, "row_no", keep=("extracted_at",))


def main_lines(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Cleaned and featured lines of the main extract (one row per row_no)."""
    return featured_lines(main_extract_text(spark, data_dir), as_of, keep=("extracted_at",))


def main_history(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE,
                 mapping: dict[str, str | None] | None = None) -> DataFrame:
    """Scored history of the main extract, written once per session and read back.

    Each run date and column mapping has a history of its own.
    """
    variant = "main"
    if mapping is not None:
        variant = "mapped-" + hashlib.sha256(repr(sorted(mapping.items())).encode()).hexdigest()
    return stored_history(
        spark, table_path(data_dir, MAIN_EXTRACT), as_of, variant,
        lambda: build_large_history(
            main_extract_text(spark, data_dir, mapping).drop("extracted_at"), as_of),
        by_date=True)


def default_pool(spark: SparkSession, data_dir: str,
                 request: PoolRequest = DEFAULT_POOL) -> DataFrame:
    """History rows of the requested snapshot after the request's filters."""
    pool, _ = select_pool(main_history(spark, data_dir), request)
    return pool
