"""Stored history: build once per session, write it partitioned by date, read it back.

Reports read the written table rather than recomputing history, so a lost executor
costs a re-read of Parquet files, not a rebuild, and a filter on data_date prunes
whole partitions.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.operators.history import HISTORY_COLUMNS, HISTORY_SCHEMA, write_history
from renewal_health.session import app_id, new_work_path

_lock = threading.Lock()
_tables: dict[tuple, str] = {}


def source_state(spark: SparkSession, source: str) -> str:
    """Number, sizes and times of the files below the source's paths (joined by '+')."""
    files = spark.read.format("binaryFile").load(source.split("+")).agg(
        F.count("*"), F.sum(F.pmod(F.xxhash64("path", "length", "modificationTime"),
                                   F.lit(1 << 40)))).first()
    return f"{files[0]}-{files[1]}"


def stored_history(spark: SparkSession, source: str, as_of: _dt.date, variant: str,
                   build: Callable[[], DataFrame], scope_schema: str = "",
                   by_date: bool = False) -> DataFrame:
    """The history built by `build` for (source, as_of, variant), written once per
    application and again whenever the source's files have changed. scope_schema declares
    leading scope columns (e.g. upload_id); by_date is that of write_history."""
    scope_cols = [c.split()[0] for c in scope_schema.split(",") if c.strip()]
    schema = (scope_schema + ", " if scope_schema else "") + HISTORY_SCHEMA

    def read_history(spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path).select(*scope_cols, *HISTORY_COLUMNS)

    key = (app_id(spark), source, source_state(spark, source), as_of.isoformat(), variant)
    with _lock:
        path = _tables.get(key)
    if path is not None:
        try:
            return read_history(spark, path)
        except Exception:
            with _lock:
                _tables.pop(key, None)
    path = new_work_path(spark, f"history-{variant}")
    write_history(build(), path, by_date)
    with _lock:
        _tables[key] = path
    return read_history(spark, path)
