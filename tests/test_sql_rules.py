"""Jobs with a plain-SQL statement of their rule agree with it, in DuckDB and Spark."""

from __future__ import annotations

import os

import duckdb

from renewal_health.jobs import extract_jobs


def _duck(folder, table, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


def test_customer_key_sql(spark, small_dir):
    mine = sorted(tuple(r) for r in extract_jobs.fill_customer_id(spark, small_dir).collect())
    assert mine == _duck(small_dir, "usage_extract", extract_jobs.CUSTOMER_KEY_SQL)
