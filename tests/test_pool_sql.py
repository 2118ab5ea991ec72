"""Caller SQL over the pool view: queries run, statements are rejected."""

from __future__ import annotations

import pytest
from pyspark.errors import ParseException
from renewal_health.jobs.common import default_pool
from renewal_health.plans.questions import run_pool_sql


def test_queries_and_ctes_run(spark, small_dir):
    pool = default_pool(spark, small_dir)
    n = pool.count()
    got = run_pool_sql(spark, pool, "WITH t AS (SELECT * FROM customer_usage_summary) "
                                    "SELECT count(*) AS n FROM t -- all rows").collect()
    assert got[0]["n"] == n


@pytest.mark.parametrize("sql", ["DROP TABLE customer_usage_summary",
                                 "select * from customer_usage_summary; delete from x",
                                 "INSERT INTO x SELECT 1"])
def test_statements_are_rejected(spark, small_dir, sql):
    pool = default_pool(spark, small_dir)
    with pytest.raises(ParseException):
        run_pool_sql(spark, pool, sql)
