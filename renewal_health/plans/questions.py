"""Questions about the pool: rule-based routing to SQL templates, and caller SQL.

The pool is exposed to SQL as the temporary view `customer_usage_summary`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.config import (
    AT_RISK_LEVELS, POOL_VIEW, QUESTION_DIMENSION_KEYWORDS, QUESTION_RISK_KEYWORDS,
    SEGMENT_FIELDS,
)
from renewal_health.functions.scoring import round_half_up


def _any(text: Column, words: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def route_questions(questions: DataFrame, text_col: str = "question") -> DataFrame:
    """Add dimension (first keyword group that matches, else industry) and template."""
    t = F.coalesce(F.col(text_col), F.lit(""))
    dim = F.lit("industry")
    for name, words in reversed(QUESTION_DIMENSION_KEYWORDS):
        dim = F.when(_any(t, words), F.lit(name)).otherwise(dim)
    template = F.when(_any(t, QUESTION_RISK_KEYWORDS), F.lit("risk")).otherwise(F.lit("overview"))
    return questions.withColumns({"dimension": dim, "template": template})


def _dimension_cells(pool: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    return pool.select("risk_level", "coverage", "type_cnt", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dim_value"))
        for d in dims])).alias("_c")).select("_c.*", "risk_level", "coverage", "type_cnt")


def risk_answers(pool: DataFrame, dims: tuple[str, ...] = SEGMENT_FIELDS) -> DataFrame:
    """Risk template for several dimensions at once: (dimension, dim_value, risk_level,
    customers, avg_coverage), averages rounded half away from zero."""
    cells = _dimension_cells(pool.filter(F.col("risk_level").isin(*AT_RISK_LEVELS)), dims)
    return cells.groupBy("dimension", "dim_value", "risk_level").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_up(F.avg("coverage"), 3).alias("avg_coverage"))


def overview_answers(pool: DataFrame, dims: tuple[str, ...] = SEGMENT_FIELDS) -> DataFrame:
    """Overview template for several dimensions: (dimension, dim_value, customers,
    avg_coverage (3 places), avg_product_types (2 places))."""
    cells = _dimension_cells(pool, dims)
    return cells.groupBy("dimension", "dim_value").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_up(F.avg("coverage"), 3).alias("avg_coverage"),
        round_half_up(F.avg("type_cnt"), 2).alias("avg_product_types"))


def run_pool_sql(spark: SparkSession, pool: DataFrame, sql: str) -> DataFrame:
    """Run read-only SQL against the pool registered as customer_usage_summary.

    The text is wrapped as a subquery, so Spark's parser rejects anything but a query
    (DROP, INSERT, several statements, ...) with a ParseException. This keeps the
    read-only contract for the view; it is not a sandbox (path-based reads remain).
    """
    pool.createOrReplaceTempView(POOL_VIEW)
    query = sql.strip().removesuffix(";")
    return spark.sql(f"SELECT * FROM (\n{query}\n) AS answer")


# Question routing in plain SQL over the stored questions (runs in Spark or DuckDB),
# the same rule as route_questions.
QUESTION_ROUTING_SQL = """
SELECT question_id,
  CASE
    WHEN contains(question, '企业规模') OR contains(question, '公司规模')
      OR contains(question, '规模') OR contains(question, '员工数') THEN 'company_size'
    WHEN contains(question, '续约类型') OR contains(question, '续费类型')
      OR contains(question, '续约') OR contains(question, '续费')
      OR contains(question, '到期') OR contains(question, '临期') THEN 'renewal_type'
    WHEN contains(question, '活跃类型') OR contains(question, '活跃度')
      OR contains(question, '活跃') OR contains(question, '使用频率') THEN 'active_type'
    ELSE 'industry'
  END AS dimension,
  CASE WHEN contains(question, '风险') OR contains(question, '高危') THEN 'risk'
       ELSE 'overview' END AS template
FROM sql_questions
"""
