"""How many customers of each risk level are still there some days later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewal_health.functions.cleaning import INVENTED_ID


def risk_retention(history: DataFrame) -> DataFrame:
    """(risk_level, days_later, customers, present, retention) over all pairs of dates.

    A row counts once for every later snapshot date. Lines without an id cannot be followed
    and are left out. A customer has one row per date, so the list gathered for it is no
    longer than the list of dates, and counts are summed before they are shuffled.
    """
    # One value per weekly snapshot: small enough to write into the plan.
    dates = sorted(r[0] for r in history.select("data_date").distinct().collect())
    known = history.filter(~F.col("customer_id").startswith(INVENTED_ID))

    def days_to(later, day):
        return F.transform(F.filter(later, lambda d: d > day), lambda d: F.datediff(d, day))

    calendar = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    customers = (known.groupBy("risk_level", "data_date").agg(F.count(F.lit(1)).alias("n"))
                 .select("risk_level", "n",
                         F.explode(days_to(calendar, F.col("data_date"))).alias("days_later"))
                 .groupBy("risk_level", "days_later").agg(F.sum("n").alias("customers")))
    seen = known.groupBy("customer_id").agg(
        F.collect_list(F.struct("data_date", "risk_level")).alias("rows"))
    present = (seen.select("rows.data_date", F.explode("rows").alias("row"))
               .select("row.risk_level",
                       F.explode(days_to(F.col("data_date"), F.col("row.data_date")))
                       .alias("days_later"))
               .groupBy("risk_level", "days_later").agg(F.count(F.lit(1)).alias("present")))
    counts = customers.join(present, ["risk_level", "days_later"], "left").select(
        "risk_level", "days_later", "customers", F.coalesce("present", F.lit(0)).alias("present"))
    return counts.withColumn("retention", F.col("present") / F.col("customers"))
