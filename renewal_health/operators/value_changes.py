"""How total contract value moved from each snapshot to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewal_health.functions.cleaning import INVENTED_ID
from renewal_health.functions.scoring import exact_sum
from renewal_health.operators.history import previous_dates
from renewal_health.session import written

MOVES = ("opening", "won", "grown", "shrunk", "lost", "unclear", "closing")


def contract_value_changes(history: DataFrame) -> DataFrame:
    """(data_date, previous_date, opening, won, grown, shrunk, lost, unclear, closing, retention)

    One row per snapshot date but the first. A customer present on both dates has grown or
    shrunk; if exactly one of its values is 0, which also stands for a missing value, the
    change is unclear. Lines without an id can't be followed and are left out.
    opening + won + grown - shrunk - lost + unclear = closing.

    One window per customer finds its neighbouring rows, so history is not joined with itself.
    """
    before = previous_dates(history)
    dates = written(before.select(
        "data_date", "previous_date",
        F.lead("data_date").over(Window.orderBy("data_date")).alias("next_date")), "dates")
    own = Window.partitionBy("customer_id").orderBy("data_date")
    value = F.col("annual_value")
    rows = (history.filter(~F.col("customer_id").startswith(INVENTED_ID))
            .select("data_date", value,
                    F.lag("data_date").over(own).alias("_date_before"),
                    F.lag("annual_value").over(own).alias("_before"),
                    F.lead("data_date").over(own).alias("_date_after"))
            .join(dates, "data_date"))
    stayed = F.col("_date_before").eqNullSafe(F.col("previous_date"))
    change = value - F.col("_before")
    unclear = (value == 0) != (F.col("_before") == 0)

    def move(date: str, **amounts: Column) -> Column:
        return F.struct(F.col(date).alias("data_date"),
                        *[amounts.get(m, F.lit(None)).cast("double").alias(m) for m in MOVES])

    arrives = move(
        "data_date", closing=value, won=F.when(~stayed, value),
        unclear=F.when(stayed & unclear, change),
        grown=F.when(stayed & ~unclear & (change > 0), change),
        shrunk=F.when(stayed & ~unclear & (change < 0), -change))
    leaves = move("next_date", opening=value,
                  lost=F.when(~F.col("_date_after").eqNullSafe(F.col("next_date")), value))
    sums = (rows.select(F.explode(F.array(arrives, leaves)).alias("_move")).select("_move.*")
            .groupBy("data_date").agg(*[exact_sum(m).alias(m) for m in MOVES]))
    kept = F.col("opening") + F.col("grown") - F.col("shrunk") - F.col("lost")
    return (dates.filter("previous_date IS NOT NULL").select("data_date", "previous_date")
            .join(sums, "data_date", "left").na.fill(0.0, list(MOVES))
            .withColumn("retention", F.when(F.col("opening") != 0, kept / F.col("opening"))))
