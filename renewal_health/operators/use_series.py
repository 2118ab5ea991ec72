"""One continuous series of weekly uses per customer, from overlapping eight-week windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewal_health.config import WEEK_FIELDS
from renewal_health.functions import cleaning as C
from renewal_health.functions.scoring import exact_sum, two_week_trend

# Lines whose weeks one task holds, so that its memory does not grow with the extract.
LINES_PER_TASK = 100_000


def weekly_use_series(text: DataFrame, as_of) -> DataFrame:
    """(customer_id, week_end, uses, reported_on, trend) from canonical text lines.

    A line's last week ends on its snapshot date. Cells without a readable number report
    nothing. Lines of one customer and snapshot add up; of several snapshots that report a
    week the latest counts. trend compares the week and the one before with the two weeks
    before those; it is null where one of the four has no report.

    Lines are dealt out by customer and snapshot, then summed before weeks become rows: few
    lines share a key, so sums ahead of the shuffle would only hold wide exact totals of nearly
    every line in memory. From then on a customer has eight rows per snapshot date at most, so
    the rest runs in one partitioning by customer. Weekly counts compress so well that partitions
    sized by their bytes would hold millions of lines; the number of lines sizes them instead.
    """
    lines = text.select(C.customer_key("customer_id", "position").alias("customer_id"),
                        C.date_or_default("data_date", as_of).alias("data_date"),
                        *[C.read_number(w).alias(w) for w in WEEK_FIELDS])
    tasks = 1 + text.count() // LINES_PER_TASK
    snapshots = lines.repartition(tasks, "customer_id", "data_date").groupBy(
        "customer_id", "data_date").agg(
        *[exact_sum(w).alias(w) for w in WEEK_FIELDS])
    last = len(WEEK_FIELDS) - 1
    weeks = F.array(*[F.struct(F.date_sub("data_date", 7 * (last - i)).alias("week_end"),
                               F.col(w).alias("uses")) for i, w in enumerate(WEEK_FIELDS)])
    reports = (snapshots.repartition(tasks, "customer_id")
               .select("customer_id", "data_date", F.explode(weeks).alias("_week"))
               .select("customer_id", "data_date", "_week.*").filter("uses IS NOT NULL"))
    series = reports.groupBy("customer_id", "week_end").agg(
        F.max_by("uses", "data_date").alias("uses"), F.max("data_date").alias("reported_on")
    ).withColumn("_day", F.unix_date("week_end"))
    by_day = Window.partitionBy("customer_id").orderBy("_day")

    def earlier(days: int):
        return F.first("uses").over(by_day.rangeBetween(-days, -days))

    w5, w6, w7, w8 = earlier(21), earlier(14), earlier(7), F.col("uses")
    complete = w5.isNotNull() & w6.isNotNull() & w7.isNotNull()
    return series.withColumn("trend", F.when(complete, two_week_trend(w5, w6, w7, w8))).drop("_day")
