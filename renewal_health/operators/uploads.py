"""One lasting history of many uploads, in which a later upload corrects earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewal_health.functions.cleaning import INVENTED_ID
from renewal_health.operators.history import HISTORY_COLUMNS, HISTORY_SCHEMA, KEY, write_history
from renewal_health.operators.ranking import with_value_tier
from renewal_health.session import written

ORIGIN = ("source", "source_id")


def latest_uploads(rows: DataFrame) -> DataFrame:
    """The whole row of the latest upload for each customer and date, with new value tiers.

    rows: histories of single uploads with uploaded_at, source ('file' or 'workbook') and
    source_id. Of uploads at the same time a workbook beats a file, then the greater id wins.
    Invented ids name a line of one upload and are left out. Rows are reduced before the
    shuffle, so a customer in very many uploads stays small.
    """
    known = rows.filter(~F.col("customer_id").startswith(INVENTED_ID))
    values = [c for c in HISTORY_COLUMNS if c not in (*KEY, "value_tier")]
    # 'workbook' sorts after 'file'.
    latest = known.groupBy(*KEY).agg(F.max_by(
        F.struct(*values, *ORIGIN), F.struct("uploaded_at", *ORIGIN)).alias("_row"))
    merged = written(latest.select(*KEY, "_row.*"), "latest-uploads")
    return with_value_tier(merged, ["data_date"]).select(*HISTORY_COLUMNS, *ORIGIN)


def store_uploads(history: DataFrame, path: str) -> DataFrame:
    """Write the merged history by date to a new folder and read it back."""
    write_history(history, path)
    schema = f"{HISTORY_SCHEMA}, source string, source_id bigint"
    return history.sparkSession.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS, *ORIGIN)
