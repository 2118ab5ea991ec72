"""Jobs over uploaded spreadsheets: their cells, their histories, and those without rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.jobs.common import RUN_DATE
from renewal_health.jobs.upload_jobs import UPLOADS, upload_history
from renewal_health.operators.history import HISTORY_COLUMNS, build_history
from renewal_health.operators.uploads import latest_uploads, store_uploads
from renewal_health.session import new_work_path
from renewal_health.sources import workbooks as W
from renewal_health.sources.extracts import read_table, spread

WORKBOOKS = "upload_workbooks"


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded workbooks with their bytes and the day of the upload."""
    table = spread(read_table(spark, data_dir, WORKBOOKS))
    return table.select(
        "workbook_id", "mapping", F.try_to_binary("content_base64", F.lit("base64")).alias("content"),
        F.coalesce(F.to_date("uploaded_at"), F.lit(RUN_DATE)).alias("run_date"))


def scan_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded workbook decoded into (workbook_id, line_no, column, value) cells."""
    return W.workbook_cells(_books(spark, data_dir), "workbook_id")


def empty_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks that give no rows, with the reason, for the uploader to fix."""
    return W.workbook_problems(_books(spark, data_dir))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook turned independently into its own scored history.

    The mapping that the uploader confirmed decides which header feeds each field, and the
    day of the upload stands in for missing snapshot dates.
    """
    lines = W.workbook_lines(_books(spark, data_dir))
    history = build_history(lines, F.col("run_date"), scope=("workbook_id", "run_date"),
                            stage_path=new_work_path(spark, "merged-workbooks"))
    return history.select("workbook_id", *HISTORY_COLUMNS)


def merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored history of all uploaded files and workbooks; later uploads correct earlier."""
    parts = []
    for source, table, number, history in (
            ("file", UPLOADS, "upload_id", upload_history(spark, data_dir)),
            ("workbook", WORKBOOKS, "workbook_id", ingest_workbooks(spark, data_dir))):
        times = read_table(spark, data_dir, table).select(number, "uploaded_at")
        parts.append(history.join(times, number).select(
            *HISTORY_COLUMNS, "uploaded_at", F.lit(source).alias("source"),
            F.col(number).alias("source_id")))
    return store_uploads(latest_uploads(parts[0].unionByName(parts[1])),
                         new_work_path(spark, "all-uploads"))
