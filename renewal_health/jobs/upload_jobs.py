"""Jobs over uploaded CSV files: decoding, header mapping, per-file history and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.config import FIELDS, PREVIEW_LINES, SEGMENT_FIELDS
from renewal_health.functions.scoring import round_half_even
from renewal_health.jobs.common import RUN_DATE, table_path
from renewal_health.operators import metrics as M
from renewal_health.operators.history import build_history
from renewal_health.operators.store import stored_history
from renewal_health.session import new_work_path
from renewal_health.sources.extracts import read_table, spread
from renewal_health.sources.uploads import canonical_lines, file_info, scan_cells

UPLOADS = "upload_files"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, UPLOADS))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file decoded into (upload_id, line_no, column, value) cells."""
    return scan_cells(_files(spark, data_dir))


def empty_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that have no data line (empty, header-only or unreadable)."""
    return file_info(_files(spark, data_dir)).filter(F.col("raw_rows") == 0).select(
        "upload_id", "headers")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight data lines of each file, nulls shown as empty text."""
    cells = scan_cells(_files(spark, data_dir), PREVIEW_LINES)
    return cells.select("upload_id", "line_no", "column",
                        F.coalesce("value", F.lit("")).alias("value"))


def upload_header_mapping(files: DataFrame) -> DataFrame:
    """(source, field, header) for each file: 17 rows per file, header null if unmapped."""
    info = file_info(files)
    fields = F.array(*[F.lit(f) for f in FIELDS])
    return info.select(F.col("upload_id").cast("string").alias("source"),
                       F.explode(fields).alias("field"), "mapping").select(
        "source", "field", F.col("mapping")[F.col("field")].alias("header"))


def upload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored history of every file on its own (scope upload_id), stored once."""
    def build() -> DataFrame:
        lines = canonical_lines(_files(spark, data_dir))
        return build_history(lines, RUN_DATE, scope=("upload_id",),
                             stage_path=new_work_path(spark, "merged-uploads"))
    return stored_history(spark, table_path(data_dir, UPLOADS), RUN_DATE, "uploads", build,
                          scope_schema="upload_id bigint")


def ingest_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded file turned independently into its own scored history."""
    return upload_history(spark, data_dir)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: raw rows, snapshot count, detected canonical fields, readability."""
    info = file_info(_files(spark, data_dir))
    snaps = upload_history(spark, data_dir).groupBy("upload_id").agg(
        F.count_distinct("data_date").alias("snapshots"))
    detected = F.filter(F.array(*[F.lit(f) for f in FIELDS]),
                        lambda f: F.map_contains_key(F.col("mapping"), f))
    return info.join(snaps, "upload_id", "left").select(
        "upload_id", "raw_rows", F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"),
        detected.alias("detected_fields"), "readable")


def _latest_per_upload(history: DataFrame) -> DataFrame:
    newest = history.groupBy("upload_id").agg(F.max("data_date").alias("data_date"))
    return history.join(newest, ["upload_id", "data_date"], "left_semi")


def _long(df: DataFrame, section: str, key, metrics: list[str]) -> DataFrame:
    cells = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics]))
    return df.select("upload_id", F.lit(section).alias("section"), key.alias("key"),
                     cells.alias("_m")).select("upload_id", "section", "key", "_m.metric",
                                               "_m.value")


def auto_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tables for each uploaded file: its newest snapshot, no filter, all four
    dimensions, no comparison. Long table (upload_id, section, key, metric, value)."""
    pool = _latest_per_upload(upload_history(spark, data_dir))
    by = ("upload_id",)
    kpis = M.report_kpis(pool, by=by).select(
        "upload_id", "customers", "active_customers", "total_uses",
        round_half_even("mean_coverage", 3).alias("coverage_text"), "at_risk")
    risk = M.risk_distribution(pool, by=by)
    segs = M.segment_breakdowns(pool, SEGMENT_FIELDS, by=by)
    prods = M.product_usage(pool, by=by)
    parts = [
        _long(kpis, "kpis", F.lit(""), ["customers", "active_customers", "total_uses",
                                       "coverage_text", "at_risk"]),
        _long(risk, "risk", F.col("risk_level"), ["customers"]),
        _long(segs, "segments", F.concat_ws("/", "field", "value"),
              ["customers", "avg_coverage", "avg_usage", "high_risk"]),
        _long(prods, "products", F.col("product"), ["use_times", "customers"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
