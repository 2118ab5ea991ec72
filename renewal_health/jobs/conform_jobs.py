"""Jobs that conform extracts of different layouts onto the canonical fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.config import FIELDS
from renewal_health.jobs.common import MAIN_EXTRACT, REGIONAL_EXTRACT, RUN_DATE, table_path
from renewal_health.jobs.upload_jobs import UPLOADS, upload_header_mapping
from renewal_health.operators.history import build_large_history
from renewal_health.operators import reconcile
from renewal_health.operators.numbering import with_invented_ids
from renewal_health.operators.store import stored_history
from renewal_health.sources.extracts import apply_mapping as project
from renewal_health.sources.extracts import read_table, spread
from renewal_health.sources.headers import match_headers


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional extract projected onto the 17 fields as unchanged text."""
    raw = read_table(spark, data_dir, REGIONAL_EXTRACT)
    mapping = match_headers(raw.columns)
    return project(raw, mapping, "line_no", with_weeks=False)


def header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, field, header) for both extract tables and every uploaded file.

    Table layouts are matched from their schemas on the driver (17 rows per table);
    file headers are matched on the executors that decode the files.
    """
    rows = []
    for name in (MAIN_EXTRACT, REGIONAL_EXTRACT):
        cols = read_table(spark, data_dir, name).columns
        mapping = match_headers(cols)
        rows += [(name, f, mapping[f]) for f in FIELDS]
    tables = spark.createDataFrame(rows, "source string, field string, header string")
    files = upload_header_mapping(read_table(spark, data_dir, UPLOADS))
    return tables.unionByName(files)


def _layouts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Main and regional extract as canonical text, position = the line's number in its own."""
    tables = []
    for name, number in ((MAIN_EXTRACT, "row_no"), (REGIONAL_EXTRACT, "line_no")):
        raw = spread(read_table(spark, data_dir, name))
        tables.append(project(raw, match_headers(raw.columns, with_weeks=True), number))
    return tables


def conformed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts mapped by header matching, in input order: main extract lines by row_no,
    then regional lines by line_no. Lines without a customer get their place as an id."""
    parts = []
    for source, text in enumerate(_layouts(spark, data_dir)):
        parts.append(text.withColumn("position", F.struct(
            F.lit(source).alias("source"), F.col("position").alias("number"))))
    return with_invented_ids(parts[0].unionByName(parts[1]))


def conform_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history from the union of both extract layouts (stored by data_date)."""
    source = table_path(data_dir, MAIN_EXTRACT) + "+" + table_path(data_dir, REGIONAL_EXTRACT)
    return stored_history(
        spark, source, RUN_DATE, "conformed",
        lambda: build_large_history(conformed_text(spark, data_dir), RUN_DATE), by_date=True)


def reconcile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customer weeks only one extract has, and which merged fields disagree."""
    return reconcile.reconcile_extracts(*_layouts(spark, data_dir))


def unmatched_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both extracts that can't be reconciled for want of a customer or a date."""
    main, regional = (reconcile.unmatched_lines(text) for text in _layouts(spark, data_dir))
    return main.select(F.lit(MAIN_EXTRACT).alias("source"), "*").unionByName(
        regional.select(F.lit(REGIONAL_EXTRACT).alias("source"), "*"))
