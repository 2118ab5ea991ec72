"""What the document operators share: tables, staged results, joins on ids, numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from renewal_health.session import new_work_path

# The six ASCII white-space characters that separate words, as a regex class.
SPACE = "[\\x20\\x09-\\x0D]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def staged(df: DataFrame, kind: str) -> DataFrame:
    """`df` written once to the shared work folder and read back.

    Later steps read files instead of recomputing, also after an executor is lost.
    """
    spark = df.sparkSession
    path = new_work_path(spark, kind)
    df.write.parquet(path)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])
    return spark.read.schema(schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's shuffle partitions: the caller's measure of the data's size."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def join_on(left: DataFrame, right: DataFrame, column: str, how: str) -> DataFrame:
    """Join in which a null id equals a null id; the right side's id is dropped."""
    key = f"_{column}_of_right"
    joined = left.join(right.withColumnRenamed(column, key),
                       left[column].eqNullSafe(F.col(key)), how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(key)


def keep_rows(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs`, all their columns unchanged, whose id is in `ids`."""
    return join_on(docs, ids.select(id_col), id_col, "left_semi")


def numbered(df: DataFrame, group: str, order: list[str], name: str,
             rows_per_task: int = 200_000) -> DataFrame:
    """Add `name`: positions from 0 without gaps inside each value of `group`.

    A group is cut into slices by a hash of the order columns, about `rows_per_task`
    rows each. Every slice is numbered in a task of its own and moved up by the rows of
    the slices before it, so a group of any size is spread over many tasks.
    """
    slices = max(1, -(-df.count() // rows_per_task))
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(group, "_slice").agg(F.count("*").alias("_rows"))
               .select(F.col(group).alias("_group"), F.col("_slice").alias("_of"),
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(group, "_slice").orderBy(*order)
    return (cut.withColumn("_row", F.row_number().over(inside) - 1)
            .join(offsets, F.col(group).eqNullSafe(F.col("_group"))
                  & (F.col("_slice") == F.col("_of")))
            .withColumn(name, F.col("_row") + F.col("_offset"))
            .drop("_slice", "_row", "_group", "_of", "_offset"))


def text_or_empty(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))
