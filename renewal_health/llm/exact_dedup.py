"""Exact duplicates of whole texts, found by a stream with keyed state on disk.

Each text, without its white space, gets a SHA-256 digest. The digests pass through a
streaming aggregation whose state lies in RocksDB and never expires: per digest it holds
the row to keep (its id, length and file) and the number of copies. Where a digest was
met more than once, the full texts are compared; texts that differ under one digest are
grouped by the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.llm.common import (
    SPACE, join_on, keep_rows, read_documents, staged, text_or_empty,
)
from renewal_health.session import new_work_path

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many partitions would otherwise each reserve megabytes of disk for their logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def without_space(text: Column) -> Column:
    return F.regexp_replace(text, f"{SPACE}+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def digest_groups(keyed: DataFrame, files_per_batch: int = 10_000) -> DataFrame:
    """Per digest of `keyed` (digest, best): the greatest `best` and the number of rows.

    `keyed` must be a table read from files; they are streamed in batches. A batch that
    is run again after a stop replaces what it wrote before.
    """
    spark = keyed.sparkSession
    results = new_work_path(spark, "digest-groups")
    source = spark.readStream.schema(keyed.schema).option("maxFilesPerTrigger", files_per_batch)
    for path in {file.rpartition("/")[0] for file in keyed.inputFiles()}:
        source = source.option("path", path)
    groups = source.format("parquet").load().groupBy("digest").agg(
        F.max("best").alias("best"), F.count("*").alias("copies"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{results}/part={number}")

    before = {name: spark.conf.get(name, None) for name in _STATE_STORE}
    for name, value in _STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        (groups.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", new_work_path(spark, "digest-state"))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # Both values only grow from batch to batch, so the greatest are the newest.
    return (spark.read.schema(groups.schema).parquet(f"{results}/part=*")
            .groupBy("digest").agg(F.max("best").alias("best"), F.max("copies").alias("copies")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest=sha256) -> DataFrame:
    """One row per row of `docs`: id, keep_id, group_size, kept, text_sha256, keep_file.

    Texts are equal when they are identical without white space; null is an empty text,
    and all empty texts are equal. Of equal texts the one with the most code points stays,
    then the smallest id; of repeated rows with one id exactly one is `kept`. An empty
    table gives an empty result. `digest` makes the state's key from such a text.
    """
    text = without_space(text_or_empty(text_col))
    source = docs.select(F.col(id_col).alias("id"), text.alias("content"),
                         F.length(text_or_empty(text_col)).alias("length"),
                         F.input_file_name().alias("file"))
    keyed = staged(source.select(
        digest(F.col("content")).alias("digest"), sha256(F.col("content")).alias("text_sha256"),
        F.struct("length", (-F.col("id")).alias("minus_id"),
                 F.monotonically_increasing_id().alias("row"), "id", "file").alias("best")),
        "digests")
    if keyed.isEmpty():
        return _result(keyed.withColumns({"keep": F.col("best"), "copies": F.lit(0)}), id_col)
    groups = staged(digest_groups(keyed.select("digest", "best")), "digest-groups")

    repeated = groups.filter("copies > 1").select("digest")
    compared = (source.select(digest(F.col("content")).alias("digest"), "content")
                .join(repeated, "digest", "left_semi")
                .groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high")))
    collided = staged(compared.filter("low != high").select("digest"), "digest-collisions")
    rows = keyed.join(groups.withColumnRenamed("best", "keep"), "digest")
    if collided.isEmpty():
        return _result(rows, id_col)

    texts = source.select(digest(F.col("content")).alias("digest"), "id", "content").join(
        collided, "digest", "left_semi").distinct()
    mixed = keyed.join(collided, "digest", "left_semi").withColumn("id", F.col("best.id"))
    mixed = mixed.join(texts.withColumnRenamed("digest", "_digest"), (
        mixed["id"].eqNullSafe(texts["id"]) & (F.col("text_sha256") == sha256(F.col("content")))
    )).drop("id", "_digest")
    apart = mixed.groupBy("content").agg(F.max("best").alias("keep"), F.count("*").alias("copies"))
    columns = ["best", "keep", "copies", "text_sha256"]
    return _result(rows.join(collided, "digest", "left_anti").select(columns)
                   .unionByName(mixed.join(apart, "content").select(columns)), id_col)


def _result(rows: DataFrame, id_col: str) -> DataFrame:
    return rows.select(
        F.col("best.id").alias(id_col), F.col("keep.id").alias("keep_id"),
        F.col("copies").cast("long").alias("group_size"),
        (F.col("best.row") == F.col("keep.row")).alias("kept"), "text_sha256",
        F.col("keep.file").alias("keep_file"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, without exact duplicates.

    Rows that share an id but not their text stay together; full repeats go.
    """
    found = staged(exact_duplicates(docs, id_col, text_col).select(id_col, "kept"), "exact-kept")
    kept = keep_rows(docs, found.filter("kept"), id_col)
    repeated = staged(found.groupBy(id_col).count().filter("count > 1").select(id_col),
                      "repeated-ids")
    if repeated.isEmpty():
        return kept
    return join_on(kept, repeated, id_col, "left_anti").unionByName(
        keep_rows(kept, repeated, id_col).dropDuplicates([id_col, text_col]))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which one of them stays."""
    return exact_duplicates(read_documents(spark, data_dir))
