"""Exact token counts for every context length, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from renewal_health.llm.common import read_documents, staged
from renewal_health.llm.encoding import encoded, read_tokenizer

BAND = 1024


def token_lengths(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """id and tokens (long) of every row; null and empty texts have none."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(ids) // 4 for ids in encoded(tokenizer, batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lengths, pa.int64())],
                                             ["id", "tokens"])

    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context limit of that length gives.

    documents, tokens: those of exactly this length. documents_longer, tokens_longer: of all
    greater lengths, as suffix sums. truncated_tokens: all tokens left if every document is
    cut at this length. share_covered: share of documents that fit whole, so the smallest
    length with a share of at least q is the q-quantile. No documents give no rows.
    """
    histogram = staged(lengths.groupBy(F.col("tokens").alias("length")).agg(
        F.count("*").alias("documents")).withColumn("tokens", F.col("length") * F.col("documents")),
        "length-histogram").withColumn("band", F.floor(F.col("length") / BAND))
    # Suffix sums in two steps: over the totals of bands, then inside each band.
    later = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = histogram.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    bands = bands.select("band", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_d"),
                         F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_t"))
    longer = Window.partitionBy("band").orderBy(F.desc("length")).rowsBetween(
        Window.unboundedPreceding, -1)
    summed = histogram.join(bands, "band").select(
        "length", "documents", "tokens",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("later_d"))
        .alias("documents_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("later_t"))
        .alias("tokens_longer"))
    total = histogram.agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).first()
    return summed.withColumns({"all_d": F.lit(total["d"]), "all_t": F.lit(total["t"])}).select(
        "length", "documents", "tokens", "documents_longer", "tokens_longer",
        (F.col("all_t") - F.col("tokens_longer") + F.col("length") * F.col("documents_longer"))
        .alias("truncated_tokens"),
        (1 - F.col("documents_longer") / F.col("all_d")).alias("share_covered"))


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents and tokens fit under every possible context limit."""
    return length_histogram(token_lengths(read_documents(spark, data_dir), read_tokenizer()))
