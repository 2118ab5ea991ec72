"""Batches of documents of similar length, with the least padding a few buckets allow."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.llm.common import numbered, read_documents, staged
from renewal_health.llm.encoding import read_tokenizer
from renewal_health.llm.token_counts import token_lengths

BUCKETS = 12
TOKENS_PER_BATCH = 65_536


def bucket_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """The `buckets` upper limits that leave the least padding in all.

    `lengths` rises. Dynamic programme: the best cost of the first j lengths in k buckets
    is the least, over i, of that of i lengths in k - 1 plus the padding of lengths i..j-1
    to the last of them. The best i never falls as j rises, which halves the search range
    at every level.
    """
    n = len(lengths)
    if n <= buckets:
        return lengths
    documents = np.concatenate([[0.0], np.cumsum(counts)])
    tokens = np.concatenate([[0.0], np.cumsum(lengths * counts)])
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts = np.zeros((buckets + 1, n + 1), np.int64)
    for k in range(1, buckets + 1):
        now = np.full(n + 1, np.inf)
        ranges = [(1, n, 0, n - 1)]
        while ranges:
            low, high, first, last = ranges.pop()
            if low > high:
                continue
            j = (low + high) // 2
            i = np.arange(first, min(last, j - 1) + 1)
            total = cost[i] + lengths[j - 1] * (documents[j] - documents[i]) - (tokens[j] - tokens[i])
            best = int(np.argmin(total))
            now[j], cuts[k, j] = total[best], i[best]
            ranges += [(low, j - 1, first, int(i[best])), (j + 1, high, int(i[best]), last)]
        cost = now
    limits, j = [], n
    for k in range(buckets, 0, -1):
        limits.append(lengths[j - 1])
        j = cuts[k, j]
    return np.array(limits[::-1])


def pack(lengths: DataFrame, buckets: int = BUCKETS,
         tokens_per_batch: int = TOKENS_PER_BATCH) -> DataFrame:
    """Every row of `lengths` (id, tokens) with bucket, batch, place and padding.

    `bucket` is the length to which its documents are padded, `batch` counts the bucket's
    batches and `place` the rows inside one. A padded batch has at most `tokens_per_batch`
    tokens; longer documents stay whole and are alone in theirs. Documents without tokens
    share bucket 0. Repeated rows each take a place; an empty table gives no rows.
    """
    spark = lengths.sparkSession
    # One row per length that occurs: bounded by the longest document, not by their number.
    histogram = lengths.filter("tokens > 0").groupBy("tokens").count().orderBy("tokens").toPandas()
    limits = bucket_limits(histogram["tokens"].to_numpy(np.int64), histogram["count"].to_numpy(float),
                           buckets)
    bounds = F.array(F.lit(0), *[F.lit(int(limit)) for limit in limits]).cast("array<long>")
    bucket = F.array_min(F.filter(bounds, lambda limit: limit >= F.col("tokens")))
    placed = numbered(lengths.withColumn("bucket", bucket), "bucket", ["id"], "_at")
    rows = F.greatest(F.lit(1), F.floor(F.lit(tokens_per_batch)
                                        / F.greatest(F.col("bucket"), F.lit(1))))
    return placed.select(
        "id", "tokens", "bucket", F.floor(F.col("_at") / rows).alias("batch"),
        (F.col("_at") % rows).alias("place"), (F.col("bucket") - F.col("tokens")).alias("padding"))


def packed_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Batches for the rows of `docs` by their token counts; null texts have no tokens."""
    lengths = staged(token_lengths(docs, tokenizer, id_col, text_col), "token-lengths")
    return pack(lengths).withColumnRenamed("id", id_col)


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents, padded as little as possible."""
    return packed_documents(read_documents(spark, data_dir), read_tokenizer())
