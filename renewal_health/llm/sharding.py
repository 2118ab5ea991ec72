"""Shards with equal bytes, words and rows at once, by vector bin packing.

Documents with equal texts form a group. Light groups are gathered into a bounded number of
bundles, and each heavy group is a bundle of its own. Only a group that outweighs a shard's
fair share is cut, into pieces of bounded weight. Each bundle then goes to the shard whose remaining capacity has the highest dot product with
the bundle's (bytes, words, rows).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.llm.common import numbered, read_documents, staged, text_or_empty

BUNDLES_PER_SHARD = 512


def place(bundles: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each bundle; `bundles` has a row (bytes, words, rows) for each.

    Heavy bundles go first. Capacities and weights are shares of the totals, so every
    dimension counts alike. A shard without room for a bundle's bytes is taken only if
    none has room; then the one with the most bytes left is.
    """
    share = bundles / np.maximum(bundles.sum(axis=0), 1)
    left = np.full((shards, bundles.shape[1]), 1 / shards)
    chosen = np.zeros(len(bundles), np.int64)
    for i in np.argsort(-share[:, 0], kind="stable"):
        fits = left[:, 0] >= share[i, 0]
        score = left @ share[i] if fits.any() else left[:, 0]
        chosen[i] = np.argmax(np.where(fits | ~fits.any(), score, -np.inf))
        left[chosen[i]] -= share[i]
    return chosen


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                    text_col: str = "text",
                    bundles_per_shard: int = BUNDLES_PER_SHARD) -> DataFrame:
    """One row per row of `docs`: id, size, words, text_crc32, shard, slot.

    `size` is the text's UTF-8 bytes plus 1; null and empty texts have size 1 and no
    words. Equal texts share a shard unless their group outweighs a shard's fair share of
    the bytes; then the group is spread. `slot` numbers a shard's rows from 0 without gaps. Repeated rows count and
    get slots like any other; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_col)
    count = shards * bundles_per_shard
    rows = staged(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"),
        F.monotonically_increasing_id().alias("row")), "shard-rows")
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("n")]
    total = rows.agg(F.sum("size")).first()[0] or 0
    # At most `count` groups can weigh more than this, so what is listed here is bounded.
    limit = max(1, total // count)
    heavy = (rows.groupBy("content").agg(F.sum("size").alias("weight"))
             .filter(F.col("weight") > limit).orderBy("content").toPandas())
    pieces = np.where(heavy["weight"] * shards > total, -(-heavy["weight"] // limit), 1)
    first = count + np.cumsum(pieces) - pieces
    own = spark.createDataFrame(
        [(int(c), int(f), int(p)) for c, f, p in zip(heavy["content"], first, pieces)],
        "_content long, first long, pieces long")
    bundled = staged(rows.join(F.broadcast(own), F.col("content") == F.col("_content"), "left").select(
        "id", "size", "words", "text_crc32", "row",
        F.when(F.col("first").isNull(), F.pmod("content", F.lit(count)))
        .otherwise(F.col("first") + F.pmod(F.xxhash64("id", "row"), F.col("pieces")))
        .alias("bundle")), "shard-bundles")
    weights = bundled.groupBy("bundle").agg(*sums).orderBy("bundle").toPandas()
    chosen = place(weights[["size", "words", "n"]].to_numpy(float), shards)
    plan = spark.createDataFrame(
        [(int(b), int(s)) for b, s in zip(weights["bundle"], chosen)], "_bundle long, shard int")
    placed = bundled.join(F.broadcast(plan), F.col("bundle") == F.col("_bundle"))
    return numbered(placed, "shard", ["id", "row"], "slot").select(
        F.col("id").alias(id_col), "size", "words", "text_crc32", "shard",
        F.col("slot").cast("long"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in shards whose sizes are near equal (law `bytes`)."""
    placed = balanced_shards(read_documents(spark, data_dir), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
