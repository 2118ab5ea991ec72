"""A sample of documents whose sources, languages and topics have given token shares.

Iterative proportional fitting scales the token weight of every (source, language, topic)
cell until all three marginals meet their targets; documents are then sampled as often as
their cell asks for. Where that is more than once, they are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.llm.common import join_on, read_documents, staged
from renewal_health.llm.text_arrays import words_of

OTHER = "(other)"
TOPICS = 8
KEPT_SHARE = 0.8
_WORD_BINS = 64


def tempered(tokens: pd.Series, power: float = 0.7) -> pd.Series:
    """Target shares that rise with a value's tokens, but less than in proportion."""
    weights = tokens.clip(lower=1) ** power
    return weights / weights.sum()


def rake(cells: pd.DataFrame, columns: list[str], targets: dict[str, pd.Series],
         rounds: int = 200, tolerance: float = 1e-6) -> np.ndarray:
    """Factor for each cell's tokens that brings every column's shares to its target.

    Each step scales the cells of one column's values to their targets. Targets of values
    without tokens are spread over the others. If cells that are empty make the targets
    contradict each other, the last round counts.
    """
    tokens = cells["tokens"].to_numpy(float)
    if not len(tokens):
        return tokens
    weights = tokens / max(tokens.sum(), 1)
    codes, wanted = [], []
    for column in columns:
        code, values = pd.factorize(cells[column])
        share = targets[column].reindex(values).fillna(0).to_numpy(float)
        present = np.bincount(code, weights, len(values)) > 0
        share = np.where(present, share, 0)
        codes.append(code)
        wanted.append(share / max(share.sum(), 1e-300))
    for _ in range(rounds):
        worst = 0.0
        for code, share in zip(codes, wanted):
            now = np.bincount(code, weights, len(share))
            worst = max(worst, float(np.abs(now - share).max()))
            weights = weights * np.divide(share, now, out=np.zeros_like(now), where=now > 0)[code]
        if worst < tolerance:
            break
    return np.divide(weights * tokens.sum(), tokens, out=np.zeros_like(tokens), where=tokens > 0)


def mean_copies(factors: np.ndarray, tokens: np.ndarray, kept_share: float) -> np.ndarray:
    """How often to take each cell's documents on average: in proportion to the factors, so
    that the sample has `kept_share` times all tokens. A limit of 1 would miss the targets."""
    scaled = (factors * tokens).sum()
    return factors * (kept_share * tokens.sum() / scaled if scaled > 0 else 0)


def mix(docs: DataFrame, columns: list[str], targets: dict[str, dict[str, float]] | None = None,
        kept_share: float = KEPT_SHARE, values_per_column: int = 1_000,
        seed: int = 0) -> DataFrame:
    """`docs` (id, tokens and `columns`) with factor, mean_copies, copies and sampled.

    `copies` is how often the sample has the row: `mean_copies`, rounded up or down at random.

    A column's given targets hold for every value that they name; other values get nothing.
    Without given targets its shares are tempered: the `values_per_column` values with the
    most tokens are raked one by one, all others together as OTHER, so the cells are few
    however many values there are. Null is the value "(null)". A row is rounded by
    a hash of its id, so repeated rows and repeated runs agree. Rows without tokens count
    as one token. An empty table gives no rows.
    """
    spark = docs.sparkSession
    named, given = docs, {}
    for column in columns:
        value = F.coalesce(F.col(column).cast("string"), F.lit("(null)"))
        single = list((targets or {}).get(column, ()))
        if not single:
            top = docs.groupBy(value.alias("value")).agg(
                F.sum(F.greatest("tokens", F.lit(1))).alias("n")).orderBy(F.desc("n"), "value")
            single = [r["value"] for r in top.limit(values_per_column).collect()]
        listed = F.array(*map(F.lit, single)).cast("array<string>")
        named = named.withColumn(f"_{column}", F.when(F.array_contains(listed, value), value)
                                 .otherwise(OTHER))
        given[column] = pd.Series((targets or {}).get(column), dtype=float)
    keys = [f"_{column}" for column in columns]
    cells = named.groupBy(*keys).agg(F.sum(F.greatest("tokens", F.lit(1))).alias("tokens")).toPandas()
    for column in columns:
        if given[column].empty:
            given[column] = tempered(cells.groupby(f"_{column}")["tokens"].sum())
    factors = rake(cells, keys, {f"_{c}": t for c, t in given.items()})
    copies = mean_copies(factors, cells["tokens"].to_numpy(float), kept_share)
    schema = ", ".join(f"{k} string" for k in keys) + ", factor double, mean_copies double"
    plan = spark.createDataFrame(
        [(*row, float(f), float(p)) for row, f, p in zip(
            cells[keys].itertuples(index=False), factors, copies)], schema)
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    whole = F.floor("mean_copies")
    return (named.join(plan, keys).drop(*keys)
            .withColumn("copies", (whole + (draw < F.col("mean_copies") - whole).cast("int")).cast("int"))
            .withColumn("sampled", F.col("copies") > 0))


def with_topics(docs: DataFrame, carried: dict[str, Column], text_col: str = "text",
                topics: int = TOPICS) -> DataFrame:
    """`carried` columns of every row with its tokens (words) and topic.

    Topics are k-means clusters of the documents' hashed word frequencies, fitted on all
    documents. Texts without words have all-zero frequencies and share a topic.
    """
    rows = docs.select(*[c.alias(n) for n, c in carried.items()],
                       F.col(text_col).cast("string").alias("_text"))

    names = list(carried)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.zeros(batch.num_rows, np.int64)
            bins = np.zeros((batch.num_rows, _WORD_BINS))
            for part in words_of(batch["_text"]):
                size, n = np.diff(part.first), len(part.texts)
                at = slice(part.texts.start, part.texts.stop)
                owner = np.repeat(np.arange(n) * _WORD_BINS, size)
                seen = np.bincount(owner + (part.hashes % np.uint64(_WORD_BINS)).astype(np.int64),
                                   minlength=n * _WORD_BINS).reshape(n, _WORD_BINS)
                tokens[at], bins[at] = size, np.sqrt(seen / np.maximum(size, 1)[:, None])
            ends = np.arange(0, bins.size + 1, _WORD_BINS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(tokens),
                 pa.ListArray.from_arrays(ends, bins.ravel())], [*names, "tokens", "profile"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    profiles = staged(rows.mapInArrow(profile, f"{schema}, tokens long, profile array<double>"),
                      "word-profiles").withColumn("profile", array_to_vector("profile"))
    if profiles.isEmpty():
        return profiles.select(*names, "tokens", F.lit(0).alias("topic"))
    model = KMeans(k=topics, maxIter=8, seed=1, featuresCol="profile", predictionCol="topic",
                   initMode="random").fit(profiles)
    return model.transform(profiles).drop("profile")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sampling decision for every row of `docs` by source, language and topic."""
    described = staged(with_topics(docs, {"id": F.col(id_col), "source": F.col("source"),
                                          "lang": F.col("lang")}, text_col), "topics")
    return mix(described, ["source", "lang", "topic"]).withColumnRenamed("id", id_col)


def sample_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, each as often as the mix samples it."""
    return repeated(docs, mixed_documents(docs, id_col, text_col), id_col)


def repeated(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` by the copies in `mixed`; of rows with one id, the most copies count."""
    copies = mixed.filter("sampled").groupBy(F.col(id_col).alias("id")).agg(
        F.max("copies").alias("copies"))
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    return join_on(rows, copies, "id", "inner").select(F.inline(F.array_repeat("row", F.col("copies"))))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on so that no source, language or topic dominates."""
    return mixed_documents(read_documents(spark, data_dir))
