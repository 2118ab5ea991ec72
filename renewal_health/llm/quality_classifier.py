"""Quality scores from a kernel model of document statistics.

Random Fourier features of each document's statistics approximate a Gaussian kernel.
Every partition adds up the normal equations of its labelled rows; their sum gives ridge
weights. Scores of rows that a model has not seen are calibrated by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.llm.common import join_on, keep_rows, read_documents, staged
from renewal_health.llm.text_arrays import Ranges, column_bytes, words_of

ACCEPTED = 0.7
FOLDS = 4
BINS = 2_000

# Byte classes: other, letters a-z, A-Z, digits, markup symbols, ! and ?, . and comma,
# line breaks, bytes of non-ASCII characters.
_CLASSES = 9
_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate((
        b"", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b"#*$%&|<>{}[]=_~^\\/@",
        b"!?", b".,", b"\n\r", bytes(range(128, 256)))):
    _CLASS[list(_members)] = _number
STATISTICS = _CLASSES + 9


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS values for each text, all of moderate size; zeros if empty."""
    data, offsets = column_bytes(texts)
    out = np.zeros((len(texts), STATISTICS))
    for part in words_of(texts):
        at = slice(part.texts.start, part.texts.stop)
        n = len(part.texts)
        size = np.diff(offsets[at.start:at.stop + 1])
        if not len(part.data):
            continue
        owner = np.repeat(np.arange(n, dtype=np.int64) * _CLASSES, size)
        classes = np.bincount(owner + _CLASS[part.data], minlength=n * _CLASSES)
        out[at, :_CLASSES] = classes.reshape(n, _CLASSES) / np.maximum(size, 1)[:, None]
        length = (part.end - part.start).astype(float)
        pairs = Ranges(part.hashes).windows(2)
        for i in range(n):
            a, b = part.first[i], part.first[i + 1]
            if a == b:
                continue
            words, lengths = b - a, length[a:b]
            _, counts = np.unique(part.hashes[a:b], return_counts=True)
            distinct_pairs = len(np.unique(pairs[a:b - 1])) if words > 1 else 1
            out[at.start + i, _CLASSES:] = (
                np.log1p(words) / 4, lengths.mean() / 4, lengths.std() / 4,
                len(counts) / words, counts.max() / words, distinct_pairs / max(words - 1, 1),
                np.mean(lengths <= 2), np.mean(lengths >= 12),
                np.log1p(len(counts)) / np.log1p(words))
    return out


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # calibration: raw scores and the share of good documents there
    share: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(x), 1)), x / 10, waves])

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.features(stats) @ self.weights
        # The small second term keeps the order of documents inside a calibrated step.
        return 0.999 * np.interp(raw, self.raw, self.share) + 0.001 * np.clip(raw, 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def document_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id and stats (array of double) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = statistics(batch["text"])
            ends = np.arange(0, stats.size + 1, STATISTICS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.ListArray.from_arrays(ends, stats.ravel())], ["id", "stats"])

    kind = rows.schema["id"].dataType.simpleString()
    return staged(rows.mapInArrow(measure, f"id {kind}, stats array<double>"), "statistics")


def _normal_equations(rows: DataFrame, model: Model) -> np.ndarray:
    """Per fold, the sums of [features, label] outer products; added up on executors."""
    size = model.frequencies.shape[1] + len(model.mean) + 2

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size))
        for batch in batches:
            if batch.num_rows:
                full = np.column_stack([model.features(_matrix(batch["stats"])), batch["label"]])
                for fold in range(FOLDS):
                    own = full[np.asarray(batch["fold"]) == fold]
                    sums[fold] += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    partial = rows.mapInArrow(add_up, "sums binary").rdd
    total = partial.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add)
    return total.reshape(FOLDS, size, size)


def _ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    left, right = sums[:-1, :-1], sums[:-1, -1]
    return np.linalg.solve(left + penalty * np.eye(len(left)), right)


def isotonic(x: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps (position, share) that fit good/count best; x must rise."""
    blocks: list[list[float]] = []
    for position, g, n in zip(x, good, count):
        blocks.append([position * n, g, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return (np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks]))


def fit(stats: DataFrame, labels: DataFrame, waves: int = 160, width: float = 6.0,
        penalty: float = 0.1, seed: int = 7) -> Model:
    """A model from all labelled rows; `labels` has id and label (0 or 1)."""
    known = labels.filter("label is not null").groupBy("id").agg(F.avg("label").alias("label"))
    columns = [F.col("stats")[i] for i in range(STATISTICS)]
    moments = stats.agg(F.array(*[F.avg(c) for c in columns]).alias("mean"),
                        F.array(*[F.stddev_pop(c) for c in columns]).alias("scale")).first()
    draw = np.random.default_rng(seed)
    fallback = lambda values, other: np.array([other if v is None else v for v in values], float)
    model = Model(fallback(moments["mean"], 0), np.maximum(fallback(moments["scale"], 1), 1e-3),
                  draw.normal(size=(STATISTICS, waves)) / width,
                  draw.uniform(0, 2 * np.pi, waves), np.zeros(waves + STATISTICS + 1),
                  np.array([0.0]), np.array([0.5]))
    rows = staged(join_on(stats, known, "id", "inner").withColumn(
        "fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int")), "labelled")
    if rows.isEmpty():
        return model
    sums = _normal_equations(rows, model)
    total = sums.sum(axis=0)
    unseen = [model._replace(weights=_ridge(total - own, penalty)) for own in sums]

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = model.features(_matrix(batch["stats"]))
                weights = np.array([m.weights for m in unseen])[np.asarray(batch["fold"])]
                bins = np.clip(((x * weights).sum(axis=1) + 0.5) / 2 * BINS, 0, BINS - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bins.astype(np.int32)), batch["label"]], ["bin", "label"])

    steps = (rows.mapInArrow(raw_scores, "bin int, label double").groupBy("bin")
             .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas())
    raw, share = isotonic((steps["bin"].to_numpy() + 0.5) / BINS * 2 - 0.5,
                          steps["good"].to_numpy(float), steps["n"].to_numpy(float))
    return model._replace(weights=_ridge(total, penalty), raw=raw, share=share)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """One row per row of `docs`: id and score, the likelihood (0 to 1) of label 1.

    The model learns from the labels for which `learn_from` (over the label table) holds.
    Several labels of one id are averaged, null labels ignored. Null and empty texts are
    scored from their all-zero statistics, repeated rows alike; without any labels every
    score is about 0.5. An empty table gives an empty result.
    """
    if learn_from is not None:
        labels = labels.filter(learn_from)
    stats = document_statistics(docs, id_col, text_col)
    model = fit(stats, labels.select(F.col(id_col).alias("id"),
                                     F.col(label_col).cast("double").alias("label")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(_matrix(batch["stats"])) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values)], [id_col, "score"])

    kind = stats.schema["id"].dataType.simpleString()
    return stats.mapInArrow(score, f"`{id_col}` {kind}, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of ids whose labels are for measuring only."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def accepted_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, that score ACCEPTED or more."""
    scores = quality_scores(docs, labels, ~held_out(id_col), id_col, text_col)
    return keep_rows(docs, scores.filter(F.col("score") >= ACCEPTED), id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scores = quality_scores(read_documents(spark, data_dir), labels, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
