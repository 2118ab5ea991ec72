"""From raw documents to training batches, in stages that each read the one before.

Every stage but the last keeps the columns of `documents`. Stage results are written as
Parquet below the session's shared work folder, so a stopped run has them still.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renewal_health.llm import (
    exact_dedup, mixing, near_duplicates, packing, quality_classifier,
)
from renewal_health.llm.common import read_documents, staged
from renewal_health.llm.encoding import read_tokenizer


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, accepts."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return quality_classifier.accepted_documents(docs, labels)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def sample_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample balanced over sources, languages and topics."""
    return mixing.sample_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The batch and place of each document."""
    return packing.packed_documents(docs, read_tokenizer())


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mix", sample_mix),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the batches."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
