"""Reading usage extracts and projecting them onto the canonical fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_health.config import FIELDS, WEEK_FIELDS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan that would leave most task slots idle a round-robin repartition.

    Text cleaning is CPU-bound; a small extract stored as one or two row groups
    would otherwise be cleaned by one or two tasks. A scan with splits for half of the slots
    is left alone: moving all of its text costs more than the idle slots are worth.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan as it is.
        return df
    if 2 * splits < slots:
        return df.repartition(slots)
    return df


def _source(name: str | None) -> Column:
    if name is None:
        return F.lit(None).cast("string")
    return F.col(f"`{name}`").cast("string")


def apply_mapping(raw: DataFrame, mapping: dict[str, str | None], position: str,
                  keep: tuple[str, ...] = (), with_weeks: bool = True) -> DataFrame:
    """Project a raw extract onto the canonical fields as unchanged text.

    Unmapped fields (and unknown headers) give null; the other columns are dropped
    except the position column and those in keep. One projection, so Catalyst prunes
    the scan to the mapped headers.
    """
    cols = [F.col(position).alias("position")] + [F.col(c) for c in keep]
    names = FIELDS + (WEEK_FIELDS if with_weeks else ())
    present = set(raw.columns)
    for f in names:
        src = mapping.get(f)
        cols.append(_source(src if src in present else None).alias(f))
    return raw.select(*cols)
