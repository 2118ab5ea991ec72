"""Session helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
# The folder of each local application that has no such setting.
_local_folders: dict[str, str] = {}


def app_id(spark: SparkSession) -> str:
    """The application id (also through sessions without a SparkContext handle)."""
    return spark.conf.get("spark.app.id", None) or "application"


def _is_local(spark: SparkSession) -> bool:
    return (spark.conf.get("spark.master", None) or "").startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this application.

    It is taken from `spark.checkpoint.dir`, which a cluster points at shared
    storage. Only a local-mode session without that setting gets a fresh folder of
    its own, since its executors share the driver's disk.
    """
    base = spark.conf.get(_CHECKPOINT_CONF, None)
    if not base:
        if not _is_local(spark):
            raise ValueError(f"set {_CHECKPOINT_CONF} to a folder all executors share")
        base = _local_folders.get(app_id(spark)) or _local_folders.setdefault(
            app_id(spark), tempfile.mkdtemp(prefix="renewal-health-"))
    return f"{base.rstrip('/')}/renewal_health/{app_id(spark)}"


def new_work_path(spark: SparkSession, kind: str) -> str:
    """A folder name under work_dir that no other run uses."""
    return f"{work_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, kind: str) -> DataFrame:
    """`df` written to a new folder of the work folder and read back.

    The planner then knows its size: a join broadcasts it if, and only if, it is small.
    """
    path = new_work_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(cores: int = 8, app_name: str = "renewal-health") -> SparkSession:
    """A local session tuned for this library's jobs (tests, small runs)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(cores))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if os.environ.get("SPARK_DRIVER_MEMORY") is None:
        builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
