"""Session construction and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or write intermediate tables do
so under the folder named by ``spark.checkpoint.dir``. On a cluster that setting
must point at shared storage (HDFS, S3, ABFS, ...); a folder that only exists on
one machine would be lost with that machine. Only a local-mode session without
the setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    app_name: str = "tessera",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A local-mode session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting handles hot keys. The session time zone is UTC
    because stream batches and windows are aligned to the epoch.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a fresh private folder is created and recorded in the session so
    that later calls agree. On a cluster an unset value is an error.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = jdir.get() if jdir.isDefined() else None
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one job run.

    The path does not exist yet; writers create it.
    """
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")
