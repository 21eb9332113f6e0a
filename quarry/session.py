"""Session helpers: a local session for tests and scripts, and shared work folders.

Jobs never invent machine-local temporary folders. Anything a job writes (frozen
tables, checkpoints, exports) goes under a *workspace* that is derived from the
session, in this order:

1. the ``spark.quarry.workspace`` setting, when the caller sets it;
2. ``<spark.checkpoint.dir>/quarry`` when the cluster names a checkpoint folder;
3. ``<spark.sql.warehouse.dir>/quarry`` otherwise (the catalog's own shared folder).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.quarry.workspace"


def local_session(app_name: str = "quarry", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with settings that suit small data and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for everything the jobs write, derived from the session."""
    conf = spark.conf.get(WORKSPACE_CONF, None)
    if conf:
        return conf.rstrip("/")
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if named:
        return _strip_scheme(named).rstrip("/") + "/quarry"
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        # getCheckpointDir adds a per-application sub-folder; use its parent.
        return _strip_scheme(os.path.dirname(checkpoint.rstrip("/"))) + "/quarry"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_scheme(warehouse).rstrip("/") + "/quarry"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the workspace for one job's outputs."""
    return "/".join([workspace_dir(spark), *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-reused sub-folder of the workspace for one run of a job."""
    return job_dir(spark, *parts, uuid.uuid4().hex[:12])


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a job has written the folder ``path`` to its end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one in the workspace if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(job_dir(spark, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Later stages (and retries after a lost executor) start from the written table, not
    from the original lineage. Parquet is written once, column by column, which is much
    cheaper than the row-serialised ``checkpoint()`` of the underlying RDD.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
