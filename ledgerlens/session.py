"""Spark session and shared-storage helpers."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Settings every ledgerlens job relies on. Adaptive execution re-plans joins
#: from runtime sizes (a small side becomes a broadcast only once its real size
#: is known), coalesces tiny shuffle partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings ledgerlens expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder where jobs cut lineage and write intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder, so a cluster never falls back to a
    machine-local path.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


#: Intermediate folders that this process made and has not removed yet.
_intermediate: dict[str, SparkSession] = {}


def write_intermediate(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a fresh shared folder; returns it read back, and the folder.

    Later steps then read the same rows, also after an executor was lost. The
    folder stays until ``remove_intermediates``, at the latest until this process
    ends, because results that are still to be computed may read it.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    if not _intermediate:
        atexit.register(remove_intermediates)
    _intermediate[path] = spark
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def write_keyed(df: DataFrame, name: str, key: str) -> DataFrame:
    """Write ``df`` like ``write_intermediate``, with a column ``key`` that no two rows share.

    The keys are written, so every later read finds the same ones. They are longs.
    """
    return write_intermediate(df.withColumn(key, F.monotonically_increasing_id()), name)[0]


def remove_intermediates(*paths: str) -> None:
    """Remove intermediate folders of this process: those given, or else all."""
    for path in paths or list(_intermediate):
        spark = _intermediate.pop(path, None)
        if spark is not None:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
