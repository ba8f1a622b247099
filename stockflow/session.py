"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: zone-less timestamps are used throughout, ANSI
# arithmetic makes integer overflow an error instead of a silent wrap, and
# AQE re-plans joins and partition counts from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Partitions of a table that one task writes at a time.
OPEN_FILES = 10


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stockflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative jobs cut lineage there, and streaming and incremental jobs keep
    their state below it when the caller gives no folder.  The folder must be
    visible to every executor, so it is never invented here.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    return directory.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/stockflow-{purpose}-{uuid.uuid4().hex[:12]}"


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` to the table at ``path``, replacing only the partitions it has rows for.

    A task keeps a file open for each of up to ``OPEN_FILES`` partitions, so that
    rows need not be sorted by partition first.
    """
    spark, setting = df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    finally:
        spark.conf.set(setting, before)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created itself.

    Goes through the Hadoop FileSystem of the path, so it works for any
    storage the cluster uses.  Callers pass only folders they made in the
    same run, never a path that came from a user.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
