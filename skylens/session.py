"""Session settings that every job relies on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that change results (time zone) or that every job wants (AQE).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on.

    All timestamps are UTC; bucketing of epoch integers never depends on the
    zone, but TIMESTAMP columns and ``date`` partitions do.
    """
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset and gets a fresh local folder. On a
    cluster the executors couldn't read each other's files there, so a
    ``RuntimeError`` says what to set.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise RuntimeError(f"set spark.checkpoint.dir to a folder that all machines share (master: {master})")
        folder = tempfile.mkdtemp(prefix="skylens-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, below the checkpoint folder."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/" + name + "-" + os.urandom(6).hex()


def store(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` once to a table in the shared folder and return that table.

    Later steps read the table, so that they survive the loss of any executor
    and don't compute ``df`` again. Spark removes it when the session's JVM ends.
    """
    spark = df.sparkSession
    folder = scratch_dir(spark, name)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
