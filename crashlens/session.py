"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the queries are written for. AQE re-plans joins and splits skewed
# shuffle partitions at run time; timestamps are read and bucketed in UTC;
# streaming state (the daily counts keep one entry per crash and day) lives
# in RocksDB on local disk rather than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to a running session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: the session's checkpoint folder.

    Jobs that must cut lineage or stage intermediate tables write below it,
    so every executor can read what another wrote. It is read from
    ``spark.checkpoint.dir`` (or an already set SparkContext checkpoint
    folder); the library never invents a machine-local one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared working folder: set spark.checkpoint.dir to a folder "
            "every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the shared working folder."""
    return f"{shared_dir(spark)}/crashlens/{purpose}-{uuid.uuid4().hex}"
