"""Session settings and the shared work folder.

Jobs that cut lineage or publish tables write under the folder the cluster names in
``spark.checkpoint.dir``. It is read from the session, never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # streams keep the ids they have handled on disk, not in the executors' memory
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs assume (UTC dates, AQE on)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    jsc = spark.sparkContext._jsc
    current = jsc.getCheckpointDir()
    if current.isPresent():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.getCheckpointDir().get()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, ``<checkpoint dir>/merchflow/<parts>``."""
    root = checkpoint_dir(spark).rstrip("/")
    return "/".join([root, "merchflow", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder for one job run."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
