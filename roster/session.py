"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library expects. AQE re-plans joins and
# aggregations from runtime sizes, coalesces small shuffle partitions and
# splits skewed ones; timestamps are read and written without a zone shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Of stored tables: they are written once and read often, from shared storage.
COMPRESSION = "zstd"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs rely on (safe to call repeatedly)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored tables, load progress and stream checkpoints live below it, so
    every executor sees the same files and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/roster/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the checkpoint root and read it back.

    The written table cuts the lineage: after losing an executor, a job reads
    it again, and values that depend on partitioning stay as written.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
