"""Session-level helpers: shared storage and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is broadcast only when its estimated size is at most this many bytes.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  Jobs never fall back to a machine-local folder: on a cluster
    that would lose state with the executor, so a missing setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage every executor shares"
        )
    return path.rstrip("/")


def no_rows(spark: SparkSession, schema) -> DataFrame:
    """A table without rows that the planner knows to be empty, so it drops joins and unions with it.

    A local list has no size for the planner, and joins with it would shuffle the other side.
    """
    return spark.createDataFrame([], schema).limit(0)


def estimated_bytes(df: DataFrame) -> int | None:
    """Spark's own size estimate of ``df`` (from file sizes), or None if unknown."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is known to be small.

    The bound is Spark's plan statistics (on-disk size of the files read,
    scaled by its compression factor; no job runs).  A larger or unknown
    relation is returned unmarked, so Spark plans an ordinary shuffle join
    instead of shipping it to every executor.  Unlike relying on the session's
    automatic broadcast threshold, this keeps tiny dimensions broadcast even
    when that threshold is switched off, so facts are never shuffled on a
    key with a handful of values.
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder, as Parquet, and read back.

    Used where a costly intermediate is read twice.  When the session has no
    checkpoint folder configured, ``df`` is returned unchanged (it is then
    recomputed by each reader): jobs never pick a machine-local folder
    themselves.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        return df
    path = f"{folder.rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Shuffle partitions are sized so each holds about this much data.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of staged exports.

    Shuffle partitions are set so each holds about ``target_bytes`` (and at
    least two per core), adaptive execution may coalesce small ones and split
    skewed join partitions, and file splits stay at 128 MB.  Apply with
    ``for k, v in sizing_conf(...).items(): spark.conf.set(k, v)``.
    """
    partitions = max(2 * cores, -(-input_bytes // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    }
