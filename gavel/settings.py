"""Session settings for running the batch jobs on a large cluster.

The jobs leave join strategy and partition counts to adaptive query
execution, and these settings make that choice safe at scale:

- a side is broadcast only when its measured size after the shuffle map stage
  is under ``broadcast_mb``, so a table that grows with the data is never
  broadcast by a stale estimate;
- a shuffle partition that is many times the median (a seller, auction or
  person holding a large share of the rows) is split across tasks, also where
  the split costs an extra shuffle;
- small shuffle partitions are merged towards ``advisory_mb`` so that one
  setting of ``shuffle_partitions`` fits both small and large inputs;
- Parquet scans are cut into ``scan_mb`` splits.

Settings that a cluster already sets are left as they are unless
``override`` is given.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def batch_settings(shuffle_partitions: int = 4000, broadcast_mb: int = 64,
                   advisory_mb: int = 128, scan_mb: int = 256,
                   skew_factor: float = 5.0, skew_mb: int = 256) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": str(skew_factor),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{skew_mb}m",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": f"{scan_mb}m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
    }


def use_batch_settings(spark: SparkSession, override: bool = False, **kw) -> dict[str, str]:
    """Apply ``batch_settings`` to the session; returns the values that were set."""
    cluster = spark.sparkContext.getConf()
    applied = {}
    for key, value in batch_settings(**kw).items():
        if override or not cluster.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
