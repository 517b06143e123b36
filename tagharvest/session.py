"""A SparkSession configured for the archive jobs.

Jobs work on any session; this one only sets what they are designed around:

* adaptive execution with partition coalescing and skew handling, so a hot keyword or
  hashtag is split across tasks at run time and small shuffles do not produce small files;
* 128 MiB advisory partitions and input splits, so each task's share fits executor memory
  whatever the archive size;
* a window group-limit threshold at the collect cap, so the per-keyword top-n is pushed
  below the shuffle as a map-side top-n;
* the checkpoint folder, which must be shared storage on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tagharvest import config

ADVISORY_BYTES = 128 * 1024 * 1024


def session_conf(shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> dict[str, str]:
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_BYTES),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_BYTES),
        "spark.sql.optimizer.windowGroupLimitThreshold": str(config.DEFAULT_CAP),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def get_session(app_name: str = "tagharvest", shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Get or create a session with :func:`session_conf` applied."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in session_conf(shuffle_partitions, checkpoint_dir).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
