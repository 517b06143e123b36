"""Shared parameters and session helpers."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# The five health keywords the collect job searches for, upper-cased and without '#'.
HEALTH_KEYWORDS = ("COVID19", "PNEUMONIA", "GRIPE", "SINUSITE", "ASMA")

DEFAULT_LANG = "pt"
DEFAULT_CAP = 10000
# First and last monthly run of the one-year backfill.
BACKFILL_START = _dt.date(2023, 7, 1)
BACKFILL_END = _dt.date(2024, 6, 1)

# Salt buckets used to split a hot group (one keyword, one run) before a per-group top-n.
DEFAULT_SALT_BUCKETS = 256


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, sinks and stream checkpoints.

    It is the session's ``spark.checkpoint.dir``, which a cluster points at shared storage.
    Only a local session without that setting gets a fresh local folder, which is then also
    registered as its checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        base = tempfile.mkdtemp(prefix="tagharvest-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder if the context has
    no checkpoint directory yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/tagharvest/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A table name that no other call will reuse."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ensure_group_limit(spark: SparkSession, n: int) -> None:
    """Let Catalyst push a per-group ``row_number() <= n`` below the shuffle.

    Spark only plans a partial ``WindowGroupLimit`` (a map-side top-n) when n is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``; the collect cap is 10,000 by default,
    above Spark's default threshold of 1,000.
    """
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if current < n:
        spark.conf.set(key, str(n))
