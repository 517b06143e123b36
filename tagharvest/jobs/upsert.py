"""Upsert of newly fetched posts into the table of unique posts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.jobs import tables
from tagharvest.plans import upsert


def merge_posts_by_id(spark: SparkSession, data_dir: str, split: str = "2024-01-01") -> DataFrame:
    """Build the unique-post table from fetches before ``split`` (UTC), then merge the later
    fetches into it by id, and read the table back."""
    raw = tables.raw_posts(spark, data_dir)
    cut = F.lit(_dt.datetime.fromisoformat(split).replace(tzinfo=_dt.timezone.utc))
    target = config.scratch_path(spark, "posts-by-id")
    upsert.create_table(raw.filter(F.col("fetched_at") < cut), target)
    upsert.merge_by_id(spark, target, raw.filter(F.col("fetched_at") >= cut), config.scratch_path(spark, "posts-by-id-staging"))
    return upsert.read_table(spark, target)
