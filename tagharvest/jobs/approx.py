"""Approximate dashboard reports and review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagharvest import config
from tagharvest.jobs import tables
from tagharvest.operators import approx, transforms


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per delivered hashtag and month."""
    return approx.approx_distinct_authors(tables.delivered_posts(spark, data_dir))


def quarterly_authors_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per hashtag and quarter, from a stored table of monthly sketches."""
    path = config.scratch_path(spark, "author-sketches")
    dated = transforms.add_date_parts(tables.delivered_posts(spark, data_dir))  # stored parts may be missing
    approx.author_sketches(dated).write.parquet(path)
    return approx.quarterly_authors(spark.read.parquet(path))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags carried by at least about 1% of a month's posts, with their post counts."""
    return approx.top_hashtags_share(tables.raw_posts(spark, data_dir))


def sample_posts_per_hashtag(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible 1% sample of Portuguese matches per health keyword."""
    return approx.sample_matches(tables.raw_posts(spark, data_dir), fraction, seed)
