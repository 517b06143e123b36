"""Privacy requests over the datasets of a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tagharvest import config
from tagharvest.jobs import tables
from tagharvest.plans import erase as plan
from tagharvest.sources import storage


def erase_authors(
    spark: SparkSession, data_dir: str, handles: tuple[str, ...] = ("BoletimSaude24", "agenda_vacina")
) -> DataFrame:
    """Archive, landing and delivery without the named accounts; the cleaned delivery is returned."""
    target = config.scratch_path(spark, "erased")
    erased = plan.erase_authors(
        spark,
        tables.raw_posts(spark, data_dir),
        tables.landing_posts(spark, data_dir),
        tables.delivered_posts(spark, data_dir),
        handles,
        target,
    )
    logging.getLogger(__name__).info("rows erased: %s", erased)
    return storage.read_delivery(spark, f"{target}/delivery")


# Reference SQL (DuckDB) for the erasure.
ERASE_AUTHORS_SQL = """
WITH seen AS (
  SELECT "user".id AS author, "user".screen_name AS handle FROM raw_posts
  UNION ALL SELECT user_id, screen_name FROM landing_posts
  UNION ALL SELECT user_id, screen_name FROM delivered_posts
), erased AS (
  SELECT DISTINCT author FROM seen
  WHERE author IS NOT NULL AND handle SIMILAR TO '(?i)(boletimsaude24|agenda_vacina)'
)
SELECT * FROM delivered_posts
WHERE coalesce(NOT screen_name SIMILAR TO '(?i)(boletimsaude24|agenda_vacina)', true)
  AND (user_id IS NULL OR user_id NOT IN (SELECT author FROM erased))
"""
