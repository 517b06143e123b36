"""Keyword watch jobs over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagharvest.jobs import tables
from tagharvest.jobs.analytics import HASHTAG_ROLLING_7DAY_SQL
from tagharvest.jobs.sql_snippets import HASHTAGS, KEYWORDS, LATEST_POSTS
from tagharvest.operators import watch


def keyword_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posts per keyword against the level of the preceding days, with surge alerts."""
    return watch.surge_days(tables.raw_posts(spark, data_dir))


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and authors that each further hashtag would add to the searched keywords."""
    return watch.keyword_candidates(tables.raw_posts(spark, data_dir))


# Reference SQL (DuckDB) for the watch jobs.
KEYWORD_SURGE_DAYS_SQL = f"""
WITH b AS (
  SELECT hashtag, day, posts, avg(posts) OVER w AS baseline_mean, stddev_samp(posts) OVER w AS baseline_sd,
         sum(posts) OVER w AS s, sum(posts * posts) OVER w AS q
  FROM ({HASHTAG_ROLLING_7DAY_SQL})
  WINDOW w AS (PARTITION BY hashtag ORDER BY day ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING)
)
SELECT hashtag, day, posts, baseline_mean, baseline_sd,
       7 * posts > s AND 2 * (7 * posts - s) * (7 * posts - s) > 21 * (7 * q - s * s) AS alert
FROM b WHERE day >= DATE '2023-07-10'
"""
KEYWORD_CANDIDATES_SQL = f"""
WITH p AS (
  SELECT id, "user".id AS user_id, list_distinct({HASHTAGS}) AS tags FROM ({LATEST_POSTS}) WHERE lang = 'pt'
), f AS (SELECT *, len(list_intersect(tags, {KEYWORDS})) > 0 AS found FROM p),
known AS (SELECT DISTINCT user_id FROM f WHERE found AND user_id IS NOT NULL)
SELECT tag, count(*) AS posts, count(*) FILTER (NOT found) AS new_posts,
       count(DISTINCT f.user_id) FILTER (NOT found AND known.user_id IS NULL) AS new_authors
FROM f LEFT JOIN known ON f.user_id = known.user_id, unnest(tags) AS t(tag)
WHERE NOT list_contains({KEYWORDS}, tag) GROUP BY tag
"""
