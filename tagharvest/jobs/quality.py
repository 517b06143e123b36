"""Data-quality checks and duplicate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.jobs import tables
from tagharvest.operators import quality


def validate_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and first failure reason of every raw post; invalid posts, with their
    reason, are written to a quarantine dataset."""
    raw = tables.raw_posts(spark, data_dir)
    _, invalid = quality.split_raw_posts(raw)
    invalid.write.mode("append").parquet(config.scratch_path(spark, "raw-quarantine"))
    return quality.validate_raw_posts(raw)


def validate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows that must not be delivered, with their reason, also written to a
    quarantine dataset."""
    failing = quality.validate_landing(tables.landing_posts(spark, data_dir))
    quarantine = config.scratch_path(spark, "landing-quarantine")
    failing.write.mode("append").parquet(quarantine)
    return spark.read.schema(failing.schema).parquet(quarantine)


def validate_search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized keyword, language and cap of each requested run, and why it is invalid;
    invalid runs are written to a quarantine so no collect starts for them."""
    checked = quality.validate_search_runs(tables.search_runs(spark, data_dir))
    checked.filter(~F.col("valid")).write.mode("append").parquet(config.scratch_path(spark, "run-quarantine"))
    return checked


def landing_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows occurring more than once, with their number of copies."""
    return quality.repeated_rows(tables.landing_posts(spark, data_dir))


def duplicate_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids fetched more than once: copies, fetch span and whether copies differ."""
    return quality.duplicate_fetches(tables.raw_posts(spark, data_dir))


def delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing against delivery row counts per hashtag and day."""
    return quality.reconcile(tables.landing_posts(spark, data_dir), tables.delivered_posts(spark, data_dir))


# Reference SQL (DuckDB) for the checks above.
VALIDATE_RAW_POSTS_SQL = """
SELECT id, fetched_at, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN full_text IS NULL THEN 'missing_text'
                 WHEN created_at IS NULL THEN 'missing_created_at'
                 WHEN lang IS NULL OR lang = '' THEN 'missing_lang' END AS reason
  FROM raw_posts)
"""
VALIDATE_LANDING_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN user_id IS NULL THEN 'missing_author'
                 WHEN text IS NULL THEN 'missing_text'
                 WHEN created_date IS NULL THEN 'missing_date'
                 WHEN NOT (hashtag = upper(hashtag) AND regexp_full_match(hashtag, '[\\p{L}\\p{M}\\p{N}_]+'))
                   THEN 'bad_hashtag' END AS reason
  FROM landing_posts)
WHERE reason IS NOT NULL
"""
VALIDATE_SEARCH_RUNS_SQL = """
WITH n AS (
  SELECT run_id, upper(CASE WHEN starts_with(k, '#') THEN substr(k, 2) ELSE k END) AS hashtag,
         coalesce(lang, 'pt') AS lang_used, CAST(coalesce(max_posts, 10000) AS INT) AS max_posts_used
  FROM (SELECT *, regexp_replace(keyword, '^\\s+|\\s+$', '', 'g') AS k FROM search_runs)
), r AS (
  SELECT *, CASE WHEN hashtag IS NULL OR hashtag = '' THEN 'missing_keyword'
                 WHEN NOT regexp_full_match(hashtag, '[\\p{L}\\p{M}\\p{N}_]+') THEN 'bad_keyword'
                 WHEN max_posts_used < 1 THEN 'bad_cap' END AS reason
  FROM n
)
SELECT run_id, hashtag, lang_used, max_posts_used, reason IS NULL AS valid, reason FROM r
"""
LANDING_REPEATED_ROWS_SQL = "SELECT *, count(*) AS copies FROM landing_posts GROUP BY ALL HAVING count(*) > 1"
DUPLICATE_FETCH_REPORT_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT fetched_at) AS fetches, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at,
       count(DISTINCT {'c': created_at, 'l': lang, 't': full_text, 'u': "user"}) > 1 AS changed
FROM raw_posts GROUP BY id HAVING count(*) > 1
"""
DELIVERY_RECONCILE_SQL = """
WITH l AS (SELECT hashtag, created_date, count(*) AS n FROM landing_posts GROUP BY ALL),
     d AS (SELECT hashtag, created_date, count(*) AS n FROM delivered_posts GROUP BY ALL)
SELECT coalesce(l.hashtag, d.hashtag) AS hashtag, coalesce(l.created_date, d.created_date) AS created_date,
       coalesce(l.n, 0) AS landing_rows, coalesce(d.n, 0) AS delivered_rows,
       coalesce(d.n, 0) - coalesce(l.n, 0) AS diff
FROM l FULL JOIN d ON l.hashtag = d.hashtag AND l.created_date IS NOT DISTINCT FROM d.created_date
"""
