"""Jobs over the table of requested collect runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.jobs import tables
from tagharvest.jobs.quality import VALIDATE_SEARCH_RUNS_SQL
from tagharvest.jobs.sql_snippets import FLAT_COLUMNS, HASHTAGS, LATEST_POSTS
from tagharvest.operators.quality import normalize_runs
from tagharvest.plans import runs as plan
from tagharvest.sources import storage


def collect_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid requested run, each with its own bounds and cap, written to a run ledger
    and appended to landing; invalid runs go to a quarantine with their reason."""
    quarantine = config.scratch_path(spark, "run-quarantine")
    ledger = config.scratch_path(spark, "run-ledger")
    landing = config.scratch_path(spark, "landing")
    runs = tables.search_runs(spark, data_dir)
    normalize_runs(runs).filter(~F.col("valid")).write.mode("append").parquet(quarantine)
    plan.write_ledger(plan.collect_runs(tables.raw_posts(spark, data_dir), runs), ledger)
    collected = plan.read_ledger(spark, ledger)
    storage.write_landing(collected.drop("run_id"), landing)
    return collected


def rerun_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect again the runs that never succeeded, replacing their ledger rows and logging
    them as succeeded; the ledger rows of the rerun runs are returned."""
    ledger = config.scratch_path(spark, "run-ledger")
    status_log = config.scratch_path(spark, "run-status")
    staging = config.scratch_path(spark, "rerun-ids")
    plan.rerun_failed_runs(spark, tables.raw_posts(spark, data_dir), tables.search_runs(spark, data_dir), ledger, status_log, staging)
    return plan.read_ledger(spark, ledger)


_RUN_MATCHES = f"""
WITH r AS (
  SELECT v.*, s.run_date, s.since_id, s.status FROM ({VALIDATE_SEARCH_RUNS_SQL}) v JOIN search_runs s USING (run_id)
  WHERE v.valid
), p AS (
  SELECT *, list_distinct({HASHTAGS}) AS tags FROM ({LATEST_POSTS})
)
SELECT r.run_id, r.status, r.run_date, r.hashtag AS run_tag, {FLAT_COLUMNS}, r.hashtag
FROM r JOIN p ON list_contains(p.tags, r.hashtag) AND p.lang = r.lang_used
  AND p.created_at >= timezone('UTC', CAST(r.run_date AS TIMESTAMP))
  AND (r.since_id IS NULL OR p.id > r.since_id)
QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY p.id DESC) <= r.max_posts_used
"""

_LEDGER_COLUMNS = (
    "run_id, user_id, text, created_date, screen_name, user_description, user_location, "
    "following_count, followers_count, user_post_count, hashtag"
)

# Reference SQL (DuckDB) for the run jobs.
COLLECT_SCHEDULED_RUNS_SQL = f"SELECT {_LEDGER_COLUMNS} FROM ({_RUN_MATCHES})"
RERUN_FAILED_RUNS_SQL = f"""
WITH v AS (
  SELECT v.*, s.run_date, s.status FROM ({VALIDATE_SEARCH_RUNS_SQL}) v JOIN search_runs s USING (run_id) WHERE v.valid
), done AS (SELECT DISTINCT hashtag, run_date FROM v WHERE status = 'success'),
todo AS (
  SELECT run_id FROM v WHERE coalesce(status <> 'success', true)
    AND NOT EXISTS (SELECT 1 FROM done d WHERE d.hashtag = v.hashtag AND d.run_date = v.run_date)
)
SELECT {_LEDGER_COLUMNS} FROM ({_RUN_MATCHES}) WHERE run_id IN (SELECT run_id FROM todo)
"""
