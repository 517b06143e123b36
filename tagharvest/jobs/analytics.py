"""Reports over the archive and the delivery dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagharvest.jobs import tables
from tagharvest.jobs.sql_snippets import HASHTAGS, KEYWORDS, LATEST_POSTS, PT_MATCHES, UTC_DATE
from tagharvest.operators import analytics, history, language


def hashtag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows and distinct authors per hashtag and day."""
    return analytics.daily_delivery_counts(tables.delivered_posts(spark, data_dir))


def hashtag_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct Portuguese posts and authors per health keyword and UTC month."""
    return analytics.monthly_counts(tables.raw_posts(spark, data_dir))


def hashtag_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posts per keyword over the collection year with a trailing seven-day sum."""
    return analytics.rolling_daily_counts(tables.raw_posts(spark, data_dir))


def top_authors_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active authors per keyword."""
    return analytics.top_authors(tables.raw_posts(spark, data_dir))


def author_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author dimension: each author's most recently fetched profile."""
    return analytics.latest_profiles(tables.raw_posts(spark, data_dir))


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned author profiles: a new version whenever handle, bio or location changes."""
    return history.profile_history(tables.raw_posts(spark, data_dir))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portuguese posts per pair of health keywords used together."""
    return analytics.keyword_pairs(tables.raw_posts(spark, data_dir))


def all_hashtag_counts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per month for every hashtag in the archive."""
    return analytics.all_tag_monthly_counts(tables.raw_posts(spark, data_dir))


def top_hashtags_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags of each month."""
    return analytics.top_tags_monthly(tables.raw_posts(spark, data_dir))


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First appearance, post count and author count of every hashtag."""
    return analytics.tag_first_seen(tables.raw_posts(spark, data_dir))


def follower_quantiles_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile follower counts per keyword."""
    return analytics.follower_quantiles(tables.raw_posts(spark, data_dir))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile follower counts per keyword."""
    return analytics.approx_follower_quantiles(tables.raw_posts(spark, data_dir))


def posts_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and authors per keyword and author location as typed."""
    return analytics.posts_by_location(tables.raw_posts(spark, data_dir))


def language_mix_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per keyword and source language label."""
    return analytics.language_mix(tables.raw_posts(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation month: posts, posts archived over a week late, worst delay."""
    return analytics.late_arrivals(tables.raw_posts(spark, data_dir))


def cross_hashtag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors posting under two or more health keywords."""
    return analytics.cross_keyword_authors(tables.raw_posts(spark, data_dir))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per keyword and mentioned handle."""
    return analytics.mention_counts(tables.raw_posts(spark, data_dir))


def keyword_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword months with Portuguese matches in the archive but no rows in landing."""
    return analytics.landing_gaps(tables.raw_posts(spark, data_dir), tables.landing_posts(spark, data_dir))


def retweet_share_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of matched Portuguese posts per keyword and month that are retweets."""
    return analytics.retweet_share(tables.raw_posts(spark, data_dir))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every post, learned from the posts the source labelled."""
    return language.detect_language(tables.raw_posts(spark, data_dir))


def next_since_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest matched Portuguese post id per keyword, for the next incremental search."""
    return analytics.next_since_ids(tables.raw_posts(spark, data_dir))


# Reference SQL (DuckDB) for the reports above.
HASHTAG_DAILY_COUNTS_SQL = """
SELECT hashtag, created_date, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM delivered_posts WHERE created_date IS NOT NULL GROUP BY ALL
"""
HASHTAG_MONTHLY_COUNTS_SQL = f"""
SELECT hashtag, CAST(date_trunc('month', {UTC_DATE}) AS DATE) AS month, count(*) AS posts,
       count(DISTINCT "user".id) AS authors
FROM ({PT_MATCHES}) WHERE created_at IS NOT NULL GROUP BY ALL
"""
HASHTAG_ROLLING_7DAY_SQL = f"""
WITH d AS (
  SELECT hashtag, {UTC_DATE} AS day, count(*) AS posts FROM ({PT_MATCHES})
  WHERE created_at IS NOT NULL GROUP BY ALL
), spine AS (
  SELECT k AS hashtag, CAST(g AS DATE) AS day
  FROM unnest({KEYWORDS}) AS t(k),
       generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2024-06-30', INTERVAL 1 DAY) AS s(g)
)
SELECT s.hashtag, s.day, coalesce(d.posts, 0) AS posts,
       CAST(sum(coalesce(d.posts, 0)) OVER (PARTITION BY s.hashtag ORDER BY s.day
                                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS posts_7d
FROM spine s LEFT JOIN d USING (hashtag, day)
"""
TOP_AUTHORS_PER_HASHTAG_SQL = f"""
WITH a AS (
  SELECT hashtag, "user".id AS user_id, count(*) AS posts FROM ({PT_MATCHES})
  WHERE "user".id IS NOT NULL GROUP BY ALL
)
SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY posts DESC, user_id) AS INT) AS rank,
       user_id, posts
FROM a QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY posts DESC, user_id) <= 10
"""
AUTHOR_LATEST_PROFILE_SQL = """
SELECT "user".id AS user_id, "user".screen_name AS screen_name, "user".description AS description,
       "user".location AS location, "user".friends_count AS friends_count,
       "user".followers_count AS followers_count, "user".statuses_count AS statuses_count,
       fetched_at AS last_fetched_at
FROM raw_posts WHERE "user".id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "user".id ORDER BY fetched_at DESC, id DESC) = 1
"""
AUTHOR_PROFILE_HISTORY_SQL = f"""
WITH p AS (
  SELECT "user".id AS uid, created_at, id, "user".screen_name AS sn, "user".description AS d, "user".location AS l
  FROM ({LATEST_POSTS}) WHERE "user".id IS NOT NULL AND created_at IS NOT NULL
), q AS (
  SELECT *, lag(sn) OVER w AS psn, lag(d) OVER w AS pd, lag(l) OVER w AS pl, row_number() OVER w AS rn
  FROM p WINDOW w AS (PARTITION BY uid ORDER BY created_at, id)
), c AS (
  SELECT * FROM q WHERE rn = 1 OR psn IS DISTINCT FROM sn OR pd IS DISTINCT FROM d OR pl IS DISTINCT FROM l
)
SELECT uid AS user_id, CAST(row_number() OVER w AS INT) AS version, sn AS screen_name, d AS description,
       l AS location, created_at AS valid_from, lead(created_at) OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY uid ORDER BY created_at, id)
"""
HASHTAG_COOCCURRENCE_SQL = f"""
WITH p AS (
  SELECT id, unnest(list_intersect(list_distinct({HASHTAGS}), {KEYWORDS})) AS k
  FROM ({LATEST_POSTS}) WHERE lang = 'pt'
)
SELECT a.k AS hashtag_a, b.k AS hashtag_b, count(*) AS posts
FROM p a JOIN p b ON a.id = b.id AND a.k < b.k GROUP BY ALL
"""
ALL_HASHTAG_COUNTS_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', {UTC_DATE}) AS DATE) AS month, t AS tag, count(*) AS posts
FROM ({LATEST_POSTS}) p, unnest(list_distinct({HASHTAGS})) AS u(t)
WHERE created_at IS NOT NULL GROUP BY ALL
"""
TOP_HASHTAGS_MONTHLY_SQL = f"""
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY posts DESC, tag) AS INT) AS rank, tag, posts
FROM ({ALL_HASHTAG_COUNTS_MONTHLY_SQL})
QUALIFY row_number() OVER (PARTITION BY month ORDER BY posts DESC, tag) <= 10
"""
HASHTAG_FIRST_SEEN_SQL = f"""
SELECT t AS tag, arg_min(id, {{'c': created_at, 'i': id}}) AS first_post_id, min(created_at) AS first_at,
       count(*) AS posts, count(DISTINCT "user".id) AS authors
FROM ({LATEST_POSTS}) p, unnest(list_distinct({HASHTAGS})) AS u(t)
WHERE created_at IS NOT NULL GROUP BY t
"""
FOLLOWER_QUANTILES_PER_HASHTAG_SQL = f"""
WITH v AS (
  SELECT hashtag, "user".followers_count AS f FROM ({PT_MATCHES}) WHERE "user".followers_count IS NOT NULL
), r AS (
  SELECT hashtag, f, row_number() OVER (PARTITION BY hashtag ORDER BY f) AS rn,
         count(*) OVER (PARTITION BY hashtag) AS n FROM v
)
SELECT hashtag, max(n) AS posts,
       min(f) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(f) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(f) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM r GROUP BY hashtag
"""
POSTS_BY_LOCATION_SQL = f"""
SELECT hashtag, "user".location AS location, count(*) AS posts, count(DISTINCT "user".id) AS authors
FROM ({PT_MATCHES}) GROUP BY ALL
"""
LANGUAGE_MIX_PER_HASHTAG_SQL = f"""
SELECT k AS hashtag, lang, count(*) AS posts
FROM ({LATEST_POSTS}) p, unnest(list_intersect(list_distinct({HASHTAGS}), {KEYWORDS})) AS t(k)
GROUP BY ALL
"""
LATE_ARRIVAL_PROFILE_SQL = """
WITH f AS (
  SELECT id, arg_min(created_at, fetched_at) AS c, min(fetched_at) AS a
  FROM raw_posts WHERE created_at IS NOT NULL GROUP BY id
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', c) AS DATE)) AS DATE) AS month, count(*) AS posts,
       count(*) FILTER (WHERE epoch_us(a) - epoch_us(c) > 604800000000) AS late_posts,
       CAST(max(floor((epoch_us(a) - epoch_us(c)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM f GROUP BY ALL
"""
CROSS_HASHTAG_AUTHORS_SQL = f"""
SELECT "user".id AS user_id, count(DISTINCT hashtag) AS hashtags, count(DISTINCT id) AS posts
FROM ({PT_MATCHES}) WHERE "user".id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT hashtag) >= 2
"""
MENTION_COUNTS_SQL = f"""
SELECT hashtag, h AS handle, count(*) AS posts
FROM (
  SELECT hashtag, list_distinct(list_transform(list_filter(
           regexp_extract_all(full_text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1),
           lambda x: length(x) <= 15), lambda x: lower(x))) AS hs
  FROM ({PT_MATCHES})
), unnest(hs) AS t(h)
GROUP BY ALL
"""
NEXT_SINCE_IDS_SQL = f"""
SELECT k AS hashtag, max(id) AS next_since_id, count(DISTINCT id) AS posts
FROM raw_posts, unnest(list_intersect(list_distinct({HASHTAGS}), {KEYWORDS})) AS t(k)
WHERE lang = 'pt' GROUP BY k
"""
KEYWORD_MONTH_GAPS_SQL = f"""
SELECT a.hashtag, a.month, a.posts AS archive_posts
FROM ({HASHTAG_MONTHLY_COUNTS_SQL}) a
WHERE NOT EXISTS (
  SELECT 1 FROM landing_posts l
  WHERE l.hashtag = a.hashtag AND CAST(date_trunc('month', l.created_date) AS DATE) = a.month
)
"""
RETWEET_SHARE_PER_HASHTAG_SQL = f"""
SELECT hashtag, CAST(date_trunc('month', {UTC_DATE}) AS DATE) AS month, count(*) AS posts,
       count(*) FILTER (WHERE starts_with(full_text, 'RT @')) AS retweets,
       count(*) FILTER (WHERE starts_with(full_text, 'RT @')) / count(*) AS share
FROM ({PT_MATCHES}) WHERE created_at IS NOT NULL GROUP BY ALL
"""
