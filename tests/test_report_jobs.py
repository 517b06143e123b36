"""Report and check jobs against their DuckDB reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from tagharvest.jobs import analytics, quality, watch
from tests.sql_compare import assert_same_bag

CASES = [
    (analytics.hashtag_daily_counts, analytics.HASHTAG_DAILY_COUNTS_SQL),
    (analytics.hashtag_monthly_counts, analytics.HASHTAG_MONTHLY_COUNTS_SQL),
    (analytics.hashtag_rolling_7day, analytics.HASHTAG_ROLLING_7DAY_SQL),
    (analytics.top_authors_per_hashtag, analytics.TOP_AUTHORS_PER_HASHTAG_SQL),
    (analytics.author_latest_profile, analytics.AUTHOR_LATEST_PROFILE_SQL),
    (analytics.author_profile_history, analytics.AUTHOR_PROFILE_HISTORY_SQL),
    (analytics.hashtag_cooccurrence, analytics.HASHTAG_COOCCURRENCE_SQL),
    (analytics.all_hashtag_counts_monthly, analytics.ALL_HASHTAG_COUNTS_MONTHLY_SQL),
    (analytics.top_hashtags_monthly, analytics.TOP_HASHTAGS_MONTHLY_SQL),
    (analytics.hashtag_first_seen, analytics.HASHTAG_FIRST_SEEN_SQL),
    (analytics.follower_quantiles_per_hashtag, analytics.FOLLOWER_QUANTILES_PER_HASHTAG_SQL),
    (analytics.posts_by_location, analytics.POSTS_BY_LOCATION_SQL),
    (analytics.language_mix_per_hashtag, analytics.LANGUAGE_MIX_PER_HASHTAG_SQL),
    (analytics.late_arrival_profile, analytics.LATE_ARRIVAL_PROFILE_SQL),
    (analytics.cross_hashtag_authors, analytics.CROSS_HASHTAG_AUTHORS_SQL),
    (analytics.mention_counts, analytics.MENTION_COUNTS_SQL),
    (analytics.next_since_ids, analytics.NEXT_SINCE_IDS_SQL),
    (analytics.keyword_month_gaps, analytics.KEYWORD_MONTH_GAPS_SQL),
    (analytics.retweet_share_per_hashtag, analytics.RETWEET_SHARE_PER_HASHTAG_SQL),
    (watch.keyword_surge_days, watch.KEYWORD_SURGE_DAYS_SQL),
    (watch.keyword_candidates, watch.KEYWORD_CANDIDATES_SQL),
    (quality.validate_raw_posts, quality.VALIDATE_RAW_POSTS_SQL),
    (quality.validate_landing, quality.VALIDATE_LANDING_SQL),
    (quality.validate_search_runs, quality.VALIDATE_SEARCH_RUNS_SQL),
    (quality.landing_repeated_rows, quality.LANDING_REPEATED_ROWS_SQL),
    (quality.duplicate_fetch_report, quality.DUPLICATE_FETCH_REPORT_SQL),
    (quality.delivery_reconcile, quality.DELIVERY_RECONCILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, job, sql):
    rows = assert_same_bag(job(spark, mid_dir), sql, mid_dir)
    assert rows > 0 or job is analytics.keyword_month_gaps


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_bag(job(spark, odd), sql, odd)


def test_profile_history_does_not_depend_on_bucket_size(spark, mid_dir):
    from collections import Counter

    from tagharvest.jobs import tables
    from tagharvest.operators.history import profile_history
    from tests.sql_compare import spark_rows

    raw = tables.raw_posts(spark, mid_dir)
    by_hour = Counter(spark_rows(profile_history(raw, bucket_seconds=3600)))
    assert by_hour == Counter(spark_rows(profile_history(raw, bucket_seconds=60)))
    assert by_hour == Counter(spark_rows(profile_history(raw, bucket_seconds=86400 * 400)))


def test_gaps_find_a_month_missing_from_landing(spark, mid_dir):
    import datetime as _dt

    from pyspark.sql import functions as F

    from tagharvest.jobs import tables
    from tagharvest.operators.analytics import landing_gaps

    landing = tables.landing_posts(spark, mid_dir)
    holed = landing.filter(~((F.col("hashtag") == "GRIPE") & (F.trunc("created_date", "month") == F.lit(_dt.date(2023, 10, 1)))))
    gaps = {(r.hashtag, r.month) for r in landing_gaps(tables.raw_posts(spark, mid_dir), holed).collect()}
    assert ("GRIPE", _dt.date(2023, 10, 1)) in gaps
