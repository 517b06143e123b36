"""Approximate reports checked against exact answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from tagharvest.jobs import analytics, approx
from tagharvest.jobs.sql_snippets import PT_MATCHES
from tests.sql_compare import duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_authors_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {
        (h, y, m): n
        for h, y, m, n in duck_rows(
            "SELECT hashtag, post_year, post_month, count(DISTINCT user_id) FROM delivered_posts "
            "WHERE post_year IS NOT NULL AND post_month IS NOT NULL GROUP BY ALL",
            d,
        )
    }
    got = {(h, y, m): v for h, y, m, v in spark_rows(approx.approx_distinct_authors(spark, d))}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_hashtags_share_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = {(m, t): n for m, t, n in spark_rows(analytics.all_hashtag_counts_monthly(spark, d))}
    totals = dict(
        duck_rows(
            "SELECT CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE), count(*) "
            "FROM (SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1) "
            "WHERE created_at IS NOT NULL GROUP BY 1",
            d,
        )
    )
    got = {(m, t): v for m, t, v in spark_rows(approx.approx_top_hashtags(spark, d))}
    for (m, t), n in exact.items():
        share = n / totals[m]
        if share >= 0.01:
            assert (m, t) in got
        if share < 0.005:
            assert (m, t) not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.05 * exact[k]


def test_sample_is_reproducible_and_sized(spark, mid_dir):
    first = spark_rows(approx.sample_posts_per_hashtag(spark, mid_dir))
    again = spark_rows(approx.sample_posts_per_hashtag(spark, mid_dir))
    assert sorted(first, key=repr) == sorted(again, key=repr)
    keys = [(i, h) for i, h, *_ in first]
    assert len(keys) == len(set(keys))
    matches = {(i, h) for i, h in duck_rows(f"SELECT id, hashtag FROM ({PT_MATCHES})", mid_dir)}
    assert set(keys) <= matches
    per_tag: dict[str, int] = {}
    for _, h in matches:
        per_tag[h] = per_tag.get(h, 0) + 1
    for tag, n in per_tag.items():
        k = sum(1 for _, h in keys if h == tag)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1, (tag, k, n)


def test_other_seed_gives_other_rows(spark, mid_dir):
    a = {r[:2] for r in spark_rows(approx.sample_posts_per_hashtag(spark, mid_dir, seed=1))}
    b = {r[:2] for r in spark_rows(approx.sample_posts_per_hashtag(spark, mid_dir, seed=2))}
    assert a != b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follower_quantiles_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    values: dict[str, list[int]] = {}
    for h, f in duck_rows(f'SELECT hashtag, "user".followers_count FROM ({PT_MATCHES}) WHERE "user".followers_count IS NOT NULL', d):
        values.setdefault(h, []).append(f)
    got = spark_rows(analytics.approx_follower_quantiles(spark, d))
    assert {r[0] for r in got} == set(values)
    for h, n, *qs in got:
        vals = values[h]
        assert n == len(vals)
        for p, v in zip((0.5, 0.9, 0.99), qs):
            assert v in vals
            below = sum(1 for x in vals if x < v) / n
            at_most = sum(1 for x in vals if x <= v) / n
            assert below <= p + 0.01 and at_most >= p - 0.01, (h, p, v)
