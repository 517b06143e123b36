"""Collects by post id against a plain Python replay, sketches by quarter, and delivery files."""

from __future__ import annotations

import datetime as _dt
import glob
import os

import pytest

from tagharvest import config, schemas
from tagharvest.jobs import approx
from tagharvest.operators.matching import latest_matches
from tagharvest.sources import storage
from tests.sql_compare import duck_rows, spark_rows


def _matches(posts):
    return {(r.hashtag, r.id) for r in latest_matches(posts, {}).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarterly_authors_are_close_to_exact(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = duck_rows(
        "SELECT hashtag, CAST(date_trunc('quarter', created_date) AS DATE), count(DISTINCT user_id) "
        "FROM delivered_posts WHERE created_date IS NOT NULL GROUP BY ALL", d,
    )
    got = {(h, q): n for h, q, n in spark_rows(approx.quarterly_authors_from_sketches(spark, d))}
    assert got.keys() == {(h, q) for h, q, _ in exact}
    assert all(abs(got[h, q] - n) <= 0.05 * n for h, q, n in exact)


def test_delivery_files_match_a_listing(spark, tmp_path):
    def row(hashtag, text):
        return (1, text, _dt.date(2024, 1, 2), "a", None, "", 1, 2, 3, 2024, 1, 2, hashtag)

    # made-up rows with an empty and a numeric hashtag
    rows = [row(h, str(i)) for h, n in (("", 1), ("007", 3), ("GRIPE", 40)) for i in range(n)]
    path = str(tmp_path / "delivery")
    storage.write_delivery(spark.createDataFrame(rows, schemas.DELIVERY), path, files=5)
    got = {r.hashtag: (r.files, r["rows"], r.bytes) for r in storage.delivery_files(spark, path).collect()}
    for hashtag, n in (("", 1), ("007", 3), ("GRIPE", 40)):
        files = glob.glob(f"{path}/hashtag={hashtag or '__HIVE_DEFAULT_PARTITION__'}/*.parquet")
        assert got.pop(hashtag) == (len(files), n, sum(map(os.path.getsize, files)))
    assert not got


def test_surge_alert_is_exact_on_the_bound(spark):
    from tagharvest.operators.watch import surge_days

    # made-up daily counts: 2 or 4 posts on the baseline days, mean 3 and deviation 1 with one day of 3
    counts = {1: 2, 2: 4, 3: 2, 4: 4, 5: 2, 6: 4, 7: 3}
    utc, user = _dt.timezone.utc, (1, "u", None, "", 1, 2, 3)
    for posts, alert in ((6, False), (7, True)):
        days = [d for d, n in (counts | {10: posts}).items() for _ in range(n)]
        rows = [(i, t := _dt.datetime(2023, 7, d, 12, tzinfo=utc), t, "pt", "#gripe", user) for i, d in enumerate(days)]
        result = surge_days(spark.createDataFrame(rows, schemas.RAW_POST), keywords=["GRIPE"]).where("day = '2023-07-10'").first()
        assert (result.posts, result.baseline_mean, result.baseline_sd, result.alert) == (posts, 3.0, 1.0, alert)
