"""Edge cases of values, storage and catalog behaviour, on small rows built here.

All posts, authors and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagharvest import config, schemas
from tagharvest.operators import search, transforms
from tagharvest.plans.collect import collect_posts
from tagharvest.sources import storage

UTC = _dt.timezone.utc


def _posts(spark, rows):
    """rows: (id, created_at, lang, full_text, user tuple or None); fetched one second after creation."""
    data = []
    for i, created, lang, text, user in rows:
        fetched = created + _dt.timedelta(seconds=1) if created else _dt.datetime(2024, 6, 30, tzinfo=UTC)
        data.append((i, created, fetched, lang, text, user))
    return spark.createDataFrame(data, schemas.RAW_POST)


def _user(uid=1, location="Recife", followers=10):
    return (uid, f"user{uid}", "bio", location, 5, followers, 100)


T0 = _dt.datetime(2024, 1, 2, 12, 0, tzinfo=UTC)


def test_hashtag_forms(spark):
    texts = {
        1: "#Gripe, #ASMA! #gripe",
        2: "gripe a#gripe #asmático #covid19_br",
        3: None,
        4: "#gripe#asma",
        5: "(#covid19)\n#saúde",
        6: "＃gripe #GRIPE_BR",
    }
    posts = _posts(spark, [(i, T0, "pt", t, _user()) for i, t in texts.items()])
    got = Counter((r.id, r.hashtag) for r in search.union_hashtags(posts, ["covid19", "gripe", "asma", "saúde"]).collect())
    assert got == Counter({(1, "GRIPE"): 1, (1, "ASMA"): 1, (4, "GRIPE"): 1, (5, "COVID19"): 1, (5, "SAÚDE"): 1})


def test_keyword_normalization():
    from tagharvest.functions.hashtags import normalize_keyword

    assert normalize_keyword("  #Gripe ") == "GRIPE"
    for bad in ("", "  ", "#"):
        with pytest.raises(ValueError):
            normalize_keyword(bad)


def test_language_and_id_bounds(spark):
    posts = _posts(spark, [(10, T0, "pt", "#gripe", None), (11, T0, None, "#gripe", None), (12, T0, "pt-BR", "#gripe", None)])
    assert [r.id for r in search.filter_language(posts).collect()] == [10]
    assert sorted(r.id for r in search.filter_since_id(posts, 10).collect()) == [11, 12]


@pytest.mark.parametrize("ntz", [False, True])
def test_since_date_is_utc_midnight_in_any_session(spark, ntz):
    midnight = _dt.datetime(2024, 1, 1, tzinfo=UTC)
    before = _dt.datetime(2023, 12, 31, 23, 0, tzinfo=UTC)
    posts = _posts(spark, [(1, midnight, "pt", "#gripe", None), (2, before, "pt", "#gripe", None), (3, None, "pt", "#gripe", None)])
    if ntz:
        wall = [(1, midnight.replace(tzinfo=None)), (2, before.replace(tzinfo=None)), (3, None)]
        posts = spark.createDataFrame(wall, "id bigint, created_at timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        kept = [r.id for r in search.filter_since_date(posts, "2024-01-01").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert kept == [1]


def test_flatten_keeps_null_author_and_empty_location(spark):
    late = _dt.datetime(2022, 1, 1, 1, 30, tzinfo=UTC)
    posts = _posts(
        spark,
        [(1, late, "pt", "x", None), (2, late, "pt", "y", _user(3_000_000_000, "")), (3, None, "pt", "z", _user(4, None))],
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = {r.text: r for r in transforms.flatten_posts(posts).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows["x"].user_id is None and rows["x"].screen_name is None and rows["x"].user_post_count is None
    assert rows["x"].created_date == _dt.date(2022, 1, 1)
    assert rows["y"].user_id == 3_000_000_000 and rows["y"].user_location == ""
    assert rows["z"].user_location is None and rows["z"].created_date is None


def test_date_parts(spark):
    df = spark.createDataFrame([(_dt.date(2024, 2, 29),), (None,)], "created_date date")
    got = [tuple(r) for r in transforms.add_date_parts(df).collect()]
    assert got == [(_dt.date(2024, 2, 29), 2024, 2, 29), (None, None, None, None)]


def test_conform_rejects_overflow_missing_and_extra_columns(spark):
    row = [(1, "t", _dt.date(2024, 1, 1), "s", "d", "l", 1, 2147483648, 3, "GRIPE")]
    wide = spark.createDataFrame(row, "user_id bigint, text string, created_date date, screen_name string, "
                                      "user_description string, user_location string, following_count bigint, "
                                      "followers_count bigint, user_post_count bigint, hashtag string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception):
                schemas.conform_schema(wide, schemas.LANDING).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(schemas.SchemaMismatch):
        schemas.conform_schema(wide.drop("hashtag"), schemas.LANDING)
    with pytest.raises(schemas.SchemaMismatch):
        schemas.conform_schema(wide.withColumn("extra", F.lit(1)), schemas.LANDING)
    fits = wide.withColumn("followers_count", F.lit(7).cast("bigint"))
    assert schemas.conform_schema(fits, schemas.LANDING).schema == schemas.LANDING


def test_malformed_json_line_fails_the_typed_reader(spark, tmp_path):
    path = tmp_path / "posts.json"
    path.write_text('{"id": 1, "lang": "pt"}\n{"id": 2, "lang"\n')
    with pytest.raises(Exception):
        storage.read_posts(spark, str(path), format="json").collect()


def test_cap_drops_lowest_id(spark):
    posts = _posts(spark, [(i, T0, "pt", "#gripe", _user(i)) for i in range(1, 6)])
    matches = search.union_hashtags(posts, ["gripe"])
    kept = sorted(r.id for r in search.cap_per_hashtag(matches, 4).collect())
    assert kept == [2, 3, 4, 5]


def test_no_match_leaves_empty_landing_with_schema(spark, tmp_path):
    posts = _posts(spark, [(1, T0, "pt", "nothing here", None)])
    landing = str(tmp_path / "landing")
    collect_posts(posts, landing=landing)
    out = storage.read_landing(spark, landing)
    assert out.count() == 0 and out.schema == schemas.LANDING


def _landing_rows(spark, tags, n=4):
    rows = [(i, f"t{i}", _dt.date(2024, 1, 1 + i % 28), "s", None, "", 1, 2, 3, tag) for tag in tags for i in range(n)]
    return spark.createDataFrame(rows, schemas.LANDING)


def test_compaction_switches_the_table_to_at_most_n_files(spark, mid_dir):
    from tagharvest.jobs import deliver

    out = deliver.compact_landing(spark, mid_dir, files=3)
    files = out.inputFiles()
    assert 0 < len(files) <= 3
    assert out.count() == spark.read.parquet(f"{mid_dir}/landing_posts.parquet").count()
