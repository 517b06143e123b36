"""Erasing authors, taking over former datasets, and delivering reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from tagharvest import config, schemas
from tagharvest.jobs import erase
from tagharvest.plans import migrate
from tests.sql_compare import assert_same_bag

DAY = dt.date(2024, 3, 5)
NOON = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)


def landed(user_id, handle, text="t", hashtag="GRIPE"):
    return (user_id, text, DAY, handle, None, None, 1, 2, 3, hashtag)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_matches_reference_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_bag(erase.erase_authors(spark, d), erase.ERASE_AUTHORS_SQL, d)


def test_missing_former_column_is_an_error(spark):
    folder = config.scratch_path(spark, "former")
    spark.createDataFrame([(1,)], "ID_USUARIO long").write.parquet(folder)
    with pytest.raises(schemas.SchemaMismatch, match="TWEET"):
        migrate.read_former(spark, folder, schemas.LANDING)
