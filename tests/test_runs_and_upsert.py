"""Scheduled runs, reruns and the upsert by id."""

from __future__ import annotations

from collections import Counter

import pytest

from tagharvest import config
from tagharvest.jobs import runs, tables, upsert
from tagharvest.plans import upsert as upsert_plan
from tests.sql_compare import spark_rows


def test_merging_a_batch_again_changes_nothing(spark, mid_dir):
    raw = tables.raw_posts(spark, mid_dir)
    target = config.scratch_path(spark, "posts")
    upsert_plan.create_table(raw.filter("fetched_at < timestamp'2024-01-01 00:00:00Z'"), target)
    later = raw.filter("fetched_at >= timestamp'2024-01-01 00:00:00Z'")
    upsert_plan.merge_by_id(spark, target, later, config.scratch_path(spark, "s1"))
    once = Counter(spark_rows(upsert_plan.read_table(spark, target)))
    upsert_plan.merge_by_id(spark, target, later, config.scratch_path(spark, "s2"))
    assert Counter(spark_rows(upsert_plan.read_table(spark, target))) == once
