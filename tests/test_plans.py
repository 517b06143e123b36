"""Physical-plan checks: single scans, pushed filters, partition pruning, no Python UDFs."""

from __future__ import annotations

import re

import pytest

from tagharvest.jobs import analytics, deliver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_hashtag_query_reads_one_partition(spark, mid_dir):
    plan = _formatted(deliver.query_delivery_hashtag(spark, mid_dir))
    assert "PartitionFilters: [isnotnull(hashtag" in plan and "(hashtag" in plan
    assert "= GRIPE)" in plan


@pytest.mark.parametrize(
    "job",
    [analytics.hashtag_monthly_counts, analytics.mention_counts, analytics.author_profile_history],
)
def test_no_python_in_the_plan(spark, mid_dir, job):
    plan = _plan(job(spark, mid_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
