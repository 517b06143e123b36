"""Session helpers: input reading, the session configuration, the shared work folder."""

from __future__ import annotations

from tagharvest import config
from tagharvest.jobs import tables
from tagharvest.session import session_conf


def test_reading_the_archive_adds_no_shuffle(spark, mid_dir):
    plan = tables.raw_posts(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_session_conf_enables_adaptive_skew_handling_and_group_limit():
    conf = session_conf(shuffle_partitions=400, checkpoint_dir="/shared/ckpt")
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(conf["spark.sql.optimizer.windowGroupLimitThreshold"]) >= config.DEFAULT_CAP
    assert conf["spark.sql.shuffle.partitions"] == "400" and conf["spark.checkpoint.dir"] == "/shared/ckpt"


def test_scratch_paths_are_unique_and_under_the_work_folder(spark):
    a, b = config.scratch_path(spark, "x"), config.scratch_path(spark, "x")
    assert a != b and a.startswith(config.work_root(spark))
