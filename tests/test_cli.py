"""The collect job's command line, as a scheduler calls it."""

from __future__ import annotations

import pytest

from tagharvest.plans import collect
from tagharvest.sources import storage


def test_collect_command_appends_one_keyword(spark, mid_dir, tmp_path):
    landing = str(tmp_path / "landing")
    args = ["  #Gripe ", "2024-03-01", "--archive", f"{mid_dir}/raw_posts.parquet", "--landing", landing]
    assert collect.main(args) == 0
    rows = storage.read_landing(spark, landing)
    assert rows.count() > 0
    assert {r.hashtag for r in rows.select("hashtag").distinct().collect()} == {"GRIPE"}


def test_collect_command_rejects_an_empty_keyword(spark, mid_dir, tmp_path):
    with pytest.raises(ValueError):
        collect.main([" # ", "2024-03-01", "--archive", f"{mid_dir}/raw_posts.parquet", "--landing", str(tmp_path / "x")])
