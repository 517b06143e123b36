"""Search, transform and collect jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest


def test_size_output_caps_files(spark, mid_dir, tmp_path):
    import glob

    from tagharvest.jobs import tables
    from tagharvest.plans.collect import collect_posts

    landing = str(tmp_path / "landing")
    collect_posts(tables.raw_posts(spark, mid_dir), landing=landing, files=5)
    assert 0 < len(glob.glob(f"{landing}/*.parquet")) <= 5
