"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(5, "one text"), (5, "one text"), (None, "one text"), (3, "one text"), (3, "only here"), (None, "unnamed"), (None, "unnamed"), (7, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, "one text"), (3, "only here"), (None, "unnamed"), (7, None), (7, None)], key=str)
