"""Search expressions, the paged archive, and landed rows linked back to posts."""

from __future__ import annotations

import datetime as _dt
import json

import pytest

from tagharvest import schemas
from tagharvest.functions import expressions as E
from tagharvest.sources import search_index


AT = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)


def posts(spark, texts, user=None, fetched=AT):
    """Posts made up for the tests, numbered from 1."""
    rows = [(i, AT, fetched, "pt", text, user) for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, schemas.RAW_POST)


@pytest.fixture(scope="module")
def small_index(spark, tmp_path_factory):
    index = str(tmp_path_factory.mktemp("search") / "index")
    texts = ["Dor, de cabeça #Gripe", "de dor", None, "a#gripe dor de", "AÇÃO and não", "dor de dor de cabeça", "#gripe_br x"]
    search_index.build_index(posts(spark, texts), index)
    return index


@pytest.mark.parametrize(
    ("expression", "ids"),
    [
        ("dor", {1, 2, 4, 6}),
        ('"dor de"', {1, 4, 6}),
        ('"Dor... DE cabeça"', {1, 6}),
        ("#gripe", {1}),
        ("gripe", {1, 4}),
        ("NOT dor", {3, 5, 7}),
        ("NOT (dor OR ação)", {3, 7}),
        ("acao", set()),
        ("and AND não", {5}),
        ("cabeça OR de AND NOT cabeça", {1, 2, 4, 6}),
        ("(cabeça OR de) AND NOT cabeça", {2, 4}),
        ("NOT NOT #gripe", {1}),
        ('"AND"', {5}),
    ],
)
def test_search(spark, small_index, expression, ids):
    found = search_index.search(spark, small_index, [expression]).collect()
    assert [r.expression for r in found] == [expression] * len(ids) and {r.id for r in found} == ids


@pytest.mark.parametrize("wrong", ["", "  ", "a b", "a AND", "OR a", "(a", "a)", "a and b", '"', '"!"', "#", "a-b", "NOT", "()", "a NOT b"])
def test_wrong_expressions_are_errors(wrong):
    with pytest.raises(ValueError):
        E.parse(wrong)


def test_search_reads_its_terms_files_only(spark, small_index):
    stored = spark.read.schema(search_index.TERMS).parquet(f"{small_index}/terms")
    buckets = {r.bucket for r in stored.where("term = 'DOR'").select("bucket").distinct().collect()}
    found = search_index.postings(spark, small_index, ["DOR"])
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert len(buckets) == 1 and scan.selectedPartitions().totalNumberOfFiles() < stored.select("bucket").distinct().count()


def payload(number: int) -> str:
    """An archive line made up for the tests; every fifth one is cut off."""
    line = json.dumps({"id": number, "created_at": "2024-01-01T00:00:00Z", "lang": "pt", "full_text": f"#gripe #asma {number}"})
    return line[:20] if number % 5 == 0 else line

