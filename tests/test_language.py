"""Language identification: quality on held-out posts and on the full labelled set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagharvest.jobs import analytics, tables
from tagharvest.operators import language


def _accuracy(rows):
    total = len(rows)
    hits = sum(1 for g, p in rows if g == p)
    per = {}
    for lang in language.LANGUAGES:
        sub = [(g, p) for g, p in rows if g == lang]
        per[lang] = sum(1 for g, p in sub if g == p) / len(sub)
    return hits / total, per


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labelled_posts_are_predicted_well(spark, data_root, folder):
    out = analytics.detect_language(spark, f"{data_root}/{folder}")
    rows = [(r.given_lang, r.predicted_lang) for r in out.filter(F.col("given_lang").isin("pt", "es", "en")).collect()]
    overall, per = _accuracy(rows)
    assert overall >= 0.95 and min(per.values()) >= 0.85, (overall, per)
    assert out.count() == out.select("id").distinct().count()
    assert out.filter(F.col("predicted_lang").isNull()).count() == 0


def test_held_out_accuracy(spark, mid_dir):
    posts = language.latest_texts(tables.raw_posts(spark, mid_dir)).filter(F.col("lang").isin("pt", "es", "en"))
    held = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = language.train(posts.filter(~held))
    rows = [(r.lang, r.predicted_lang) for r in language.predict(model, posts.filter(held)).collect()]
    overall, per = _accuracy(rows)
    assert overall >= 0.95 and min(per.values()) >= 0.85, (overall, per)


def test_equal_texts_get_equal_predictions(spark, mid_dir):
    # two made-up posts with the same text and different labels
    df = spark.createDataFrame(
        [(1, "pt", "vamos tomar vacina hoje"), (2, "und", "vamos tomar vacina hoje"), (3, "es", "gracias por la vacuna")],
        "id bigint, lang string, full_text string",
    )
    posts = language.latest_texts(tables.raw_posts(spark, mid_dir)).filter(F.col("lang").isin("pt", "es", "en"))
    pred = {r.id: r.predicted_lang for r in language.predict(language.train(posts), df).collect()}
    assert pred[1] == pred[2] == "pt" and pred[3] == "es"
