"""Language identification learned from the posts the source already labelled.

Features are the words of the text and its overlapping character trigrams (spaces mark word
edges), after links, mentions and hashtags are removed, hashed into a fixed-size vector.  A multinomial Naive Bayes model is trained on posts labelled 'pt', 'es' or 'en' and
predicts one of them for every post.  The model size is fixed by ``num_features`` and the
three labels, never by the data, and all feature work runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.operators.search import latest_by_id, top_n_per_group

LANGUAGES = ("pt", "es", "en")
# Labelled posts per language that a model learns from.
MOST_LABELLED = 20_000


def text_tokens(text: Column) -> Column:
    """Words and overlapping character trigrams (spaces mark word edges), lower-cased.

    Both come from plain regular expressions, which run inside generated code; no per-word
    lambda is evaluated.
    """
    cleaned = F.regexp_replace(F.lower(text), r"https?://\S+|[#@][\p{L}\p{M}\p{N}_]+", " ")
    letters = F.concat(F.lit(" "), F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{M}]+", " ")), F.lit(" "))
    words = F.regexp_extract_all(letters, F.lit(r"(\p{L}[\p{L}\p{M}]*)"), 1)
    grams = F.regexp_extract_all(letters, F.lit(r"(?=(.{3}))"), 1)
    return F.concat(words, grams)


def _label(lang: Column, languages: Sequence[str]) -> Column:
    expr = None
    for i, code in enumerate(languages):
        expr = F.when(lang == code, F.lit(float(i))) if expr is None else expr.when(lang == code, F.lit(float(i)))
    return expr


def featurize(posts: DataFrame) -> DataFrame:
    if "tokens" in posts.columns:
        return posts
    return posts.withColumn("tokens", text_tokens(F.col("full_text")))


def train(labelled: DataFrame, languages: Sequence[str] = LANGUAGES, num_features: int = 1 << 16) -> PipelineModel:
    """Fit the hashing + Naive Bayes pipeline on posts with an ``id`` and a ``lang`` label.

    At most ``MOST_LABELLED`` posts of each language are used, chosen by a hash of the id, which
    bounds what is kept in memory.
    """
    chosen = top_n_per_group(labelled.where(F.col("lang").isin(list(languages))), ["lang"], MOST_LABELLED, [F.xxhash64("id"), F.col("id")])
    data = (
        featurize(chosen)
        .withColumn("label", _label(F.col("lang"), languages))
        .filter(F.col("label").isNotNull())
        .select("tokens", "label")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            NaiveBayes(modelType="multinomial", smoothing=0.5, featuresCol="features", labelCol="label"),
        ]
    )
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, posts: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Add ``predicted_lang`` to ``posts`` (which need ``full_text``)."""
    scored = model.transform(featurize(posts))
    names = F.array(*[F.lit(x) for x in languages])
    return scored.withColumn("predicted_lang", F.element_at(names, F.col("prediction").cast("int") + 1)).drop(
        "tokens", "features", "rawPrediction", "probability", "prediction"
    )


def latest_texts(raw: DataFrame) -> DataFrame:
    """One row per id (latest fetch) with non-null text: id, lang, full_text."""
    return latest_by_id(raw, columns=["lang", "full_text"]).filter(F.col("full_text").isNotNull())


def detect_language(raw: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """id, given_lang, predicted_lang for every post; trained on the posts labelled in ``languages``.

    The reduced posts are checkpointed (written under the session's checkpoint folder), so
    training and prediction read them instead of repeating the per-id shuffle, and a lost
    executor recomputes nothing upstream.  Tokens are recomputed in each branch: they are
    cheaper to derive again than to write and read back.
    """
    config.ensure_checkpoint_dir(raw.sparkSession)
    posts = latest_texts(raw).checkpoint(eager=True)
    model = train(posts.filter(F.col("lang").isin(list(languages))), languages)
    return predict(model, posts, languages).select("id", F.col("lang").alias("given_lang"), "predicted_lang")
