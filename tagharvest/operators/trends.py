"""Words that set a month's posts apart from the other months' under each searched keyword."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.functions import dates
from tagharvest.operators.matching import latest_matches
from tagharvest.operators.search import top_n_per_group


def plain_words(text: Column) -> Column:
    """Distinct upper-cased words outside hashtags, mentions, addresses and links."""
    pieces = F.filter(F.split(text, "[ \\t\\r\\n]+"), lambda piece: ~piece.rlike("[#@]|://"))
    words = F.regexp_extract_all(F.array_join(pieces, " "), F.lit(r"([\p{L}\p{M}]+)"), 1)
    return F.array_distinct(F.transform(words, lambda word: F.upper(word)))


def trending_words(
    raw: DataFrame, n: int = 20, keywords: Iterable[str] = config.HEALTH_KEYWORDS, lang: str = config.DEFAULT_LANG
) -> DataFrame:
    """``hashtag, month, word, posts, score``: per keyword and month, the ``n`` words with the
    highest log-likelihood ratio among those used more often than in the other months."""
    month = dates.utc_month(F.col("created_at"), raw.schema["created_at"].dataType)
    payload = {"month": month, "words": plain_words(F.col("full_text"))}
    posts = latest_matches(raw, payload, keywords, lang, require_created=True)
    # the empty word stands for every post, so that one aggregation counts words and posts
    words = posts.select("hashtag", "month", F.explode(F.array_append("words", "")).alias("word"))
    counts = words.groupBy("hashtag", "month", "word").agg(F.count("*").alias("posts"))
    counts = counts.withColumn("in_all", F.sum("posts").over(Window.partitionBy("hashtag", "word")))
    months = counts.where("word = ''").select("hashtag", "month", F.col("posts").alias("month_posts"), F.col("in_all").alias("all_posts"))
    found = counts.where("word <> ''").join(months, ["hashtag", "month"])
    here, word, in_month, total = (F.col(c) for c in ("posts", "in_all", "month_posts", "all_posts"))
    table = [(here, word, in_month), (in_month - here, total - word, in_month), (word - here, word, total - in_month), (total - in_month - word + here, total - word, total - in_month)]
    score = reduce(add, [F.when(count > 0, count * F.log(count * total / (row * column))).otherwise(0.0) for count, row, column in table])
    scored = found.where(here * (total - in_month) > (word - here) * in_month).withColumn("score", 2 * score)
    best = top_n_per_group(scored, ["hashtag", "month"], n, [F.col("score").desc(), F.col("word")])
    return best.select("hashtag", "month", "word", "posts", "score")
