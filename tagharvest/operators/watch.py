"""Watching the searched keywords: surges of posts, and further hashtags worth searching."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.operators.analytics import rolling_daily_counts
from tagharvest.operators.matching import latest_matches

# A day is compared with the seven days from nine to three days before it, so that the first
# days of a surge do not raise its own baseline.
BASELINE_FIRST, BASELINE_LAST = 9, 3
BASELINE_DAYS = BASELINE_FIRST - BASELINE_LAST + 1


def with_baseline(daily: DataFrame) -> DataFrame:
    """``daily(hashtag, day, posts)`` with the sum and the sum of squares of the baseline's counts.

    Days without a row count 0 posts.
    """
    day = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_FIRST, -BASELINE_LAST)
    posts = F.col("posts").cast("decimal(15,0)")
    return daily.select(
        "hashtag",
        "day",
        "posts",
        F.coalesce(F.sum("posts").over(day), F.lit(0)).alias("baseline_sum"),
        F.coalesce(F.sum(posts * posts).over(day), F.lit(0)).alias("baseline_squares"),
    )


def _spread() -> Column:
    """The baseline's variance times n (n - 1), as a whole number."""
    total = F.col("baseline_sum").cast("decimal(17,0)")
    return (F.col("baseline_squares") * BASELINE_DAYS - total * total).cast("decimal(35,0)")


def exceeds(posts: Column) -> Column:
    """Whether a count exceeds the baseline's mean by over three deviations.

    Compares whole numbers: with n days, sum s and sum of squares q, ``posts > mean + 3 sd`` is
    ``(n posts - s)^2 (n - 1) > 9 n (n q - s^2)`` for posts above the mean, so that a count on the
    bound never alerts through rounding.
    """
    n = BASELINE_DAYS
    above = (posts * n - F.col("baseline_sum")).cast("decimal(17,0)")
    return (above > 0) & (above * above * (n - 1) > _spread() * (9 * n))


def baseline_columns() -> list[Column]:
    """Mean and sample standard deviation of the baseline."""
    deviation = F.sqrt(_spread().cast("double") / (BASELINE_DAYS * (BASELINE_DAYS - 1)))
    return [(F.col("baseline_sum") / BASELINE_DAYS).alias("baseline_mean"), deviation.alias("baseline_sd")]


def surge_days(
    raw: DataFrame,
    start: _dt.date = config.BACKFILL_START,
    end: _dt.date | str = "2024-06-30",
    keywords: Sequence[str] = config.HEALTH_KEYWORDS,
) -> DataFrame:
    """Per keyword and day with a full baseline: its posts, the baseline's mean and sample
    standard deviation, and whether the posts exceed the mean by over three deviations."""
    counted = with_baseline(rolling_daily_counts(raw, start, end, keywords=keywords))
    counted = counted.where(F.col("day") >= F.lit(start + _dt.timedelta(days=BASELINE_FIRST)))
    return counted.select("hashtag", "day", "posts", *baseline_columns(), exceeds(F.col("posts")).alias("alert"))


def keyword_candidates(raw: DataFrame, keywords: Sequence[str] = config.HEALTH_KEYWORDS, lang: str = config.DEFAULT_LANG) -> DataFrame:
    """Per hashtag outside ``keywords``: its posts, those that carry none of the keywords, and
    the authors of the latter who never used a keyword.

    Posts are first counted per hashtag and author, combined before the shuffle, so an author's
    group holds one row per hashtag, not one per post.
    """
    posts = latest_matches(raw, {"user_id": F.col("user.id")}, None, lang, explode=False)
    searched = F.array(*[F.lit(k) for k in keywords])
    per_author = (
        posts.select(F.explode("hashtags").alias("tag"), "user_id", F.arrays_overlap("hashtags", searched).alias("found"))
        .groupBy("tag", "user_id")
        .agg(F.count("*").alias("posts"), F.count_if(~F.col("found")).alias("new_posts"))
    )
    known = F.max(F.col("tag").isin(list(keywords))).over(Window.partitionBy("user_id"))
    named = per_author.where("user_id IS NOT NULL").withColumn("known", known)
    unnamed = per_author.where("user_id IS NULL").withColumn("known", F.lit(True))
    new_author = (F.col("new_posts") > 0) & ~F.col("known")
    return (
        named.union(unnamed)
        .where(~F.col("tag").isin(list(keywords)))
        .groupBy("tag")
        .agg(F.sum("posts").alias("posts"), F.sum("new_posts").alias("new_posts"), F.count_if(new_author).alias("new_authors"))
    )
