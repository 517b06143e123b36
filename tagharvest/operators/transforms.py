"""Row-level transforms: flatten, tag, UTC date and calendar parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagharvest.functions import dates
from tagharvest.functions import hashtags as H


def to_created_date(df: DataFrame, col: str = "created_at") -> Column:
    """UTC calendar date of the creation instant, whatever the session time zone."""
    return dates.utc_date(F.col(col), df.schema[col].dataType)


def flatten_columns(df: DataFrame) -> list[Column]:
    """The nine flat landing columns of a raw post, as expressions over ``df``."""
    u = F.col("user")
    return [
        u.getField("id").alias("user_id"),
        F.col("full_text").alias("text"),
        to_created_date(df).alias("created_date"),
        u.getField("screen_name").alias("screen_name"),
        u.getField("description").alias("user_description"),
        u.getField("location").alias("user_location"),
        u.getField("friends_count").alias("following_count"),
        u.getField("followers_count").alias("followers_count"),
        u.getField("statuses_count").alias("user_post_count"),
    ]


def flatten_posts(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Two post fields and seven author fields; a null author gives seven nulls.

    Text is passed through unchanged.  Columns named in ``keep`` follow the nine.
    """
    return df.select(*flatten_columns(df), *keep)


def tag_hashtag(df: DataFrame, keyword: str, col: str = "hashtag") -> DataFrame:
    """Add the searched keyword, upper-cased and without '#', as a constant column."""
    return df.withColumn(col, F.lit(H.normalize_keyword(keyword)))


def add_date_parts(df: DataFrame, col: str = "created_date") -> DataFrame:
    """Add integer ``post_year``, ``post_month`` and ``post_day`` of a date column."""
    return df.withColumns(dates.date_parts(F.col(col)))
