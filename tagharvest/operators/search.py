"""Search operators: the predicates of the collect request, keyword matching and the cap.

The archive stands in for the live search service, so every predicate the service applied
remotely is a filter here.  Filters compare bare columns with literals of the column's own
type so that Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.functions import dates
from tagharvest.functions import hashtags as H


def filter_hashtag(df: DataFrame, keyword: str, text_col: str = "full_text") -> DataFrame:
    """Posts whose text carries ``#keyword`` (any case; whole hashtag only)."""
    return df.filter(H.has_hashtag(F.col(text_col), keyword))


def filter_language(df: DataFrame, lang: str = config.DEFAULT_LANG) -> DataFrame:
    """Posts whose source label equals ``lang`` exactly; null labels are dropped."""
    return df.filter(F.col("lang") == F.lit(lang))


def filter_since_id(df: DataFrame, since_id: int | None) -> DataFrame:
    """Posts with ``id > since_id``; every post when no bound is given."""
    if since_id is None:
        return df
    return df.filter(F.col("id") > F.lit(int(since_id)))


def filter_since_date(df: DataFrame, since: _dt.date | str | None, col: str = "created_at") -> DataFrame:
    """Posts created at or after 00:00 UTC of ``since``; null creation times are dropped."""
    if since is None:
        return df
    dtype = df.schema[col].dataType
    return df.filter(F.col(col) >= dates.utc_midnight(since, dtype))


def union_hashtags(
    df: DataFrame,
    keywords: Iterable[str] = config.HEALTH_KEYWORDS,
    text_col: str = "full_text",
    out_col: str = "hashtag",
) -> DataFrame:
    """One row per input row and keyword among its hashtags, in a single scan.

    Equals the union of :func:`filter_hashtag` over the keywords, each tagged with its keyword.
    The match expression goes straight into ``explode`` so the regex runs once per row.
    """
    return df.select("*", F.explode(H.matched_keywords(F.col(text_col), keywords)).alias(out_col))


def latest_by_id(
    df: DataFrame,
    columns: Sequence[str | Column] | None = None,
    order: Column | None = None,
    key: str = "id",
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (default: latest ``fetched_at``).

    An aggregate with ``max_by`` rather than a window: it combines map-side, so an id that
    was fetched many times never lands whole in one task, and only the named ``columns``
    (plain names or expressions evaluated before the shuffle) cross the network.
    """
    order = F.col("fetched_at") if order is None else order
    cols = [c for c in df.columns if c != key] if columns is None else list(columns)
    named = [F.col(c) if isinstance(c, str) else c for c in cols]
    packed = F.struct(*named).alias("_row")
    reduced = df.groupBy(key).agg(F.max_by(packed, order).alias("_row"))
    return reduced.select(key, "_row.*")


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    n: int | str | Column,
    order: Sequence[Column] | None = None,
    salt_buckets: int = config.DEFAULT_SALT_BUCKETS,
    max_n: int | None = None,
    salt_key: Column | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` (ties must not occur).

    Groups here are few and hot (five keywords), so the top-n runs in two rounds: first
    within (group, salt), then within the group over at most ``salt_buckets * n`` survivors.
    The salt is the map task's partition number modulo ``salt_buckets`` (or a hash of
    ``salt_key`` when given): every row belongs to exactly one salt, so the result is exact,
    and since all rows of a map task share one salt, the partial ``WindowGroupLimit`` that
    Catalyst places before the first shuffle keeps at most ``n`` rows per group from each
    task.  The first shuffle thus carries at most (tasks x n) rows per group rather than
    every row.  Both rounds use a literal limit; ``n`` may be a column (a per-run cap), with
    ``max_n`` bounding it as a literal.
    """
    spark = df.sparkSession
    order = [F.col("id").desc()] if order is None else list(order)
    literal = n if isinstance(n, int) else max_n
    if literal is not None:
        config.ensure_group_limit(spark, literal)
    limit_col = F.lit(n) if isinstance(n, int) else (F.col(n) if isinstance(n, str) else n)
    if salt_key is not None:
        salt = F.pmod(F.xxhash64(salt_key), F.lit(salt_buckets))
    else:
        salt = F.pmod(F.spark_partition_id(), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    w2 = Window.partitionBy(*group).orderBy(*order)
    first = df.withColumn("_salt", salt).withColumn("_rn", F.row_number().over(w1))
    if literal is not None:
        first = first.filter(F.col("_rn") <= F.lit(literal))
    first = first.filter(F.col("_rn") <= limit_col).drop("_rn", "_salt")
    second = first.withColumn("_rn", F.row_number().over(w2))
    if literal is not None:
        second = second.filter(F.col("_rn") <= F.lit(literal))
    return second.filter(F.col("_rn") <= limit_col).drop("_rn")


def cap_per_hashtag(
    df: DataFrame,
    n: int = config.DEFAULT_CAP,
    by: Sequence[str] = ("hashtag",),
    salt_buckets: int = config.DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """At most ``n`` rows per ``by`` group, highest post ids first."""
    return top_n_per_group(df, list(by), n, salt_buckets=salt_buckets)


def dedupe_raw_posts(raw: DataFrame) -> DataFrame:
    """One row per post id: the most recently fetched copy, all columns."""
    return latest_by_id(raw).select(*raw.columns)
