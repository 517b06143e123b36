"""Posts of the archive reduced to their latest fetch and matched against keywords.

Most jobs start from the same relation: one row per post id (its latest fetch), kept when its
language, creation time and id pass the run's bounds, paired with each searched keyword among
its hashtags.  The reduction by id is a shuffle of the whole archive, so the heavy columns a
job needs are nulled before it for rows that cannot qualify: only candidate posts carry their
text and author across the network.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.functions import dates
from tagharvest.functions import hashtags as H
from tagharvest.operators.search import latest_by_id


def qualifies(
    df: DataFrame,
    lang: str | None = config.DEFAULT_LANG,
    since: _dt.date | str | None = None,
    require_created: bool = False,
) -> Column:
    """Row-level bounds of a collect request (language label and creation date)."""
    cond = F.lit(True)
    if lang is not None:
        cond = cond & F.coalesce(F.col("lang") == F.lit(lang), F.lit(False))
    if since is not None:
        dtype = df.schema["created_at"].dataType
        cond = cond & F.coalesce(F.col("created_at") >= dates.utc_midnight(since, dtype), F.lit(False))
    elif require_created:
        cond = cond & F.col("created_at").isNotNull()
    return cond


def latest_matches(
    raw: DataFrame,
    payload: Mapping[str, Column],
    keywords: Iterable[str] | None = config.HEALTH_KEYWORDS,
    lang: str | None = config.DEFAULT_LANG,
    since: _dt.date | str | None = None,
    since_id: int | None = None,
    require_created: bool = False,
    explode: bool = True,
    order: Column | None = None,
    order_cols: tuple[str, ...] | list[str] = ("fetched_at",),
    keep_empty: bool = False,
) -> DataFrame:
    """(id, hashtag, *payload) for each post whose latest fetch qualifies, per matched keyword.

    ``keywords=None`` matches every hashtag in the text instead of a fixed list.  With
    ``explode=False`` the result keeps one row per post and a ``hashtags`` array column.
    ``keep_empty`` keeps qualifying posts without any matching hashtag (non-exploded only).
    ``order`` (over ``order_cols``) picks the surviving copy of an id; the default is the
    latest ``fetched_at``.
    The id bound is applied before the reduction (all fetches of an id share it), so it
    reaches the Parquet scan.
    """
    if since_id is not None:
        raw = raw.filter(F.col("id") > F.lit(int(since_id)))
    text = F.col("full_text")
    tags = H.hashtag_set(text) if keywords is None else H.matched_keywords(text, keywords)
    ok = qualifies(raw, lang, since, require_created)
    pre = raw.select(
        "id",
        *order_cols,
        F.when(ok, F.coalesce(tags, F.array().cast("array<string>"))).alias("hashtags"),
        *[F.when(ok, expr).alias(name) for name, expr in payload.items()],
    )
    latest = latest_by_id(pre, columns=["hashtags", *payload.keys()], order=order)
    kept = latest.filter(F.col("hashtags").isNotNull() if keep_empty else F.size("hashtags") > 0)
    if not explode:
        return kept
    return kept.select("id", F.explode("hashtags").alias("hashtag"), *payload.keys())
