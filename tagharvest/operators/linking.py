"""Landed rows linked back to the post ids that landing drops."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagharvest import config, schemas
from tagharvest.operators import transforms
from tagharvest.operators.numbering import numbered
from tagharvest.operators.search import filter_language, union_hashtags
from tagharvest.sources.storage import staged


def _content() -> Column:
    """Digest of the ten landing columns, 16 bytes; nulls and empty strings differ."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*schemas.LANDING_COLUMNS)), 256)), 1, 16)


def link_to_posts(
    landing: DataFrame,
    raw: DataFrame,
    keywords: Iterable[str] = config.HEALTH_KEYWORDS,
    lang: str = config.DEFAULT_LANG,
) -> DataFrame:
    """Every landing row with ``id`` and ``status``: ``linked``, ``repeat`` or ``unknown``.

    A post fits a row when one of its fetches lands as exactly that row.  Per hashtag, a post
    is offered only to the rows that its latest fitting fetch gives, and each offered id goes to
    one row.  Rows that are left over are repeats of a known post; rows that no post fits are
    unknown.  Equal rows and the ids offered to them are numbered and meet by number, so a text
    that landed millions of times needs no task of its own.  Only digests and numbers take part
    in that; the landed columns are stored once and moved once, to meet their id.
    """
    keys = [_content().alias("content"), F.monotonically_increasing_id().alias("row")]
    rows = staged(landing.select(*schemas.LANDING_COLUMNS, *keys), "landing-content")
    contents = rows.select("content").distinct()
    matched = union_hashtags(filter_language(raw, lang), keywords)
    fetches = transforms.flatten_posts(matched, keep=["hashtag", "id", "fetched_at"])
    fitting = staged(
        fetches.select("hashtag", "id", "fetched_at", _content().alias("content")).join(contents, "content", "left_semi"), "fitting-fetches"
    )
    offered = fitting.groupBy("hashtag", "id").agg(F.max_by("content", "fetched_at").alias("content"))
    offered = numbered(offered.select("content", "id"), "content", ["id"]).select("content", "place", "id")
    known = fitting.select("content").distinct().withColumn("known", F.lit(True))
    status = F.when(F.col("id").isNotNull(), "linked").when(F.col("known"), "repeat").otherwise("unknown")
    found = (
        numbered(rows.select("content", "row"), "content").join(offered, ["content", "place"], "left").join(known, "content", "left")
        .select("row", "id", status.alias("status"))
    )
    return rows.join(found.hint("shuffle_hash"), "row").select(*schemas.LANDING_COLUMNS, "id", "status")
