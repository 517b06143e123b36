"""Approximate reports for dashboards at scale, and reproducible review samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagharvest.functions import dates
from tagharvest.operators.matching import latest_matches


def author_sketches(delivery: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """A mergeable HLL sketch of the authors of each hashtag and month of the delivery.

    Sketches can be stored and unioned later (``hll_union_agg``) to roll months up without
    rereading rows.
    """
    return (
        delivery.filter(F.col("post_year").isNotNull() & F.col("post_month").isNotNull())
        .groupBy("hashtag", "post_year", "post_month")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("authors_sketch"))
    )


def approx_distinct_authors(delivery: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct authors per hashtag and month of the delivery.

    The sketch keeps exact hash coupons while a group is small and switches to HLL registers
    as it grows (relative standard error about 1.04 / sqrt(2^lg_config_k), under 1% at 14).
    Sketches merge map-side, so no author list is ever gathered in one place.
    """
    return author_sketches(delivery, lg_config_k).select(
        "hashtag", "post_year", "post_month", F.hll_sketch_estimate("authors_sketch").cast("double").alias("authors_estimate")
    )


def quarterly_authors(sketches: DataFrame) -> DataFrame:
    """Estimated distinct authors per hashtag and quarter, from monthly sketches alone.

    An author active in several months of a quarter counts once.
    """
    first_month = F.col("post_month") - (F.col("post_month") - 1) % 3
    return (
        sketches.groupBy("hashtag", F.make_date("post_year", first_month, F.lit(1)).alias("quarter"))
        .agg(F.hll_union_agg("authors_sketch").alias("authors_sketch"))
        .select("hashtag", "quarter", F.hll_sketch_estimate("authors_sketch").cast("double").alias("authors_estimate"))
    )


def top_hashtags_share(raw: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Hashtags used by at least ``min_share`` of a month's posts, with their post counts.

    Counts per (month, tag) and per month are plain aggregations that combine map-side,
    so a hot tag costs no more than a rare one; only tags above the share survive.
    """
    dtype = raw.schema["created_at"].dataType
    month = {"month": dates.utc_month(F.col("created_at"), dtype)}
    posts = latest_matches(raw, month, keywords=None, lang=None, require_created=True, explode=False, keep_empty=True)
    # One aggregation gives both the tag counts and the month totals: every post also counts
    # once under the empty tag, which no real hashtag can be.
    counted = (
        posts.select("month", F.explode(F.concat("hashtags", F.array(F.lit("")))).alias("tag"))
        .groupBy("month", "tag")
        .agg(F.count("*").alias("posts"))
    )
    totals = counted.filter(F.col("tag") == "").select("month", F.col("posts").alias("month_posts"))
    return (
        counted.filter(F.col("tag") != "")
        .join(totals, "month")
        .filter(F.col("posts") >= F.lit(min_share) * F.col("month_posts"))
        .select("month", "tag", F.col("posts").cast("double").alias("posts_estimate"))
    )


def uniform_hash(*cols: Column, seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) from the given columns and seed."""
    bits = F.xxhash64(*cols, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_matches(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each Portuguese (post, keyword) match kept with probability ``fraction``, by a hash of
    (id, keyword, seed): the same seed and input always give the same rows."""
    m = latest_matches(raw, {"created_at": F.col("created_at"), "full_text": F.col("full_text")})
    return m.filter(uniform_hash(F.col("id"), F.col("hashtag"), seed=seed) < F.lit(fraction)).select(
        "id", "hashtag", "created_at", "full_text"
    )
