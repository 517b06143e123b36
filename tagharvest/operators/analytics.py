"""Reports over the archive and the delivery dataset.

All counts start from posts reduced to their latest fetch (see
:func:`tagharvest.operators.matching.latest_matches`).  Per-group counts are plain
aggregations, which Spark combines map-side, so a hot keyword or author never sends all of
its rows to one task.  Rankings keep a literal top-n so Catalyst pushes a partial
``WindowGroupLimit`` below the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.functions import dates
from tagharvest.functions.mentions import mentions
from tagharvest.operators.matching import latest_matches
from tagharvest.operators.search import filter_language, union_hashtags


def _created(raw: DataFrame) -> dict:
    dtype = raw.schema["created_at"].dataType
    return {"created_at": F.col("created_at"), "created_date": dates.utc_date(F.col("created_at"), dtype)}


def monthly_counts(raw: DataFrame, keywords: Iterable[str] = config.HEALTH_KEYWORDS, lang: str = config.DEFAULT_LANG) -> DataFrame:
    """Distinct posts and authors per keyword and UTC month (hashtag, month, posts, authors)."""
    m = latest_matches(raw, {**_created(raw), "user_id": F.col("user.id")}, keywords, lang, require_created=True)
    return m.groupBy("hashtag", F.trunc("created_date", "month").alias("month")).agg(
        F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors")
    )


DAILY_DELIVERY_COUNTS = """
SELECT hashtag, created_date, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM {table}
WHERE created_date IS NOT NULL
GROUP BY hashtag, created_date
"""


def daily_table_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows (repeats included) and distinct authors per hashtag and day, as Spark SQL over a
    delivery table in the catalog."""
    return spark.sql(DAILY_DELIVERY_COUNTS.format(table=table))


def daily_delivery_counts(delivery: DataFrame) -> DataFrame:
    """The same counts over delivery rows given as a DataFrame (through a temporary view)."""
    view = config.unique_name("delivery_view")
    delivery.createOrReplaceTempView(view)
    return daily_table_counts(delivery.sparkSession, view)


def rolling_daily_counts(
    raw: DataFrame,
    start: _dt.date | str = config.BACKFILL_START,
    end: _dt.date | str = "2024-06-30",
    days: int = 7,
    keywords: Sequence[str] = config.HEALTH_KEYWORDS,
) -> DataFrame:
    """Daily matched posts per keyword over a calendar spine, with a trailing ``days`` sum.

    The spine (keywords x days) is small and fixed by the parameters; days without posts
    count zero, and the trailing window never looks before ``start``.
    """
    spark = raw.sparkSession
    start_d = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = _dt.date.fromisoformat(end) if isinstance(end, str) else end
    m = latest_matches(raw, _created(raw), keywords, require_created=True)
    daily = (
        m.filter(F.col("created_date").between(F.lit(start_d), F.lit(end_d)))
        .groupBy("hashtag", F.col("created_date").alias("day"))
        .agg(F.count("*").alias("posts"))
    )
    spine = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(k) for k in keywords])).alias("hashtag"))
        .select("hashtag", F.explode(F.sequence(F.lit(start_d), F.lit(end_d))).alias("day"))
    )
    w = Window.partitionBy("hashtag").orderBy("day").rowsBetween(-(days - 1), 0)
    return (
        spine.join(F.broadcast(daily), ["hashtag", "day"], "left")
        .select("hashtag", "day", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
        .withColumn("posts_7d", F.sum("posts").over(w).cast("bigint"))
    )


def top_authors(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most active authors per keyword: hashtag, rank, user_id, posts."""
    m = latest_matches(raw, {"user_id": F.col("user.id")})
    per_author = m.filter(F.col("user_id").isNotNull()).groupBy("hashtag", "user_id").agg(F.count("*").alias("posts"))
    w = Window.partitionBy("hashtag").orderBy(F.col("posts").desc(), F.col("user_id").asc())
    return (
        per_author.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("hashtag", "rank", "user_id", "posts")
    )


def latest_profiles(raw: DataFrame) -> DataFrame:
    """Each author's most recently fetched profile (ties: highest post id)."""
    u = F.col("user")
    profile = F.struct(
        u.screen_name.alias("screen_name"),
        u.description.alias("description"),
        u.location.alias("location"),
        u.friends_count.alias("friends_count"),
        u.followers_count.alias("followers_count"),
        u.statuses_count.alias("statuses_count"),
        F.col("fetched_at").alias("last_fetched_at"),
    )
    return (
        raw.filter(u.id.isNotNull())
        .groupBy(u.id.alias("user_id"))
        .agg(F.max_by(profile, F.struct("fetched_at", "id")).alias("p"))
        .select("user_id", "p.*")
    )


def keyword_pairs(raw: DataFrame, keywords: Iterable[str] = config.HEALTH_KEYWORDS) -> DataFrame:
    """Posts per unordered pair of keywords that occur together (hashtag_a < hashtag_b)."""
    posts = latest_matches(raw, {}, keywords, explode=False)
    pairs = F.flatten(
        F.transform(
            F.col("hashtags"),
            lambda a: F.transform(F.filter(F.col("hashtags"), lambda b: b > a), lambda b: F.struct(a.alias("hashtag_a"), b.alias("hashtag_b"))),
        )
    )
    return posts.select(F.explode(pairs).alias("p")).groupBy("p.hashtag_a", "p.hashtag_b").agg(F.count("*").alias("posts"))


def all_tag_monthly_counts(raw: DataFrame) -> DataFrame:
    """Every hashtag in the archive (any language): posts per UTC month and tag."""
    m = latest_matches(raw, _created(raw), keywords=None, lang=None, require_created=True)
    return m.groupBy(F.trunc("created_date", "month").alias("month"), F.col("hashtag").alias("tag")).agg(
        F.count("*").alias("posts")
    )


def top_tags_monthly(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used hashtags per month: month, rank, tag, posts."""
    counts = all_tag_monthly_counts(raw)
    w = Window.partitionBy("month").orderBy(F.col("posts").desc(), F.col("tag").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select("month", "rank", "tag", "posts")


def tag_first_seen(raw: DataFrame) -> DataFrame:
    """Per hashtag: the earliest post carrying it (ties: smallest id), posts and authors."""
    m = latest_matches(
        raw, {"created_at": F.col("created_at"), "user_id": F.col("user.id")}, keywords=None, lang=None, require_created=True
    )
    first = F.min(F.struct("created_at", "id"))
    return m.groupBy(F.col("hashtag").alias("tag")).agg(
        first.alias("f"), F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors")
    ).select("tag", F.col("f.id").alias("first_post_id"), F.col("f.created_at").alias("first_at"), "posts", "authors")


def _value_bucket(value: Column) -> Column:
    """Ordered log-scale bucket of an integer (16 buckets per power of two, negatives first)."""
    mag = F.floor(F.log2(F.abs(value.cast("double")) + F.lit(1.0)) * F.lit(16)).cast("int")
    return F.when(value < 0, -mag - F.lit(1)).otherwise(mag)


def nearest_rank_quantiles(values: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact nearest-rank quantiles: the value at rank ceil(p * n) in ascending order.

    ``p`` is applied as an exact decimal, so 0.99 * 100 is 99, not 99.00000000000001.
    Values are counted per distinct value first (map-side combined), then grouped into
    log-scale buckets.  A running total over each group's bucket totals (a few hundred rows
    per group at most) finds the bucket holding each wanted rank and the rank offset before
    it; only those buckets are then ranked value by value, each in its own task, so no task
    holds a whole hot group.
    """
    freq = (
        values.filter(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count("*").alias("_c"))
        .withColumn("_b", _value_bucket(F.col(value)))
    )
    buckets = freq.groupBy(group, "_b").agg(F.sum("_c").alias("_bc"))
    per_group = Window.partitionBy(group)
    upto = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    targets = (
        buckets.withColumn("_n", F.sum("_bc").over(per_group))
        .withColumn("_cum", F.sum("_bc").over(upto))
        .withColumn("_before", F.col("_cum") - F.col("_bc"))
        .select(
            group,
            "_b",
            "_n",
            "_before",
            "_cum",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(i).alias("q"), F.ceil(F.lit(Decimal(str(p))) * F.col("_n")).alias("rank"))
                        for i, p in enumerate(probs)
                    ]
                )
            ).alias("t"),
        )
        .filter((F.col("t.rank") > F.col("_before")) & (F.col("t.rank") <= F.col("_cum")))
        .select(group, "_b", "_n", "_before", F.col("t.q").alias("_q"), F.col("t.rank").alias("_rank"))
    )
    in_bucket = Window.partitionBy(group, "_b", "_q").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        freq.join(targets, [group, "_b"])
        .withColumn("_run", F.col("_before") + F.sum("_c").over(in_bucket))
        .filter(F.col("_run") >= F.col("_rank"))
        .groupBy(group, "_q")
        .agg(F.min(value).alias("_v"), F.max("_n").alias("_n"))
    )
    names = [f"p{round(p * 100):d}" for p in probs]
    return picked.groupBy(group).agg(
        F.max("_n").alias("posts"), *[F.max(F.when(F.col("_q") == i, F.col("_v"))).alias(name) for i, name in enumerate(names)]
    )


def follower_quantiles(raw: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank follower-count quantiles per keyword over matched posts."""
    m = latest_matches(raw, {"followers_count": F.col("user.followers_count")})
    return nearest_rank_quantiles(m, "hashtag", "followers_count", probs)


def approx_follower_quantiles(raw: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Follower-count quantiles per keyword from a mergeable sketch (rank error ~1/accuracy)."""
    m = latest_matches(raw, {"followers_count": F.col("user.followers_count")}).filter(F.col("followers_count").isNotNull())
    q = F.percentile_approx("followers_count", list(probs), accuracy)
    out = m.groupBy("hashtag").agg(F.count("*").alias("posts"), q.alias("q"))
    return out.select(
        "hashtag", "posts", *[F.col("q")[i].cast("int").alias(f"p{round(p * 100):d}") for i, p in enumerate(probs)]
    )


def posts_by_location(raw: DataFrame) -> DataFrame:
    """Posts and authors per keyword and author location exactly as typed."""
    m = latest_matches(raw, {"location": F.col("user.location"), "user_id": F.col("user.id")})
    return m.groupBy("hashtag", "location").agg(F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors"))


def language_mix(raw: DataFrame) -> DataFrame:
    """Posts per keyword and source language label, before any language filter."""
    m = latest_matches(raw, {"lang": F.col("lang")}, lang=None)
    return m.groupBy("hashtag", "lang").agg(F.count("*").alias("posts"))


def late_arrivals(raw: DataFrame, late_after_seconds: int = 7 * 86400) -> DataFrame:
    """Per UTC creation month: posts, posts first fetched more than a week late, worst delay."""
    dtype = raw.schema["created_at"].dataType
    first = (
        raw.filter(F.col("created_at").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct("fetched_at", "created_at"), F.col("fetched_at")).alias("f"))
    )
    delay = F.unix_seconds(F.col("f.fetched_at")) - F.unix_seconds(F.col("f.created_at"))
    return (
        first.select(dates.utc_month(F.col("f.created_at"), dtype).alias("month"), delay.alias("delay"))
        .groupBy("month")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("delay") > late_after_seconds).alias("late_posts"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def cross_keyword_authors(raw: DataFrame) -> DataFrame:
    """Authors whose matched posts cover two or more keywords."""
    posts = latest_matches(raw, {"user_id": F.col("user.id")}, explode=False).filter(F.col("user_id").isNotNull())
    per_author = posts.groupBy("user_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("hashtags")))).cast("bigint").alias("hashtags"),
        F.count("*").alias("posts"),
    )
    return per_author.filter(F.col("hashtags") >= 2)


def mention_counts(raw: DataFrame) -> DataFrame:
    """Posts per keyword and mentioned (or retweeted) handle."""
    m = latest_matches(raw, {"handles": mentions(F.col("full_text"))})
    return m.select("hashtag", F.explode("handles").alias("handle")).groupBy("hashtag", "handle").agg(F.count("*").alias("posts"))


def next_since_ids(raw: DataFrame, keywords: Iterable[str] = config.HEALTH_KEYWORDS, lang: str = config.DEFAULT_LANG) -> DataFrame:
    """Per keyword, the highest matched post id and the number of matched ids.

    Every fetched row counts (the search saw each of them); a repeated id counts once.
    """
    rows = union_hashtags(filter_language(raw.select("id", "lang", "full_text"), lang), keywords)
    return rows.groupBy("hashtag").agg(F.max("id").alias("next_since_id"), F.count_distinct("id").alias("posts"))


def landing_gaps(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Keyword months with Portuguese matches in the archive but no landed rows.

    hashtag, month, archive_posts: both sides are first reduced to (keyword, month) counts,
    so the anti-join compares two small aggregates.
    """
    archive = monthly_counts(raw).select("hashtag", "month", F.col("posts").alias("archive_posts"))
    landed = landing.filter(F.col("created_date").isNotNull()).select(
        "hashtag", F.trunc("created_date", "month").alias("month")
    ).distinct()
    return archive.join(landed, ["hashtag", "month"], "left_anti")


def retweet_share(raw: DataFrame) -> DataFrame:
    """Per keyword and UTC month: matched Portuguese posts, how many are retweets (text
    starting with 'RT @'), and their share."""
    m = latest_matches(raw, {**_created(raw), "is_retweet": F.col("full_text").startswith("RT @")}, require_created=True)
    return (
        m.groupBy("hashtag", F.trunc("created_date", "month").alias("month"))
        .agg(F.count("*").alias("posts"), F.count_if("is_retweet").alias("retweets"))
        .withColumn("share", F.col("retweets") / F.col("posts"))
    )
