"""Bursts of posts: runs that an author writes in quick succession.

A window per author would put all posts of a news bot into one task.  Posts are therefore
chained within each author's hour, and hours are joined through one summary row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagharvest.operators.search import latest_by_id
from tagharvest.sources.storage import staged

GAP_SECONDS = 30 * 60
HOUR = 3600


def _within(later: Column, earlier: Column, seconds: int) -> Column:
    """Whether two instants lie at most so far apart; false without an earlier one."""
    return F.coalesce(F.unix_micros(later) - F.unix_micros(earlier) <= seconds * 1_000_000, F.lit(False))


def posting_bursts(raw: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``user_id, burst_start, burst_end, posts, texts`` of every burst of two posts or more.

    A post continues a burst when it follows the one before by at most the gap.  ``texts`` counts
    different texts; posts without author or creation time are left out.
    """
    columns = [F.col("user.id").alias("user_id"), F.col("created_at"), F.sha2("full_text", 256).alias("text")]
    posts = latest_by_id(raw, columns).where("user_id IS NOT NULL AND created_at IS NOT NULL")
    posts = posts.withColumn("hour", F.floor(F.unix_seconds("created_at") / HOUR))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("created_at", "id")
    opens = ~_within(F.col("created_at"), F.lag("created_at").over(in_hour), gap_seconds)
    posts = posts.withColumn("opened", F.when(opens, F.col("created_at")))
    start = F.last("opened", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0))
    posts = staged(posts.select("user_id", "hour", "created_at", "text", start.alias("start")), "author-hours")

    by_hour = Window.partitionBy("user_id").orderBy("hour")
    hours = posts.groupBy("user_id", "hour").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.max("start").alias("last_start"))
    hours = hours.withColumn("continues", _within(F.col("first"), F.lag("last").over(by_hour), gap_seconds))
    # Start of the burst that is open at the end of the hour: an earlier hour's when the whole
    # hour continues it.
    own = F.when(~F.col("continues") | (F.col("last_start") > F.col("first")), F.col("last_start"))
    hours = hours.withColumn("open_start", F.last(own, ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, 0)))
    hours = hours.withColumn("first_start", F.when(F.col("continues"), F.lag("open_start").over(by_hour)).otherwise(F.col("first")))

    start = F.when(F.col("start") == F.col("first"), F.col("first_start")).otherwise(F.col("start"))
    return (
        posts.join(hours.select("user_id", "hour", "first", "first_start"), ["user_id", "hour"])
        .groupBy("user_id", start.alias("burst_start"))
        .agg(F.max("created_at").alias("burst_end"), F.count("*").alias("posts"), F.count_distinct("text").alias("texts"))
        .where("posts > 1")
    )
