"""Author profiles as the archive knew them on the day of each delivered post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagharvest.functions import dates


def with_profiles(delivered: DataFrame, raw: DataFrame) -> DataFrame:
    """Delivered rows with the author's latest snapshot fetched by the end of ``created_date``.

    Snapshots fetched at the same instant give the one with the highest post id.  Rows without
    author or date, or without an early enough snapshot, get nulls.  Only an author's last
    snapshot of a day can be the answer, so snapshots and wanted dates are first reduced to one
    row per author and day; the look back then sees an author's days, not the posts.
    """
    user = F.col("user")
    profile = F.struct(
        F.col("fetched_at").alias("profile_fetched_at"),
        user.screen_name.alias("profile_screen_name"),
        user.location.alias("profile_location"),
        user.followers_count.alias("profile_followers_count"),
    )
    fetched_on = dates.utc_date(F.col("fetched_at"), raw.schema["fetched_at"].dataType)
    snapshots = (
        raw.where(user.id.isNotNull())
        .groupBy(user.id.alias("user_id"), fetched_on.alias("created_date"))
        .agg(F.max_by(profile, F.struct("fetched_at", "id")).alias("profile"))
    )
    key = ["user_id", "created_date"]
    wanted = delivered.select(*key).dropna().distinct().withColumn("wanted", F.lit(True))
    so_far = Window.partitionBy("user_id").orderBy("created_date").rowsBetween(Window.unboundedPreceding, 0)
    known = wanted.join(snapshots, key, "full").withColumn("profile", F.last("profile", ignorenulls=True).over(so_far))
    known = known.where("wanted").select(*key, "profile.*")
    return delivered.join(known, key, "left").select(*delivered.columns, *known.columns[2:])
