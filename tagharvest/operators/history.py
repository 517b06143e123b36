"""Versioned author profiles (a type-2 dimension) built without one task per author.

A new version opens each time an author's (screen_name, description, location) differs from
the author's previous post, in (created_at, id) order; a return to an earlier value opens a
new version too.  A plain window per author would send all of a prolific author's posts to
one task, so posts are split into (author, time bucket) groups:

1. within each bucket, compare each post with the one before it;
2. compare each bucket's first post with the previous bucket's last post, using one summary
   row per (author, bucket);
3. number the change rows by a running count of changes per earlier bucket (again over the
   summaries) plus their position within the bucket, and close each version at the next
   change, looking into the next bucket that has one.

Only the per-bucket summaries are windowed per author, and they grow with the time an
author is active, not with the number of posts.  The reduced posts are checkpointed once, so
the archive is scanned and shuffled by id a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagharvest import config
from tagharvest.operators.search import latest_by_id

PROFILE = ("screen_name", "description", "location")


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def profile_history(raw: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """user_id, version, screen_name, description, location, valid_from, valid_to."""
    u = F.col("user")
    posts = (
        latest_by_id(
            raw,
            columns=[
                u.id.alias("user_id"),
                F.col("created_at"),
                u.screen_name.alias("screen_name"),
                u.description.alias("description"),
                u.location.alias("location"),
            ],
        )
        .filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .withColumn("b", F.floor(F.unix_seconds("created_at") / F.lit(bucket_seconds)))
    )
    # Several branches below read the reduced posts; write them once (to the checkpoint
    # folder) instead of repeating the per-id shuffle of the archive for each branch.
    config.ensure_checkpoint_dir(raw.sparkSession)
    posts = posts.checkpoint(eager=True)
    profile = F.struct(*PROFILE)
    order = F.struct("created_at", "id")

    in_bucket = Window.partitionBy("user_id", "b").orderBy("created_at", "id")
    lagged = posts.withColumn("pos", F.row_number().over(in_bucket))
    for c in PROFILE:
        lagged = lagged.withColumn(f"prev_{c}", F.lag(c).over(in_bucket))
    same_as_prev = _same("screen_name", "prev_screen_name") & _same("description", "prev_description") & _same(
        "location", "prev_location"
    )
    lagged = lagged.withColumn("changed", F.when(F.col("pos") > 1, ~same_as_prev))

    per_author = Window.partitionBy("user_id").orderBy("b")
    buckets = (
        posts.groupBy("user_id", "b")
        .agg(F.min_by(profile, order).alias("first_p"), F.max_by(profile, order).alias("last_p"))
        .withColumn("prev_last", F.lag("last_p").over(per_author))
        .select(
            "user_id",
            "b",
            (F.col("prev_last").isNull() | ~F.col("first_p").eqNullSafe(F.col("prev_last"))).alias("opens"),
        )
    )
    flagged = lagged.join(buckets, ["user_id", "b"]).withColumn("changed", F.coalesce("changed", "opens"))
    changes = flagged.filter("changed").select("user_id", "b", "id", "created_at", *PROFILE)

    change_buckets = (
        changes.groupBy("user_id", "b")
        .agg(F.count("*").alias("n"), F.min("created_at").alias("first_at"))
        .withColumn("offset", F.coalesce(F.sum("n").over(per_author.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("next_bucket_at", F.lead("first_at").over(per_author))
        .select("user_id", "b", "offset", "next_bucket_at")
    )
    numbered = (
        changes.withColumn("k", F.row_number().over(in_bucket))
        .withColumn("next_at", F.lead("created_at").over(in_bucket))
        .join(change_buckets, ["user_id", "b"])
    )
    return numbered.select(
        "user_id",
        (F.col("offset") + F.col("k")).cast("int").alias("version"),
        *PROFILE,
        F.col("created_at").alias("valid_from"),
        F.coalesce("next_at", "next_bucket_at").alias("valid_to"),
    )
