"""Live outbreak watch: surge alerts from the archive stream, kept in a table as posts arrive.

A post counts for its day when the archive fetched it within two days, so that a day's baseline,
which ends three days before it, is complete when the day begins.  Each micro-batch stores the
posts' first fetches and judges again the months that it can change, from all fetches so far:
arrival order, copies and repeated batches change nothing, and an alert that later posts in its
baseline refute is withdrawn.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagharvest import config
from tagharvest.functions import dates
from tagharvest.functions import hashtags as H
from tagharvest.operators import watch
from tagharvest.streaming import key_table

COUNTED_WITHIN_SECONDS = 2 * 86400
FETCHES = "hashtag string, day date, id bigint, fetched_at timestamp"
ALERTS = "hashtag string, day date, posts bigint, baseline_mean double, baseline_sd double, raised_at timestamp, month date"


def timely_matches(posts: DataFrame, keywords: Iterable[str], lang: str) -> DataFrame:
    """Keyword, day, id and fetch time of the posts that count."""
    delay = F.unix_micros("fetched_at") - F.unix_micros("created_at")
    timely = posts.where((F.col("lang") == lang) & (delay <= COUNTED_WITHIN_SECONDS * 1_000_000))
    day = dates.utc_date(F.col("created_at"), posts.schema["created_at"].dataType)
    return timely.select(F.explode(H.matched_keywords(F.col("full_text"), keywords)).alias("hashtag"), day.alias("day"), "id", "fetched_at")


def surge_alerts(fetches: DataFrame, first_day: _dt.date) -> DataFrame:
    """Alerts from ``first_day`` on, each with the instant by which the fetched posts sufficed.

    That instant is sought in two steps, so that no task ranks all posts of a busy day: first the
    minute in which the running count passes the bound, then the instant within it.
    """
    key = ["hashtag", "day"]
    first = fetches.groupBy(*key, "id").agg(F.min("fetched_at").alias("fetched_at"))
    minutes = first.groupBy(*key, F.date_trunc("minute", "fetched_at").alias("minute")).agg(F.count("*").alias("found"))
    in_day = Window.partitionBy(*key).orderBy("minute")
    minutes = minutes.withColumn("until", F.sum("found").over(in_day)).withColumn("before", F.col("until") - F.col("found"))
    daily = watch.with_baseline(minutes.groupBy(*key).agg(F.sum("found").alias("posts"))).where(F.col("day") >= F.lit(first_day))
    alerts = daily.where(watch.exceeds(F.col("posts")))
    minutes = minutes.join(alerts, key).where(watch.exceeds(F.col("until")) & ~watch.exceeds(F.col("before")))
    instants = (
        first.withColumn("minute", F.date_trunc("minute", "fetched_at")).join(minutes, [*key, "minute"])
        .groupBy(*key, "posts", "baseline_sum", "baseline_squares", "before", "fetched_at").agg(F.count("*").alias("found"))
    )
    so_far = F.col("before") + F.sum("found").over(Window.partitionBy(*key).orderBy("fetched_at"))
    raised = instants.withColumn("so_far", so_far).where(watch.exceeds(F.col("so_far")))
    raised = raised.groupBy(*key, "posts", "baseline_sum", "baseline_squares").agg(F.min("fetched_at").alias("raised_at"))
    return raised.select(*key, "posts", *watch.baseline_columns(), "raised_at")


def start_surge_stream(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    start: _dt.date = config.BACKFILL_START,
    keywords: Iterable[str] = config.HEALTH_KEYWORDS,
    lang: str = config.DEFAULT_LANG,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the alerts of all days with a full baseline since ``start`` under ``output``."""
    fetched = f"{output}/fetches"
    first_day = start + _dt.timedelta(days=watch.BASELINE_FIRST)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key_table.add_keys(batch, fetched, FETCHES, batch_id)
        touched = key_table.batch_months(spark, fetched, FETCHES, batch_id)
        if not touched:
            return
        # a day's posts also move the baselines of up to nine days later
        last = (_dt.timedelta(days=31 + watch.BASELINE_FIRST) + max(touched)).replace(day=1)
        months = [m for m in dates.month_starts(min(touched), last) if {m, (m - _dt.timedelta(days=1)).replace(day=1)} & set(touched)]
        needed = {month for m in months for month in (m, (m - _dt.timedelta(days=1)).replace(day=1))}
        fetches = key_table.read_keys(spark, fetched, FETCHES, batch_id).where(F.col("month").isin(sorted(needed)))
        found = surge_alerts(fetches.drop("month"), first_day).withColumn("month", F.trunc("day", "month"))
        # a row without keyword makes sure that a month without alerts is overwritten too
        marks = spark.createDataFrame([(m,) for m in months], "month date")
        (
            found.where(F.col("month").isin(months)).unionByName(marks, allowMissingColumns=True).coalesce(1)
            .write.partitionBy("month").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{output}/alerts")
        )

    writer = timely_matches(stream, keywords, lang).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts as they stand."""
    return spark.read.schema(ALERTS).parquet(f"{output}/alerts").where("hashtag IS NOT NULL").drop("month")
