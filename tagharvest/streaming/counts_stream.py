"""Live daily keyword counts from the archive stream, with late rows set aside.

A row is late when it has no creation time or reached the archive more than seven days after
it was written; late rows go to a quarantine and are not counted.  Each micro-batch adds the
distinct (keyword, UTC day, post id) keys of its on-time rows to a key table, then recounts only
the months it touched.  Files may arrive in any order: no row is dropped for being behind
others, and a replayed batch adds keys that count once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagharvest import config
from tagharvest.functions import dates
from tagharvest.functions import hashtags as H
from tagharvest.streaming import key_table

LATE_AFTER_SECONDS = 7 * 86400
KEYS = "hashtag string, id bigint, day date"
COUNTS = "hashtag string, window_start timestamp, window_end timestamp, posts bigint, month date"
QUARANTINE = "id bigint, created_at timestamp, fetched_at timestamp, delay_seconds bigint"


def delay_micros(df: DataFrame) -> Column:
    return F.unix_micros(F.col("fetched_at")) - F.unix_micros(F.col("created_at"))


def is_late(df: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> Column:
    return F.col("created_at").isNull() | (delay_micros(df) > F.lit(late_after_seconds * 1_000_000))


def late_rows(stream: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """id, created_at, fetched_at, delay_seconds (whole seconds, rounded down) of late rows."""
    delay = F.floor(delay_micros(stream) / F.lit(1_000_000)).cast("bigint")
    return stream.filter(is_late(stream, late_after_seconds)).select("id", "created_at", "fetched_at", delay.alias("delay_seconds"))


def start_quarantine_stream(stream: DataFrame, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append late rows to ``quarantine`` exactly once per row."""
    writer = late_rows(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(quarantine)


def on_time_matches(stream: DataFrame, keywords: Iterable[str], lang: str) -> DataFrame:
    day = dates.utc_date(F.col("created_at"), stream.schema["created_at"].dataType)
    on_time = stream.filter(~is_late(stream) & (F.col("lang") == F.lit(lang)))
    return on_time.select(
        "id",
        day.alias("day"),
        F.explode(H.matched_keywords(F.col("full_text"), keywords)).alias("hashtag"),
    )


def start_counts_stream(
    stream: DataFrame,
    counts: str,
    checkpoint: str,
    keywords: Iterable[str] = config.HEALTH_KEYWORDS,
    lang: str = config.DEFAULT_LANG,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain distinct-post counts per (keyword, UTC day) under ``counts``."""
    root = counts.rstrip("/")

    def recount(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key_table.add_keys(batch, f"{root}/keys", KEYS, batch_id)
        months = key_table.batch_months(spark, f"{root}/keys", KEYS, batch_id)
        keys = key_table.read_keys(spark, f"{root}/keys", KEYS, batch_id).where(F.col("month").isin(months))
        start = dates.midnight_utc_of(F.col("day"))
        (
            keys.groupBy("hashtag", "day", "month").agg(F.count_distinct("id").alias("posts"))
            .select("hashtag", start.alias("window_start"), (start + F.expr("INTERVAL 1 DAY")).alias("window_end"), "posts", "month")
            .coalesce(1).write.partitionBy("month").mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").parquet(f"{root}/counts")
        )

    writer = on_time_matches(stream, keywords, lang).writeStream.foreachBatch(recount).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Live counts per (keyword, day)."""
    return spark.read.schema(COUNTS).parquet(f"{counts.rstrip('/')}/counts").drop("month")
