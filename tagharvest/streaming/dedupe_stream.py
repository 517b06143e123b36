"""Streaming deduplication of the archive by post id, keeping each post's first fetch.

The unique posts are kept in a table partitioned by id range and micro-batch.  A batch adds only
posts that are new or were fetched earlier than the stored copy, so copies and later fetches
change nothing, however late they come.  It compares ids and fetch times in the id ranges that
it touches; texts and authors are not read again, and no state besides the table is kept.  A
replayed batch overwrites its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tagharvest import schemas
from tagharvest.plans.upsert import BUCKET, RANGE_BITS

STORED = StructType(schemas.RAW_POST.fields + [StructField(BUCKET, IntegerType()), StructField("batch_id", LongType())])


def first_fetches(posts: DataFrame) -> DataFrame:
    """One row per id: its earliest fetch."""
    row = F.struct(*schemas.RAW_POST.fieldNames())
    return posts.groupBy("id").agg(F.min_by(row, "fetched_at").alias("row")).select("row.*")


def start_dedupe_stream(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def add_first_fetches(batch: DataFrame, batch_id: int) -> None:
        lowest, highest = batch.agg(F.min("id"), F.max("id")).first()
        if lowest is None:
            return
        stored = (
            batch.sparkSession.read.schema(STORED)
            .parquet(output)
            .where(F.col(BUCKET).between(lowest >> RANGE_BITS, highest >> RANGE_BITS) & (F.col("batch_id") != batch_id))
            .select(F.col("id").alias("stored_id"), F.col("fetched_at").alias("stored_at"))
        )
        no_later = (F.col("id") == F.col("stored_id")) & (F.col("stored_at") <= F.col("fetched_at"))
        (
            first_fetches(batch)
            .join(stored, no_later, "left_anti")
            .withColumns({BUCKET: F.shiftright("id", RANGE_BITS).cast("int"), "batch_id": F.lit(batch_id).cast("bigint")})
            .write.partitionBy(BUCKET, "batch_id")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(output)
        )

    stream.sparkSession.createDataFrame([], STORED).write.partitionBy(BUCKET, "batch_id").mode("append").parquet(output)
    writer = stream.writeStream.foreachBatch(add_first_fetches).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_unique_posts(spark: SparkSession, output: str) -> DataFrame:
    """One row per id; where an earlier fetch came in a later batch, it replaces the first one."""
    return first_fetches(spark.read.schema(STORED).parquet(output))
