"""Incremental delivery: each new landing file is delivered once, across stops and restarts.

Each micro-batch gets date parts and is written partitioned by (``hashtag``, ``batch_id``)
with dynamic partition overwrite, so a replayed batch replaces exactly its own files.  After
each batch the catalog table's partitions are synced.  The checkpoint lives inside the
delivery folder (as ``_checkpoint``, which table readers skip), so the two move together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tagharvest import schemas
from tagharvest.operators import transforms
from tagharvest.sources import catalog, storage

INCREMENTAL = StructType(
    [f for f in schemas.DELIVERY.fields if f.name != "hashtag"]
    + [StructField("hashtag", schemas.StringType()), StructField("batch_id", LongType())]
)


def checkpoint_of(delivery: str) -> str:
    return f"{delivery.rstrip('/')}/_checkpoint"


def register_incremental_table(spark: SparkSession, delivery: str, database: str, table: str) -> str:
    catalog.create_database(spark, database)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in INCREMENTAL.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING parquet "
        f"PARTITIONED BY (hashtag, batch_id) LOCATION '{delivery}'"
    )
    return f"{database}.{table}"


def register_batch(spark: SparkSession, table: str, batch_id: int, hashtags: list[str]) -> None:
    """Register the partitions of one batch, whose number doesn't grow with earlier batches."""
    if hashtags:
        # an empty value is stored, and so registered, as null
        values = ["NULL" if not h else "'" + h.replace("\\", "\\\\").replace("'", "\\'") + "'" for h in hashtags]
        parts = " ".join(f"PARTITION (hashtag = {v}, batch_id = {batch_id})" for v in values)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
    spark.catalog.refreshTable(table)


def start_incremental_delivery(
    landing: DataFrame,
    delivery: str,
    table: str | None = None,
    available_now: bool = True,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Deliver new landing rows from the stream ``landing`` into ``delivery``."""

    def deliver_batch(batch: DataFrame, batch_id: int) -> None:
        rows = transforms.add_date_parts(batch).select(*schemas.DELIVERY_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (
            rows.write.partitionBy("hashtag", "batch_id")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(delivery)
        )
        if table is not None:
            register_batch(batch.sparkSession, table, batch_id, [r.hashtag for r in batch.select("hashtag").distinct().collect()])

    writer = landing.writeStream.foreachBatch(deliver_batch).option("checkpointLocation", checkpoint or checkpoint_of(delivery))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_incremental(spark: SparkSession, delivery: str) -> DataFrame:
    """The delivered rows, 13 columns with hashtag last (``batch_id`` dropped)."""
    return storage.with_empty_hashtags(spark.read.schema(INCREMENTAL).parquet(delivery)).select(*schemas.DELIVERY_COLUMNS)


def deliver_incremental(
    spark: SparkSession,
    landing: str,
    delivery: str,
    checkpoint: str | None = None,
    table: str | None = None,
    database: str = "tagharvest",
) -> DataFrame:
    """Deliver the landing files not delivered before, then return the delivered rows.

    Runs the stream until it has caught up with the files present (``availableNow``).  The
    checkpoint defaults to ``_checkpoint`` inside ``delivery``; a checkpoint given elsewhere
    must stay with its delivery folder, since a new one restarts batch numbering.
    """
    from tagharvest.streaming.sources import landing_stream, run_until_caught_up

    name = register_incremental_table(spark, delivery, database, table) if table else None
    stream = landing_stream(spark, landing)
    query = start_incremental_delivery(stream, delivery, table=name, checkpoint=checkpoint)
    run_until_caught_up(query)
    return read_incremental(spark, delivery)


def main(argv: list[str] | None = None) -> int:
    """``python -m tagharvest.streaming.deliver_stream --landing DIR --delivery DIR [--table DB.T]``."""
    import argparse

    from tagharvest.session import get_session

    parser = argparse.ArgumentParser(description="Deliver landing files not delivered before.")
    parser.add_argument("--landing", required=True)
    parser.add_argument("--delivery", required=True)
    parser.add_argument("--table", help="database.table to register and keep in sync")
    args = parser.parse_args(argv)
    spark = get_session("deliver-incremental")
    database, table = args.table.split(".", 1) if args.table else ("tagharvest", None)
    deliver_incremental(spark, args.landing, args.delivery, table=table, database=database)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
