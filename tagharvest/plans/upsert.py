"""Keep a table of unique posts keyed by id up to date with newly fetched posts.

The table is Parquet partitioned by id range.  Ids grow with time, so a batch of recent posts
touches only recent ranges.  A merge rewrites only those: their current rows minus the batch's
ids, plus the batch's latest fetch of each id.  The new bucket contents are written to a staging folder first and
only then swapped in with dynamic partition overwrite, so the target is never read and
overwritten by the same job.  Merging the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tagharvest import schemas
from tagharvest.operators.search import latest_by_id

BUCKET = "id_range"
# Ids that agree above this many low bits share a partition: about 25 days of posts.
RANGE_BITS = 53


def _bucketed(df: DataFrame) -> DataFrame:
    return df.withColumn(BUCKET, F.shiftright("id", RANGE_BITS).cast("int"))


def _stored_schema(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(BUCKET, IntegerType())])


def create_table(posts: DataFrame, target: str) -> None:
    """Write the initial table: one row per id, its latest fetch."""
    latest = latest_by_id(posts).select(*posts.columns)
    _bucketed(latest).hint("rebalance", BUCKET).write.partitionBy(BUCKET).mode("errorifexists").parquet(target)


def read_table(spark: SparkSession, target: str, schema: StructType = schemas.RAW_POST) -> DataFrame:
    return spark.read.schema(_stored_schema(schema)).parquet(target).select(*schema.fieldNames())


def merge_by_id(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    staging: str,
    schema: StructType = schemas.RAW_POST,
) -> None:
    """Upsert ``batch`` into ``target``: matched ids take the batch's latest fetch, new ids are
    inserted, ids absent from the batch stay as they are."""
    reduced = f"{staging.rstrip('/')}-batch"
    _bucketed(latest_by_id(batch).select(*schema.fieldNames())).write.mode("errorifexists").parquet(reduced)
    incoming = spark.read.schema(_stored_schema(schema)).parquet(reduced)
    current = spark.read.schema(_stored_schema(schema)).parquet(target)
    touched = incoming.select(BUCKET).distinct()
    kept = current.join(touched, BUCKET, "left_semi").join(incoming.select("id"), "id", "left_anti")
    merged = kept.select(*incoming.columns).unionByName(incoming)
    merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).mode("errorifexists").parquet(staging)
    (
        spark.read.schema(_stored_schema(schema))
        .parquet(staging)
        .write.partitionBy(BUCKET)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(target)
    )
