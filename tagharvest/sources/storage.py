"""Parquet landing and delivery datasets, and the archive of raw posts.

Landing is an append-only, unpartitioned bag of flat rows.  Delivery adds calendar columns and
is partitioned by ``hashtag`` only.  Neither has a key, so nothing here deduplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagharvest import config, schemas


def read_posts(spark: SparkSession, path: str, format: str = "parquet", schema: StructType = schemas.RAW_POST) -> DataFrame:
    """Archived search results with their nested author, read with a declared schema.

    JSON is read in FAILFAST mode: a malformed line is an error here (use
    :mod:`tagharvest.sources.payloads` to set bad lines aside instead).  Other formats must
    have every declared column, since a missing one would read as null.
    """
    reader = spark.read.schema(schema)
    if format == "json":
        return reader.option("mode", "FAILFAST").json(path)
    missing = set(schema.fieldNames()) - set(spark.read.format(format).load(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return reader.format(format).load(path)


def size_output(df: DataFrame, files: int | None = None, by: Sequence[str] | None = None) -> DataFrame:
    """Spread rows over write tasks; rows are unchanged.

    ``files`` fixes the number of write tasks (and so caps files per partition directory);
    otherwise a rebalance lets adaptive execution size tasks to the advisory partition size,
    optionally clustering ``by`` columns so each partition directory gets few files.
    """
    if files is not None:
        return df.repartition(files)
    if by:
        return df.hint("rebalance", *by)
    return df.hint("rebalance")


def write_landing(df: DataFrame, path: str, files: int | None = None) -> None:
    """Append rows to the landing dataset; never replaces or deduplicates."""
    landing = schemas.conform_schema(df, schemas.LANDING)
    size_output(landing, files).write.mode("append").parquet(path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """All of landing: every keyword and every run, with the declared schema."""
    return spark.read.schema(schemas.LANDING).parquet(path).select(*schemas.LANDING_COLUMNS)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: several readers share the work, and a lost executor costs a reread.
    """
    path = config.scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_delivery(df: DataFrame, path: str, mode: str = "replace", files: int | None = None) -> None:
    """Write delivery rows partitioned by ``hashtag``.

    ``replace`` overwrites only the hashtag directories present in ``df`` (dynamic partition
    overwrite, set on the writer, not the session); ``append`` adds files to them.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    delivery = schemas.conform_schema(df, schemas.DELIVERY)
    writer = size_output(delivery, files, by=None if files else ["hashtag"]).write.partitionBy("hashtag")
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """The delivery dataset with its declared schema; ``hashtag`` stays as written ('007', '')."""
    return with_empty_hashtags(spark.read.schema(schemas.DELIVERY).parquet(path))


def delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files, rows and bytes of each hashtag's partition, as they lie on storage."""
    per_file = (
        read_delivery(spark, path)
        .select("hashtag", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        .groupBy("hashtag", "file", "size")
        .agg(F.count("*").alias("rows"))
    )
    return per_file.groupBy("hashtag").agg(F.count("*").alias("files"), F.sum("rows").alias("rows"), F.sum("size").alias("bytes"))


def with_empty_hashtags(df: DataFrame) -> DataFrame:
    """Undo Spark's storing of an empty partition value as null; a hashtag is never null."""
    return df.withColumn("hashtag", F.coalesce("hashtag", F.lit(""))) if "hashtag" in df.columns else df


def compact(spark: SparkSession, source: str, target: str, schema: StructType, files: int = 5) -> DataFrame:
    """Rewrite ``source`` into at most ``files`` files at the new location ``target``.

    The old files are left in place: readers switch to ``target`` once Spark has committed the
    whole job (see :func:`tagharvest.sources.catalog.point_table_at`), so nobody ever sees a
    half-written dataset.
    """
    rows = spark.read.schema(schema).parquet(source)
    rows.repartition(files).write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)
