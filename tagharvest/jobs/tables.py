"""Readers for the input tables of a data folder, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagharvest import schemas
from tagharvest.sources import storage


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.read_posts(spark, table_path(data_dir, "raw_posts"))


def landing_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.read_landing(spark, table_path(data_dir, "landing_posts"))


def delivered_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.DELIVERY).parquet(table_path(data_dir, "delivered_posts"))


def post_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "post_payloads")).select("archive_file", "line_no", "payload")


def search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SEARCH_RUN).parquet(table_path(data_dir, "search_runs"))
