"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, or, the
last one, the packed pieces.  Stages hand their result on as Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagharvest.llm import language_id, near_duplicates, secret_scan, sequence_packing, source_mixing
from tagharvest.llm.queries import ranks_file
from tagharvest.llm.staging import stage, table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and fill missing language labels with the prediction."""
    model = language_id.train(docs)
    found = language_id.identify(docs.select(F.struct("*").alias("document"), "text"), model)
    lang = F.coalesce("document.lang", "lang_pred").alias("lang")
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*[lang if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, one with the smallest doc_id, of each near-duplicate group.

    Rows are told apart by a key of their own, since a doc_id can be missing or repeat.
    """
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed_documents")
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.redact(docs, secret_scan.scan(docs))


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the mix; documents may repeat or be left out."""
    return source_mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens into training sequences."""
    return sequence_packing.pack(docs, ranks_file())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("secret removal", without_secrets),
    ("source mixing", mixed_by_source),
    ("sequence packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
