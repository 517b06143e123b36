"""Each operator applied to its whole table: functions of (spark, data_dir)."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagharvest.llm import (
    embedding_links,
    html_extraction,
    language_id,
    merkle_manifest,
    near_duplicates,
    piece_tokens,
    quality_rules,
    secret_scan,
    sequence_packing,
    source_mixing,
    toxicity,
    vector_codes,
)
from tagharvest.llm.staging import stage, table


def _fold(folds: int) -> Column:
    """Fold of a document for held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential-like string in the documents, with the forest's verdict."""
    return secret_scan.scan(table(spark, data_dir, "documents"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = html_extraction.extract(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_links.embedding_groups(table(spark, data_dir, "embeddings"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    model = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(_fold(5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed into training sequences."""
    return sequence_packing.pack(table(spark, data_dir, "documents"), ranks_file())


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality_rules.judge(table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = table(spark, data_dir, "documents")
    sizes = stage(docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size")), "document_sizes")
    return source_mixing.mix(sizes).select("doc_id", "size", "source_size", "target", "taken")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text read back from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = piece_tokens.encode(table(spark, data_dir, "documents"), model)
    digest = F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
    found = found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "ids")
    found = piece_tokens.decode(found, model)
    return found.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of all documents, grown by source, and a check that tells changed texts.

    For the check, every fifth document or so folds its witness with the digest that its text
    would have in lower case.
    """
    docs = table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select(
        "doc_id",
        "source",
        merkle_manifest.record_digest([*map(F.col, columns), F.col("text")]).alias("leaf"),
        F.when(_fold(5) == 0, merkle_manifest.record_digest([*map(F.col, columns), lowered])).alias("changed"),
    )
    found = merkle_manifest.manifest(leaves, "source", ["doc_id"], "leaf")
    before, after = F.col("before"), F.col("after")
    checked = found.select(
        "leaf.doc_id",
        "leaf.leaf",
        "subroot",
        "root",
        merkle_manifest.proof_digest(before, after).alias("proof_sha256"),
        merkle_manifest.folded_root(F.coalesce("leaf.changed", "leaf.leaf"), before, after).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, and the summed error of its label."""
    found, codebook = vector_codes.compress(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    found = stage(found.select("row.vec_id", "row.label", "code", "error"), "vector_codes")
    labels = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return found.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebook)).alias("codebooks_sha256")
    )
