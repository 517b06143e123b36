"""A stored index of the archive's words and hashtags, and searches answered from it alone.

``terms`` holds one row per word of a post with its place in the text, and one per hashtag
without a place.  It is partitioned by a hash of the term and sorted by term, so that a search
reads the files of its own terms only.  ``posts`` holds the ids of all posts, for expressions
that posts without any of their terms satisfy, such as ``NOT tosse``.
"""

from __future__ import annotations

import argparse
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagharvest.functions import expressions as E
from tagharvest.functions import hashtags as H
from tagharvest.operators.search import latest_by_id
from tagharvest.session import get_session
from tagharvest.sources.storage import read_posts

TERMS = "term string, id bigint, place int, bucket int"
BUCKETS = 64


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def build_index(raw: DataFrame, index: str) -> None:
    """Index the latest fetch of every post at the new location ``index``."""
    posts = latest_by_id(raw, ["full_text"])
    words = F.transform(F.regexp_extract_all("full_text", F.lit(f"({H.WORD_CLASS}+)"), 1), lambda word: F.struct(F.upper(word).alias("term")))
    tags = F.transform(H.hashtag_set(F.col("full_text")), lambda tag: F.struct(F.concat(F.lit("#"), tag).alias("term")))
    placed = F.transform(words, lambda word, place: F.struct(word["term"].alias("term"), place.alias("place")))
    unplaced = F.transform(tags, lambda tag: F.struct(tag["term"].alias("term"), F.lit(None).cast("int").alias("place")))
    found = posts.select("id", F.inline(F.concat(placed, unplaced))).withColumn("bucket", _bucket(F.col("term")))
    (
        found.select("term", "id", "place", "bucket").hint("rebalance", "bucket").sortWithinPartitions("bucket", "term", "id", "place")
        .write.mode("errorifexists").partitionBy("bucket").parquet(f"{index}/terms")
    )
    raw.select("id").distinct().write.mode("errorifexists").parquet(f"{index}/posts")


def postings(spark: SparkSession, index: str, words: Sequence[str]) -> DataFrame:
    """The index rows of the given words; only their buckets' files are read."""
    stored = spark.read.schema(TERMS).parquet(f"{index}/terms")
    return stored.where(F.col("bucket").isin([_bucket(F.lit(word)) for word in words]) & F.col("term").isin(list(words)))


def search(spark: SparkSession, index: str, expressions: Sequence[str]) -> DataFrame:
    """``expression, id`` for every expression and post that satisfies it."""
    trees = {expression: E.parse(expression) for expression in expressions}
    terms = set().union(*map(E.terms, trees.values()))
    words = sorted({word for term in terms for word in term.words})
    if not words:
        return spark.createDataFrame([], "expression string, id bigint")
    number = {word: i for i, word in enumerate(words)}
    in_phrase = {word for term in terms if len(term.words) > 1 for word in term.words}
    is_word = {word: F.col("term") == word for word in words}
    found = postings(spark, index, words).groupBy("id").agg(
        *[F.max(is_word[word]).alias(f"has_{i}") for word, i in number.items()],
        *[F.collect_list(F.when(is_word[word], F.col("place"))).alias(f"at_{number[word]}") for word in in_phrase],
    )

    def holds(term: E.Term) -> Column:
        first, *others = [number[word] for word in term.words]
        present = F.coalesce(f"has_{first}", F.lit(False))
        if not others:
            return present

        def followed(place: Column) -> Column:
            condition = F.lit(True)
            for step, other in enumerate(others, 1):
                condition = condition & F.array_contains(F.col(f"at_{other}"), place + step)
            return condition

        return present & F.coalesce(F.exists(f"at_{first}", followed), F.lit(False))

    if any(E.evaluate(tree, lambda term: False) for tree in trees.values()):
        found = spark.read.schema("id bigint").parquet(f"{index}/posts").join(found, "id", "left")
    satisfied = [F.when(E.evaluate(tree, holds, operator.invert), F.lit(expression)) for expression, tree in trees.items()]
    return found.select(F.explode(F.array_compact(F.array(*satisfied))).alias("expression"), "id")


def main(argv: list[str] | None = None) -> int:
    """``python -m tagharvest.sources.search_index --index PATH [--archive PATH] [EXPRESSION ...]``."""
    parser = argparse.ArgumentParser(description="Index an archive of posts, or search an index.")
    parser.add_argument("expressions", nargs="*", metavar="EXPRESSION", help="print the ids of the posts that satisfy it")
    parser.add_argument("--index", required=True)
    parser.add_argument("--archive", help="build the index from these posts first")
    args = parser.parse_args(argv)
    for expression in args.expressions:
        E.parse(expression)
    spark = get_session("search")
    if args.archive:
        build_index(read_posts(spark, args.archive), args.index)
    if args.expressions:
        for row in search(spark, args.index, args.expressions).orderBy("expression", "id").toLocalIterator():
            print(f"{row.expression}\t{row.id}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
