"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagharvest.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``links(a, b)``.

    The component is the smallest node reachable.  Nulls and self-links are ignored; repeated
    and reversed links count once.  Each step is a map-side combined minimum and a join, so no
    component is ever gathered in one task; the link table is written out after each step.
    """
    edges = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
        edges = stage(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(smallest.select("u", F.col("m").alias("v"))).distinct()
