"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

A vector lies at the far end of a few of many random directions.  Two near-equal vectors share
such ends, two unrelated ones hardly ever do, so only vectors at the same end of a direction
meet.  There, the vectors are sorted along further projections.  Every vector collects a
collision from each one in the window around it, and pairs with enough collisions are verified
by their exact cosine.  Equal vectors go through this once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagharvest.llm.components import connected_components
from tagharvest.llm.staging import key_runs, stage

MIN_COSINE = 0.95
# Directions at whose ends a vector is filed.  Vectors at the least cosine share none of their
# 8 ends less often than once in 10,000 pairs.
ENDS = 8
PROJECTIONS = 32
# The distance between two projections is normal with a deviation of sqrt(2 - 2 * cosine); a
# window reaches this many deviations to either side.
REACH = 1.0
WINDOW = REACH * sqrt(2 - 2 * MIN_COSINE)
MISS_RATE = 1e-4
BLOCK_ROWS = 2048
SEED = 7


def least_collisions() -> int:
    """The highest count that pairs at the least cosine miss at most at ``MISS_RATE``."""
    near = erf(REACH / sqrt(2))
    missed, count = 0.0, 0
    while True:
        missed += comb(PROJECTIONS, count) * near**count * (1 - near) ** (PROJECTIONS - count)
        if missed > MISS_RATE:
            return count
        count += 1


@lru_cache(maxsize=8)
def directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).normal(size=(size, count)).astype(np.float32)


def _unit(raw: pd.Series, size: int) -> np.ndarray:
    vectors = np.frombuffer(b"".join(raw), np.float64).reshape(-1, size)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filed(count: int):
    """Add to each vector the ends of directions that it lies farthest out on."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares finite
                for part in range(0, len(rows), 1024):
                    block = vectors[part : part + 1024]
                    unit = (block / np.linalg.norm(block, axis=1, keepdims=True)).astype(np.float32)
                    along = unit @ directions(size, count, SEED)
                    both = np.concatenate([along, -along], axis=1)
                    ends = np.sort(np.argpartition(-both, ENDS - 1, axis=1)[:, :ENDS], axis=1)
                    yield pd.DataFrame(
                        {
                            "vec_id": rows["vec_id"].iloc[part : part + 1024].to_numpy(),
                            "size": size,
                            "ends": list(ends.astype(np.int64)),
                            "raw": [v.tobytes() for v in block],
                        }
                    )

    return file


def window_collisions(queries: np.ndarray, members: np.ndarray) -> np.ndarray:
    """On how many projections (columns) each member lies in the window around each query."""
    counts = np.zeros((len(queries), len(members)), np.uint8)
    for line in range(queries.shape[1]):
        order = np.argsort(members[:, line])
        along = members[order, line]
        begin = np.searchsorted(along, queries[:, line] - WINDOW, side="left")
        end = np.searchsorted(along, queries[:, line] + WINDOW, side="right")
        for query in np.flatnonzero(begin < end):
            counts[query, order[begin[query] : end[query]]] += 1
    return counts


def _linked(left: pd.DataFrame, right: pd.DataFrame, size: int, end: int) -> np.ndarray:
    """Which rows of two blocks at one end are linked and share no lower end."""
    a, b = _unit(left["raw"], size), _unit(right["raw"], size)
    lines = directions(size, PROJECTIONS, SEED + 1)
    ea, eb = np.stack(left["ends"].to_numpy()), np.stack(right["ends"].to_numpy())
    linked = np.zeros((len(a), len(b)), bool)
    enough = window_collisions(a @ lines, b @ lines) >= least_collisions()
    for k in range(0, len(a), 256):
        counted = enough[k : k + 256]
        rows = np.flatnonzero(counted.any(axis=1))
        counted[rows] &= a[k + rows] @ b.T >= MIN_COSINE
        i, j = np.nonzero(counted)
        shared = np.full(len(i), np.iinfo(np.int64).max)
        for column in range(ea.shape[1]):
            ends = ea[k + i, column]
            np.minimum(shared, np.where((eb[j] == ends[:, None]).any(axis=1), ends, shared), out=shared)
        first = shared == end
        linked[k + i[first], j[first]] = True
    return linked


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of each distinct vector within a block, and the smallest id they lead to there."""
    for rows in key_runs(batches, ["size", "end", "low", "high"]):
        size, end, low, high = (int(rows[c].iat[0]) for c in ("size", "end", "low", "high"))
        left, right = rows[rows["block"] == low], rows[rows["block"] == high]
        if len(rows) < 2 or not len(left) or not len(right):
            continue
        linked = _linked(left, right, size, end)
        if low == high:
            np.fill_diagonal(linked, False)
        x, y = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        top = np.iinfo(np.int64).max
        root_x, root_y = x.copy(), y.copy()
        while linked.any():
            new_x = np.minimum(root_x, np.where(linked, root_y[None, :], top).min(axis=1))
            new_y = np.minimum(root_y, np.where(linked, new_x[:, None], top).min(axis=0))
            if low == high:
                new_x = new_y = np.minimum(new_x, new_y)
            if (new_x == root_x).all() and (new_y == root_y).all():
                break
            root_x, root_y = new_x, new_y
        sides = [(left, linked @ right["copies"].to_numpy(np.float64), root_x)]
        if low != high:
            sides.append((right, left["copies"].to_numpy(np.float64) @ linked, root_y))
        for side, links, roots in sides:
            some = links > 0
            yield pd.DataFrame(
                {"same": side["same"].to_numpy()[some], "vec_id": side["vec_id"].to_numpy()[some],
                 "n_links": links[some].astype(np.int64), "root": roots[some]}
            )


def embedding_groups(vectors: DataFrame) -> DataFrame:
    """Link the rows of ``vectors(vec_id, embedding)`` with a cosine of at least 0.95.

    Returns ``vec_id, n_links, component_id, kept`` for every row.  Null, empty and zero
    vectors, vectors with null or non-finite components and rows with a null id link with
    nothing, and neither do vectors of different length.  Rows that repeat an id are linked one
    by one and show that id's total.  Other columns are ignored.
    """
    sound = F.expr(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    )
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(F.coalesce(sound, F.lit(False)))
    # as many directions as keep the vectors at one end near the square root of all
    count = 1 << max(4, int(np.ceil(np.log2(max(1, usable.count()) ** 0.5))))
    filed = stage(usable.mapInPandas(_filed(count), "vec_id long, size long, ends array<long>, raw binary"), "filed_vectors")
    filed = filed.withColumn("same", F.sha2("raw", 256))
    distinct = stage(
        filed.groupBy("same", "size", "ends", "raw").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct_vectors"
    )
    at_end = distinct.withColumn("end", F.explode("ends"))
    blocks = at_end.groupBy("size", "end").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    pairs = (
        at_end.join(blocks, ["size", "end"])
        .withColumn("block", F.pmod(F.xxhash64("same"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("size", "end", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "same", "vec_id", "copies", "ends", "raw")
    )
    keys = ["size", "end", "low", "high"]
    found = stage(
        pairs.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_compare, "same string, vec_id long, n_links long, root long"),
        "vector_links",
    )
    others = found.groupBy("same").agg(F.sum("n_links").alias("others"))
    counted = distinct.select("same", F.col("vec_id").alias("first"), "copies").join(others, "same", "left")
    rows = stage(
        filed.select("vec_id", "same").join(counted, "same")
        .select("vec_id", "first", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "counted_vectors",
    )
    totals = rows.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    links = found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")).union(rows.where("vec_id <> first").select("vec_id", "first"))
    groups = connected_components(links)
    return (
        vectors.select("vec_id").join(totals, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
