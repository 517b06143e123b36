"""Compress vectors to short codes: each part of a vector becomes the number of its nearest entry
in that part's codebook.

Everything is exact whole-number arithmetic.  Vectors are stored in blocks that keep, for each
dimension, a dictionary of its distinct values and one dictionary code per vector.  A training
round tabulates the squared differences of every distinct value to all entries once, so that
the distance of a part is a sum of looked-up table rows, and the new entries come from counts
of the codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tagharvest.llm.staging import stage

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK_VECTORS = 8192
# Scaled components up to this size keep every sum of squares within 64 bits.
LARGEST = 2**26


def _to_blocks(dimensions: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Blocks of vectors: per dimension the number of distinct values, these, and the codes."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_VECTORS):
                rows = batch.iloc[begin : begin + BLOCK_VECTORS]
                if any(len(vector) != dimensions for vector in rows["embedding"]):
                    raise ValueError(f"all vectors must have {dimensions} components, like the one with the smallest vec_id")
                scaled = np.floor(np.stack(rows["embedding"].to_numpy()).astype("f8") * SCALE)
                if np.abs(scaled).max() > LARGEST:
                    raise ValueError(f"vectors with components beyond {LARGEST // SCALE} can't be coded exactly")
                found = [np.unique(column, return_inverse=True) for column in scaled.astype("i8").T]
                yield pd.DataFrame({
                    "rows": [rows["row"].tolist()],
                    "sizes": [[len(values) for values, _ in found]],
                    "dictionary": [np.concatenate([values for values, _ in found])],
                    "codes": [np.concatenate([codes for _, codes in found]).astype("<u2").tobytes()],
                })

    return blocks


def _unpacked(sizes: np.ndarray, dictionary: np.ndarray, codes: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    """(distinct values, code of each vector) per dimension of a block."""
    values = np.split(np.asarray(dictionary, "i8"), np.cumsum(sizes)[:-1])
    return list(zip(values, np.frombuffer(codes, "<u2").reshape(len(values), -1), strict=True))


def _nearest(columns: list[tuple[np.ndarray, np.ndarray]], codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and its squared distance, per part and vector; ties to the lower entry."""
    width = len(columns) // PARTS
    entries, distances = [], []
    for part in range(PARTS):
        total = 0
        for dimension in range(part * width, (part + 1) * width):
            values, codes = columns[dimension]
            total += np.take((values[:, None] - codebook[None, :, dimension]) ** 2, codes, axis=0)
        nearest = total.argmin(axis=1)
        entries.append(nearest)
        distances.append(np.take_along_axis(total, nearest[:, None], axis=1)[:, 0])
    return np.array(entries), np.array(distances)


def _sums(codebook: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per entry and dimension: how many vectors chose the entry, and the sum of their values."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(codebook.shape, "i8")
        total = np.zeros(codebook.shape, "i8")
        for batch in batches:
            for block in zip(batch["sizes"], batch["dictionary"], batch["codes"], strict=True):
                columns = _unpacked(*block)
                chosen, _ = _nearest(columns, codebook)
                for dimension, (values, codes) in enumerate(columns):
                    entry = chosen[dimension * PARTS // len(columns)]
                    uses = np.bincount(entry * len(values) + codes, minlength=len(codebook) * len(values))
                    uses = uses.reshape(len(codebook), len(values))
                    count[:, dimension] += uses.sum(axis=1)
                    total[:, dimension] += uses @ values
        if count.any():
            yield pd.DataFrame({"slot": np.arange(codebook.size), "used": count.ravel(), "total": total.ravel()})

    return sums


def _trained(blocks: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """The codebook after all rounds; the driver reads one small row per entry and dimension."""
    for _ in range(ROUNDS):
        sums = blocks.select("sizes", "dictionary", "codes").mapInPandas(_sums(codebook), "slot int, used long, total long")
        sums = sums.groupBy("slot").agg(F.sum("used").alias("used"), F.sum("total").alias("total")).toPandas()
        sums = sums[sums["used"] > 0]
        codebook = codebook.copy()
        codebook.flat[sums["slot"].to_numpy()] = sums["total"].to_numpy() // sums["used"].to_numpy()
    return codebook


def _coded(codebook: np.ndarray) -> Callable[..., pd.DataFrame]:
    """Code and error of every vector of a block."""

    def coded(sizes: pd.Series, dictionary: pd.Series, codes: pd.Series) -> pd.DataFrame:
        found = []
        for block in zip(sizes, dictionary, codes, strict=True):
            entries, distances = _nearest(_unpacked(*block), codebook)
            digits = entries.T.astype("u1").tobytes().hex()
            found.append(([digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)], distances.sum(axis=0)))
        return pd.DataFrame(found, columns=["codes", "errors"])

    return coded


def codebook_digest(codebook: np.ndarray) -> str:
    """SHA-256 of all components, by part, entry and position within the part."""
    parts = np.split(codebook, PARTS, axis=1)
    return hashlib.sha256(",".join(str(x) for part in parts for x in part.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``row``, ``code`` and squared ``error`` of each of ``vectors(vec_id, embedding, ...)``, and
    the codebook: one row per entry, one column per dimension.

    ``row`` is a struct of the given columns but the vector.  Vectors that are null, empty or
    hold null or non-finite components are left out.  The codebooks start from the parts of the
    vectors with the smallest vec_ids (nulls last, ties by value), so fewer vectors than entries
    give fewer entries.  Without vectors there are no rows and no entries.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    others = [F.col(f"`{name}`") for name in vectors.columns if name != "embedding"]
    kept = vectors.where((F.size("embedding") > 0) & whole).select(F.struct(*others).alias("row"), "embedding")
    smallest = kept.orderBy(F.col("row.vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").collect()
    if not smallest:
        return kept.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((0, PARTS), "i8")
    dimensions = len(smallest[0][0])
    if dimensions % PARTS or any(len(vector) != dimensions for (vector,) in smallest):
        raise ValueError(f"all vectors must have the same number of components, a multiple of {PARTS}")
    first = np.floor(np.array([vector for (vector,) in smallest]) * SCALE).astype("i8")
    schema = StructType().add("rows", ArrayType(kept.schema["row"].dataType)).add("sizes", ArrayType(IntegerType()))
    schema = schema.add("dictionary", ArrayType(IntegerType())).add("codes", "binary")
    blocks = stage(kept.mapInPandas(_to_blocks(dimensions), schema), "vector_blocks")
    codebook = _trained(blocks, first)
    found = F.pandas_udf(_coded(codebook), "codes array<string>, errors array<long>")("sizes", "dictionary", "codes")
    found = blocks.select("rows", found.alias("found")).select("rows", "found.codes", "found.errors")
    return found.select(F.inline(F.arrays_zip("rows", "codes", "errors"))).toDF("row", "code", "error"), codebook
