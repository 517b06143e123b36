"""Near-duplicate documents: MinHash bands propose pairs, full shingle sets confirm them.

1. Each text becomes its set of word shingles and a signature of universal-hash minima.
2. Equal sets collapse to one representative, so exact copies never form pairs.
3. Representatives sharing a signature band are compared with the band bucket's smallest
   member first.  Its confirmed links already join most of a large group.
4. Only members of a bucket that are still in different components are then compared with
   each other, in bounded blocks: a closer estimate finds the members that have a similar one,
   and their full sets are compared within the block, which returns only links that join
   components.  So neither step returns more rows than it reads, however large a group is.
5. Components of the confirmed links decide which document of each group stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagharvest.llm.components import connected_components
from tagharvest.llm.staging import key_runs, stage

WORDS = 5
SIMILARITY_PERCENT = 75
# A pair at 75 % similarity shares a band with probability 1 - (1 - 0.75^5)^32 = 0.9998.
BANDS = 32
BAND_ROWS = 5
# Minima of this many bins of one hash estimate similarity closely enough to leave out most
# pairs under 75 %: the deviation is below 2 %, and the margin covers sets of a few shingles.
BINS = 1024
MIN_ESTIMATE = 0.66
# Most rows of a block, and about the most shingles of all its rows.
BLOCK_ROWS = 2048
BLOCK_SHINGLES = 2**22
BLOCK_KEY = ["bucket", "low", "high"]
MEMBER_COLUMNS = [*BLOCK_KEY, "block", "band", "component", "doc_id", "buckets"]

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all ``width``-word windows, A-Z lower-cased.

    Words are separated by ASCII white space.  A text with fewer words is one shingle; a null
    or blank text has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(words))
    count = len(words) - width + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + count]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of every universal hash ``a * x + b mod 2^32`` over the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for begin in range(0, len(values), 2048):
        np.minimum(minima, (values[begin : begin + 2048] * _FACTORS + _OFFSETS).min(axis=1), out=minima)
    return minima


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """One byte of the smallest shingle hash in each of ``BINS`` bins; 0 marks an empty bin."""
    minima = np.zeros(BINS, np.uint8)
    largest_first = shingles[::-1]
    minima[largest_first % np.uint64(BINS)] = (largest_first >> np.uint64(20)) % np.uint64(255) + np.uint64(1)
    return minima


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch["text"]]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_hash": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "minima": [signature(s).tobytes() for s in sets],
            }
        )


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch["text"]]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "shingles": [s.view(np.int64) for s in sets],
                "bins": [bin_minima(s).tobytes() for s in sets],
            }
        )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("total"))
        .where(f"100 * common >= {SIMILARITY_PERCENT} * (total - common)")
        .select("a", "b")
    )


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every row of bin minima in ``a`` with every row in ``b``."""
    result = np.empty((len(a), len(b)), np.float32)
    step = max(1, 2**22 // (len(b) * BINS))
    for k in range(0, len(a), step):
        x, y = a[k : k + step, None, :], b[None, :, :]
        used = np.count_nonzero(x | y, axis=2)
        result[k : k + step] = (np.count_nonzero(x == y, axis=2) - (BINS - used)) / np.maximum(used, 1)
    return result


def _to_compare(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a bucket block are to be compared with which, as a selection of rows and
    their part of the symmetric matrix.

    Rows are compared across components, and only in the first band where they meet.  Each such
    pair has a row outside the largest component, so only those rows are selected.
    """
    block, component = rows["block"].to_numpy(), rows["component"].to_numpy()
    names, sizes = np.unique(component, return_counts=True)
    chosen = np.flatnonzero(component != names[sizes.argmax()])
    wanted = component[chosen, None] != component
    if rows["low"].iat[0] != rows["high"].iat[0]:
        wanted &= block[chosen, None] != block
    for bucket in np.stack(rows["buckets"].to_numpy())[:, : rows["band"].iat[0]].T:
        wanted &= bucket[chosen, None] != bucket
    used = wanted.any(axis=1)
    return chosen[used], wanted[used]


def _similar_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The members of each bucket block that look similar enough to one of another component."""
    for rows in key_runs(batches, BLOCK_KEY):
        chosen, wanted = _to_compare(rows)
        if len(chosen):
            bins = np.frombuffer(b"".join(rows["bins"]), np.uint8).reshape(-1, BINS)
            wanted &= estimated_similarity(bins[chosen], bins) >= MIN_ESTIMATE
            found = wanted.any(axis=0)
            found[chosen] |= wanted.any(axis=1)
            yield rows.loc[found, MEMBER_COLUMNS]


def _joining_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links, confirmed on the full sets, that join the components of each bucket block.

    Rows that earlier links of the block have joined are not compared again, so a block gives
    fewer links than it has rows.
    """
    for rows in key_runs(batches, BLOCK_KEY):
        chosen, wanted = _to_compare(rows)
        if not len(chosen):
            continue
        ids, sets = rows["doc_id"].to_numpy(), rows["shingles"].to_list()
        sizes = np.array([len(s) for s in sets])
        begins = np.cumsum(sizes) - sizes
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        component = rows["component"].to_numpy().copy()
        links = []
        for i, others in zip(chosen, wanted, strict=True):
            others = others & (component != component[i])
            if not others.any():
                continue
            own = np.zeros(len(distinct), bool)
            own[codes[begins[i] : begins[i] + sizes[i]]] = True
            common = np.add.reduceat(own[codes], begins, dtype=np.int64)
            near = np.flatnonzero(others & (100 * common >= SIMILARITY_PERCENT * (sizes + sizes[i] - common)))
            joined, first = np.unique(component[near], return_index=True)
            links += [(ids[i], ids[j]) for j in near[first]]
            component[np.isin(component, joined)] = component[i]
        if links:
            yield pd.DataFrame(links, columns=["a", "b"])


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY)


def _sizes_fit(a: str, b: str) -> str:
    return f"100 * least({a}, {b}) >= {SIMILARITY_PERCENT} * greatest({a}, {b})"


def _by_row(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicates` where a doc_id has different texts: rows are grouped under keys of
    their own, and groups that share a doc_id are then joined."""
    rows = stage(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "keyed_texts")
    grouped = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    grouped = stage(rows.select("row", "doc_id").join(grouped.select("row", "n_shingles", "component_id"), "row"), "grouped_rows")
    shared = grouped.where("doc_id is not null and n_shingles > 0")
    first = shared.groupBy("doc_id").agg(F.min("component_id").alias("b"))
    links = shared.join(first, "doc_id").select(F.col("component_id").alias("a"), "b").distinct()
    joined = grouped.join(connected_components(links), F.col("component_id") == F.col("node"), "left")
    joined = stage(joined.select("doc_id", "n_shingles", F.coalesce("component", "component_id").alias("group")), "joined_rows")
    smallest = joined.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.join(smallest, "group").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs(doc_id, text)`` that are near-duplicates of each other.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row: the size of its shingle
    set, the smallest doc_id reachable over links of at least 75 % Jaccard similarity, and
    whether the row is that document.  Texts without words link with nothing.  Rows that
    repeat a doc_id share one component; a row with a null doc_id is kept and has a null
    component.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    prints = stage(
        docs.mapInPandas(_fingerprints, "doc_id long, n_shingles long, set_hash binary, minima binary"), "fingerprints"
    )
    linked = prints.where("n_shingles > 0 and doc_id is not null")
    texts = linked.groupBy("doc_id").agg(F.min("set_hash").alias("a"), F.max("set_hash").alias("b"))
    if not texts.where("a <> b").isEmpty():
        return _by_row(docs)
    classes = stage(
        linked.groupBy("set_hash", "n_shingles").agg(F.min(F.struct("doc_id", "minima")).alias("first"))
        .select("set_hash", "n_shingles", "first.*"),
        "text_classes",
    )
    keys = [F.xxhash64(F.lit(b), F.substring("minima", 4 * BAND_ROWS * b + 1, 4 * BAND_ROWS)) for b in range(BANDS)]
    in_buckets = classes.select("doc_id", "n_shingles", F.array(*keys).alias("buckets"))
    bands = in_buckets.select("doc_id", "n_shingles", F.posexplode("buckets").alias("band", "bucket"))
    buckets = (
        bands.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"),
            F.min(F.struct("doc_id", "n_shingles")).alias("hub"),
        )
        .where("members > 1")
    )
    members = stage(bands.join(buckets, "bucket"), "band_members")

    candidates = members.select("doc_id").distinct()
    sets = stage(
        docs.join(candidates, "doc_id", "left_semi").mapInPandas(_sets, "doc_id long, shingles array<long>, bins binary"),
        "shingle_sets",
    )
    sets = sets.dropDuplicates(["doc_id"]) if _repeats_ids(sets) else sets

    to_hub = (
        members.where("doc_id <> hub.doc_id").where(_sizes_fit("n_shingles", "hub.n_shingles"))
        .select(F.col("hub.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    )
    hub_links = stage(_confirmed(to_hub, sets), "hub_links")

    placed = members.join(connected_components(hub_links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "band", "blocks", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    blocked = (
        placed.join(open_buckets, "bucket", "left_semi")
        .join(in_buckets.select("doc_id", "buckets"), "doc_id")
        .join(sets.select("doc_id", "bins"), "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "band", "component", "doc_id", "buckets", "bins")
    )
    similar = _by_block(blocked).mapInPandas(_similar_members, blocked.select(MEMBER_COLUMNS).schema)
    rest = _by_block(similar.join(sets.select("doc_id", "shingles"), "doc_id")).mapInPandas(_joining_links, "a long, b long")
    links = hub_links.union(rest)
    groups = connected_components(links).withColumnRenamed("node", "class_id")
    named = classes.select("set_hash", F.col("doc_id").alias("class_id")).join(groups, "class_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id"))
    return (
        prints.drop("minima")
        .join(named, "set_hash", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _repeats_ids(sets: DataFrame) -> bool:
    return not sets.groupBy("doc_id").count().where("count > 1").isEmpty()
