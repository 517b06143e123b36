"""Merkle manifest of a dataset: one root digest, and for every row the witness that proves it.

Rows are leaves of one tree per group (a source, say), and the groups' roots are leaves of the
tree above.  Up to 16 neighbours are hashed into their parent.  A digest is the lowercase hex
SHA-256 of its inputs, joined.

The trees grow by appending.  A task appends one aligned block of leaves to an open tree: every
subtree that completes takes the digests before it as its partial witness, and each later
sibling's completion extends that.  The block's root is then itself appended to the next
level's blocks, so that no task ever holds more than one block, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagharvest.llm.staging import stage

FAN_OUT = 16
# Levels that one task builds: its block has FAN_OUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3
WITNESS = ("before", "after", "subroot", "root")


def record_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value; null as a dash."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Subtree:
    """A completed subtree with its partial witness: the digests before and after it in its run."""

    __slots__ = ("after", "before", "digest", "parent")

    def __init__(self, digest: str):
        self.digest, self.before, self.after = digest, "", ""
        self.parent: Subtree | None = None

    def witness(self) -> tuple[list[str], list[str]]:
        """What stands before and after on each level, from the lowest up."""
        before, after = [], []
        node = self
        while node.parent is not None:
            before.append(node.before)
            after.append(node.after)
            node = node.parent
        return before, after


class GrowingTree:
    """A tree of a known height that takes its leaves from left to right."""

    def __init__(self, height: int):
        self.open: list[list[Subtree]] = [[] for _ in range(height)]
        self.root: Subtree | None = None

    def append(self, digest: str) -> Subtree:
        leaf = Subtree(digest)
        self._complete(leaf, 0)
        return leaf

    def _complete(self, node: Subtree, level: int) -> None:
        if level == len(self.open):
            self.root = node
            return
        run = self.open[level]
        node.before = "".join([sibling.digest for sibling in run])
        for sibling in run:
            sibling.after += node.digest
        run.append(node)
        if len(run) == FAN_OUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        parent = Subtree(hashlib.sha256("".join([node.digest for node in run]).encode()).hexdigest())
        for node in run:
            node.parent = parent
        self._complete(parent, level + 1)

    def finish(self) -> Subtree | None:
        """Close what is still open; the last run of a level may hold fewer nodes, even one."""
        for level in range(len(self.open)):
            if self.open[level]:
                self._close(level)
        return self.root


def _height(size: int, most: int) -> int:
    """Levels above ``size`` nodes until one is left, but at most ``most``."""
    height = 0
    while size > 1 and height < most:
        size = -(-size // FAN_OUT)
        height += 1
    return height


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table per (tree, block) of sorted batches, across batch borders."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = [table["tree"].to_numpy(), table["block"].to_numpy()]
        cuts = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1
        begin = 0
        for cut in cuts.tolist():
            yield table.slice(begin, cut - begin)
            begin = cut
        rest = table.slice(begin)
    if rest is not None:
        yield rest


def _grow(block: pa.Table, levels: int) -> tuple[list[Subtree], Subtree]:
    tree = GrowingTree(_height(block["size"][0].as_py(), levels))
    return [tree.append(digest) for digest in block["digest"].to_pylist()], tree.finish()


def _roots(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []
    for block in _blocks(batches):
        size = -(-block["size"][0].as_py() // FAN_OUT**levels)
        found.append((block["tree"][0].as_py(), size, block["block"][0].as_py(), _grow(block, levels)[1].digest))
        if len(found) == 10_000:
            yield _root_batch(found)
            found = []
    if found:
        yield _root_batch(found)


def _root_batch(found: list[tuple]) -> pa.RecordBatch:
    tree, size, place, digest = zip(*found, strict=True)
    return pa.RecordBatch.from_pydict({
        "tree": pa.array(tree, pa.int64()), "size": pa.array(size, pa.int64()),
        "place": pa.array(place, pa.int64()), "digest": pa.array(digest, pa.string()),
    })


def _extended(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's first row is the witness of its root; the nodes after it get theirs."""
    text, texts = pa.string(), pa.list_(pa.string())
    for block in _blocks(batches):
        above = {name: block[name][0].as_py() for name in WITNESS}
        nodes = block.slice(1)
        found = [leaf.witness() for leaf in _grow(nodes, levels)[0]]
        columns = {name: nodes[name] for name in nodes.column_names if name not in WITNESS and name != "block"}
        columns["before"] = pa.array([before + above["before"] for before, _ in found], texts)
        columns["after"] = pa.array([after + above["after"] for _, after in found], texts)
        columns["subroot"] = pa.array([above["subroot"]] * len(found), text)
        columns["root"] = pa.array([above["root"]] * len(found), text)
        yield from pa.table(columns).combine_chunks().to_batches()


def _witnessed(nodes: DataFrame, most: int, levels: int, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes(tree, size, place, digest, ...)`` with the witness columns.

    ``most`` is the size of the largest tree.  ``top`` gives the witnesses of the trees' roots,
    which it gets as nodes at place 0.
    """
    leaves = FAN_OUT**levels
    sorted_blocks = ("tree", "block", "place")
    nodes = nodes.withColumn("block", F.floor(F.col("place") / leaves))
    blocks = nodes.select("tree", "size", "place", "digest", "block").repartition("tree", "block").sortWithinPartitions(*sorted_blocks)
    roots = stage(blocks.mapInArrow(partial(_roots, levels), "tree long, size long, place long, digest string"), "merkle_blocks")
    higher = -(-most // leaves)
    above = top(roots) if higher <= 1 else _witnessed(roots, higher, levels, top)
    above = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), *WITNESS)
    rows = nodes.unionByName(above, allowMissingColumns=True).repartition("tree", "block").sortWithinPartitions(*sorted_blocks)
    return rows.mapInArrow(partial(_extended, levels), rows.drop("block").schema)


def _highest(roots: DataFrame) -> DataFrame:
    nothing = F.array().cast("array<string>")
    return roots.select("tree", "place", nothing.alias("before"), nothing.alias("after"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))


def _in_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows sorted over all tasks, with the ``task`` and the number within it."""
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    return stage(rows, "merkle_rows").withColumn("task", F.shiftright("number", 33))


def _spans(rows: DataFrame) -> DataFrame:
    """Per group and task: the ``size`` of the group, and what to take from a row's number to
    get its place in the group, so that no group is gathered to number it."""
    counts = rows.groupBy("group", "task").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    earlier = Window.partitionBy("group").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "group", "task", F.sum("rows").over(Window.partitionBy("group")).alias("size"),
        (F.col("first") - F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("shift"),
    )


def _placed(rows: DataFrame, spans: DataFrame) -> DataFrame:
    spans = spans.withColumnsRenamed({"group": "span_group", "task": "span_task"})
    here = F.col("group").eqNullSafe(F.col("span_group")) & (F.col("task") == F.col("span_task"))
    placed = rows.join(spans, here).withColumn("place", F.col("number") - F.col("shift"))
    return placed.drop("span_group", "span_task", "number", "shift")


def manifest(leaves: DataFrame, group: str, order: Sequence[str], digest: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Column ``leaf``, a struct of the given row, with its witness, its group's root
    (``subroot``) and the ``root`` of all.

    ``before`` and ``after`` hold, for each level up to the root, the joined digests that stand
    before and after the node in its run.  Leaves are appended in ``order`` and groups in
    theirs, nulls first; rows equal in ``order`` follow their digests, so any arrangement of
    the same rows gives the same root.  A group of one row has that row's digest as its root.
    No rows give no rows.  Tasks build ``levels`` levels at once, which changes no result.
    """
    keys = {f"order_{i}": F.col(name) for i, name in enumerate(order)}
    rows = leaves.select(F.struct("*").alias("leaf"), F.col(group).alias("group"), F.col(digest).alias("digest"), *[c.alias(k) for k, c in keys.items()])
    rows = _in_order(rows, ["group", *keys, "digest"]).drop(*keys)
    spans = stage(_spans(rows), "merkle_spans")
    groups = _in_order(spans.groupBy(F.col("group").alias("name")).agg(F.max("size").alias("size")), ["name"]).withColumn("group", F.lit(0))
    groups = stage(_placed(groups.drop("size"), _spans(groups)).select("name", F.col("place").alias("tree")), "merkle_groups")
    most, count = spans.agg(F.coalesce(F.max("size"), F.lit(0)), F.count_distinct(F.struct("group"))).first()
    numbered = spans.join(groups, F.col("group").eqNullSafe(F.col("name"))).drop("name")

    def above_groups(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("place"), "digest")
        found = _witnessed(nodes, count, levels, _highest)
        return found.select(F.col("place").alias("tree"), F.lit(0).alias("place"), "before", "after", F.col("digest").alias("subroot"), "root")

    nodes = _placed(rows, numbered).select("tree", "size", "place", "digest", "leaf")
    return _witnessed(nodes, most, levels, above_groups).select("leaf", *WITNESS)


def proof_digest(before: Column, after: Column) -> Column:
    """Digest of all siblings on the way to the root, from the lowest level up."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda a, b: F.concat(a, b)), ""), 256)


def folded_root(digest: Column, before: Column, after: Column) -> Column:
    """The root that a leaf's digest gives with a witness: the true one only for the true leaf."""
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))
