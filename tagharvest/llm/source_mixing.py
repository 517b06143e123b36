"""Mix documents of several sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words from its weight, at most ``MAX_REPEATS`` times what
it has.  The mix consists of equal blocks of words.  Blocks are apportioned to sources and then
to each source's shards by highest quotients, and a shard fills its quota from its documents
in seeded order: whole passes first, then blocks from the start of the order.  So all but one
document of a shard are taken whole, and reruns take the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagharvest.llm.staging import stage

# Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# A block has at most so many words, and fewer where the smallest target has under BLOCKS_EACH.
BLOCK_WORDS = 64
BLOCKS_EACH = 16
SHARD_DOCUMENTS = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, votes: str, seats: Column, group: list[str], order: list[str]) -> DataFrame:
    """Add ``quota``: each group's seats dealt to its parties by highest quotients votes/(2k+1).

    Dealing one seat at a time would take as many steps as there are seats.  Rounding every
    party's share at a slightly smaller and a slightly larger house gives seats that it surely
    has and seats that it may have; only the latter, at most two per party, are compared.
    ``order`` breaks ties between equal quotients.
    """
    everyone = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    share = F.col(votes) / F.nullif(F.sum(votes).over(everyone), F.lit(0.0))
    count = F.count("*").over(everyone)
    sized = (
        parties.withColumn("_seats", seats)
        .withColumn("_sure", F.coalesce(F.greatest(F.ceil(share * (F.col("_seats") - count / 2) - 0.5), F.lit(0)), F.lit(0)))
        .withColumn("_most", F.coalesce(F.floor(share * (F.col("_seats") + count / 2) + 0.5), F.lit(0)))
    )
    left = F.col("_seats") - F.sum("_sure").over(everyone)
    open_seats = sized.withColumn("_left", left).withColumn(
        "_seat", F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most"))))
    )
    best = everyone.orderBy(F.desc_nulls_last(F.col(votes) / (2 * F.col("_seat") - 1)), *order)
    won = (F.row_number().over(best) <= F.col("_left")) & F.col("_seat").isNotNull()
    return (
        open_seats.withColumn("_won", won.cast("int"))
        .groupBy(*parties.columns, "_sure").agg(F.sum("_won").alias("_won"))
        .withColumn("quota", F.col("_sure") + F.col("_won")).drop("_sure", "_won")
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of every source of ``sizes(source, source_size, documents)``.

    Weights share the total; a source's target stops at ``MAX_REPEATS`` times its size and the
    excess goes to the others by weight.  Sources fill up in order of size per weight, so the
    level at which the rest share is found by running sums instead of repeated passes.
    """
    everyone = Window.partitionBy(F.lit(0))
    in_order = everyone.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(in_order) - 1) % len(WEIGHTS) + 1).cast("int"))
    fill = everyone.orderBy("_most_per_weight", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everyone)
    full_words = F.coalesce(F.sum("_most").over(fill), F.lit(0.0))
    full_weight = F.coalesce(F.sum("_weight").over(fill), F.lit(0))
    # words per weight if this source is the first one that does not fill up; assuming too
    # many full sources gives a lower level, so the highest possible one is right
    level = (total - full_words) / (F.sum("_weight").over(everyone) - full_weight)
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_most", (MAX_REPEATS * F.col("source_size")).cast("double"))
        .withColumn("_most_per_weight", F.col("_most") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_most_per_weight"), F.col("_level"))).over(everyone))
        .withColumn("target", F.least("_most", F.coalesce(F.col("_weight") * F.col("_level"), F.lit(0.0))))
        .select("source", "source_size", "documents", "target")
    )


def mix_plan(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Targets of all sources, and where the taken words of each of their shards end.

    The second table has, per ``source`` and ``shard``, the number of whole ``passes`` over the
    shard, and for the rest the ``last`` hash in seeded order that is taken with the ``part`` of
    its words.  Both tables are small: they have no row per document.
    """
    docs = docs.select("source", "size", F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = stage(source_targets(sizes), "source_targets")
    least = targets.where("target > 0").agg(F.min("target")).first()[0] or 0
    block_words = int(min(BLOCK_WORDS, max(1, least // BLOCKS_EACH)))
    total_blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    sources = stage(
        apportion(targets, "target", total_blocks, [], ["source"])
        .withColumn("shards", F.ceil(F.col("documents") / SHARD_DOCUMENTS)),
        "source_blocks",
    ).withColumnRenamed("quota", "blocks")
    rows = _with_shard(docs, sources).groupBy("source", "shard", "blocks", "key").agg(F.sum("size").alias("size"))
    shards = rows.groupBy("source", "shard", "blocks").agg(F.sum("size").cast("double").alias("shard_size"))
    quotas = apportion(shards, "shard_size", F.col("blocks"), ["source"], ["shard"]).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), F.col("shard_size").cast("long").alias("shard_size"), "quota"
    )
    words = F.least(F.col("quota") * block_words, MAX_REPEATS * F.col("shard_size"))
    whole = F.nullif(F.col("shard_size"), F.lit(0))
    in_order = Window.partitionBy("source", "shard").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        rows.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
        .withColumn("passes", F.coalesce(F.floor(words / whole), F.lit(0)))
        .withColumn("left", F.coalesce(words % whole, F.lit(0)) - F.sum("size").over(in_order) + F.col("size"))
        .groupBy("source", "shard", "passes")
        .agg(F.max(F.when(F.col("left") > 0, F.struct("key", "left", "size"))).alias("end"))
        .select("source", "shard", "passes", F.col("end.key").alias("last"),
                F.least(F.col("end.left") / F.nullif(F.col("end.size"), F.lit(0)), F.lit(1.0)).alias("part"))
    )
    return sources.select("source", "source_size", "target", "blocks", "shards"), stage(ends, "shard_ends")


def _with_shard(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join rows that have ``source`` and ``key`` to their source's plan and number their shard."""
    named = sources.withColumnRenamed("source", "_source")
    joined = docs.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return joined.withColumn("shard", F.pmod("key", "shards"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Decide how many words of each row of ``docs(doc_id, source, size)`` the mix takes.

    Returns these columns and ``source_size, target, taken``, and ``row`` if there is one, for
    other columns.  ``taken`` counts repeats and is at most ``MAX_REPEATS`` times ``size``.  A
    null source is a source of its own; rows of size 0 take nothing; rows that repeat a doc_id
    count each and are taken alike.
    """
    sources, ends = mix_plan(docs, seed)
    ends = ends.withColumnsRenamed({"source": "_source", "shard": "_shard"})
    rest = F.when(F.col("key") < F.col("last"), F.col("size")).when(F.col("key") == F.col("last"), F.floor(F.col("size") * F.col("part") + 1e-6))
    return (
        _with_shard(docs.withColumn("key", F.xxhash64(F.lit(seed), "doc_id")), sources)
        .join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
        .withColumn("taken", (F.col("passes") * F.col("size") + F.coalesce(rest, F.lit(0))).cast("long"))
        .select(*docs.columns, "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs(doc_id, text, source, ...)`` with each document as often as taken.

    A repeated document is a repeated row.  The document at the end of a shard's quota is cut
    after the last word taken; its white space is unchanged.  Any further columns are allowed.
    """
    taken = mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row")), seed)
    size = F.nullif(F.col("size"), F.lit(0))
    taken = taken.withColumn("_whole", F.coalesce(F.floor(F.col("taken") / size), F.lit(0)).cast("int")).withColumn(
        "_part", F.coalesce(F.col("taken") % size, F.lit(0)).cast("int")
    )
    # split before white space that follows a word, so that every piece holds one word
    pieces = F.split(F.col("row.text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(pieces, 1, F.col("_part")), "")
    is_cut = F.concat(F.array_repeat(F.lit(False), F.col("_whole")), F.array_repeat(F.lit(True), F.signum("_part").cast("int")))
    text = F.when(F.col("_cut"), cut).otherwise(F.col("row.text"))
    return taken.withColumn("_cut", F.explode(is_cut)).select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    )
