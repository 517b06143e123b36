"""Chat turns with typed content parts as one training text with a loss mask.

A turn is a list of parts.  Text parts are written as they are, with control strings escaped;
image, audio and document parts become numbered placeholders, and their references and the
tokens that they will expand to are recorded in order.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, ROLE_END, TURN_END = "<|turn|>", "<|says|>", "<|end|>"
# Tokens that one unit of an attachment expands to: an image tile, a second, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}
PARTS = "array<struct<type string, text string, ref string, units long>>"

# Strings that this or another common chat template reads as control: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL_TAIL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string; those with backslashes get one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL_TAIL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Exact inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL_TAIL}", "$1$2")


def text_part(text: Column) -> Column:
    """A turn of plain text as a list of one part."""
    return F.array(
        F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("units"))
    ).cast(PARTS)


def _expanded(part: Column) -> Column:
    per_unit = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        per_unit = F.when(part["type"] == kind, F.lit(tokens)).otherwise(per_unit)
    return (F.coalesce(part["units"], F.lit(1)) * per_unit).cast("long")


def _written(parts: Column) -> Column:
    """The parts as one text.  Neighbouring text parts are joined before control strings are
    escaped, so that no control string can be put together from several parts."""

    def add(said: Column, part: Column) -> Column:
        attached = F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))
        placed = F.concat(said["done"], escape(said["text"]), F.lit("<|"), part["type"], F.lit("|>"))
        return F.struct(
            F.when(attached, placed).otherwise(said["done"]).alias("done"),
            F.when(attached, F.lit("")).otherwise(F.concat(said["text"], F.coalesce(part["text"], F.lit("")))).alias("text"),
        )

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, add, lambda said: F.concat(said["done"], escape(said["text"])))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, parts)``.

    ``segments`` are the pieces of the formatted text in order, each with ``loss``: true for
    what turns of the role ``learn_from`` say.  ``formatted`` is the joined text.
    ``attachments`` lists type, reference and expanded tokens in the order of the
    placeholders.  Turns are in order of number, role and text, null numbers first; repeated
    turns all count.  A null role or text is empty and null parts are none; a part of unknown
    type is read as text.  Other columns are ignored.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    said = _written(parts)
    attached = F.filter(parts, lambda p: p["type"].isin(*TOKENS_PER_UNIT))
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        said.alias("said"),
        F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _expanded(p).alias("tokens"))).alias("attached"),
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(t["role"]), F.lit(ROLE_END))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(t["said"].alias("text"), (t["role"] == learn_from).alias("loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
        )

    return (
        chats.withColumn("segments", F.flatten(F.transform("_turns", segments)))
        .withColumn("attachments", F.flatten(F.transform("_turns", lambda t: t["attached"])))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .select("conv_id", "formatted", "segments", "attachments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of ``role, text``."""
    raw = F.split(formatted, r"<\|end\|>")
    turns = F.slice(raw, 1, F.size(raw) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring(F.substring_index(t, ROLE_END, 1), len(TURN) + 1, 2**31 - 1)).alias("role"),
            unescape(F.substring_index(t, ROLE_END, -1)).alias("text"),
        ),
    )


def digests(chats: DataFrame) -> DataFrame:
    """Fingerprints of what the formatted chats say, read back from their text and loss mask."""
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (
        chats.withColumn("_turns", read_turns(F.col("formatted")))
        .withColumn("_learned", learned)
        .select(
            "conv_id",
            F.size("_turns").cast("long").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.length("_learned").cast("long").alias("loss_chars"),
            F.sha2("_learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
